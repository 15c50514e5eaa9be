"""Invoices are numbered and summed in order, also where a stay's lines lie in several partitions."""

from datetime import datetime, timedelta
from decimal import Decimal as D

import pytest

from wardstats.operators.invoices import stay_invoices
from wardstats.sources.tables import ADM_PRC, ADMISSION, PROC_CATALOG

NINE = datetime(2021, 9, 1, 9)


@pytest.fixture
def many_partitions(spark):
    kept = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", kept)


def invoices(spark, stays, charges):
    catalog = [(1, "X-ray", "Two views", 20, D("5.00"))]
    return stay_invoices(spark.createDataFrame(stays, ADMISSION.schema), spark.createDataFrame(charges, ADM_PRC.schema),
                         spark.createDataFrame(catalog, PROC_CATALOG.schema))


def test_long_stays_and_odd_charges(spark, many_partitions):
    stays = [(n, NINE, None if n == 3 else NINE, None, None if n == 4 else 10 * n, 1) for n in (1, 2, 2, 3, 4, 5)]
    charges = [(k, NINE + timedelta(minutes=k // 2), D(k), None if k % 7 == 0 else D("0.50"), n, k % 2)
               for n in (2, 3, 5) for k in range(200)]
    charges += charges[:50] + [(900, None, D(1), D(1), 4, 1), (901, NINE, D(1), D(1), 4, None), (902, NINE, D(1), D(1), None, 1),
                               (903, NINE, D(1), D(1), 77, 1)]
    expected = []
    for n, patient in ((1, 10), (2, 20), (4, None), (5, 50)):
        balance, own = D(50), sorted({c for c in charges if c[4] == n}, key=lambda c: (c[1] is None, c[1] or NINE, c[0]))
        expected.append((n, 1, patient, None, None, "Admin fee", None, None, D(50), balance))
        for line, (no, time, cost, items, _, code) in enumerate(own, 2):
            amount = None if items is None else cost + items
            balance += amount or 0
            expected.append((n, line, patient, no, time, "X-ray" if code == 1 else None, cost, items, amount, balance))
    assert [tuple(r) for r in invoices(spark, stays, charges).collect()] == expected


def test_sorted_lines_are_not_sorted_again(spark):
    plan = invoices(spark, [(1, NINE, NINE, None, 1, 1)], [])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange rangepartitioning(adm_no" not in plan
