"""Inserts and updates by key under every rule, with rows made up for these tests."""

import re
from datetime import datetime as dt
from decimal import Decimal as D

import pytest

from wardstats.operators import feeds
from wardstats.sources.tables import ADM_PRC, ADMISSION, CHARGE_FEED, PROC_CATALOG


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "proc_catalog": spark.createDataFrame([(1, "Scan", "d", 10, D("100.00")), (2, "Test", "d", 5, D("50.00"))], PROC_CATALOG.schema),
        "admission": spark.createDataFrame([(7, dt(2024, 3, 1), None, D("50.00"), None, None), (8, dt(2024, 3, 2), None, None, None, None)],
                                           ADMISSION.schema),
        "adm_prc": spark.createDataFrame([(1, dt(2024, 3, 1, 9), D("100.00"), D("0.00"), 7, 1), (2, dt(2024, 3, 1, 10), D("50.00"), D("5.00"), 7, 2),
                                          (3, dt(2024, 3, 1, 11), D("50.00"), D("5.00"), 7, 9)], ADM_PRC.schema),
        "patient": spark.sql("SELECT 1L AS patient_id"), "doctor": spark.sql("SELECT 1L AS doctor_id"),
    }


def reasons(change, key):
    return {r[key]: (r.error_reason, r.error_code) for r in change.rejected.collect()}


def test_feed_corrections_of_unknown_charges_are_not_refused(spark, tables):
    # Feed rows: number, cost; the charge 77 doesn't exist.
    rows = [(i, dt(2024, 3, 9), action, no, None, cost, None, None, None) for i, action, no, cost in [
        (1, "UPDATE", 77, D("999999.000")), (2, "update\t", None, D("999999.000")), (3, "UPDATE", None, None), (4, "UPDATE", 1, None),
        (5, "UPDATE", 77, None), (6, "DELETE", 1, None), (7, None, 1, None)]]
    feed = spark.createDataFrame(rows, CHARGE_FEED.schema)
    found = feeds.feed_rejects(feed, tables["adm_prc"], tables["admission"], tables["proc_catalog"]).collect()
    assert {r.feed_seq: r.error_reason for r in found} == {
        2: "overflow", 3: "missing_value", 4: "missing_value", 6: "bad_action", 7: "bad_action"}
