"""Overlapping procedures are found once per pair, on odd rows too, with the charges shuffled once for both of a pair."""

from datetime import datetime, timedelta
from decimal import Decimal as D
from itertools import combinations

import pytest

from wardstats.operators.overlaps import overlapping_procedures
from wardstats.sources.tables import ADM_PRC, ADMISSION, PROC_CATALOG

NINE = datetime(2021, 9, 1, 9)
MINUTES = {1: 20, 2: 90, 3: 0, 4: 1440}
PATIENTS = {1: 10, 2: 10, 3: 30, 4: None}
CHARGES = [(k, NINE + timedelta(minutes=35 * k), D(k), None, 1 + k % 4, 1 + k % 5) for k in range(60)]
CHARGES += CHARGES[:20] + [
    # The same number and time: told apart by their stay, cost or procedure only.
    (7, NINE, D(1), D(1), 1, 1), (7, NINE, D(1), D(1), 2, 1), (7, NINE, D(2), D(1), 1, 1), (7, NINE, D(1), D(1), 1, 2),
    (None, NINE, D(1), D(1), 1, 1), (None, NINE, D(2), D(1), 1, 2), (8, None, D(1), D(1), 1, 1), (9, NINE, D(1), D(1), None, 1),
    (10, NINE, D(1), D(1), 1, None), (11, NINE + timedelta(minutes=20), D(1), D(1), 1, 1), (12, NINE + timedelta(seconds=90), D(1), D(1), 3, 2)]


@pytest.fixture
def found(spark):
    stays = [(n, NINE, None, None, patient, 1) for n, patient in PATIENTS.items()] * 2
    catalog = [(code, f"Procedure {code}", "", minutes, D("5.00")) for code, minutes in MINUTES.items()]
    return overlapping_procedures(spark.createDataFrame(CHARGES, ADM_PRC.schema), spark.createDataFrame(stays, ADMISSION.schema),
                                  spark.createDataFrame(catalog, PROC_CATALOG.schema))


def test_every_pair_once(found):
    timed = sorted((time, -1 if no is None else no, PATIENTS[stay], time + timedelta(minutes=MINUTES[code]))
                   for no, time, _, _, stay, code in set(CHARGES) if time and PATIENTS.get(stay) and MINUTES.get(code))
    expected = [(a[2], a[1], a[0], b[1], b[0], (min(a[3], b[3]) - b[0]) // timedelta(minutes=1))
                for a, b in combinations(timed, 2) if a[2] == b[2] and b[0] < a[3]]
    rows = [tuple(-1 if v is None else v for v in r) for r in found.collect()]
    assert expected
    assert sorted(rows) == sorted(expected)


def test_charges_are_shuffled_once_for_both_of_a_pair(found):
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("- Exchange hashpartitioning(patient_id") == 1
