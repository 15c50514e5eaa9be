"""Hand-made cases for the rules and reports, and the edges of every comparison."""

from datetime import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from wardstats.functions.formats import days_and_hours
from wardstats.functions.money import conform_decimal, format_money
from wardstats.functions.times import parse_twelve_hour
from wardstats.operators import changes, reports, rules
from wardstats.plans import primitives
from wardstats.sources.tables import ADM_PRC, ADMISSION, PATIENT, PROC_CATALOG, Tables


def stays(spark, rows):
    full = [r + (None,) * (6 - len(r)) for r in rows]
    return spark.createDataFrame(full, ADMISSION.schema)


def charges(spark, rows):
    return spark.createDataFrame(rows, ADM_PRC.schema)


@pytest.fixture(scope="module")
def ward(spark):
    """Three stays, a price list of four and three charges, made up for these tests."""
    admission = stays(spark, [
        (501, dt(2022, 3, 4, 9, 30), dt(2022, 3, 16, 14, 30), D("1114.25"), 11, 4),
        (502, dt(2022, 3, 5, 10), dt(2022, 3, 6, 8), D("50.00"), 12, 4),
        (503, dt(2022, 4, 1, 7, 15), None, None, 13, 5),
    ])
    catalog = spark.createDataFrame([
        (21001, "Knee X-ray", "Two views", 20, D("64.00")),
        (21002, "Cast fitting", "Lower leg", 45, D("180.00")),
        (21003, "Ligament repair", "Keyhole", 110, D("900.00")),
        (21004, "Wound dressing", None, 10, D("18.50")),
    ], PROC_CATALOG.schema)
    adm_prc = charges(spark, [
        (1, dt(2022, 3, 4, 12), D("70.00"), D("5.50"), 501, 21001),
        (2, dt(2022, 3, 7, 9), D("850.00"), D("120.25"), 501, 21003),
        (3, dt(2022, 3, 10, 8), D("18.50"), D("0.00"), 501, 21004),
    ])
    patient = spark.createDataFrame([(11, "Mira", "Holt", None), (12, None, "Osei", None), (13, "Tuan", "Varga", None)], PATIENT.schema)
    return admission, catalog, adm_prc, patient


def discharges(spark, *rows):
    return spark.createDataFrame([(seq, at, adm_no, at) for seq, (adm_no, at) in enumerate(rows, 1)],
                                 "feed_seq bigint, received_at timestamp_ntz, adm_no bigint, adm_discharge timestamp_ntz")


def test_reports_on_a_small_ward(spark, ward):
    admission, catalog, adm_prc, patient = ward
    cheap = reports.below_average_procedures(catalog).collect()  # the mean is 290.625
    assert [(r.proc_code, r.proced_std_cost) for r in cheap] == [(21002, "$180.00"), (21001, "$64.00"), (21004, "$18.50")]
    long = reports.long_stays(admission, patient).collect()
    assert [(r.adm_no, r.length_of_stay) for r in long] == [(501, "12 days 5.0 hour(s)")]
    gaps = reports.price_differential(adm_prc, catalog).collect()
    assert {r.proc_code: r["Procedure Price Differential"] for r in gaps} == {21001: D("6.00"), 21003: D("-50.00"), 21004: D("0.00")}
    for n, expected in ((1, [(2, D("970.25"))]), (2, [(1, D("75.50"))]), (4, [])):
        found = reports.nth_highest_charge(adm_prc, admission, patient, n).collect()
        assert [(r.adprc_no, r.total_cost) for r in found] == expected
    no_uses = spark.createDataFrame([], "adprc_no bigint, item_code string, it_qty_used int")
    no_items = spark.createDataFrame([], "item_code string, item_description string, item_stock int, cc_code string")
    usage = reports.max_item_usage(no_uses, no_items, adm_prc, catalog).collect()
    assert [(r.item_code, r.max_quan_item) for r in usage] == [("---", "---")] * 4


def test_a_consistent_ward_breaks_no_rule(ward):
    admission, catalog, adm_prc, _ = ward
    for checked in (rules.price_band_check(adm_prc, catalog), rules.discharge_after_admission(admission),
                    rules.discharge_after_last_procedure(admission, adm_prc)):
        assert checked.where("error_reason IS NOT NULL").count() == 0
    totals = {r.adm_no: r.adm_total_cost for r in rules.admission_total_cost(admission, adm_prc).collect()}
    assert totals == {501: D("1114.25"), 502: D("50.00"), 503: D("50.00")}


@pytest.mark.parametrize("cost,proc_code,reason,code", [
    ("51.19", 21001, "below_band", -20000), ("51.20", 21001, None, None), ("76.80", 21001, None, None),
    ("76.81", 21001, "above_band", -20000), ("18.50", 88888, "lookup_missing", None)])
def test_price_band_edges(spark, ward, cost, proc_code, reason, code):
    charge = charges(spark, [(9, dt(2022, 3, 5, 15), D(cost), D("0"), 501, proc_code)])
    row = rules.price_band_check(charge, ward[1]).collect()[0]
    assert (row.error_reason, row.error_code) == (reason, code)


def test_stay_ending_before_it_starts_is_refused(spark, ward):
    backwards = stays(spark, [(510, dt(2022, 5, 2, 6), dt(2022, 5, 1, 23), None)])
    row = changes.checked_admissions(backwards, ward[2]).collect()[0]
    assert (row.error_code, row.error_reason) == (-20000, "before_admission")


def test_discharge_waits_for_the_last_procedure(spark, ward):
    admission, _, adm_prc, _ = ward
    treated = adm_prc.unionByName(charges(spark, [
        (20, dt(2022, 4, 3, 9), D("180"), D("7.25"), 503, 21002), (21, dt(2022, 4, 9, 17), D("18.50"), D("0"), 503, 21004)]))
    settled, refused, _ = changes.settle_discharges(admission, treated, discharges(spark, (503, dt(2022, 4, 9, 16, 59))))
    assert [(r.error_code, r.error_reason) for r in refused.collect()] == [(-20001, "before_last_procedure")]
    assert settled.where("adm_no = 503").collect()[0].adm_discharge is None
    settled, refused, _ = changes.settle_discharges(admission, treated, discharges(spark, (503, dt(2022, 4, 9, 17, 1))))
    row = settled.where("adm_no = 503").collect()[0]
    assert refused.count() == 0 and (row.adm_discharge, row.adm_total_cost) == (dt(2022, 4, 9, 17, 1), D("255.75"))


def test_settling_twice_changes_nothing(spark, ward):
    admission, _, adm_prc, _ = ward
    feed = discharges(spark, (503, dt(2022, 4, 5)), (503, dt(2022, 4, 8)))
    once = changes.settle_discharges(admission, adm_prc, feed)[0]
    assert sorted(once.collect()) == sorted(changes.settle_discharges(once, adm_prc, feed)[0].collect())
    assert once.where("adm_no = 503").collect()[0].adm_discharge == dt(2022, 4, 8)


def test_time_text_with_a_trailing_newline_is_not_a_time(spark):
    times = spark.createDataFrame([("05/JUL/2021  04:00:00 PM",), ("05/JUL/2021  04:00:00 PM\n",)], "t string")
    assert [r[0] for r in times.select(parse_twelve_hour("t")).collect()] == [dt(2021, 7, 5, 16), None]


def test_items_are_found_by_a_word_in_their_description(spark, tmp_path):
    texts = ["Gauze, Disposable", "Disposable cap", "Non-Disposable tray", "disposable cup", None]
    items = spark.createDataFrame([(f"ABC{i:04}", t, 1, None) for i, t in enumerate(texts)], "item_code string, item_description string, item_stock int, cc_code string")
    items.write.parquet(f"{tmp_path}/item.parquet")
    assert {r.item_code for r in primitives.like_filter(spark, str(tmp_path)).collect()} == {"ABC0000", "ABC0001", "ABC0002"}


def test_two_specialities_with_one_description_fail(spark):
    # A made-up doctor and specialities.
    doctor = spark.createDataFrame([(1, "Dr", "A", "B", "1")], "doctor_id bigint, doctor_title string, "
                                   "doctor_fname string, doctor_lname string, doctor_phone string")
    bridge = spark.createDataFrame([(1, 7)], "doctor_id bigint, spec_code bigint")
    spec = spark.createDataFrame([(7, "Orthopedic surgery"), (8, "Orthopedic surgery")],
                                 "spec_code bigint, spec_description string")
    with pytest.raises(Exception):
        reports.doctors_by_speciality(doctor, bridge, spec).collect()
    missing = spec.where("spec_code = 0")
    assert reports.doctors_by_speciality(doctor, bridge, missing).count() == 0


def test_admission_window_edges(spark):
    # Made-up stays, patient and doctor.
    admission = stays(spark, [
        (1, dt(2021, 9, 11, 9, 59, 59), None, None, 1, 1), (2, dt(2021, 9, 11, 10, 0, 0), None, None, 1, 1),
        (3, dt(2021, 9, 14, 18, 0, 59), None, None, 1, 1), (4, dt(2021, 9, 14, 18, 1, 0), None, None, 1, 1)])
    patient = spark.createDataFrame([(1, None, "Lee", None)], PATIENT.schema)
    doctor = spark.createDataFrame([(1, "Dr", "Jo", "Ng", "1")], "doctor_id bigint, doctor_title string, "
                                   "doctor_fname string, doctor_lname string, doctor_phone string")
    rows = reports.admissions_in_window(admission, patient, doctor).collect()
    assert [r.adm_date_time for r in rows] == [dt(2021, 9, 11, 10), dt(2021, 9, 14, 18, 0, 59)]
    assert rows[0]["Patient Name"] == " Lee" and rows[0]["Doctor Name"] == "Jo Ng"


def test_hours_round_without_carry(spark):
    df = spark.createDataFrame([(86400 * 2 + 86219,), (86400 * 2 + 86221,), (180,), (-1,)], "s long")
    got = [r[0] for r in df.select(days_and_hours(F.col("s"))).collect()]
    assert got == ["2 days 23.9 hour(s)", "2 days 24.0 hour(s)", "0 days 0.1 hour(s)", "-1 days 24.0 hour(s)"]


def test_mean_is_not_rounded_before_subtracting(spark, ward):
    two = charges(spark, [(1, dt(2022, 1, 1), D("63.99"), D("0"), 1, 21001),
                          (2, dt(2022, 1, 2), D("64.00"), D("0"), 1, 21001)])
    row = reports.price_differential(two, ward[1]).collect()[0]
    assert row["Procedure Price Differential"] == D("-0.01")


def test_max_item_usage_with_and_without_items(spark):
    catalog = spark.createDataFrame([(1, "P", "d", 1, D("1"))], PROC_CATALOG.schema)
    adm_prc = charges(spark, [(10, dt(2021, 1, 1), D("1"), D("0"), 1, 1), (11, dt(2021, 1, 2), D("1"), D("0"), 1, 1)])
    item = spark.createDataFrame([("I1", "gauze", 5, None)], "item_code string, item_description string, "
                                 "item_stock int, cc_code string")
    uses = spark.createDataFrame([(10, "I1", 3), (10, "I1", 7), (99, "I1", 2)],
                                 "adprc_no bigint, item_code string, it_qty_used int")
    rows = [tuple(r) for r in reports.max_item_usage(uses, item, adm_prc, catalog).collect()]
    assert rows == [(1, "P", "I1", "gauze", "7"), (1, "P", "---", "---", "---"), (None, None, "I1", "gauze", "2")]


def test_ties_are_kept_at_rank(spark):
    admission = stays(spark, [(1, dt(2021, 1, 1), None, None, 1, 1)])
    patient = spark.createDataFrame([(1, "A", "B", None)], PATIENT.schema)
    rows = [(i, D(v)) for i, v in [(1, "30"), (2, "30"), (3, "20"), (4, "20"), (5, "10")]]
    adm_prc = charges(spark, [(i, dt(2021, 1, 1, i), v, D("0"), 1, 1) for i, v in rows])
    got = [r.adprc_no for r in reports.nth_highest_charge(adm_prc, admission, patient, 2).collect()]
    assert got == [3, 4]


def test_many_ranks_equal_few(spark, odd, monkeypatch):
    from wardstats.operators import relational
    charges = Tables(spark, odd).adm_prc
    few = relational.top_distinct_values(charges, "adprc_pat_cost", 700, "cost").collect()
    monkeypatch.setattr(relational, "ONE_TASK", 5)
    monkeypatch.setattr(relational, "RANGE_BITS", 9)
    many = relational.top_distinct_values(charges, "adprc_pat_cost", 700, "cost")
    assert sorted(many.collect()) == sorted(few) and len(few) == 700
    assert relational.top_distinct_values(charges, "adprc_pat_cost", 10**6, "cost").count() == charges.select("adprc_pat_cost").distinct().count()


@pytest.mark.parametrize("text,expect", [
    ("05/JUL/2021  04:00:00 PM", dt(2021, 7, 5, 16)), ("05/jul/2021 12:00:00 AM", dt(2021, 7, 5, 0)),
    (" 05/Jul/2021   12:30:00 pm ", dt(2021, 7, 5, 12, 30)), ("31/FEB/2021 01:00:00 PM", None),
    ("05/JUL/2021 13:00:00 PM", None), ("05/JUL/2021 00:10:00 AM", None), ("2021-07-05 16:00:00", None),
    ("", None), ("N/A", None)])
def test_parse_twelve_hour(spark, text, expect):
    got = spark.createDataFrame([(text,)], "t string").select(parse_twelve_hour("t")).collect()[0][0]
    assert got == expect


def test_conform_decimal_rounds_half_away_and_flags_overflow(spark):
    df = spark.createDataFrame([(D("1.005"),), (D("2.675"),), (D("-2.675"),), (D("100000.000"),)], "v decimal(12,3)")
    got = [r[0] for r in df.select(conform_decimal("v", 7, 2)).collect()]
    assert got == [D("1.01"), D("2.68"), D("-2.68"), None]


def test_format_money(spark):
    df = spark.createDataFrame([(D("76.00"),), (D("1234.50"),), (D("0.50"),), (D("-4.25"),)], "v decimal(7,2)")
    assert [r[0] for r in df.select(format_money("v")).collect()] == ["$76.00", "$1234.50", "$.50", "-$4.25"]


def test_conform_types_rounds_flags_and_blanks(spark):
    from wardstats.operators.constraints import conform_types
    raw = spark.createDataFrame(
        [(1, "Eye test", "", 15, D("1.005")), (123456, "x" * 101, "ok", 1000, D("100000"))],
        "proc_code long, proc_name string, proc_description string, proc_time int, proc_std_cost decimal(12,3)")
    rows = conform_types(raw, PROC_CATALOG).collect()
    assert rows[0].proc_std_cost == D("1.01") and rows[0].proc_description is None
    assert rows[0].violations == "proc_description"
    assert rows[1].proc_std_cost is None
    assert rows[1].violations == "proc_code,proc_name,proc_time,proc_std_cost"


def test_required_lookup_flags_missing_and_ambiguous(spark):
    from wardstats.operators.rules import required_lookup
    rows = spark.createDataFrame([(1,), (2,), (3,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "k long, v string")
    got = {r.k: (r.v, r.matches, r.lookup_reason) for r in required_lookup(rows, dim, "k", ["v"]).collect()}
    assert got == {1: ("a", 1, None), 2: (None, 2, "lookup_ambiguous"), 3: (None, 0, "lookup_missing")}


def test_strict_mode_refuses_the_whole_batch(spark, ward):
    _, catalog, adm_prc, _ = ward
    bad = charges(spark, [(30, dt(2022, 3, 9, 10), D("12.00"), D("0"), 501, 21001)])
    checked = rules.price_band_check(adm_prc.unionByName(bad), catalog)
    with pytest.raises(ValueError, match="below_band"):
        rules.split_rejects(checked, "strict")
    accepted, rejected = rules.split_rejects(checked, "quarantine")
    assert (accepted.count(), rejected.count()) == (3, 1)
    rules.split_rejects(rules.price_band_check(adm_prc, catalog), "strict")


def test_mean_comparison_on_empty_and_exact_ties(spark):
    from wardstats.operators.relational import compare_with_mean
    empty = spark.createDataFrame([], "v decimal(7,2)")
    assert compare_with_mean(empty, "v", "below").count() == 0
    # Mean of 1.00, 2.00, 3.00 is exactly 2.00: neither side takes 2.00.
    df = spark.createDataFrame([(D("1.00"),), (D("2.00"),), (D("3.00"),)], "v decimal(7,2)")
    assert [r.v for r in compare_with_mean(df, "v", "below").collect()] == [D("1.00")]
    assert [r.v for r in compare_with_mean(df, "v", "above").collect()] == [D("3.00")]
    # Mean of -1, -2 is -1.5: -2 is below, -1 above.
    ints = spark.createDataFrame([(-1,), (-2,)], "v long")
    assert [r.v for r in compare_with_mean(ints, "v", "below").collect()] == [-2]
    assert [r.v for r in compare_with_mean(ints, "v", "above").collect()] == [-1]


def test_exact_means_match_python_decimals(spark, odd):
    from decimal import getcontext

    from tests.conftest import duck
    from wardstats.plans import primitives
    getcontext().prec = 40
    con = duck(odd)
    costs = [c for (c,) in con.execute("SELECT proc_std_cost FROM proc_catalog WHERE proc_std_cost IS NOT NULL").fetchall()]
    row = primitives.global_avg(spark, odd).collect()[0]
    assert row.procedures == len(costs)
    assert abs(row.mean_std_cost - sum(costs) / len(costs)) < D("1e-20")
    per_proc = {}
    for code, cost in con.execute("SELECT proc_code, adprc_pat_cost FROM (SELECT DISTINCT * FROM adm_prc) "
                                  "WHERE adprc_pat_cost IS NOT NULL").fetchall():
        per_proc.setdefault(code, []).append(cost)
    got = {r.proc_code: (r.mean_cost, r.charges) for r in primitives.group_avg(spark, odd).collect()}
    for code, values in per_proc.items():
        mean, n = got[code]
        assert n == len(values) and abs(mean - sum(values) / len(values)) < D("1e-20")
    days = {a: s for a, s in con.execute(
        "SELECT adm_no, date_diff('second', adm_date_time, adm_discharge) FROM (SELECT DISTINCT * FROM admission) "
        "WHERE adm_discharge IS NOT NULL").fetchall()}
    for r in primitives.elapsed_days(spark, odd).collect():
        assert abs(r.days - D(days[r.adm_no]) / 86400) < D("1e-10")
