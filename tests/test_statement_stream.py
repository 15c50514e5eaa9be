"""Both feeds as one stream, delivered out of order and stopped half way, against statements run one by one."""

import os
from datetime import datetime as dt
from decimal import Decimal as D

import pyarrow.parquet as pq

from tests.statements import Hospital
from wardstats.operators.timeline import judge_statements
from wardstats.sources.tables import ADM_PRC, ADMISSION, CHARGE_FEED, DISCHARGE_FEED, PROC_CATALOG, Tables
from wardstats.streaming import changes


def test_statements_out_of_order_and_after_a_restart(spark, odd, tmp_path):
    sources = {}
    for name in ("charge_feed", "discharge_feed"):
        sources[name] = str(tmp_path / name)
        os.makedirs(sources[name])

    def deliver(parts):
        for name, folder in sources.items():
            rows = pq.read_table(os.path.join(odd, f"{name}.parquet"))
            for part in parts:  # the latest statements come first, copies in other files
                pq.write_table(rows.take([i for i in reversed(range(rows.num_rows)) if i % 3 == part]), f"{folder}/{part}.parquet")
        query = changes.start_hospital_changes(spark, sources["charge_feed"], sources["discharge_feed"], tables, sink, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None

    tables, sink = Tables(spark, odd), str(tmp_path / "sink")
    deliver([2])
    deliver([0, 1])  # a new query that goes on from the first one's checkpoint
    expected = Hospital(odd)
    assert {r.feed_seq: tuple(r) for r in changes.judged_discharges(spark, sink).collect()} == expected.discharges
    charges, stays = changes.write_changed_tables(spark, sink, tables, str(tmp_path / "run"))
    assert sorted(map(str, map(tuple, charges.collect()))) == sorted(str(tuple(row)) for row in expected.charges)
    refused = spark.read.parquet(str(tmp_path / "run/quarantine/charge_feed.parquet")).collect()
    assert {r.feed_seq: r.error_reason for r in refused} == expected.refused
    accepted = {stay: time for _, stay, time, _, _, reason in expected.discharges.values() if not reason}
    assert accepted.keys() <= {r.adm_no for r in stays.collect()}


def test_each_statement_sees_what_earlier_ones_left(spark):
    # Made-up stays 7 and 8, one procedure at 100.00, and feed rows whose numbers follow their hours.
    admission = spark.createDataFrame([(7, dt(2024, 3, 1), None, None, None, None), (8, dt(2024, 3, 1), None, None, None, None)], ADMISSION.schema)
    catalog = spark.createDataFrame([(1, "Scan", "d", 10, D("100.00"))], PROC_CATALOG.schema)
    stored = spark.createDataFrame([(1, dt(2024, 3, 2), D("100.00"), None, 7, 1)], ADM_PRC.schema)

    def insert(hour, number, stay, minute):
        return hour, dt(2024, 3, 5, hour), "INSERT", number, f"04/MAR/2024 01:{minute:02}:00 AM", D("100"), D("1"), stay, 1

    def correct(hour, number, cost):
        return hour, dt(2024, 3, 5, hour), "UPDATE", number, None, D(cost), None, None, None

    feed = [correct(1, 2, "90"), insert(2, 2, 7, 0), insert(4, 2, 8, 5), insert(5, 3, 7, 0), insert(6, 3, 8, 5), correct(7, 2, "110"),
            correct(8, 2, "121"), correct(9, 1, "120")]
    asked = [(hour, dt(2024, 3, 5, hour), stay, time) for hour, stay, time in [
        (1, 7, dt(2024, 3, 3)), (2, 7, dt(2024, 3, 3)), (3, 7, None), (6, 8, dt(2024, 3, 9)), (7, 7, dt(2024, 3, 9)), (9, 7, dt(2024, 2, 9)), (10, 9, None)]]
    judged = judge_statements(spark.createDataFrame(feed, CHARGE_FEED.schema), spark.createDataFrame(asked, DISCHARGE_FEED.schema),
                              admission, stored, catalog)
    assert {r.feed_seq: (r.adm_total_cost, r.error_reason) for r in judged.discharges.collect()} == {
        1: (D("50.00"), None), 2: (None, "before_last_procedure"), 3: (D("151.00"), None), 6: (D("151.00"), None),
        7: (D("161.00"), None), 9: (None, "before_admission")}
    assert {r.feed_seq: r.error_reason for r in judged.refused.collect()} == {4: "duplicate_key", 5: "duplicate_key", 8: "above_band"}


def test_tables_are_written_from_the_newest_verdicts(spark, tmp_path, monkeypatch):
    # Made-up stays 7 and 8 and one procedure at 100.00; corrections name a stay that isn't the charge's.
    stored = {
        "admission": spark.createDataFrame([(7, dt(2024, 3, 1), None, None, None, None), (8, dt(2024, 3, 1), None, None, None, None)], ADMISSION.schema),
        "proc_catalog": spark.createDataFrame([(1, "Scan", "d", 10, D("100.00"))], PROC_CATALOG.schema),
        "adm_prc": spark.createDataFrame([(1, dt(2024, 3, 2), D("100.00"), D("0.00"), 7, 1)] * 2, ADM_PRC.schema)}

    def row(hour, action, number, cost, stay, minute=0):
        return hour, dt(2024, 3, 5, hour), action, number, f"04/MAR/2024 01:{minute:02}:00 AM", D(cost), D("1"), stay, 1

    deliveries = [
        ([row(3, "UPDATE", 2, "90", 99), row(5, "INSERT", 3, "100", 8), row(6, "UPDATE", 3, "110", 99), row(7, "UPDATE", 1, "500", 99)], [(9, dt(2024, 3, 5, 9), 7, None)]),
        ([row(2, "INSERT", 2, "100", 7), row(4, "INSERT", 4, "100", 8)], [(8, dt(2024, 3, 5, 8), 8, None)])]
    sink, sources = str(tmp_path / "sink"), [str(tmp_path / name) for name in ("charges", "discharges")]
    for feeds in deliveries:
        for path, rows, contract in zip(sources, feeds, (CHARGE_FEED, DISCHARGE_FEED), strict=True):
            spark.createDataFrame(rows, contract.schema).coalesce(1).write.mode("append").parquet(path)
        changes.run_to_end(changes.start_hospital_changes(spark, *sources, stored, sink, str(tmp_path / "checkpoint")))
    assert {r.feed_seq: r.adm_total_cost for r in changes.judged_discharges(spark, sink).collect()} == {8: D("151.00"), 9: D("241.00")}

    monkeypatch.setattr(changes, "judge_log", None)  # nothing is judged a second time
    charges, _ = changes.write_changed_tables(spark, sink, stored, str(tmp_path / "run"))
    assert sorted((r.adprc_no, r.adprc_pat_cost) for r in charges.collect()) == [(1, D("100.00")), (2, D("90.00")), (4, D("100.00"))]
    refused = spark.read.parquet(str(tmp_path / "run/quarantine/charge_feed.parquet")).collect()
    assert {r.feed_seq: r.error_reason for r in refused} == {5: "duplicate_key", 7: "above_band"}
