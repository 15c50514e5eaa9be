"""Properties that hold whatever the data: splits are complete, results do not
depend on partitioning, and re-applying a change is a no-op."""

import pytest
from pyspark.sql import functions as F
from wardstats.operators import changes, feeds
from wardstats.sources.tables import Tables


def test_judged_inserts_split_the_insert_rows(spark, odd):
    t = Tables(spark, odd)
    change = changes.record_charges(t.adm_prc, t.charge_feed, t.admission, t.proc_catalog)
    inserts = feeds.distinct_feed(t.charge_feed).where(
        F.upper(F.regexp_replace("action", r"^\s+|\s+$", "")) == "INSERT").count()
    accepted = change.table.count() - t.adm_prc.distinct().count()
    assert accepted + change.rejected.count() == inserts
    assert change.rejected.where("error_reason IS NULL").count() == 0


def test_a_stored_charge_sent_again_keeps_its_correction(spark):
    # Made-up rows: charge 1 is corrected to 110, then its insert arrives although it is stored already.
    charge = "1L AS adprc_no, {} AS adprc_date_time, {} AS adprc_pat_cost, {} AS adprc_items_cost, 7L AS adm_no, 3L AS proc_code"
    stored = spark.sql("SELECT " + charge.format("TIMESTAMP_NTZ '2024-03-01 09:00:00'", "CAST(100 AS DECIMAL(7,2))", "CAST(5 AS DECIMAL(6,2))"))
    insert = charge.format("'01/MAR/2024 09:00:00 AM'", "CAST(100 AS DECIMAL(12,3))", "CAST(5 AS DECIMAL(12,3))")
    feed = spark.sql(f"""
        SELECT 1L AS feed_seq, TIMESTAMP_NTZ '2024-03-02 08:00:00' AS received_at, 'UPDATE' AS action, 1L AS adprc_no,
               CAST(NULL AS STRING) AS adprc_date_time, CAST(110 AS DECIMAL(12,3)) AS adprc_pat_cost,
               CAST(NULL AS DECIMAL(12,3)) AS adprc_items_cost, CAST(NULL AS BIGINT) AS adm_no, CAST(NULL AS BIGINT) AS proc_code
        UNION ALL SELECT 2L, TIMESTAMP_NTZ '2024-03-03 08:00:00', 'INSERT', {insert}""")
    change = changes.apply_charge_feed(stored, feed, spark.sql("SELECT 7L AS adm_no"),
                                       spark.sql("SELECT 3L AS proc_code, CAST(100 AS DECIMAL(7,2)) AS proc_std_cost"))
    assert [float(r.adprc_pat_cost) for r in change.table.collect()] == [110.0]
    assert [(r.feed_seq, r.error_reason) for r in change.rejected.collect()] == [(2, "duplicate_key")]


def test_tune_for_input_sizes_partitions(spark):
    from wardstats.session import tune_for_input
    keys = ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    old = {k: spark.conf.get(k) for k in keys}
    try:
        big = tune_for_input(spark, 100 * 1024 ** 4)
        assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (128 * 1024 ** 2) + 1
        small = tune_for_input(spark, 10 * 1024 ** 2)
        assert int(small["spark.sql.shuffle.partitions"]) == spark.sparkContext.defaultParallelism
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
