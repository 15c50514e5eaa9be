"""Ordered scans over each patient's stays that stay balanced under skew.

A window partitioned by patient puts all of one patient's stays into one
task; a patient holding a large share of all stays would then be one huge
task.  Instead, stays are sorted globally by (patient, admission time, stay
number).  The sort range-partitions on sampled bounds, so one patient's stays
are split over as many partitions as their volume needs.  Work within a
partition uses windows over that partition, and the few values that cross a
partition boundary (the last stay before it, the episode open at its start)
come from a per-partition summary with one row per partition, whose size is
bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.times import elapsed_seconds
from wardstats.operators.reports import distinct_stays
from wardstats.session import shared_dir

READMISSION_SECONDS = 30 * 86400
_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def ordered_stays(admission: DataFrame) -> DataFrame:
    """Distinct stays with a patient, globally ordered, each with its partition
    ``_pid``, its position ``_pos`` inside the partition and its global index
    ``_idx``.  Checkpointed, so positions are fixed even if tasks rerun."""
    stays = (distinct_stays(admission.where(F.col("patient_id").isNotNull()))
             .select("adm_no", "patient_id", "adm_date_time", "adm_discharge"))
    ordered = (stays.orderBy("patient_id", "adm_date_time", "adm_no")
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)))
    shared_dir(ordered.sparkSession)
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn("_idx", F.col("_offset") + F.col("_pos")).drop("_offset"))


def _in_partition() -> Window:
    return Window.partitionBy("_pid").orderBy("_pos")


def _carry(summary: DataFrame, value: str, name: str) -> DataFrame:
    """For each partition, the last non-null ``value`` of the partitions before it."""
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return summary.select("_pid", F.last(value, ignorenulls=True).over(before).alias(name))


def with_previous_stay(ordered: DataFrame) -> DataFrame:
    """Each stay with the previous stay of the same patient (``prev_adm_no``,
    ``prev_discharge``) and ``continues``: it starts at or after that discharge
    and at most 30 days later."""
    w = _in_partition()
    prev = F.lag(F.struct("patient_id", "adm_no", "adm_discharge")).over(w)
    local = ordered.withColumn("_prev", prev)
    last_rows = ordered.groupBy("_pid").agg(
        F.max_by(F.struct("patient_id", "adm_no", "adm_discharge"), F.col("_pos")).alias("_last"))
    carried = _carry(last_rows, "_last", "_before")
    joined = local.join(F.broadcast(carried), "_pid", "left")
    prev_row = F.coalesce(F.col("_prev"), F.col("_before"))
    same = prev_row.getField("patient_id") == F.col("patient_id")
    out = (joined.withColumn("prev_adm_no", F.when(same, prev_row.getField("adm_no")))
           .withColumn("prev_discharge", F.when(same, prev_row.getField("adm_discharge")))
           .drop("_prev", "_before"))
    gap = elapsed_seconds("prev_discharge", "adm_date_time")
    continues = F.coalesce(F.col("prev_discharge").isNotNull() & (gap >= 0) & (gap <= READMISSION_SECONDS),
                           F.lit(False))
    return out.withColumn("gap_seconds", gap).withColumn("continues", continues)


def with_episodes(linked: DataFrame) -> DataFrame:
    """Adds ``episode_id`` (first stay of the episode) and ``episode_seq``.

    An episode starts at every stay that does not continue the previous one.
    Within a partition the latest start comes from a running window; a
    partition whose first stays continue an episode opened earlier takes that
    start from the partition summary."""
    linked = linked.checkpoint(eager=True)
    start = F.when(~F.col("continues"), F.struct(F.col("_idx").alias("idx"), F.col("adm_no").alias("no")))
    running = _in_partition().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = linked.withColumn("_start", F.last(start, ignorenulls=True).over(running))
    last_starts = (linked.where(~F.col("continues")).groupBy("_pid")
                   .agg(F.max_by(F.struct(F.col("_idx").alias("idx"), F.col("adm_no").alias("no")),
                                 F.col("_pos")).alias("_s")))
    every_pid = linked.select("_pid").distinct()
    summary = every_pid.join(last_starts, "_pid", "left")
    carried = _carry(summary, "_s", "_open")
    joined = local.join(F.broadcast(carried), "_pid", "left")
    opened: Column = F.coalesce(F.col("_start"), F.col("_open"))
    return (joined.withColumn("episode_id", opened.getField("no"))
            .withColumn("episode_seq", (F.col("_idx") - opened.getField("idx") + 1).cast("int"))
            .drop("_start", "_open"))
