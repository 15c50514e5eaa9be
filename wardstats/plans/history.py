"""The stored history of stays, extended run by run.

Each run writes the versions that it closed and the current one of every stay into a folder of its own
(``versions.parquet``, one partition each).  A later run reads only the current versions of the run before;
closed ones are never rewritten.  ``runs.parquet``, written last, lists the folders that make up the history
and the last event in it, so a run that stopped half way leaves the history before it as it was.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators.history import VERSION_COLUMNS, VERSION_SCHEMA, stay_versions
from wardstats.operators.rules import ADMIN_FEE
from wardstats.session import new_run_dir
from wardstats.sources.sinks import write_table
from wardstats.sources.tables import Tables

RUNS_SCHEMA = "folder string, received_at timestamp_ntz, feed_seq long"


def _versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{VERSION_SCHEMA}, is_current boolean").parquet(f"{folder}/versions.parquet")


def read_history(spark: SparkSession, run_dir: str) -> DataFrame:
    """All versions of all stays as of the run that wrote ``run_dir``."""
    found = _versions(spark, run_dir)
    for run in spark.read.schema(RUNS_SCHEMA).parquet(f"{run_dir}/runs.parquet").collect():  # one row per run
        if run.folder != run_dir:
            found = found.unionByName(_versions(spark, run.folder).where(~F.col("is_current")))
    return found.select(*VERSION_COLUMNS)


def stay_history(spark: SparkSession, location: str, admin_fee: Decimal = ADMIN_FEE, run_dir: str | None = None,
                 extends: str | None = None) -> DataFrame:
    """Write and return every version of each stay's discharge and bill.

    ``extends`` names the folder (``run_dir``) of an earlier run: its history is carried on with the events that
    arrived after the last one in it, and gives what one run over all events would."""
    t = Tables(spark, location)
    run = run_dir or new_run_dir(spark, "stay_history")
    events, current, runs = t.discharge_feed, None, []
    if extends is not None:
        runs = spark.read.schema(RUNS_SCHEMA).parquet(f"{extends}/runs.parquet").collect()
        current = _versions(spark, extends).where("is_current")
        marks = [(r.received_at, r.feed_seq) for r in runs if r.received_at is not None]
        if marks:
            received_at, feed_seq = max(marks)
            mark = F.lit(received_at).cast("timestamp_ntz")
            events = events.where((F.col("received_at") > mark) | ((F.col("received_at") == mark) & (F.col("feed_seq") > feed_seq)))
    last = events.agg(F.max(F.struct("received_at", "feed_seq")).alias("last")).first()["last"] or (None, None)
    versions = stay_versions(t.admission, t.adm_prc, events, current, admin_fee)
    (versions.withColumn("is_current", F.col("valid_to").isNull())
     .write.mode("errorifexists").partitionBy("is_current").parquet(f"{run}/versions.parquet"))
    rows = [tuple(r) for r in runs] + [(run, *last)]
    write_table(spark.createDataFrame(rows, RUNS_SCHEMA).coalesce(1), f"{run}/runs.parquet")
    return read_history(spark, run)
