"""Jobs that read the raw charge feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.functions.times import add_seconds, elapsed_seconds
from wardstats.operators import feeds as ops
from wardstats.sources.tables import Tables


def conform_charge_feed(spark: SparkSession, location: str) -> DataFrame:
    """Feed values in the declared charge types, naming the costs that overflow."""
    return ops.conform_charge_feed(Tables(spark, location).charge_feed)


def parse_charge_times(spark: SparkSession, location: str) -> DataFrame:
    """Feed time text parsed to wall times; text that cannot be read is marked."""
    return ops.parse_charge_times(Tables(spark, location).charge_feed)


def charge_feed_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Every refused feed row with the first rule it breaks."""
    t = Tables(spark, location)
    return ops.feed_rejects(t.charge_feed, t.adm_prc, t.admission, t.proc_catalog)


def feed_arrival_delays(spark: SparkSession, location: str) -> DataFrame:
    """Per day of arrival: rows with a readable charge time, how many arrived
    more than a day late, and the largest delay in whole minutes."""
    times = ops.parse_charge_times(Tables(spark, location).charge_feed).where("ok")
    arrivals = Tables(spark, location).charge_feed.select("feed_seq", "received_at").dropDuplicates(["feed_seq"])
    delays = (times.join(arrivals, "feed_seq")
              .withColumn("_delay", elapsed_seconds("parsed", "received_at")))
    return (delays.groupBy(F.to_date("received_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(F.col("received_at") > add_seconds("parsed", F.lit(86400)), 1).otherwise(0)).cast("long").alias("late_rows"),
                 F.floor(F.max("_delay") / F.lit(60)).cast("long").alias("max_delay_minutes")))
