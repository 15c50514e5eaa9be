"""The business rules applied to feed rows as they arrive (Structured Streaming).

Each stream reads a feed table's Parquet files as a file source, removes
re-delivered copies by ``feed_seq`` (see :mod:`wardstats.streaming.copies`), and
writes to a durable sink.  Checkpoints make every stream restartable: after a
stop, the next start resumes from the last committed batch, losing and
repeating nothing.

``start_*`` functions start a stream between caller-given paths; the jobs
named like the reports run one over a table until it is exhausted
(``availableNow``) and return what the sink holds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardstats.functions.text import normalized_verb
from wardstats.operators.reports import distinct_stays
from wardstats.operators.rules import ADMIN_FEE, band_code, band_reason, catalog_lookup, latest_and_total, settle
from wardstats.session import new_run_dir
from wardstats.sources.sinks import persisted
from wardstats.sources.tables import CHARGE_FEED, DISCHARGE_FEED, Tables, table_path
from wardstats.streaming.copies import drop_copies

FEED_COLUMNS = CHARGE_FEED.column_names


def stream_source(location: str, name: str) -> str:
    """A path the file stream source accepts for a stored table.

    The file source lists a folder or expands a glob; this glob names the
    table whether it is a single Parquet file or a folder of part files.
    """
    path = table_path(location, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A feed's Parquet files as a stream, deduplicated on ``feed_seq``."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return drop_copies(reader.parquet(path))


def trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- dedup

def start_feed_dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
                     available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Each charge-feed row passed on exactly once, to a Parquet sink."""
    rows = read_feed_stream(spark, source, CHARGE_FEED.schema, max_files).select(*FEED_COLUMNS)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return trigger(writer, available_now).start(sink)


def stream_feed_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Run feed deduplication over the whole charge feed as a stream and return its sink."""
    run = new_run_dir(spark, "stream_feed_dedup")
    run_to_end(start_feed_dedup(spark, stream_source(location, "charge_feed"), f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.schema(CHARGE_FEED.schema).parquet(f"{run}/sink")


# ---------------------------------------------------------------- charge gate

def label_inserts(rows: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """Insert rows labelled accepted or rejected by the price band."""
    inserts = rows.where(normalized_verb("action") == "INSERT")
    cost = F.round("adprc_pat_cost", 2).cast("decimal(13,2)")
    looked = inserts.join(catalog_lookup(proc_catalog), "proc_code", "left")
    reason = F.coalesce(
        F.when(F.col("proc_code").isNull() | F.col("matches").isNull() | (F.col("matches") != 1),
               F.lit("lookup_missing")),
        band_reason(cost, F.col("proc_std_cost")))
    return looked.select(
        "feed_seq", "adprc_no", "proc_code", cost.alias("adprc_pat_cost"),
        F.when(reason.isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("verdict"),
        band_code(reason).alias("error_code"), reason.alias("error_reason"))


def start_charge_gate(spark: SparkSession, source: str, proc_catalog: DataFrame, sink: str, checkpoint: str,
                      available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Label arriving charge inserts against the price list (a static side, which
    Spark broadcasts when its measured size is under the broadcast threshold)."""
    rows = read_feed_stream(spark, source, CHARGE_FEED.schema, max_files)
    writer = (label_inserts(rows, proc_catalog).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return trigger(writer, available_now).start(sink)


def stream_charge_gate(spark: SparkSession, location: str) -> DataFrame:
    """Run the price-band gate over the whole charge feed as a stream and return its sink."""
    run = new_run_dir(spark, "stream_charge_gate")
    catalog = Tables(spark, location).proc_catalog
    run_to_end(start_charge_gate(spark, stream_source(location, "charge_feed"), catalog,
                                  f"{run}/sink", f"{run}/checkpoint"))
    return spark.read.parquet(f"{run}/sink")


# ---------------------------------------------------------------- discharge settlement

SETTLED_COLUMNS = ["feed_seq", "adm_no", "adm_discharge", "adm_total_cost", "error_code", "error_reason"]


def settle_events(events: DataFrame, admission: DataFrame, adm_prc: DataFrame,
                  admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Discharge events naming a stored stay, validated, with the bill for
    accepted ones.  Only the stays named by the events (and their charges)
    are read into the aggregate, via semi joins on ``adm_no``."""
    named = events.select("adm_no").distinct()
    stays = (distinct_stays(admission.join(named, "adm_no", "left_semi"))
             .select("adm_no", "adm_date_time", F.col("adm_total_cost").alias("_stored_total")))
    per_stay = latest_and_total(adm_prc.join(named, "adm_no", "left_semi"))
    candidates = events.select("feed_seq", "adm_no", "adm_discharge").join(stays, "adm_no", "inner")
    settled = settle(candidates.withColumn("adm_total_cost", F.lit(None).cast("decimal(8,2)")), per_stay, admin_fee,
                     max_total=None)
    return settled.select("feed_seq", "adm_no", "adm_discharge",
                          F.when(F.col("error_reason").isNull(), F.col("adm_total_cost"))
                          .cast("decimal(8,2)").alias("adm_total_cost"),
                          "error_code", "error_reason")


def start_discharge_settlement(spark: SparkSession, source: str, tables: Tables, sink: str, checkpoint: str,
                               available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Settle arriving discharge events against the stored tables as they are at the start.  Each micro-batch
    goes to a folder named by its batch id with overwrite, so a replayed batch replaces its output with the
    same rows.  (:mod:`wardstats.streaming.changes` settles against charges that change meanwhile.)"""
    events = read_feed_stream(spark, source, DISCHARGE_FEED.schema, max_files)
    admission, adm_prc = tables.admission, tables.adm_prc

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):  # read several times, but deduplicated once
            settle_events(batch, admission, adm_prc).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def stream_discharge_settlement(spark: SparkSession, location: str) -> DataFrame:
    """Run the discharge settlement over the whole discharge feed as a stream."""
    run = new_run_dir(spark, "stream_discharge_settlement")
    run_to_end(start_discharge_settlement(spark, stream_source(location, "discharge_feed"), Tables(spark, location),
                                           f"{run}/sink", f"{run}/checkpoint"))
    return read_batches(spark, f"{run}/sink", SETTLED_COLUMNS)


def read_batches(spark: SparkSession, sink: str, columns: list[str]) -> DataFrame:
    """Every batch folder a ``foreachBatch`` sink wrote, without the batch column."""
    return spark.read.parquet(sink).select(*columns)


# ---------------------------------------------------------------- volume by hour

def hour_of(col: str) -> Column:
    """The wall time cut to the hour, built from its parts (no zone involved)."""
    c = F.col(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def hourly_volume(rows: DataFrame) -> DataFrame:
    """Distinct charge inserts and their delivered patient cost per hour of arrival."""
    inserts = rows.where(normalized_verb("action") == "INSERT")
    return (inserts.groupBy(hour_of("received_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("inserts"),
                 F.coalesce(F.sum("adprc_pat_cost"), F.lit(Decimal("0.000"))).cast("decimal(22,3)")
                 .alias("patient_cost")))


def start_charge_volume_by_hour(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Running per-hour counts.  No watermark: a late row still counts for its
    hour.  Each micro-batch writes what it adds to every hour to a folder of its
    own, with overwrite, and an hour's value is the sum over all folders."""
    rows = read_feed_stream(spark, source, CHARGE_FEED.schema, max_files)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        hourly_volume(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def current_hourly_volume(spark: SparkSession, sink: str) -> DataFrame:
    """The value of every hour so far, from an hourly-volume sink."""
    return (spark.read.parquet(sink).groupBy("hour")
            .agg(F.sum("inserts").alias("inserts"), F.sum("patient_cost").cast("decimal(22,3)").alias("patient_cost")))


def stream_charge_volume_by_hour(spark: SparkSession, location: str) -> DataFrame:
    """Run the hourly insert volume over the whole charge feed as a stream."""
    run = new_run_dir(spark, "stream_charge_volume_by_hour")
    run_to_end(start_charge_volume_by_hour(spark, stream_source(location, "charge_feed"),
                                            f"{run}/sink", f"{run}/checkpoint"))
    return current_hourly_volume(spark, f"{run}/sink")
