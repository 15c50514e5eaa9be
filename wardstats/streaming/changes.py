"""Both change feeds as one stream of statements, judged in the order of their arrival times.

Files may deliver statements late and out of order.  Every micro-batch adds its statements to a log and
judges those again that the new ones can touch: all statements of the same stays, and of stays linked to them
by a charge number that several inserts want.  Verdicts carry the number of their batch, and the newest one of
a statement counts.  Log and verdicts are the only state, so nothing is kept per statement in memory, and copies
of a statement never count twice, however late they come.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wardstats.functions.text import normalized_verb

from wardstats.operators.changes import STAY_COLUMNS
from wardstats.operators.feeds import ARRIVAL, REJECT_COLUMNS
from wardstats.operators.reports import CHARGE_COLUMNS, distinct_stays
from wardstats.operators.timeline import SETTLED, Judged, judge_statements
from wardstats.session import new_run_dir
from wardstats.sources.sinks import write_quarantine, write_snapshot
from wardstats.sources.tables import ADM_PRC, ADMISSION, CHARGE_FEED, DISCHARGE_FEED, Tables
from wardstats.streaming.feeds import run_to_end, stream_source, trigger

STATEMENTS = T.StructType([*CHARGE_FEED.schema.fields, T.StructField("adm_discharge", T.TimestampNTZType()),
                           T.StructField("is_discharge", T.BooleanType())])
RESULT = [c for c in SETTLED if c != "received_at"]


def read_log(spark: SparkSession, sink: str, last_batch: int | None = None) -> DataFrame:
    """The statements received up to a batch, with their ``batch_id``; copies included."""
    log = spark.read.schema(STATEMENTS).parquet(f"{sink}/statements")
    return log if last_batch is None else log.where(F.col("batch_id") <= last_batch)


def touched(log: DataFrame, batch_id: int, adm_prc: DataFrame) -> DataFrame:
    """The statements of the log whose verdicts the batch's new ones can change, those included."""
    inserts = log.where(~F.col("is_discharge") & (normalized_verb("action") == "INSERT")).select("adprc_no", "adm_no")
    new = log.where(F.col("batch_id") == batch_id)

    def stays_of(numbers: DataFrame, charges: DataFrame) -> DataFrame:
        return charges.select("adprc_no", "adm_no").join(numbers.select("adprc_no").distinct(), "adprc_no", "left_semi").select("adm_no")

    named = new.select("adm_no").unionByName(stays_of(new, inserts)).unionByName(stays_of(new, adm_prc))
    stays, known = named.dropna().distinct().checkpoint(), 0
    while (found := stays.count()) > known:  # inserts that want one number link their stays
        known = found
        numbers = inserts.join(stays, "adm_no", "left_semi")
        stays = stays.unionByName(stays_of(numbers, inserts).dropna()).distinct().checkpoint()
    charged = inserts.unionByName(adm_prc.select("adprc_no", "adm_no")).join(stays, "adm_no", "left_semi").select("adprc_no").dropna().distinct()
    old = log.where(F.col("batch_id") < batch_id)
    by_stay = old.join(stays, "adm_no", "left_semi")
    by_number = old.join(stays, "adm_no", "left_anti").join(charged, "adprc_no", "left_semi")
    return reduce(DataFrame.unionByName, [new.select(*log.columns), by_stay.select(*log.columns), by_number.select(*log.columns)])


def judge_log(log: DataFrame, tables: dict[str, DataFrame]) -> Judged:
    charges = log.where(~F.col("is_discharge")).select(*CHARGE_FEED.column_names)
    discharges = log.where("is_discharge").select(*DISCHARGE_FEED.column_names)
    return judge_statements(charges, discharges, tables["admission"], tables["adm_prc"], tables["proc_catalog"])


def start_hospital_changes(spark: SparkSession, charge_source: str, discharge_source: str, tables: Tables, sink: str,
                           checkpoint: str, available_now: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Judge the statements of both feeds as they arrive; ``tables`` are the starting state.

    Below ``sink``, every batch writes its ``statements``, the ``discharges`` it judged, and of the charge
    statements the accepted inserts (``added``), the accepted corrections (``costs``) and the ``refused`` ones;
    ``again`` numbers the charge statements that an earlier batch may have judged.  Each goes to a folder of its
    own with overwrite, so a batch that is run again after a stop replaces what it wrote."""
    start = {name: tables[name] for name in ("admission", "adm_prc", "proc_catalog")}

    def read(source: str, schema: T.StructType, is_discharge: bool) -> DataFrame:
        reader = spark.readStream.schema(schema)
        rows = (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)
        missing = {f.name: F.lit(None).cast(f.dataType) for f in STATEMENTS if f.name not in schema.names}
        return rows.withColumns(missing | {"is_discharge": F.lit(is_discharge)}).select(*STATEMENTS.names)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/statements/batch_id={batch_id}")
        log = read_log(spark, sink, batch_id)
        first = log.where(F.col("batch_id") < batch_id).isEmpty()
        concerned = log if first else touched(log, batch_id, start["adm_prc"])
        judged = judge_log(concerned, start)
        verdicts = {
            "discharges": judged.discharges,
            "added": judged.inserts.where(F.col("error_reason").isNull()).select("feed_seq", *CHARGE_COLUMNS),
            "costs": judged.costs.select(*[F.col(f"at_{c}").alias(c) for c in ARRIVAL], "adprc_no", "adprc_pat_cost"),
            "refused": judged.refused.select(*REJECT_COLUMNS),
            "again": concerned.where(~F.col("is_discharge") & F.lit(not first)).select("feed_seq"),
        }
        for name, rows in verdicts.items():
            rows.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")

    statements = read(charge_source, CHARGE_FEED.schema, False).unionByName(read(discharge_source, DISCHARGE_FEED.schema, True))
    writer = statements.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now).start()


def newest_discharges(spark: SparkSession, sink: str) -> DataFrame:
    """The newest verdict on every discharge statement that names a stay, with its arrival time."""
    newest = F.max_by(F.struct(*SETTLED[1:]), F.col("batch_id")).alias("verdict")
    return spark.read.parquet(f"{sink}/discharges").groupBy("feed_seq").agg(newest).select("feed_seq", "verdict.*")


def judged_discharges(spark: SparkSession, sink: str) -> DataFrame:
    """The newest verdict on every discharge statement that names a stay."""
    return newest_discharges(spark, sink).select(*RESULT)


def newest_verdicts(spark: SparkSession, sink: str, name: str) -> DataFrame:
    """The rows of ``added``, ``costs`` or ``refused`` whose statements no later batch judged again."""
    last = spark.read.parquet(f"{sink}/again").groupBy("feed_seq").agg(F.max("batch_id").alias("last_batch"))
    rows = spark.read.parquet(f"{sink}/{name}")
    later = (rows["feed_seq"] == last["feed_seq"]) & (rows["batch_id"] < last["last_batch"])
    return rows.join(last, later, "left_anti").drop("batch_id")


def write_changed_tables(spark: SparkSession, sink: str, tables: Tables, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Snapshots of the charge and stay tables as all statements judged so far leave them; refused charge
    statements go to quarantine with their reasons."""
    write_quarantine(newest_verdicts(spark, sink, "refused"), "charge_feed", run_dir)
    added = newest_verdicts(spark, sink, "added").select(*CHARGE_COLUMNS)
    changed = newest_verdicts(spark, sink, "costs").groupBy("adprc_no").agg(
        F.max_by("adprc_pat_cost", F.struct(*ARRIVAL)).alias("new_cost"))
    # Dealt by number, copies meet each other and their correction in one shuffle.
    charges = (tables["adm_prc"].select(*CHARGE_COLUMNS).unionByName(added).repartition("adprc_no").distinct()
               .join(changed, "adprc_no", "left").withColumn("adprc_pat_cost", F.coalesce("new_cost", "adprc_pat_cost")))
    # Discharges apply in their order, and the last accepted one stays.
    last = newest_discharges(spark, sink).where(F.col("error_reason").isNull()).groupBy("adm_no").agg(
        F.max_by(F.struct("adm_discharge", "adm_total_cost"), F.struct(*ARRIVAL)).alias("last"))
    kept = {c: F.when(F.col("last").isNotNull(), F.col(f"last.{c}")).otherwise(F.col(c)) for c in ("adm_discharge", "adm_total_cost")}
    stays = distinct_stays(tables["admission"]).select(*STAY_COLUMNS).join(last, "adm_no", "left").withColumns(kept)
    return write_snapshot(charges, ADM_PRC, run_dir), write_snapshot(stays, ADMISSION, run_dir)


def stream_hospital_changes(spark: SparkSession, location: str) -> DataFrame:
    """Run both feeds to their end as one stream, write the tables they leave, and return the judged discharges."""
    run, tables = new_run_dir(spark, "stream_hospital_changes"), Tables(spark, location)
    run_to_end(start_hospital_changes(spark, stream_source(location, "charge_feed"), stream_source(location, "discharge_feed"),
                                      tables, f"{run}/sink", f"{run}/checkpoint"))
    write_changed_tables(spark, f"{run}/sink", tables, run)
    return judged_discharges(spark, f"{run}/sink")
