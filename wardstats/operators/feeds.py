"""The raw charge feed: conforming its values and judging its rows.

Feed rows are ``INSERT`` (a new charge) or ``UPDATE`` (a new patient cost for
an existing charge number).  Re-delivered copies share a ``feed_seq`` and are
kept once.  The rows are judged as inserts and updates of the charge table (see
:mod:`wardstats.operators.table_changes`).

Rejection reasons, in the order they are tested (the first one wins):
``bad_action``, ``bad_timestamp``, ``overflow``, ``lookup_missing``,
``above_band``, ``below_band``, ``missing_value``, ``duplicate_key``,
``missing_admission``.  Band failures carry code -20000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import conform_decimal
from wardstats.functions.text import normalized_verb
from wardstats.functions.times import parse_twelve_hour
from wardstats.operators import table_changes
from wardstats.operators.table_changes import ChangeSet
from wardstats.sources.tables import ADM_PRC

ARRIVAL = ("received_at", "feed_seq")


def distinct_feed(feed: DataFrame) -> DataFrame:
    """Feed rows kept once per ``feed_seq`` (rows sharing it are copies)."""
    return feed.dropDuplicates(["feed_seq"])


def trimmed_text(col: Column | str) -> Column:
    """Text with surrounding whitespace removed; empty text becomes null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_replace(c, r"^\s+|\s+$", ""), F.lit(""))


def conform_charge_feed(feed: DataFrame) -> DataFrame:
    """Feed values in the declared charge types; ``overflow`` names the cost
    columns whose rounded value does not fit (those become null)."""
    rows = distinct_feed(feed)
    pat = conform_decimal("adprc_pat_cost", 7, 2)
    items = conform_decimal("adprc_items_cost", 6, 2)
    over = F.array_compact(F.array(
        F.when(F.col("adprc_pat_cost").isNotNull() & pat.isNull(), F.lit("adprc_pat_cost")),
        F.when(F.col("adprc_items_cost").isNotNull() & items.isNull(), F.lit("adprc_items_cost"))))
    return rows.select(
        "feed_seq",
        F.nullif(normalized_verb("action"), F.lit("")).alias("action"),
        "adprc_no",
        trimmed_text("adprc_date_time").alias("adprc_date_time"),
        pat.alias("adprc_pat_cost"),
        items.alias("adprc_items_cost"),
        "adm_no", "proc_code",
        F.when(F.size(over) > 0, F.array_join(over, ",")).alias("overflow"))


def parse_charge_times(feed: DataFrame) -> DataFrame:
    rows = distinct_feed(feed).where(F.col("adprc_date_time").isNotNull())
    parsed = parse_twelve_hour("adprc_date_time")
    return rows.select("feed_seq", F.col("adprc_date_time").alias("text"), parsed.alias("parsed"),
                       parsed.isNotNull().alias("ok"))


def _prepared(feed: DataFrame) -> DataFrame:
    """Deduplicated feed rows with verb, parsed time and rounded costs."""
    rows = distinct_feed(feed)
    return rows.select(
        "feed_seq", "received_at", "action", "adprc_no", "adm_no", "proc_code",
        normalized_verb("action").alias("verb"),
        F.col("adprc_date_time").alias("time_text"),
        parse_twelve_hour("adprc_date_time").alias("charge_time"),
        F.round("adprc_pat_cost", 2).alias("pat_cost"),
        F.round("adprc_items_cost", 2).alias("items_cost"))


def _charge_tables(charges: DataFrame, proc_catalog: DataFrame, admission: DataFrame | None = None) -> dict[str, DataFrame]:
    return {"adm_prc": charges, "proc_catalog": proc_catalog} | ({} if admission is None else {"admission": admission})


def judge_inserts(feed: DataFrame, charges: DataFrame, admission: DataFrame, proc_catalog: DataFrame,
                  together: bool = True) -> DataFrame:
    """The feed's inserts as charge rows, with their ``feed_seq``, ``received_at`` and ``action``, judged
    against the stored charges, stays and price list, and, if they come ``together``, against each other."""
    rows = _prepared(feed).where(F.col("verb") == "INSERT").select(
        "feed_seq", "received_at", "action", "adprc_no", F.col("charge_time").alias("adprc_date_time"),
        F.col("pat_cost").alias("adprc_pat_cost"), F.col("items_cost").alias("adprc_items_cost"), "adm_no", "proc_code",
        (F.col("time_text").isNotNull() & F.col("charge_time").isNull()).alias("unread"))
    unread = F.when(F.col("unread"), F.lit("bad_timestamp"))
    return table_changes.judge_inserts(rows, ADM_PRC, _charge_tables(charges, proc_catalog, admission), unread,
                                       together).drop("unread")


def cost_changes(feed: DataFrame) -> DataFrame:
    """The feed's updates as changes of the patient cost; what else a row holds is kept as ``feed_adm_no`` and
    ``feed_proc_code``."""
    return _prepared(feed).where(F.col("verb") == "UPDATE").select(
        "adprc_no", F.col("pat_cost").alias("adprc_pat_cost"), *ARRIVAL, "action",
        F.col("adm_no").alias("feed_adm_no"), F.col("proc_code").alias("feed_proc_code"))


def update_costs(feed: DataFrame, charges: DataFrame, proc_catalog: DataFrame, since: str | None = None) -> ChangeSet:
    """``charges`` with the feed's accepted cost corrections in arrival order, and the refused ones."""
    return table_changes.update_rows(cost_changes(feed), ADM_PRC, _charge_tables(charges, proc_catalog), ARRIVAL, since)


REJECT_COLUMNS = ["feed_seq", "received_at", "action", "adprc_no", "adm_no", "proc_code", "error_code", "error_reason"]


def unknown_actions(feed: DataFrame) -> DataFrame:
    """Feed rows that are neither inserts nor updates."""
    return (_prepared(feed).where(~F.col("verb").isin("INSERT", "UPDATE") | F.col("verb").isNull())
            .withColumns({"error_code": F.lit(None).cast("int"), "error_reason": F.lit("bad_action")}).select(*REJECT_COLUMNS))


def refusals(feed: DataFrame, inserts: DataFrame, refused_updates: DataFrame) -> DataFrame:
    """All refused feed rows: unknown actions, judged inserts that failed, and refused updates."""
    updates = refused_updates.withColumnsRenamed({"feed_adm_no": "adm_no", "feed_proc_code": "proc_code"})
    return (unknown_actions(feed).unionByName(inserts.where(F.col("error_reason").isNotNull()).select(*REJECT_COLUMNS))
            .unionByName(updates.select(*REJECT_COLUMNS)))


def feed_rejects(feed: DataFrame, charges: DataFrame, admission: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """Every refused feed row with the first reason that applies."""
    return refusals(feed, judge_inserts(feed, charges, admission, proc_catalog),
                    update_costs(feed, charges, proc_catalog).rejected).drop("received_at")
