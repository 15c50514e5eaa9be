"""Table changes as set operations: validated inserts, updates and dry runs.

Parquet tables are immutable, so a change produces a new table: the stored
rows that stay, plus accepted new or changed rows.  Rules are applied to the
whole batch in one pass, then :func:`wardstats.operators.rules.split_rejects`
separates accepted rows from rejected ones.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.operators import feeds
from wardstats.operators.reports import CHARGE_COLUMNS, distinct_charges, distinct_stays
from wardstats.operators.rules import ADMIN_FEE, latest_and_total, settle
from wardstats.operators.table_changes import ChangeSet

STAY_COLUMNS = ["adm_no", "adm_date_time", "adm_discharge", "adm_total_cost", "patient_id", "doctor_id"]


def arrival() -> Column:
    """Arrival order of feed rows: received time, then feed position."""
    return F.struct(F.col("received_at"), F.col("feed_seq"))


def preview_changes(before: DataFrame, after: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows whose ``columns`` differ between two versions of a table (null equals
    null), old and new values side by side.  Writes nothing."""
    old = before.select(key, *[F.col(c).alias(f"old_{c}") for c in columns])
    new = after.select(key, *[F.col(c).alias(f"new_{c}") for c in columns])
    changed = None
    for c in columns:
        test = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        changed = test if changed is None else changed | test
    return old.join(new, key, "full_outer").where(changed)


def checked_admissions(admission: DataFrame, adm_prc: DataFrame, admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Stored stays run through the discharge rule, as if inserted.

    Exact repeats count once; an ``adm_no`` held by different rows rejects all
    of them (``duplicate_key``); missing ``adm_no`` or ``adm_date_time`` is
    ``missing_value``.  Accepted rows get the recomputed total."""
    rows = admission.select(*STAY_COLUMNS).distinct()
    holders = rows.groupBy("adm_no").agg(F.count(F.lit(1)).alias("_holders"))
    per_stay = latest_and_total(adm_prc)
    settled = settle(rows.join(holders, "adm_no", "left"), per_stay, admin_fee)
    first = (F.when(F.col("adm_no").isNull() | F.col("adm_date_time").isNull(), F.lit("missing_value"))
             .when(F.col("_holders") > 1, F.lit("duplicate_key")))
    return (settled.withColumn("error_reason", F.coalesce(first, F.col("error_reason")))
            .withColumn("error_code", F.when(first.isNull(), F.col("error_code")).cast("int"))
            .drop("_holders"))


def judge_discharge_events(discharge_feed: DataFrame, stays: DataFrame, per_stay: DataFrame,
                           admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Each distinct discharge event naming a stored stay, validated against
    that stay and its charges, with the bill it would set."""
    events = (feeds.distinct_feed(discharge_feed)
              .select("feed_seq", "received_at", "adm_no", F.col("adm_discharge").alias("new_discharge")))
    candidates = (events.join(stays.select("adm_no", "adm_date_time", "adm_total_cost"), "adm_no", "inner")
                  .withColumnRenamed("new_discharge", "adm_discharge"))
    return settle(candidates, per_stay, admin_fee)


def settle_discharges(admission: DataFrame, adm_prc: DataFrame, discharge_feed: DataFrame,
                      admin_fee: Decimal = ADMIN_FEE) -> ChangeSet:
    """Settled stays and rejected events.

    Accepted events apply in arrival order, so each stay takes its last
    accepted event's discharge and the recomputed bill; other stays keep their
    stored row.  The result depends only on the inputs, so settling twice
    gives the same table."""
    stays = distinct_stays(admission).select(*STAY_COLUMNS)
    # Only stays named by some event need their charges summed.
    named = discharge_feed.select("adm_no").where(F.col("adm_no").isNotNull()).distinct()
    per_stay = latest_and_total(adm_prc.join(named, "adm_no", "left_semi"))
    judged = judge_discharge_events(discharge_feed, stays, per_stay, admin_fee)
    accepted = judged.where(F.col("error_reason").isNull())
    last = (accepted.groupBy("adm_no")
            .agg(F.max_by(F.struct("adm_discharge", "adm_total_cost"), arrival()).alias("_last")))
    settled = (stays.join(last, "adm_no", "left")
               .select("adm_no", "adm_date_time",
                       F.when(F.col("_last").isNotNull(), F.col("_last.adm_discharge"))
                       .otherwise(F.col("adm_discharge")).alias("adm_discharge"),
                       F.when(F.col("_last").isNotNull(), F.col("_last.adm_total_cost"))
                       .otherwise(F.col("adm_total_cost")).cast("decimal(8,2)").alias("adm_total_cost"),
                       "patient_id", "doctor_id"))
    rejected = judged.where(F.col("error_reason").isNotNull()).select(
        "feed_seq", "received_at", "adm_no", "adm_discharge", "error_code", "error_reason")
    return ChangeSet(settled, rejected, (judged,))


def record_charges(adm_prc: DataFrame, charge_feed: DataFrame, admission: DataFrame,
                   proc_catalog: DataFrame) -> ChangeSet:
    """Distinct stored charges plus the feed's accepted inserts, and the
    rejected inserts."""
    judged = feeds.judge_inserts(charge_feed, adm_prc, admission, proc_catalog)
    accepted = judged.where(F.col("error_reason").isNull()).select(*CHARGE_COLUMNS)
    return ChangeSet(distinct_charges(adm_prc).unionByName(accepted), judged.where(F.col("error_reason").isNotNull()), (judged,))


def update_charge_costs(adm_prc: DataFrame, charge_feed: DataFrame,
                        proc_catalog: DataFrame) -> ChangeSet:
    """Updated charge table and rejected updates: the last accepted cost
    correction per charge number, in arrival order, applied to every stored
    row with that number."""
    return feeds.update_costs(charge_feed, adm_prc, proc_catalog)


def apply_charge_feed(adm_prc: DataFrame, charge_feed: DataFrame, admission: DataFrame,
                      proc_catalog: DataFrame, handled: DataFrame | None = None) -> ChangeSet:
    """Merged charge table and rejected feed rows, unknown actions included.

    Inserts are judged against the stored charges; updates against stored
    charges and accepted inserts, where an update of an inserted charge counts
    only when it arrives after that insert.  ``handled`` lists the ``feed_seq``
    of rows that earlier merges judged, refused ones included: they are left
    out, so merging the same feed into the merged table changes nothing."""
    if handled is not None:
        charge_feed = charge_feed.join(handled.select("feed_seq").distinct(), "feed_seq", "left_anti")
    inserts = feeds.judge_inserts(charge_feed, adm_prc, admission, proc_catalog)
    accepted = inserts.where(F.col("error_reason").isNull()).select(*CHARGE_COLUMNS, arrival().alias("since"))
    stored = distinct_charges(adm_prc).withColumn("since", F.lit(None).cast(accepted.schema["since"].dataType))
    updates = feeds.update_costs(charge_feed, stored.unionByName(accepted), proc_catalog, "since")
    return ChangeSet(updates.table, feeds.refusals(charge_feed, inserts, updates.rejected), (inserts, *updates.judged))
