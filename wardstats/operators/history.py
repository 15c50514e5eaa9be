"""Every version of a stay's discharge and bill, with the time it was valid."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.operators.changes import judge_discharge_events
from wardstats.operators.reports import distinct_stays
from wardstats.operators.rules import ADMIN_FEE, latest_and_total

VERSION_COLUMNS = ["adm_no", "version", "valid_from", "valid_to", "feed_seq", "adm_discharge", "adm_total_cost"]
VERSION_SCHEMA = ("adm_no long, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, feed_seq long, "
                  "adm_discharge timestamp_ntz, adm_total_cost decimal(8,2)")


def stay_versions(admission: DataFrame, adm_prc: DataFrame, discharge_feed: DataFrame, current: DataFrame | None = None,
                  admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """The versions that discharge events make of each stay, after its stored or ``current`` one.

    Events are judged as in a settlement.  An accepted event makes a version if it changes the discharge or
    the bill (null equals null).  ``current`` holds the last version of each stay known so far; those rows are
    returned again, closed where a new version follows.  Stays not in it start with their stored values as
    version 1.  The events must be later than those already in ``current``."""
    stays = distinct_stays(admission)
    named = discharge_feed.select("adm_no").where(F.col("adm_no").isNotNull()).distinct()
    per_stay = latest_and_total(adm_prc.join(named, "adm_no", "left_semi"))
    events = (judge_discharge_events(discharge_feed, stays, per_stay, admin_fee).where(F.col("error_reason").isNull())
              .select("adm_no", F.lit(None).cast("int").alias("version"), F.col("received_at").alias("valid_from"), "feed_seq",
                      "adm_discharge", "adm_total_cost"))
    first = stays.select("adm_no", F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                         F.lit(None).cast("long").alias("feed_seq"), "adm_discharge", "adm_total_cost")
    if current is not None:
        first = first.join(current.select("adm_no"), "adm_no", "left_anti").unionByName(current.select(*first.columns))
    order = Window.partitionBy("adm_no").orderBy("valid_from", "feed_seq")  # nulls, the stored values, come first
    values = F.struct("adm_discharge", "adm_total_cost")
    changes = (first.unionByName(events).withColumn("before", F.lag(values).over(order))
               .where(F.col("version").isNotNull() | ~F.col("before").eqNullSafe(values)))
    start = F.first("version").over(order)
    return changes.withColumns({
        "version": (start + F.row_number().over(order) - 1).cast("int"),
        "valid_to": F.lead("valid_from").over(order),
        "adm_total_cost": F.col("adm_total_cost").cast("decimal(8,2)")}).select(*VERSION_COLUMNS)


def stays_as_of(versions: DataFrame, moment: object) -> DataFrame:
    """The version of each stay that was valid at ``moment`` (a wall time)."""
    at = F.lit(moment).cast("timestamp_ntz")
    return versions.where((F.col("valid_from").isNull() | (F.col("valid_from") <= at))
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
