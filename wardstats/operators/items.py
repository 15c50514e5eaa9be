"""Items used in procedures: what their use should have cost, and how much will be needed."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import round_cents
from wardstats.functions.times import SECONDS_PER_DAY, elapsed_seconds
from wardstats.operators.reports import distinct_charges

FORECAST_DAYS = 30
HALF_LIVES = (15, 30, 60, 120, 240, 480, 960)  # days after which a use counts half


def items_cost_check(adm_prc: DataFrame, item_treatment: DataFrame, item_use_price: DataFrame) -> DataFrame:
    """Charges whose items cost is missing or differs from quantity times unit
    price over their item uses, or that have uses without one clear price.

    Uses are summed per charge number before they meet the charges."""
    prices = (item_use_price.where(F.col("unit_price").isNotNull()).groupBy("adprc_no", "item_code")
              .agg(F.min("unit_price").alias("unit_price"), F.max("unit_price").alias("_dearest"))
              .where(F.col("unit_price") == F.col("_dearest")))
    uses = item_treatment.select("adprc_no", "item_code", "it_qty_used").distinct()
    cost = F.col("it_qty_used").cast("decimal(10,0)") * F.col("unit_price")
    per_charge = (uses.join(prices, ["adprc_no", "item_code"], "left").groupBy("adprc_no")
                  .agg(F.sum(cost).alias("_cost"), F.count(F.when(cost.isNull(), 1)).alias("_unpriced")))
    priced = F.coalesce(round_cents("_cost"), F.lit(0)).cast("decimal(18,2)")
    checked = (distinct_charges(adm_prc).join(per_charge, "adprc_no", "left")
               .withColumn("priced_cost", priced)
               .withColumn("unpriced_uses", F.coalesce(F.col("_unpriced"), F.lit(0)).cast("long"))
               .withColumn("difference", (F.col("adprc_items_cost") - F.col("priced_cost")).cast("decimal(19,2)")))
    return (checked.where(F.col("difference").isNull() | (F.col("difference") != 0) | (F.col("unpriced_uses") > 0))
            .select("adprc_no", "adprc_date_time", "adm_no", "proc_code", "adprc_items_cost",
                    "priced_cost", "unpriced_uses", "difference"))


def forecast_item_demand(item: DataFrame, item_treatment: DataFrame, adm_prc: DataFrame, as_of: datetime) -> DataFrame:
    """Expected use of every item in the 30 days after ``as_of``.

    The forecast is the item's mean daily use, in which a use counts less the
    older it is.  How fast uses fade is learnt: each half-life forecasts the 30
    days up to ``as_of`` from the time before, and the one with the smallest
    squared error over all items is taken.  Later uses are never looked at."""
    charged = adm_prc.groupBy("adprc_no").agg(F.min("adprc_date_time").alias("used_at"))
    age = elapsed_seconds("used_at", F.lit(as_of).cast("timestamp_ntz")) / F.lit(float(SECONDS_PER_DAY))
    uses = (item_treatment.where(F.col("it_qty_used").isNotNull()).select("adprc_no", "item_code", "it_qty_used").distinct()
            .join(charged, "adprc_no").where(F.col("used_at") <= F.lit(as_of).cast("timestamp_ntz"))
            .select("item_code", "it_qty_used", age.alias("age")))
    recent = F.col("age") < FORECAST_DAYS

    def faded(half_life: int, start: int):
        weight = F.exp((F.lit(start) - F.col("age")) * (math.log(2) / half_life))
        return F.sum(F.when(F.col("age") >= start, F.col("it_qty_used") * weight).otherwise(0.0))

    per_item = uses.groupBy("item_code").agg(
        F.sum(F.when(recent, F.col("it_qty_used")).otherwise(0)).alias("recent_use"),
        F.array(*[faded(h, 0) for h in HALF_LIVES]).alias("now"),
        F.array(*[faded(h, FORECAST_DAYS) for h in HALF_LIVES]).alias("before"))
    days = uses.agg(F.max("age").alias("days"))

    def scale(half_life: int, start: int):
        """Turns a faded sum over the recorded days into the use of 30 days."""
        rate = math.log(2) / half_life
        return F.try_divide(F.lit(FORECAST_DAYS * rate), 1 - F.exp(-rate * F.greatest(F.col("days") - start, F.lit(0.0))))

    scales = days.select(F.array(*[scale(h, 0) for h in HALF_LIVES]).alias("scale_now"),
                         F.array(*[scale(h, FORECAST_DAYS) for h in HALF_LIVES]).alias("scale_before"))
    errors = per_item.crossJoin(F.broadcast(scales)).agg(F.first("scale_now").alias("scale_now"), F.array(*[
        F.coalesce(F.sum(F.pow(F.col("before")[i] * F.col("scale_before")[i] - F.col("recent_use"), 2)), F.lit(math.inf))
        for i in range(len(HALF_LIVES))]).alias("errors"))
    best = errors.select("scale_now", F.array_position("errors", F.array_min("errors")).cast("int").alias("best"))
    expected = F.element_at("now", F.col("best")) * F.element_at("scale_now", F.col("best"))
    return (item.select("item_code", "item_stock").join(per_item, "item_code", "left").crossJoin(F.broadcast(best))
            .select("item_code", "item_stock", F.coalesce("recent_use", F.lit(0)).cast("long").alias("recent_use"),
                    F.coalesce(expected, F.lit(0.0)).alias("expected_use")))
