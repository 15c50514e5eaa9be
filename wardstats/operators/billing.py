"""Billing analytics over charges: price bands, price differentials, volumes,
ranked totals and per-patient spend.

Plans follow one shape: drop exact repeats, attach the (fixed-size) price list
on the map side, aggregate with map-side combine, and only then join activity
tables.  A procedure or stay holding a large share of all charges is thereby
reduced to one partial row per input partition before any shuffle on it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, mean_minus
from wardstats.functions.times import elapsed_seconds, minute_text, month_text
from wardstats.operators.relational import ONE_TASK, nth_largest_per_group, top_distinct_values
from wardstats.operators.reports import distinct_charges, distinct_stays
from wardstats.operators.rules import ADMIN_FEE, band_reason, bill, latest_and_total


def _with_band(charges: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """Charges whose procedure is in the price list, with above/below flags."""
    priced = charges.join(proc_catalog.select("proc_code", "proc_std_cost"), "proc_code", "inner")
    reason = band_reason(F.col("adprc_pat_cost"), F.col("proc_std_cost"))
    return (priced.withColumn("_above", F.when(reason == "above_band", 1).otherwise(0))
            .withColumn("_below", F.when(reason == "below_band", 1).otherwise(0)))


def band_violations_by_procedure(adm_prc: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    banded = _with_band(distinct_charges(adm_prc), proc_catalog)
    return (banded.groupBy("proc_code")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.sum("_above").cast("long").alias("above"),
                 F.sum("_below").cast("long").alias("below"))
            .withColumn("outside_share", ((F.col("above") + F.col("below")) / F.col("charges")).cast("double")))


def _doctor_of_stay(admission: DataFrame) -> DataFrame:
    return distinct_stays(admission.where(F.col("doctor_id").isNotNull())).select("adm_no", "doctor_id")


def band_violations_by_doctor(adm_prc: DataFrame, admission: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """Band counts per supervising doctor; charges are first summed per stay, so
    the join to stays carries one row per stay."""
    per_stay = (_with_band(distinct_charges(adm_prc), proc_catalog).groupBy("adm_no")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("_above").alias("a"), F.sum("_below").alias("b")))
    return (per_stay.join(_doctor_of_stay(admission), "adm_no", "inner")
            .groupBy("doctor_id")
            .agg(F.sum("n").cast("long").alias("charges"),
                 F.sum("a").cast("long").alias("above"),
                 F.sum("b").cast("long").alias("below")))


def _differential(grouped: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    return (grouped.join(proc_catalog.select("proc_code", "proc_std_cost"), "proc_code", "inner")
            .withColumn("differential",
                        mean_minus(F.col("_total"), F.col("_n"), F.col("proc_std_cost")).cast("decimal(10,2)")))


def price_differential_by_month(adm_prc: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    per_month = (distinct_charges(adm_prc).withColumn("month", month_text("adprc_date_time"))
                 .groupBy("proc_code", "month")
                 .agg(F.count(F.lit(1)).alias("charges"),
                      F.sum("adprc_pat_cost").alias("_total"), F.count("adprc_pat_cost").alias("_n")))
    return _differential(per_month, proc_catalog).select("proc_code", "month", "charges", "differential")


def price_differential_by_doctor(adm_prc: DataFrame, admission: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    per_stay = (distinct_charges(adm_prc).groupBy("adm_no", "proc_code")
                .agg(F.count(F.lit(1)).alias("c"), F.sum("adprc_pat_cost").alias("t"),
                     F.count("adprc_pat_cost").alias("k")))
    per_doctor = (per_stay.join(_doctor_of_stay(admission), "adm_no", "inner")
                  .groupBy("doctor_id", "proc_code")
                  .agg(F.sum("c").cast("long").alias("charges"), F.sum("t").alias("_total"),
                       F.sum("k").alias("_n")))
    return _differential(per_doctor, proc_catalog).select("doctor_id", "proc_code", "charges", "differential")


def procedure_volume_by_month(adm_prc: DataFrame) -> DataFrame:
    return (distinct_charges(adm_prc).where(F.col("proc_code").isNotNull())
            .withColumn("month", month_text("adprc_date_time"))
            .groupBy("proc_code", "month")
            .agg(F.count(F.lit(1)).alias("charges"),
                 F.coalesce(F.sum("adprc_pat_cost"), F.lit(Decimal("0.00"))).cast("decimal(17,2)")
                 .alias("patient_revenue"),
                 F.coalesce(F.sum("adprc_items_cost"), F.lit(Decimal("0.00"))).cast("decimal(16,2)")
                 .alias("item_revenue")))


def _totals(adm_prc: DataFrame) -> DataFrame:
    return distinct_charges(adm_prc).withColumn("total_cost", charge_total().cast("decimal(8,2)"))


def nth_highest_charge_by_procedure(adm_prc: DataFrame, n: int = 3) -> DataFrame:
    charges = _totals(adm_prc).where(F.col("proc_code").isNotNull() & F.col("total_cost").isNotNull())
    target = nth_largest_per_group(charges, ["proc_code"], "total_cost", n)
    return (charges.join(target, ["proc_code", "total_cost"], "left_semi")
            .select("proc_code", "adprc_no", "adm_no", "total_cost"))


def top_charge_totals(adm_prc: DataFrame, up_to: int = 10) -> DataFrame:
    """Charges whose total has at most ``up_to`` distinct totals above it.

    Only the top ``up_to + 1`` distinct totals are kept and joined back to the
    charges (broadcast if they are few), and repeats are dropped only among the
    charges holding them."""
    charges = adm_prc.withColumn("total_cost", charge_total().cast("decimal(8,2)")).where(F.col("total_cost").isNotNull())
    ranked = top_distinct_values(charges, "total_cost", up_to + 1, "total_cost")
    ranked = F.broadcast(ranked) if up_to < ONE_TASK else ranked
    return (charges.join(ranked, "total_cost", "inner").distinct()
            .select("adprc_no", "adm_no", "proc_code", "total_cost", "greater"))


def distinct_charge_totals(adm_prc: DataFrame) -> DataFrame:
    totals = _totals(adm_prc)
    return totals.agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct("total_cost").alias("totals"),
        F.sum(F.when(F.col("total_cost").isNull(), 1).otherwise(0)).cast("long").alias("null_totals"))


def charge_listing(adm_prc: DataFrame) -> DataFrame:
    return _totals(adm_prc).select("adprc_no", "adm_no", "proc_code",
                                   minute_text("adprc_date_time").alias("proc_date_time"), "total_cost")


def patient_spend(admission: DataFrame, adm_prc: DataFrame, admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    stays = distinct_stays(admission.where(F.col("patient_id").isNotNull()))
    per_stay = latest_and_total(adm_prc).select("adm_no", "charged")
    billed = stays.join(per_stay, "adm_no", "left").withColumn("_bill", bill(F.col("charged"), admin_fee))
    return (billed.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("stays"),
                 F.count("adm_discharge").alias("closed_stays"),
                 F.sum("_bill").cast("decimal(20,2)").alias("billed")))


def procedures_never_performed(proc_catalog: DataFrame, adm_prc: DataFrame) -> DataFrame:
    used = adm_prc.select("proc_code").where(F.col("proc_code").isNotNull()).distinct()
    return (proc_catalog.join(used, "proc_code", "left_anti")
            .select("proc_code", "proc_name", "proc_std_cost"))


def item_usage_by_costcentre(item_treatment: DataFrame, item: DataFrame, costcentre: DataFrame) -> DataFrame:
    uses = (item_treatment.distinct()
            .join(item.select("item_code", "cc_code").where(F.col("cc_code").isNotNull()), "item_code", "inner"))
    per_item = uses.groupBy("cc_code", "item_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum("it_qty_used").alias("q"))
    return (per_item.join(costcentre.select("cc_code", "cc_title"), "cc_code", "inner")
            .groupBy("cc_code", "cc_title")
            .agg(F.sum("n").cast("long").alias("uses"),
                 F.count(F.lit(1)).alias("items"),
                 F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("quantity")))


def item_stock_shortfall(item: DataFrame, item_treatment: DataFrame) -> DataFrame:
    most = item_treatment.groupBy("item_code").agg(F.max("it_qty_used").alias("max_qty_used"))
    return (item.where(F.col("item_stock").isNotNull()).join(most, "item_code", "inner")
            .where(F.col("max_qty_used") > F.col("item_stock"))
            .select("item_code", "item_description", "item_stock", "max_qty_used",
                    (F.col("max_qty_used") - F.col("item_stock")).cast("int").alias("shortfall")))


def charges_outside_stay(adm_prc: DataFrame, admission: DataFrame) -> DataFrame:
    """Charges dated before their stay's admission or after its discharge, with
    how many whole minutes outside the stay they fall.  An audit listing, not a
    rule: such charges stay valid."""
    stays = distinct_stays(admission).select("adm_no", "adm_date_time", "adm_discharge")
    joined = distinct_charges(adm_prc).join(stays, "adm_no", "inner")
    before = F.col("adprc_date_time") < F.col("adm_date_time")
    after = F.col("adm_discharge").isNotNull() & (F.col("adprc_date_time") > F.col("adm_discharge"))
    position = F.when(before, F.lit("before_admission")).when(after, F.lit("after_discharge"))
    gap = F.floor(F.when(before, elapsed_seconds("adprc_date_time", "adm_date_time"))
                  .otherwise(elapsed_seconds("adm_discharge", "adprc_date_time")) / F.lit(60))
    return (joined.where(before | after)
            .select("adprc_no", "adm_no", "proc_code", "adprc_date_time", "adm_date_time", "adm_discharge",
                    position.alias("position"), gap.cast("long").alias("minutes_outside")))


def monthly_billing(admission: DataFrame, adm_prc: DataFrame, admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Per month of discharge: stays closed, their charges, the total of their
    recomputed bills and the mean bill (rounded half away from zero)."""
    closed = distinct_stays(admission.where(F.col("adm_discharge").isNotNull()))
    per_stay = latest_and_total(adm_prc).select("adm_no", "charges", "charged")
    billed = (closed.join(per_stay, "adm_no", "left")
              .select(month_text("adm_discharge").alias("month"),
                      F.coalesce(F.col("charges"), F.lit(0)).alias("_charges"),
                      bill(F.col("charged"), admin_fee).alias("_bill")))
    return (billed.groupBy("month")
            .agg(F.count(F.lit(1)).alias("stays"), F.sum("_charges").cast("long").alias("charges"),
                 F.sum("_bill").cast("decimal(20,2)").alias("billed"))
            .withColumn("mean_bill", F.round(F.col("billed") / F.col("stays").cast("decimal(20,0)"), 2)
                        .cast("decimal(14,2)")))
