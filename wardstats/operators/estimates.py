"""Approximate aggregates: mergeable sketches that combine map-side, so a hot
group costs one small sketch per input partition instead of a shuffle of its
rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total
from wardstats.functions.times import elapsed_seconds
from wardstats.operators.reports import distinct_charges, distinct_stays

# HLL sketch size: 2^14 buckets gives ~0.8% relative standard error, and the
# sketch stays an exact list of hashes while a group has few distinct values.
HLL_LG_K = 14
TOTALS_LG_K = 16
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_patients_by_doctor(admission: DataFrame) -> DataFrame:
    stays = admission.where(F.col("doctor_id").isNotNull())
    sketch = F.hll_sketch_agg(F.col("patient_id"), HLL_LG_K)
    return (stays.groupBy("doctor_id").agg(sketch.alias("_s"))
            .select("doctor_id", F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).cast("long").alias("patients")))


def stay_length_percentiles(admission: DataFrame) -> DataFrame:
    closed = distinct_stays(
        admission.where(F.col("adm_discharge").isNotNull() & (F.col("adm_discharge") >= F.col("adm_date_time"))))
    hours = (elapsed_seconds("adm_date_time", "adm_discharge") / F.lit(3600.0)).cast("double")
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (closed.groupBy(F.year("adm_date_time").alias("year"))
            .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
            .select("year", "stays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def charge_total_quantiles(adm_prc: DataFrame) -> DataFrame:
    charges = (distinct_charges(adm_prc).withColumn("_t", charge_total().cast("decimal(8,2)"))
               .where(F.col("proc_code").isNotNull() & F.col("_t").isNotNull()))
    q = F.percentile_approx("_t", [0.5, 0.95], QUANTILE_ACCURACY)
    return (charges.groupBy("proc_code").agg(F.count(F.lit(1)).alias("charges"), q.alias("_q"))
            .select("proc_code", "charges", F.col("_q")[0].cast("decimal(8,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(8,2)").alias("p95")))


def approx_distinct_charge_totals(adm_prc: DataFrame) -> DataFrame:
    """An HLL sketch of the totals in whole cents (one-to-one with the totals)
    with 2^16 buckets: about 0.4% relative standard error."""
    cents = (charge_total() * F.lit(100)).cast("long")
    return adm_prc.agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(cents, TOTALS_LG_K)), F.lit(0))
                       .cast("long").alias("totals"))
