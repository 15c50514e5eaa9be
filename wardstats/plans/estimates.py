"""Jobs for approximate aggregates (sketches) over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstats.operators import estimates as ops
from wardstats.sources.tables import Tables


def approx_distinct_patients_by_doctor(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct patients per doctor (HLL sketch, exact for small counts)."""
    return ops.approx_distinct_patients_by_doctor(Tables(spark, location).admission)


def stay_length_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stay length in hours per admission year."""
    return ops.stay_length_percentiles(Tables(spark, location).admission)


def charge_total_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate median and 95th percentile of charge totals per procedure."""
    return ops.charge_total_quantiles(Tables(spark, location).adm_prc)


def approx_distinct_charge_totals(spark: SparkSession, location: str) -> DataFrame:
    """Estimated number of distinct charge totals (HLL sketch)."""
    return ops.approx_distinct_charge_totals(Tables(spark, location).adm_prc)
