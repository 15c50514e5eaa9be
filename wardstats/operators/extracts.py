"""Extracts of the stays for readers outside the hospital."""

from __future__ import annotations

import hashlib
import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions.times import elapsed_seconds, month_text, whole_days
from wardstats.operators.reports import distinct_charges, distinct_stays


def patient_token(patient_id: Column, key: bytes) -> Column:
    """A keyed digest (HMAC-SHA256, hexadecimal) that stands for a patient number.

    Worked out in Python, so that the key never shows in a query plan or event log."""
    @F.arrow_udf("string")
    def token(numbers: pa.Array) -> pa.Array:
        return pa.array([None if n is None else hmac.new(key, str(n).encode(), hashlib.sha256).hexdigest()
                         for n in numbers.to_pylist()], pa.string())

    return token(patient_id)


def birth_ranges(patients: DataFrame, k: int) -> DataFrame:
    """How exactly the birth year may be told: ``born_from`` and ``born_to`` for each ``year`` and ``month``.

    ``patients`` has one row per patient, birth year and month of admission.  A year shared by fewer than ``k``
    patients of the month widens to its decade, a decade (or what is left of it) to null, and years that are
    too few even then are left out.  A patient has one birth year, so the patients of a wider group are the sum
    of those of its years, and every step works on one row per year and month."""
    years = patients.groupBy("year", "month").agg(F.count(F.lit(1)).alias("patients"))
    ranges = years.withColumns({"born_from": F.col("year"), "born_to": F.col("year")})

    def shared(rows: DataFrame) -> DataFrame:
        groups = rows.groupBy(F.col("born_from").alias("f"), F.col("born_to").alias("t"), F.col("month").alias("m")).agg(
            F.sum("patients").alias("together"))
        same = F.col("born_from").eqNullSafe(F.col("f")) & F.col("born_to").eqNullSafe(F.col("t")) & (F.col("month") == F.col("m"))
        return rows.join(groups, same).drop("f", "t", "m")

    decade = F.col("year") - F.pmod("year", F.lit(10))
    for start, end in ((decade, decade + 9), (F.lit(None), F.lit(None))):
        few = F.col("together") < k
        ranges = shared(ranges).withColumns({"born_from": F.when(few, start).otherwise(F.col("born_from")).cast("int"),
                                             "born_to": F.when(few, end).otherwise(F.col("born_to")).cast("int")}).drop("together")
    return shared(ranges).where(F.col("together") >= k).select("year", "month", "born_from", "born_to")


def research_extract(admission: DataFrame, patient: DataFrame, adm_prc: DataFrame, key: bytes, k: int = 5) -> DataFrame:
    """Stays with their length and procedures, without names or numbers.

    At least ``k`` patients share each combination of birth years and month of admission; stays that would stand
    out even without a birth year are left out.  ``key`` must stay secret: with it, tokens can be traced back."""
    born = patient.select("patient_id", F.year("patient_dob").alias("year")).where(F.col("patient_id").isNotNull()).distinct()
    stays = (distinct_stays(admission.where(F.col("patient_id").isNotNull())).join(born, "patient_id")
             .select("adm_no", "patient_id", "year", month_text("adm_date_time").alias("month"),
                     whole_days(elapsed_seconds("adm_date_time", "adm_discharge")).cast("int").alias("stay_days")))
    ranges = birth_ranges(stays.select("patient_id", "year", "month").distinct(), k).select(
        F.col("year").alias("of_year"), F.col("month").alias("of_month"), "born_from", "born_to")
    procedures = distinct_charges(adm_prc).groupBy("adm_no").agg(F.array_sort(F.collect_list("proc_code")).alias("procedures"))
    return (stays.join(ranges, F.col("year").eqNullSafe(F.col("of_year")) & (F.col("month") == F.col("of_month")))
            .join(procedures, "adm_no", "left")
            .select(patient_token(F.col("patient_id"), key).alias("patient_token"), "born_from", "born_to",
                    F.col("month").alias("admitted_month"), "stay_days",
                    F.coalesce("procedures", F.array().cast("array<bigint>")).alias("procedures")))
