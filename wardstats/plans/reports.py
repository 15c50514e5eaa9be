"""Jobs for the hospital reports: read the stored tables at ``location`` and
return the report as a lazy DataFrame (nothing runs until an action)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardstats.operators import reports as ops
from wardstats.sources.tables import Tables, read_table


def doctors_by_speciality(spark: SparkSession, location: str,
                          description: str = "Orthopedic surgery") -> DataFrame:
    """Doctors holding the named speciality, by last then first name."""
    t = Tables(spark, location)
    return ops.doctors_by_speciality(t.doctor, t.doctor_speciality, t.speciality, description)


def stocked_items(spark: SparkSession, location: str, keyword: str = "Disposable",
                  stock_above: int = 50) -> DataFrame:
    """Well-stocked items whose description contains a keyword, with their cost centre."""
    t = Tables(spark, location)
    return ops.stocked_items(t.item, t.costcentre, keyword, stock_above)


def admissions_in_window(spark: SparkSession, location: str,
                         start: datetime = datetime(2021, 9, 11, 10, 0),
                         end: datetime = datetime(2021, 9, 14, 18, 0)) -> DataFrame:
    """Stays admitted within a time range (both end minutes included) with full names."""
    t = Tables(spark, location)
    admission = read_table(spark, location, "admission", start, end)
    return ops.admissions_in_window(admission, t.patient, t.doctor, start, end)


def below_average_procedures(spark: SparkSession, location: str) -> DataFrame:
    """Procedures cheaper than the mean standard cost, dearest first, priced as text."""
    return ops.below_average_procedures(Tables(spark, location).proc_catalog)


def frequent_patients(spark: SparkSession, location: str, more_than: int = 2) -> DataFrame:
    """Patients with more than a given number of stays, most first."""
    t = Tables(spark, location)
    return ops.frequent_patients(t.admission, t.patient, more_than)


def long_stays(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays longer in whole days than the mean, with their length as text."""
    t = Tables(spark, location)
    return ops.long_stays(t.admission, t.patient)


def stay_lengths(spark: SparkSession, location: str) -> DataFrame:
    """Every closed stay's length in seconds, whole days and as text."""
    return ops.stay_lengths(Tables(spark, location).admission).select(
        "adm_no", "seconds", "whole_days", "length_of_stay")


def price_differential(spark: SparkSession, location: str) -> DataFrame:
    """Mean patient charge minus standard cost for each charged procedure."""
    t = Tables(spark, location)
    return ops.price_differential(t.adm_prc, t.proc_catalog)


def max_item_usage(spark: SparkSession, location: str) -> DataFrame:
    """Largest quantity of each item per procedure, with placeholder rows."""
    t = Tables(spark, location)
    return ops.max_item_usage(t.item_treatment, t.item, t.adm_prc, t.proc_catalog)


def nth_highest_charge(spark: SparkSession, location: str, n: int = 9) -> DataFrame:
    """Charges holding the n-th highest distinct total, with stay and patient."""
    t = Tables(spark, location)
    return ops.nth_highest_charge(t.adm_prc, t.admission, t.patient, n)
