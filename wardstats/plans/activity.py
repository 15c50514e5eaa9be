"""Jobs for activity analytics over the stored stays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstats.operators import activity as ops
from wardstats.operators import wards
from wardstats.session import shared_dir
from wardstats.sources.tables import Tables


def daily_census(spark: SparkSession, location: str) -> DataFrame:
    """Beds in use, admissions and discharges for every day between the first and last admission."""
    return ops.daily_census(Tables(spark, location).admission)


def doctor_workload(spark: SparkSession, location: str) -> DataFrame:
    """Stays, distinct patients and open stays per supervising doctor and admission month."""
    return ops.doctor_workload(Tables(spark, location).admission)


def readmissions_within_30_days(spark: SparkSession, location: str) -> DataFrame:
    """Stays beginning within 30 days after the same patient's previous discharge."""
    return ops.readmissions_within_30_days(Tables(spark, location).admission)


def readmission_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Each stay's care episode (first stay and position) when readmissions within 30 days chain stays."""
    return ops.readmission_episodes(Tables(spark, location).admission)


def speciality_admissions(spark: SparkSession, location: str) -> DataFrame:
    """Stays and doctors per speciality held by each stay's supervising doctor."""
    t = Tables(spark, location)
    return ops.speciality_admissions(t.admission, t.doctor_speciality, t.speciality)


def doctor_patient_clusters(spark: SparkSession, location: str) -> DataFrame:
    """Runs a few small jobs (one per propagation round) before returning."""
    shared_dir(spark)
    return ops.doctor_patient_clusters(Tables(spark, location).admission)


def bed_occupancy_by_ward(spark: SparkSession, location: str) -> DataFrame:
    """Patients in beds, the busiest moment and the share of bed time used, per ward and day."""
    t = Tables(spark, location)
    return wards.bed_occupancy_by_ward(t.ward, t.bed_stay)
