"""The hospital reports as DataFrame operators.

Inputs are the stored tables as DataFrames; parameters default to the values
the hospital uses.  Dimension tables (speciality, doctor, price list, items,
cost centres) are of fixed size, so joins against them are left for Spark to
broadcast under its size threshold; activity tables (stays, charges, item
uses, patients) are only ever shuffled, and are aggregated before joining
wherever the result allows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.formats import days_and_hours
from wardstats.functions.money import charge_total, format_money, mean_minus
from wardstats.functions.text import concat_text, null_placeholder, number_to_text
from wardstats.functions.times import elapsed_seconds, minute_text, whole_days
from wardstats.operators.relational import (
    compare_with_mean, distinct_by_key, minute_range_filter, nulls_last, top_distinct_values,
)

CHARGE_COLUMNS = ["adprc_no", "adprc_date_time", "adprc_pat_cost", "adprc_items_cost", "adm_no", "proc_code"]


def distinct_charges(adm_prc: DataFrame) -> DataFrame:
    return adm_prc.select(*CHARGE_COLUMNS).distinct()


def distinct_stays(admission: DataFrame) -> DataFrame:
    """Stored stays; rows with equal ``adm_no`` are copies of one stay.

    Filter on other columns before calling this: the filter then reaches the
    Parquet scan and the shuffle carries fewer rows (copies agree on every
    column, so filtering first selects the same stays)."""
    return distinct_by_key(admission, "adm_no")


def doctors_by_speciality(doctor: DataFrame, doctor_speciality: DataFrame, speciality: DataFrame,
                          description: str = "Orthopedic surgery") -> DataFrame:
    """Doctors holding the speciality with exactly this description, once each.

    The description must name at most one speciality: the code is a scalar
    subquery, which fails the job when two rows match and is null (no rows)
    when none does.
    """
    code = speciality.where(F.col("spec_description") == F.lit(description)).select("spec_code").scalar()
    holders = doctor_speciality.where(F.col("spec_code") == code).select("doctor_id")
    return (doctor.join(holders, "doctor_id", "left_semi")
            .orderBy(*nulls_last("doctor_lname", "doctor_fname", "doctor_title", "doctor_phone", "doctor_id"))
            .select("doctor_title", "doctor_fname", "doctor_lname", "doctor_phone"))


def stocked_items(item: DataFrame, costcentre: DataFrame, keyword: str = "Disposable",
                  stock_above: int = 50) -> DataFrame:
    """Items with stock above the threshold whose description contains the
    keyword (case-sensitive), with the supplying cost centre's title."""
    wanted = item.where((F.col("item_stock") > stock_above) & F.col("item_description").contains(keyword))
    return (wanted.join(costcentre.select("cc_code", "cc_title"), "cc_code", "inner")
            .orderBy("item_code")
            .select("item_code", "item_description", "item_stock", "cc_title"))


def admissions_in_window(admission: DataFrame, patient: DataFrame, doctor: DataFrame,
                         start: datetime = datetime(2021, 9, 11, 10, 0),
                         end: datetime = datetime(2021, 9, 14, 18, 0)) -> DataFrame:
    """Stays admitted within a range that includes both end minutes, with the
    patient's and the doctor's full names."""
    stays = distinct_stays(minute_range_filter(admission, "adm_date_time", start, end))
    joined = (stays.join(patient, "patient_id", "inner")
              .join(doctor, "doctor_id", "inner"))
    return (joined.orderBy(F.col("adm_date_time").asc_nulls_last(), F.col("adm_no"))
            .select("patient_id",
                    concat_text(F.col("patient_fname"), " ", F.col("patient_lname")).alias("Patient Name"),
                    "adm_date_time",
                    concat_text(F.col("doctor_fname"), " ", F.col("doctor_lname")).alias("Doctor Name")))


def below_average_procedures(proc_catalog: DataFrame) -> DataFrame:
    """Procedures priced strictly below the mean standard cost, most expensive
    first, with the price as currency text."""
    cheaper = compare_with_mean(proc_catalog, "proc_std_cost", "below")
    return (cheaper.orderBy(F.col("proc_std_cost").desc(), F.col("proc_code"))
            .select("proc_code", "proc_name", "proc_description",
                    format_money("proc_std_cost").alias("proced_std_cost")))


def frequent_patients(admission: DataFrame, patient: DataFrame, more_than: int = 2) -> DataFrame:
    """Patients with more than ``more_than`` stays (open stays count).

    Stays are counted per patient before the join, so only the few frequent
    patients meet the patient table.
    """
    counts = (distinct_stays(admission.where(F.col("patient_id").isNotNull()))
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("patient_adm_no"))
              .where(F.col("patient_adm_no") > more_than))
    return (counts.join(patient, "patient_id", "inner")
            .orderBy(F.col("patient_adm_no").desc(), F.col("patient_dob").asc_nulls_last(), F.col("patient_id"))
            .select("patient_id", "patient_lname", "patient_fname", "patient_dob", "patient_adm_no"))


def stay_lengths(admission: DataFrame) -> DataFrame:
    """Every discharged stay's length in seconds, whole days and printed form."""
    closed = distinct_stays(admission.where(F.col("adm_discharge").isNotNull()))
    secs = elapsed_seconds("adm_date_time", "adm_discharge")
    return (closed.withColumn("seconds", secs)
            .withColumn("whole_days", whole_days(F.col("seconds")))
            .withColumn("length_of_stay", days_and_hours(F.col("seconds"))))


def long_stays(admission: DataFrame, patient: DataFrame) -> DataFrame:
    """Closed stays longer in whole days than the mean of whole days over all
    closed stays (the mean is taken before the patient join)."""
    lengths = stay_lengths(admission)
    longer = compare_with_mean(lengths, "whole_days", "above")
    return (longer.join(patient, "patient_id", "inner")
            .orderBy("adm_no")
            .select("adm_no", "patient_id", "patient_fname", "patient_lname", "length_of_stay"))


def price_differential(adm_prc: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """For each procedure charged at least once: mean patient charge minus the
    standard cost, rounded to cents after subtracting.  Item costs excluded."""
    per_proc = (distinct_charges(adm_prc).groupBy("proc_code")
                .agg(F.sum("adprc_pat_cost").alias("_total"), F.count("adprc_pat_cost").alias("_n")))
    return (per_proc.join(proc_catalog, "proc_code", "inner")
            .withColumn("Procedure Price Differential",
                        mean_minus(F.col("_total"), F.col("_n"), F.col("proc_std_cost")).cast("decimal(10,2)"))
            .orderBy("proc_code", "proc_name")
            .select("proc_code", "proc_name", "proc_description", "proc_time", "proc_std_cost",
                    "Procedure Price Differential"))


def max_item_usage(item_treatment: DataFrame, item: DataFrame, adm_prc: DataFrame,
                   proc_catalog: DataFrame) -> DataFrame:
    """Largest quantity of each item used per procedure, with ``---`` rows for
    procedures never performed or performed without items, and rows with a
    null procedure for item uses whose charge is missing.

    Item uses join charges in a full outer join on ``adprc_no``; the result is
    aggregated per (charge procedure, item) before it meets the price list, so
    a very common procedure is combined map-side instead of landing whole in
    one task of a shuffle on ``proc_code``.
    """
    uses = (item_treatment.join(item.select("item_code", "item_description"), "item_code", "inner")
            .groupBy("adprc_no", "item_code", "item_description")
            .agg(F.max("it_qty_used").alias("qty")))
    charges = adm_prc.select("adprc_no", F.col("proc_code").alias("charge_proc")).distinct()
    used = (uses.join(charges, uses["adprc_no"] == charges["adprc_no"], "full_outer")
            .groupBy("charge_proc", "item_code", "item_description")
            .agg(F.max("qty").alias("qty")))
    catalog = proc_catalog.select("proc_code", "proc_name")
    placed = (used.join(catalog, used["charge_proc"] == catalog["proc_code"], "full_outer")
              .groupBy("proc_code", "proc_name", "item_code", "item_description")
              .agg(F.max("qty").alias("qty")))
    return (placed.orderBy(*nulls_last("proc_name", "item_code", "proc_code", "item_description"))
            .select("proc_code", "proc_name",
                    null_placeholder("item_code").alias("item_code"),
                    null_placeholder("item_description").alias("item_description"),
                    null_placeholder(number_to_text("qty")).alias("max_quan_item")))


def nth_highest_charge(adm_prc: DataFrame, admission: DataFrame, patient: DataFrame, n: int = 9) -> DataFrame:
    """Every charge whose patient-plus-item total is the n-th highest distinct
    total, with its stay and patient.

    The rank is taken over all charges before the joins.  Only the top ``n``
    distinct totals are kept, so the value broadcast back is at most one row.
    """
    charges = distinct_charges(adm_prc).withColumn("total_cost", charge_total())
    target = top_distinct_values(charges, "total_cost", n, "total_cost").where(F.col("greater") == n - 1)
    hits = charges.join(F.broadcast(target.select("total_cost")), "total_cost", "left_semi")
    # Only the stays of the few hits are read past the scan: the semi join
    # filters the stay table before its copies are dropped.
    named = hits.select("adm_no").distinct()
    stays = distinct_stays(admission.join(named, "adm_no", "left_semi")).select("adm_no", "patient_id")
    return (hits.join(stays, "adm_no", "inner")
            .join(patient.select("patient_id"), "patient_id", "inner")
            .orderBy("adprc_no", "adm_no", "adprc_date_time")
            .select("adprc_no", "proc_code", "adm_no", "patient_id",
                    minute_text("adprc_date_time").alias("proc_date_time"),
                    F.col("total_cost").cast("decimal(8,2)").alias("total_cost")))
