"""Jobs for billing analytics over the stored charges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstats.operators import billing as ops
from wardstats.operators import invoices, items, overlaps, wards
from wardstats.sources.tables import Tables


def band_violations_by_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Charges above and below the price band per procedure, with the share outside."""
    t = Tables(spark, location)
    return ops.band_violations_by_procedure(t.adm_prc, t.proc_catalog)


def band_violations_by_doctor(spark: SparkSession, location: str) -> DataFrame:
    """Charges above and below the price band per supervising doctor."""
    t = Tables(spark, location)
    return ops.band_violations_by_doctor(t.adm_prc, t.admission, t.proc_catalog)


def price_differential_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Mean patient charge minus standard cost per procedure and month."""
    t = Tables(spark, location)
    return ops.price_differential_by_month(t.adm_prc, t.proc_catalog)


def price_differential_by_doctor(spark: SparkSession, location: str) -> DataFrame:
    """Mean patient charge minus standard cost per doctor and procedure."""
    t = Tables(spark, location)
    return ops.price_differential_by_doctor(t.adm_prc, t.admission, t.proc_catalog)


def procedure_volume_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Charges and revenue per procedure code and month."""
    return ops.procedure_volume_by_month(Tables(spark, location).adm_prc)


def nth_highest_charge_by_procedure(spark: SparkSession, location: str, n: int = 3) -> DataFrame:
    """Within each procedure, the charges holding the n-th highest distinct total."""
    return ops.nth_highest_charge_by_procedure(Tables(spark, location).adm_prc, n)


def top_charge_totals(spark: SparkSession, location: str, up_to: int = 10) -> DataFrame:
    """Charges with the highest distinct totals and how many distinct totals exceed each."""
    return ops.top_charge_totals(Tables(spark, location).adm_prc, up_to)


def distinct_charge_totals(spark: SparkSession, location: str) -> DataFrame:
    """Number of charges, of distinct totals and of charges with an unknown total."""
    return ops.distinct_charge_totals(Tables(spark, location).adm_prc)


def charge_listing(spark: SparkSession, location: str) -> DataFrame:
    """Every charge with its time to the minute and its total of patient and item cost."""
    return ops.charge_listing(Tables(spark, location).adm_prc)


def patient_spend(spark: SparkSession, location: str) -> DataFrame:
    """Stays, closed stays and total recomputed bills per patient."""
    t = Tables(spark, location)
    return ops.patient_spend(t.admission, t.adm_prc)


def procedures_never_performed(spark: SparkSession, location: str) -> DataFrame:
    """Price-list entries never charged, for catalogue clean-up."""
    t = Tables(spark, location)
    return ops.procedures_never_performed(t.proc_catalog, t.adm_prc)


def item_usage_by_costcentre(spark: SparkSession, location: str) -> DataFrame:
    """Item uses, distinct items and quantity per supplying cost centre."""
    t = Tables(spark, location)
    return ops.item_usage_by_costcentre(t.item_treatment, t.item, t.costcentre)


def item_stock_shortfall(spark: SparkSession, location: str) -> DataFrame:
    """Items whose stock is below the largest quantity used in one charge."""
    t = Tables(spark, location)
    return ops.item_stock_shortfall(t.item, t.item_treatment)


def charges_outside_stay(spark: SparkSession, location: str) -> DataFrame:
    """Charges dated before their stay's admission or after its discharge."""
    t = Tables(spark, location)
    return ops.charges_outside_stay(t.adm_prc, t.admission)


def monthly_billing(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays, their charges and recomputed bills per discharge month."""
    t = Tables(spark, location)
    return ops.monthly_billing(t.admission, t.adm_prc)


def stay_invoices(spark: SparkSession, location: str) -> DataFrame:
    """Itemised invoice of every discharged stay with a running balance (sorts the lines before it returns)."""
    t = Tables(spark, location)
    return invoices.stay_invoices(t.admission, t.adm_prc, t.proc_catalog)


def items_cost_check(spark: SparkSession, location: str) -> DataFrame:
    """Charges whose items cost differs from the priced quantities of the items used."""
    t = Tables(spark, location)
    return items.items_cost_check(t.adm_prc, t.item_treatment, t.item_use_price)


def overlapping_procedures(spark: SparkSession, location: str) -> DataFrame:
    """Procedures charged to one patient at overlapping times: wrong times or double billing."""
    t = Tables(spark, location)
    return overlaps.overlapping_procedures(t.adm_prc, t.admission, t.proc_catalog)


def revenue_by_ward(spark: SparkSession, location: str) -> DataFrame:
    """Charges and revenue per month and ward where the patient lay when the procedure took place."""
    t = Tables(spark, location)
    return wards.revenue_by_ward(t.adm_prc, t.bed_stay, t.ward)
