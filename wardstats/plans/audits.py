"""Audit jobs: business rules and declared constraints checked over the stored
tables, returning the rows (or counts) that break them."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.operators import constraints as cons
from wardstats.operators import rules
from wardstats.operators.reports import CHARGE_COLUMNS, distinct_charges, distinct_stays
from wardstats.sources.tables import CONTRACTS, HOSPITAL_TABLES, PROC_CATALOG, Tables

STAY_COLUMNS = ["adm_no", "adm_date_time", "adm_discharge", "adm_total_cost", "patient_id", "doctor_id"]


def price_band_check(spark: SparkSession, location: str,
                     tolerance: Decimal = rules.BAND_TOLERANCE) -> DataFrame:
    """Every charge checked against 0.8 and 1.2 times its procedure's standard cost."""
    t = Tables(spark, location)
    checked = rules.price_band_check(distinct_charges(t.adm_prc), t.proc_catalog, tolerance)
    return checked.select(*CHARGE_COLUMNS, "proc_std_cost", "error_code", "error_reason")


def charge_procedure_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Charges whose procedure code does not match exactly one price-list entry."""
    t = Tables(spark, location)
    lookup = rules.catalog_lookup(t.proc_catalog).select("proc_code", "matches")
    return (distinct_charges(t.adm_prc).join(lookup, "proc_code", "left")
            .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))
            .where(F.col("matches") != 1)
            .select(*CHARGE_COLUMNS, "matches", rules.lookup_reason(F.col("matches")).alias("error_reason")))


def discharge_after_admission(spark: SparkSession, location: str) -> DataFrame:
    """Every stay, flagged when its discharge is earlier than its admission."""
    stays = distinct_stays(Tables(spark, location).admission)
    return rules.discharge_after_admission(stays).select(*STAY_COLUMNS, "error_code", "error_reason")


def discharge_after_last_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Every stay, flagged when its discharge is earlier than its latest procedure."""
    t = Tables(spark, location)
    checked = rules.discharge_after_last_procedure(distinct_stays(t.admission), t.adm_prc)
    return checked.select("adm_no", "adm_date_time", "adm_discharge", "latest_procedure",
                          "error_code", "error_reason")


def admission_total_cost(spark: SparkSession, location: str,
                         admin_fee: Decimal = rules.ADMIN_FEE) -> DataFrame:
    """Each stay's bill recomputed: the admin fee plus the costs of all its charges."""
    t = Tables(spark, location)
    totals = rules.admission_total_cost(distinct_stays(t.admission), t.adm_prc, admin_fee)
    return totals.select("adm_no", "charges", "adm_total_cost")


def stale_admission_totals(spark: SparkSession, location: str) -> DataFrame:
    """Discharged stays whose stored bill differs from the recomputed one."""
    t = Tables(spark, location)
    closed = distinct_stays(t.admission.where(F.col("adm_discharge").isNotNull()))
    stored = F.col("stored_total")
    totals = rules.admission_total_cost(closed.withColumn("stored_total", F.col("adm_total_cost")), t.adm_prc)
    return (totals.withColumnRenamed("adm_total_cost", "computed_total")
            .where(~stored.eqNullSafe(F.col("computed_total")))
            .select("adm_no", "stored_total", "computed_total",
                    (F.col("computed_total") - stored).cast("decimal(15,2)").alias("difference")))


def open_stays(spark: SparkSession, location: str) -> DataFrame:
    """Stays not yet discharged, with their charges so far."""
    t = Tables(spark, location)
    open_ = distinct_stays(t.admission.where(F.col("adm_discharge").isNull()))
    per_stay = rules.latest_and_total(t.adm_prc).select("adm_no", "charges", "charged")
    return (open_.join(per_stay, "adm_no", "left")
            .select("adm_no", "adm_date_time", "patient_id", "doctor_id",
                    F.coalesce(F.col("charges"), F.lit(0)).cast("long").alias("charges"),
                    F.coalesce(F.col("charged"), F.lit(Decimal("0.00"))).cast("decimal(14,2)").alias("charged")))


REQUIRED = {
    "admission": ["adm_no", "adm_date_time"],
    "adm_prc": CHARGE_COLUMNS,
    "proc_catalog": ["proc_code", "proc_name", "proc_description", "proc_time", "proc_std_cost"],
}


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    """Rows missing a value in a declared required column."""
    t = Tables(spark, location)
    parts = [cons.not_null_violations(t[name], name, cols) for name, cols in REQUIRED.items()]
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Primary-key values that are null or held by several distinct rows, in every table."""
    t = Tables(spark, location)
    parts = [cons.primary_key_violations(t[name], name, CONTRACTS[name].primary_key)
             for name in HOSPITAL_TABLES]
    return reduce(DataFrame.unionByName, parts)


def unique_violations(spark: SparkSession, location: str) -> DataFrame:
    """Repeats of the natural keys: procedure name, and charge time with stay."""
    t = Tables(spark, location)
    return (cons.unique_violations(t.proc_catalog, "proc_catalog", ["proc_name"])
            .unionByName(cons.unique_violations(t.adm_prc, "adm_prc", ["adprc_date_time", "adm_no"])))


def foreign_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Charges naming a stay or a procedure that does not exist."""
    t = Tables(spark, location)
    charges = t.adm_prc
    out = []
    for column, parent in (("adm_no", t.admission), ("proc_code", t.proc_catalog)):
        out.append(cons.foreign_key_violations(
            charges, column, parent, column,
            ["adprc_no", F.lit(column).alias("column_name"), F.col(column).alias("value")]))
    return reduce(DataFrame.unionByName, out)


def conform_proc_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Price-list rows breaking a declared limit (code digits, text lengths, minutes)."""
    catalog = Tables(spark, location).proc_catalog
    by_name = dict(cons.contract_checks(catalog, PROC_CATALOG))
    checks = [
        ("proc_code", by_name["proc_code"]),
        ("proc_name", by_name["proc_name"]),
        ("proc_description", by_name["proc_description"]),
        ("proc_time", F.col("proc_time").isNull() | ~F.col("proc_time").between(0, 999)),
    ]
    return (cons.conform_limits(catalog, checks)
            .select("proc_code", "proc_name", "proc_description", "proc_time", "violations"))


# Links between stored tables: (child, column, parent, parent column).
LINKS = (
    ("adm_prc", "adm_no", "admission", "adm_no"),
    ("adm_prc", "proc_code", "proc_catalog", "proc_code"),
    ("admission", "patient_id", "patient", "patient_id"),
    ("admission", "doctor_id", "doctor", "doctor_id"),
    ("doctor_speciality", "doctor_id", "doctor", "doctor_id"),
    ("doctor_speciality", "spec_code", "speciality", "spec_code"),
    ("item", "cc_code", "costcentre", "cc_code"),
    ("item_treatment", "adprc_no", "adm_prc", "adprc_no"),
    ("item_treatment", "item_code", "item", "item_code"),
)

NATURAL_KEYS = (("proc_catalog", ("proc_name",)), ("adm_prc", ("adprc_date_time", "adm_no")))


def _count_row(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def validate_hospital_tables(spark: SparkSession, location: str) -> DataFrame:
    """Counts of distinct rows breaking each rule, one row per table and rule
    (zero counts included).  Each table's distinct rows are one shuffle that
    the rules share through exchange reuse."""
    t = Tables(spark, location)
    distinct = {name: t[name].distinct() for name in HOSPITAL_TABLES}
    parts = []
    for name in HOSPITAL_TABLES:
        rows = distinct[name]
        key = list(CONTRACTS[name].primary_key)
        counted = rows.withColumn("_key", cons.key_text(rows, key))
        per_key = counted.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
        bad = per_key.where(F.col("_key").isNull() | (F.col("_n") > 1))
        parts.append(bad.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), "violations"))
    for name, cols in REQUIRED.items():
        rows = distinct[name]
        sums = [F.sum(F.when(cons.missing(rows, c), 1).otherwise(0)).alias(c) for c in cols]
        # One pass counts every required column; the counts are then turned into rows.
        per_rule = F.explode(F.array(*[
            F.struct(F.lit(f"not_null:{c}").alias("rule"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n"))
            for c in cols]))
        parts.append(rows.agg(*sums).select(per_rule.alias("r"))
                     .select(F.lit(name).alias("table_name"), F.col("r.rule").alias("rule"),
                             F.col("r.n").alias("violations")))
    for name, key in NATURAL_KEYS:
        rows = distinct[name]
        keyed = rows.withColumn("_key", cons.key_text(rows, list(key))).where(F.col("_key").isNotNull())
        per_key = keyed.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violations"))
                     .select(F.lit(name).alias("table_name"), F.lit("unique:" + "+".join(key)).alias("rule"),
                             "violations"))
    for child, column, parent, parent_column in LINKS:
        keys = t[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
        orphans = distinct[child].where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(_count_row(orphans, child, f"foreign_key:{child}.{column}"))
    return reduce(DataFrame.unionByName, parts)
