"""Single-operator jobs over the stored tables.

Each job isolates one building block of the reports (a lookup, a filter, a
join, an aggregate, a sort or a column expression) and applies it to a whole
table, so the block can be run, timed and checked on its own.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstats.functions.formats import remainder_hours_text
from wardstats.functions.money import charge_total, dec, format_money, mean_minus
from wardstats.functions.text import concat_text, null_placeholder, number_to_text
from wardstats.functions.times import elapsed_seconds, minute_text, whole_days
from wardstats.operators import constraints, rules
from wardstats.operators.relational import compare_with_mean, minute_range_filter, nulls_last, top_distinct_values
from wardstats.operators.reports import CHARGE_COLUMNS, distinct_charges, distinct_stays
from wardstats.session import new_run_dir
from wardstats.sources.sinks import write_snapshot
from wardstats.sources.tables import PROC_CATALOG, Tables, read_table

# ---------------------------------------------------------------- rules, checks, table access


def required_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct charge with the standard cost of the one price-list entry
    holding its code, the number of entries holding it, and why a lookup failed."""
    t = Tables(spark, location)
    return (rules.required_lookup(distinct_charges(t.adm_prc), t.proc_catalog, "proc_code", ["proc_std_cost"])
            .select(*CHARGE_COLUMNS, "proc_std_cost", "matches", "lookup_reason"))


def split_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Price-band-checked charges split into accepted and rejected rows
    (``accepted`` says which side each row fell on)."""
    t = Tables(spark, location)
    checked = rules.price_band_check(distinct_charges(t.adm_prc), t.proc_catalog).drop("proc_std_cost")
    accepted, rejected = rules.split_rejects(checked, "quarantine")
    return (accepted.withColumn("accepted", F.lit(True)).withColumn("error_reason", F.lit(None).cast("string"))
            .unionByName(rejected.drop("error_code").withColumn("accepted", F.lit(False)))
            .select(*CHARGE_COLUMNS, "accepted", "error_reason"))


def conform_types(spark: SparkSession, location: str) -> DataFrame:
    """The price list conformed to its declared column types, with the columns
    each row breaks."""
    return constraints.conform_types(Tables(spark, location).proc_catalog, PROC_CATALOG)


def table_scan(spark: SparkSession, location: str) -> DataFrame:
    """Every row and column of the stay table, with its declared types."""
    return read_table(spark, location, "admission")


def write_table(spark: SparkSession, location: str) -> DataFrame:
    """The price list written as a typed, commented snapshot and read back."""
    catalog = Tables(spark, location).proc_catalog
    return write_snapshot(catalog, PROC_CATALOG, new_run_dir(spark, "write_table"))


# ---------------------------------------------------------------- filters


def project_alias(spark: SparkSession, location: str) -> DataFrame:
    """Stays projected with computed and renamed columns, names with spaces included."""
    stays = distinct_stays(Tables(spark, location).admission)
    return stays.select(F.col("adm_no").alias("Stay Number"), F.col("adm_date_time").alias("Admitted At"),
                        elapsed_seconds("adm_date_time", "adm_discharge").alias("Length In Seconds"),
                        F.col("adm_total_cost").alias("Stored Bill"))


def comparison_filter(spark: SparkSession, location: str) -> DataFrame:
    """Charges priced above 1.2 or below 0.8 times their standard cost."""
    t = Tables(spark, location)
    priced = distinct_charges(t.adm_prc).join(t.proc_catalog.select("proc_code", "proc_std_cost"), "proc_code")
    std = F.col("proc_std_cost")
    return priced.where((F.col("adprc_pat_cost") > std * dec("1.2")) | (F.col("adprc_pat_cost") < std * dec("0.8")))


def like_filter(spark: SparkSession, location: str, word: str = "Disposable") -> DataFrame:
    """Items whose description contains the word (case-sensitive)."""
    item = Tables(spark, location).item
    return item.where(F.col("item_description").contains(word))


def minute_range(spark: SparkSession, location: str,
                 start: datetime = datetime(2021, 9, 11, 10, 0),
                 end: datetime = datetime(2021, 9, 14, 18, 0)) -> DataFrame:
    """Stays admitted between two minutes, both included."""
    return distinct_stays(minute_range_filter(Tables(spark, location).admission, "adm_date_time", start, end))


def null_filter(spark: SparkSession, location: str) -> DataFrame:
    """Stays without a discharge (still open)."""
    return distinct_stays(Tables(spark, location).admission.where(F.col("adm_discharge").isNull()))


def scalar_lookup_filter(spark: SparkSession, location: str,
                         description: str = "Orthopedic surgery") -> DataFrame:
    """Doctor-speciality rows whose code equals that of the one speciality with
    this description (two such specialities fail the job)."""
    t = Tables(spark, location)
    code = t.speciality.where(F.col("spec_description") == description).select("spec_code").scalar()
    return t.doctor_speciality.where(F.col("spec_code") == code)


def average_threshold_filter(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays longer in whole days than the mean over all closed stays."""
    closed = distinct_stays(Tables(spark, location).admission.where(F.col("adm_discharge").isNotNull()))
    days = closed.withColumn("whole_days", whole_days(elapsed_seconds("adm_date_time", "adm_discharge")))
    return compare_with_mean(days, "whole_days", "above")


# ---------------------------------------------------------------- joins


def inner_join(spark: SparkSession, location: str) -> DataFrame:
    """Items with the title of the cost centre supplying them."""
    t = Tables(spark, location)
    return t.item.join(t.costcentre, "cc_code", "inner")


def multiway_join(spark: SparkSession, location: str) -> DataFrame:
    """Stays with their patient's and doctor's names (a three-table star)."""
    t = Tables(spark, location)
    return (distinct_stays(t.admission).join(t.patient, "patient_id", "inner").join(t.doctor, "doctor_id", "inner")
            .select("adm_no", "adm_date_time", "patient_id", "patient_fname", "patient_lname",
                    "doctor_id", "doctor_fname", "doctor_lname"))


def semi_join(spark: SparkSession, location: str) -> DataFrame:
    """Doctors holding at least one speciality, each once."""
    t = Tables(spark, location)
    return t.doctor.join(t.doctor_speciality, "doctor_id", "left_semi")


def full_outer_chain(spark: SparkSession, location: str) -> DataFrame:
    """Item uses, charges and price-list entries chained by full outer joins,
    keeping uses without a charge, charges without uses and unused procedures.

    The price list is of fixed size, so charges look it up by broadcast and its
    unused entries are added, instead of gathering each procedure's charges."""
    t = Tables(spark, location)
    uses = t.item_treatment.join(t.item.select("item_code", "item_description"), "item_code", "inner")
    charges = distinct_charges(t.adm_prc).select(F.col("adprc_no").alias("charge_no"), F.col("proc_code").alias("charge_proc"))
    catalog = t.proc_catalog.select("proc_code", "proc_name")
    used = uses.join(charges, uses["adprc_no"] == charges["charge_no"], "full_outer")
    chained = (used.join(F.broadcast(catalog), F.col("charge_proc") == F.col("proc_code"), "left")
               .select("proc_code", "proc_name", "charge_no", "adprc_no", "item_code", "it_qty_used"))
    charged = charges.select(F.col("charge_proc").alias("proc_code")).distinct()
    return chained.unionByName(catalog.join(charged, "proc_code", "left_anti"), allowMissingColumns=True)


def count_greater_values(spark: SparkSession, location: str, up_to: int = 10) -> DataFrame:
    """The largest distinct charge totals, each with how many distinct totals
    exceed it, up to ``up_to`` greater ones."""
    charges = distinct_charges(Tables(spark, location).adm_prc).withColumn("total", charge_total())
    return top_distinct_values(charges, "total", up_to + 1, "total_cost")


# ---------------------------------------------------------------- aggregates


def global_avg(spark: SparkSession, location: str) -> DataFrame:
    """One row: the exact mean standard cost of the price list (nulls skipped)."""
    catalog = Tables(spark, location).proc_catalog
    return catalog.agg((F.sum("proc_std_cost") / F.count("proc_std_cost").cast("decimal(20,0)"))
                       .alias("mean_std_cost"), F.count("proc_std_cost").alias("procedures"))


def group_count(spark: SparkSession, location: str) -> DataFrame:
    """Stays per patient (non-null patients)."""
    stays = distinct_stays(Tables(spark, location).admission.where(F.col("patient_id").isNotNull()))
    return stays.groupBy("patient_id").agg(F.count("adm_no").alias("stays"))


def having_filter(spark: SparkSession, location: str, more_than: int = 2) -> DataFrame:
    """Patients with more than ``more_than`` stays."""
    return group_count(spark, location).where(F.col("stays") > more_than)


def group_avg(spark: SparkSession, location: str) -> DataFrame:
    """Exact mean patient charge per procedure code."""
    charges = distinct_charges(Tables(spark, location).adm_prc)
    return (charges.groupBy("proc_code")
            .agg((F.sum("adprc_pat_cost") / F.count("adprc_pat_cost").cast("decimal(20,0)")).alias("mean_cost"),
                 F.count("adprc_pat_cost").alias("charges")))


def group_max(spark: SparkSession, location: str) -> DataFrame:
    """Latest procedure start per stay."""
    return (Tables(spark, location).adm_prc.groupBy("adm_no")
            .agg(F.max("adprc_date_time").alias("latest_procedure")))


def group_sum(spark: SparkSession, location: str) -> DataFrame:
    """Sum of patient plus item costs per stay (charges with a null total skipped)."""
    return rules.latest_and_total(Tables(spark, location).adm_prc).select("adm_no", "charges", "charged")


def count_distinct(spark: SparkSession, location: str) -> DataFrame:
    """Exact number of distinct patients per doctor."""
    stays = Tables(spark, location).admission.where(F.col("doctor_id").isNotNull())
    return stays.groupBy("doctor_id").agg(F.count_distinct("patient_id").alias("patients"))


# ---------------------------------------------------------------- sorts


def sort_ascending(spark: SparkSession, location: str) -> DataFrame:
    """Doctors by last name, then first name, nulls last."""
    return Tables(spark, location).doctor.orderBy(*nulls_last("doctor_lname", "doctor_fname", "doctor_id"))


def sort_mixed(spark: SparkSession, location: str) -> DataFrame:
    """Patients with stays, most stays first, then by date of birth (nulls last)."""
    t = Tables(spark, location)
    counts = group_count(spark, location)
    return (counts.join(t.patient, "patient_id", "inner")
            .orderBy(F.col("stays").desc(), F.col("patient_dob").asc_nulls_last(), F.col("patient_id"))
            .select("patient_id", "patient_lname", "patient_fname", "patient_dob", "stays"))


def sort_by_hidden_key(spark: SparkSession, location: str) -> DataFrame:
    """The price list, dearest first, showing the price only as text."""
    catalog = Tables(spark, location).proc_catalog
    return (catalog.orderBy(F.col("proc_std_cost").desc(), F.col("proc_code"))
            .select("proc_code", "proc_name", format_money("proc_std_cost").alias("price")))


# ---------------------------------------------------------------- column expressions


def concat_names(spark: SparkSession, location: str) -> DataFrame:
    """Patients' full names, a missing part counting as empty text."""
    p = Tables(spark, location).patient
    return p.select("patient_id", concat_text(F.col("patient_fname"), " ", F.col("patient_lname")).alias("full_name"))


def left_trim(spark: SparkSession, location: str) -> DataFrame:
    """Patients' first names without leading blanks."""
    p = Tables(spark, location).patient
    return p.select("patient_id", F.ltrim("patient_fname").alias("patient_fname"))


def format_money_text(spark: SparkSession, location: str) -> DataFrame:
    """Standard costs as currency text (``$76.00``, ``$.50``)."""
    catalog = Tables(spark, location).proc_catalog
    return catalog.select("proc_code", format_money("proc_std_cost").alias("price"))


def format_hours(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays' hours beyond whole days, one decimal, halves up."""
    closed = distinct_stays(Tables(spark, location).admission.where(F.col("adm_discharge").isNotNull()))
    return closed.select("adm_no", remainder_hours_text(elapsed_seconds("adm_date_time", "adm_discharge"))
                         .alias("hours"))


def number_text(spark: SparkSession, location: str) -> DataFrame:
    """Item-use quantities as plain integer text."""
    uses = Tables(spark, location).item_treatment
    return uses.select("adprc_no", "item_code", number_to_text("it_qty_used").alias("quantity"))


def format_timestamp(spark: SparkSession, location: str) -> DataFrame:
    """Charge times printed to the minute, 24-hour."""
    charges = distinct_charges(Tables(spark, location).adm_prc)
    return charges.select("adprc_no", "adm_no", minute_text("adprc_date_time").alias("proc_date_time"))


def elapsed_days(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays' length in fractional days (seconds exact, then divided)."""
    closed = distinct_stays(Tables(spark, location).admission.where(F.col("adm_discharge").isNotNull()))
    seconds = elapsed_seconds("adm_date_time", "adm_discharge")
    return closed.select("adm_no", (seconds.cast("decimal(20,10)") / F.lit(86400)).alias("days"))


def floor_value(spark: SparkSession, location: str) -> DataFrame:
    """Closed stays' whole days (floor, so a negative length gives -1 and below)."""
    closed = distinct_stays(Tables(spark, location).admission.where(F.col("adm_discharge").isNotNull()))
    return closed.select("adm_no", whole_days(elapsed_seconds("adm_date_time", "adm_discharge")).alias("whole_days"))


def round_value(spark: SparkSession, location: str) -> DataFrame:
    """Mean patient charge per procedure minus its standard cost, rounded to
    cents half away from zero after subtracting."""
    t = Tables(spark, location)
    per_proc = (distinct_charges(t.adm_prc).groupBy("proc_code")
                .agg(F.sum("adprc_pat_cost").alias("_t"), F.count("adprc_pat_cost").alias("_n")))
    return (per_proc.join(t.proc_catalog.select("proc_code", "proc_std_cost"), "proc_code")
            .select("proc_code", mean_minus(F.col("_t"), F.col("_n"), F.col("proc_std_cost"))
                    .cast("decimal(10,2)").alias("differential")))


def decimal_arithmetic(spark: SparkSession, location: str) -> DataFrame:
    """Charge totals and price-band bounds in exact decimals."""
    t = Tables(spark, location)
    priced = distinct_charges(t.adm_prc).join(t.proc_catalog.select("proc_code", "proc_std_cost"), "proc_code")
    return priced.select("adprc_no", "proc_code", charge_total().alias("total_cost"),
                         (F.col("proc_std_cost") * dec("0.8")).alias("lower_bound"),
                         (F.col("proc_std_cost") * dec("1.2")).alias("upper_bound"))


def null_placeholder_text(spark: SparkSession, location: str) -> DataFrame:
    """Item uses with ``---`` for a missing quantity."""
    uses = Tables(spark, location).item_treatment
    return uses.select("adprc_no", "item_code", null_placeholder(number_to_text("it_qty_used")).alias("quantity"))


def conditional_value(spark: SparkSession, location: str) -> DataFrame:
    """Each stay's bill by cases: the admin fee alone without charges, else the
    fee plus the summed charges."""
    t = Tables(spark, location)
    per_stay = rules.latest_and_total(t.adm_prc).select("adm_no", "charged")
    stays = distinct_stays(t.admission).select("adm_no").join(per_stay, "adm_no", "left")
    fee = dec(rules.ADMIN_FEE)
    bill = F.when(F.col("charged").isNull(), fee).otherwise(fee + F.col("charged"))
    return stays.select("adm_no", bill.cast("decimal(14,2)").alias("bill"))
