"""Business rules on charges and stays, applied to whole tables at once.

Each check returns its input rows plus ``error_code`` and ``error_reason``
(both null when the row passes).  Rules are evaluated set-at-a-time: one
aggregate and one join per batch, not one lookup per row.

* Price band: a patient cost must lie within 20% of the procedure's standard
  cost; the bounds themselves pass (code -20000 above or below).
* Discharge: a discharge may not be earlier than the admission (-20000) nor
  than the stay's latest procedure start (-20001).
* Bill: a stay's total is a flat admin fee plus the patient and item costs of
  all its procedures.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, dec

BAND_CODE = -20000
BEFORE_ADMISSION_CODE = -20000
BEFORE_LAST_PROCEDURE_CODE = -20001
ADMIN_FEE = Decimal("50.00")
BAND_TOLERANCE = Decimal("0.20")


def catalog_lookup(catalog: DataFrame) -> DataFrame:
    """One row per ``proc_code``: how many catalog rows hold it, and the standard
    cost when exactly one does.  Small and bounded by the price list."""
    return (catalog.groupBy("proc_code")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.max("proc_std_cost").alias("_max_cost"))
            .select("proc_code", "matches",
                    F.when(F.col("matches") == 1, F.col("_max_cost")).alias("proc_std_cost")))


def lookup_reason(matches: Column) -> Column:
    """``lookup_missing`` for no match, ``lookup_ambiguous`` for several."""
    return (F.when(matches.isNull() | (matches == 0), F.lit("lookup_missing"))
            .when(matches > 1, F.lit("lookup_ambiguous")))


def band_reason(cost: Column, std_cost: Column, tolerance: Decimal = BAND_TOLERANCE) -> Column:
    """``above_band`` / ``below_band`` compared exactly; bounds and nulls pass."""
    upper = std_cost * dec(Decimal(1) + tolerance)
    lower = std_cost * dec(Decimal(1) - tolerance)
    return (F.when(cost > upper, F.lit("above_band"))
            .when(cost < lower, F.lit("below_band")))


def band_code(reason: Column) -> Column:
    return F.when(reason.isin("above_band", "below_band"), F.lit(BAND_CODE)).cast("int")


def price_band_check(charges: DataFrame, catalog: DataFrame,
                     tolerance: Decimal = BAND_TOLERANCE,
                     cost_column: str = "adprc_pat_cost") -> DataFrame:
    """Charges with ``proc_std_cost``, ``error_code`` and ``error_reason``.

    A charge whose procedure is missing from the catalog (or held twice) fails
    the lookup before the band is tested.  The catalog side is the fixed-size
    price list, so the join does not shuffle the charges.
    """
    looked = required_lookup(charges, catalog, "proc_code", ["proc_std_cost"])
    reason = F.coalesce(F.col("lookup_reason"),
                        band_reason(F.col(cost_column), F.col("proc_std_cost"), tolerance))
    return (looked.withColumn("error_reason", reason)
            .withColumn("error_code", band_code(F.col("error_reason")))
            .drop("matches", "lookup_reason"))


def latest_and_total(charges: DataFrame) -> DataFrame:
    """Per stay: latest procedure start, number of distinct charges, and the sum
    of patient plus item costs (charges whose total is null are skipped).

    Repeats are dropped first (sums count each distinct charge once); both
    steps combine map-side, so a stay with very many charges is not a hot spot.
    """
    return (charges.select("adprc_no", "adprc_date_time", "adprc_pat_cost",
                           "adprc_items_cost", "adm_no", "proc_code").distinct()
            .groupBy("adm_no")
            .agg(F.max("adprc_date_time").alias("latest_procedure"),
                 F.count(F.lit(1)).alias("charges"),
                 F.sum(charge_total()).alias("charged")))


def discharge_reason(discharge: Column, admitted: Column, latest: Column) -> Column:
    """The first failing discharge test, in the rule's order."""
    return (F.when(discharge < admitted, F.lit("before_admission"))
            .when(discharge < latest, F.lit("before_last_procedure")))


def discharge_code(reason: Column) -> Column:
    return (F.when(reason == "before_admission", F.lit(BEFORE_ADMISSION_CODE))
            .when(reason == "before_last_procedure", F.lit(BEFORE_LAST_PROCEDURE_CODE))
            .cast("int"))


def discharge_after_admission(admissions: DataFrame) -> DataFrame:
    reason = F.when(F.col("adm_discharge") < F.col("adm_date_time"), F.lit("before_admission"))
    return (admissions.withColumn("error_code", discharge_code(reason))
            .withColumn("error_reason", reason))


def discharge_after_last_procedure(admissions: DataFrame, charges: DataFrame) -> DataFrame:
    """Stays with ``latest_procedure`` and the -20001 check.  Only the latest
    start is needed, and ``max`` ignores repeats, so charges are not deduplicated."""
    latest = charges.groupBy("adm_no").agg(F.max("adprc_date_time").alias("latest_procedure"))
    reason = F.when(F.col("adm_discharge") < F.col("latest_procedure"), F.lit("before_last_procedure"))
    return (admissions.join(latest, "adm_no", "left")
            .withColumn("error_code", discharge_code(reason))
            .withColumn("error_reason", reason))


def bill(charged: Column, admin_fee: Decimal = ADMIN_FEE) -> Column:
    """The admin fee plus the summed charges (the fee alone when there are none)."""
    return dec(admin_fee) + F.coalesce(charged, dec("0.00"))


def admission_total_cost(admissions: DataFrame, charges: DataFrame,
                         admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Stays with ``charges`` and the recomputed ``adm_total_cost``."""
    sums = latest_and_total(charges).select("adm_no", "charges", "charged")
    return (admissions.join(sums, "adm_no", "left")
            .withColumn("charges", F.coalesce(F.col("charges"), F.lit(0)).cast("long"))
            .withColumn("adm_total_cost", bill(F.col("charged"), admin_fee).cast("decimal(14,2)"))
            .drop("charged"))


def settle(admissions: DataFrame, per_stay: DataFrame, admin_fee: Decimal = ADMIN_FEE,
           max_total: Decimal | None = Decimal("999999.99")) -> DataFrame:
    """The whole discharge rule on candidate stay rows.

    ``per_stay`` is :func:`latest_and_total` output.  Tests run in order (before
    admission, before the latest procedure, then, unless ``max_total`` is None,
    a bill too large for the stored column); the first failure wins and a
    rejected row gets no new total.
    """
    joined = admissions.join(per_stay, "adm_no", "left")
    total = bill(F.col("charged"), admin_fee)
    reason = discharge_reason(F.col("adm_discharge"), F.col("adm_date_time"), F.col("latest_procedure"))
    if max_total is not None:
        reason = F.coalesce(reason, F.when(total > dec(max_total), F.lit("total_overflow")))
    return (joined.withColumn("error_reason", reason)
            .withColumn("error_code", discharge_code(F.col("error_reason")))
            .withColumn("adm_total_cost",
                        F.when(F.col("error_reason").isNull(), total.try_cast("decimal(8,2)"))
                        .otherwise(F.col("adm_total_cost")))
            .drop("latest_procedure", "charges", "charged"))


def required_lookup(rows: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Each row with ``columns`` fetched from the one ``dim`` row holding its key.

    ``matches`` counts the dimension rows with that key; when it is not exactly
    one the fetched columns are null and ``lookup_reason`` says why.  The
    dimension is grouped by key first, so input rows are never multiplied.
    """
    grouped = dim.groupBy(key).agg(F.count(F.lit(1)).alias("matches"),
                                   *[F.max(c).alias(c) for c in columns])
    single = grouped.select(key, "matches", *[F.when(F.col("matches") == 1, F.col(c)).alias(c) for c in columns])
    return (rows.join(single, key, "left")
            .withColumn("matches", F.coalesce(F.col("matches"), F.lit(0)).cast("long"))
            .withColumn("lookup_reason", lookup_reason(F.col("matches"))))


def split_rejects(checked: DataFrame, mode: str = "quarantine") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` by ``error_reason``.

    ``strict`` refuses the whole batch when any row fails, like one multi-row
    statement; the check runs an action, so call it before writing.
    ``quarantine`` keeps the good rows, like a run of single-row statements.
    """
    rejected = checked.where(F.col("error_reason").isNotNull())
    accepted = checked.where(F.col("error_reason").isNull()).drop("error_code", "error_reason")
    enforce_mode(rejected, mode)
    return accepted, rejected


def enforce_mode(rejected: DataFrame, mode: str) -> None:
    """In ``strict`` mode, fail when ``rejected`` holds any row (one action that
    stops at the first row found); ``quarantine`` accepts the rest."""
    if mode == "strict":
        first = rejected.select("error_reason").first()
        if first is not None:
            raise ValueError(f"batch refused: {first['error_reason']}")
    elif mode != "quarantine":
        raise ValueError(f"unknown mode {mode!r}")
