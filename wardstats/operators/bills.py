"""Bills kept per stay, and brought up to date from changed charges alone."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, dec
from wardstats.operators.feeds import ARRIVAL
from wardstats.operators.reports import CHARGE_COLUMNS
from wardstats.operators.rules import ADMIN_FEE, bill, latest_and_total
from wardstats.operators.table_changes import accepted_changes, refused_changes
from wardstats.sources.tables import ADM_PRC

SUM_COLUMNS = ["adm_no", "latest_procedure", "charges", "charged"]


def charge_sums(adm_prc: DataFrame) -> DataFrame:
    """Per stay: its latest procedure, its distinct charges and their total (those with a null cost count 0.00)."""
    return latest_and_total(adm_prc).select("adm_no", "latest_procedure", "charges", _money(F.col("charged")).alias("charged"))


def _money(amount: Column) -> Column:
    return F.coalesce(amount, dec("0.00")).cast("decimal(20,2)")


def charge_changes(inserts: DataFrame, updates: DataFrame) -> DataFrame:
    """What a judged feed does to the charges: rows that come (``step`` 1) and rows that go (``step`` -1).

    A correction takes away each row that it concerns and brings the corrected one.  Rows that become equal
    by it are one charge from then on."""
    accepted = accepted_changes(updates, refused_changes(updates, ADM_PRC, ARRIVAL), ADM_PRC, ARRIVAL)
    last = F.max_by(F.struct(*CHARGE_COLUMNS), F.struct(*[f"at_{c}" for c in ARRIVAL]))
    corrected = accepted.groupBy("adprc_no", "old").agg(last.alias("new"))
    return (inserts.where(F.col("error_reason").isNull()).select(*CHARGE_COLUMNS, F.lit(1).alias("step"))
            .unionByName(corrected.select("old.*").distinct().withColumn("step", F.lit(-1)))
            .unionByName(corrected.select("new.*").distinct().withColumn("step", F.lit(1))))


def merged_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """``sums`` (see :func:`charge_sums`) after ``changes``, without reading the other charges again.

    Changed charges keep their stay and time, as cost corrections do, so the latest procedure can only move on."""
    amount = F.col("step") * F.coalesce(charge_total(), dec("0.00"))
    steps = changes.groupBy("adm_no").agg(F.max("adprc_date_time").alias("latest_procedure"), F.sum("step").alias("charges"),
                                          F.sum(amount).cast("decimal(20,2)").alias("charged"))
    return (sums.select(*SUM_COLUMNS).unionByName(steps).groupBy("adm_no")
            .agg(F.max("latest_procedure").alias("latest_procedure"), F.sum("charges").alias("charges"),
                 _money(F.sum("charged")).alias("charged")))


def with_bill(sums: DataFrame, admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """``sums`` with ``adm_total_cost``, the bill of the stay."""
    return sums.withColumn("adm_total_cost", bill(F.col("charged"), admin_fee).cast("decimal(20,2)"))
