"""Itemised invoices, numbered and summed along one global order.

A stay with very many charges would be one huge task in a window partitioned
by stay.  Lines are range-sorted instead, which splits such a stay over
several partitions; lines are numbered within a partition, and what a stay
brings along from earlier partitions comes from one summary row per partition.
The fee line comes first in its stay and tells the lines after it whose stay
it is, so charges need not be joined to the stays.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, dec
from wardstats.operators.reports import distinct_charges, distinct_stays
from wardstats.operators.rules import ADMIN_FEE
from wardstats.session import shared_dir

LINE_ORDER = ("adprc_date_time", "adprc_no", "proc_code", "adprc_pat_cost", "adprc_items_cost")


def _in_order() -> list[Column]:
    """The order of a stay's lines: the fee, then its charges."""
    return [F.desc("fee"), *[F.asc_nulls_last(c) for c in LINE_ORDER]]


def invoice_lines(admission: DataFrame, adm_prc: DataFrame) -> DataFrame:
    """One line for the admin fee of every discharged stay (``fee`` true), with its patient, and one for
    every charge of any stay."""
    closed = distinct_stays(admission.where(F.col("adm_discharge").isNotNull())).select("adm_no", "patient_id")
    charges = distinct_charges(adm_prc.where(F.col("adm_no").isNotNull())).withColumn("fee", F.lit(False))
    return charges.unionByName(closed.withColumn("fee", F.lit(True)), allowMissingColumns=True)


def _brought_along(lines: DataFrame) -> DataFrame:
    """Per partition but the first, what its first stay brings from earlier partitions, if it began there."""
    last = F.broadcast(lines.groupBy("part").agg(F.max("adm_no").alias("adm_no")))
    stays = (lines.join(last, ["part", "adm_no"]).groupBy("part", "adm_no")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"), F.max("fee").alias("fee"),
                  F.max("patient_id").alias("patient_id")))
    same = Window.partitionBy("adm_no").orderBy("part")
    return (stays.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "adm_no",
                         F.sum("n").over(same).alias("lines_before"), F.sum("amount").over(same).alias("amount_before"),
                         F.max("fee").over(same).alias("fee_before"), F.max("patient_id").over(same).alias("patient_before"))
            .where(F.col("part").isNotNull()))


def stay_invoices(admission: DataFrame, adm_prc: DataFrame, proc_catalog: DataFrame,
                  admin_fee: Decimal = ADMIN_FEE) -> DataFrame:
    """Invoice lines of every discharged stay with their numbers and running balance."""
    lines = invoice_lines(admission, adm_prc)
    shared_dir(lines.sparkSession)
    # Checkpointed, so that a line keeps its partition if tasks run again.
    lines = lines.orderBy("adm_no", *_in_order()).withColumn("part", F.spark_partition_id()).checkpoint(eager=True)
    amount = F.when(F.col("fee"), dec(admin_fee)).otherwise(charge_total()).cast("decimal(8,2)")
    brought = F.broadcast(_brought_along(lines.withColumn("amount", amount)))
    so_far = Window.partitionBy("part", "adm_no").orderBy(*_in_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = F.row_number().over(so_far) + F.coalesce(F.col("lines_before"), F.lit(0))
    balance = F.coalesce(F.sum("amount").over(so_far), dec("0.00")) + F.coalesce(F.col("amount_before"), dec("0.00"))
    names = F.broadcast(proc_catalog.select("proc_code", F.col("proc_name").alias("description")))
    # Dealt by ranges, the lines keep their order: numbering and the sorted result share this one shuffle.
    return (lines.repartitionByRange("part", "adm_no").withColumn("amount", amount).join(brought, ["part", "adm_no"], "left")
            .withColumns({"line_no": number.cast("int"), "balance": balance.cast("decimal(14,2)"),
                          "discharged": F.max("fee").over(so_far) | F.coalesce("fee_before", F.lit(False)),
                          "patient_id": F.coalesce(F.max("patient_id").over(so_far), "patient_before")})
            .where("discharged")
            .join(names, "proc_code", "left")
            .orderBy("part", "adm_no", *_in_order())
            .select("adm_no", "line_no", "patient_id", "adprc_no", "adprc_date_time",
                    F.when(F.col("fee"), "Admin fee").otherwise(F.col("description")).alias("description"),
                    F.col("adprc_pat_cost").alias("patient_cost"), F.col("adprc_items_cost").alias("items_cost"), "amount",
                    "balance"))
