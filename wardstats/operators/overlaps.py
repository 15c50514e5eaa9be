"""Procedures of one patient that overlap in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.times import wall_seconds
from wardstats.operators.reports import distinct_charges, distinct_stays

SLOT_SECONDS = 3600


def _slot(second: Column) -> Column:
    return F.floor(second / SLOT_SECONDS)


def overlapping_procedures(adm_prc: DataFrame, admission: DataFrame, proc_catalog: DataFrame) -> DataFrame:
    """Pairs of charges of one patient whose standard durations share time.

    Charges are listed in every hour that they touch and numbered by start within it.  A pair meets in the hour
    in which the later one starts, so it is found once and a patient with very many charges is spread over the
    hours.  Both charges of a pair come from the same numbered list, which is shuffled once."""
    stays = distinct_stays(admission.where(F.col("patient_id").isNotNull())).select("adm_no", "patient_id")
    start = wall_seconds("adprc_date_time")
    end = start + F.col("proc_time") * 60
    # Charges alike in all of these columns are interchangeable: either may come first.
    order = ["adprc_date_time", "adprc_no", "proc_time"]
    listed = (distinct_charges(adm_prc)
              .join(F.broadcast(proc_catalog.select("proc_code", "proc_time").where(F.col("proc_time") > 0)), "proc_code")
              .join(stays, "adm_no")
              .select("patient_id", *order, F.explode(F.sequence(_slot(start), _slot(end - 1))).alias("slot"))
              .withColumn("place", F.row_number().over(Window.partitionBy("patient_id", "slot").orderBy(*order))))
    first = listed.select("patient_id", "slot", F.col("place").alias("first_place"), F.col("adprc_no").alias("first_adprc_no"),
                          F.col("adprc_date_time").alias("first_start"), end.alias("first_end"))
    second = listed.where(_slot(start) == F.col("slot")).select(
        "patient_id", "slot", F.col("place").alias("second_place"), F.col("adprc_no").alias("second_adprc_no"),
        F.col("adprc_date_time").alias("second_start"), start.alias("start"), end.alias("second_end"))
    shared = F.least("first_end", "second_end") - F.col("start")
    return (first.join(second, ["patient_id", "slot"])
            .where((F.col("first_place") < F.col("second_place")) & (F.col("start") < F.col("first_end")))
            .select("patient_id", "first_adprc_no", "first_start", "second_adprc_no", "second_start",
                    F.floor(shared / 60).cast("long").alias("overlap_minutes")))
