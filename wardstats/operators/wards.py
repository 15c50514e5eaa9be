"""Beds in use and revenue per ward."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.money import charge_total, dec
from wardstats.functions.times import SECONDS_PER_DAY, month_text, wall_seconds
from wardstats.operators.reports import distinct_charges


def bed_occupancy_by_ward(ward: DataFrame, bed_stay: DataFrame) -> DataFrame:
    """Patients in beds, the busiest moment and the share of bed time used, per ward and day.

    A bed stay is never expanded into its days.  It becomes two changes, one
    patient more and one fewer, which are added up per ward and moment; running
    sums over days and over the moments of a day give the rest.  Their size
    depends on the calendar, not on the number of bed stays.
    """
    wards = ward.select("ward_id", "ward_name", "ward_beds").distinct()
    stays = (bed_stay.distinct().join(F.broadcast(wards.select("ward_id").distinct()), "ward_id", "left_semi")
             .where(F.col("left_at").isNull() | (F.col("left_at") > F.col("entered_at"))))
    changes = (stays.select("ward_id", F.inline(F.array(
        F.struct(F.col("entered_at").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("left_at").alias("at"), F.lit(-1).alias("step")))))
        .where(F.col("at").isNotNull()))
    moments = (changes.groupBy("ward_id", "at")
               .agg(F.sum("step").alias("step"), F.count(F.when(F.col("step") > 0, 1)).alias("entered"))
               .select("ward_id", F.to_date("at").alias("day"), F.pmod(wall_seconds("at"), F.lit(SECONDS_PER_DAY)).alias("second"),
                       "step", "entered"))
    span = stays.agg(F.min(F.to_date("entered_at")).alias("lo"), F.max(F.to_date("entered_at")).alias("hi"))
    calendar = (wards.crossJoin(F.broadcast(span)).where(F.col("lo").isNotNull())
                .select("ward_id", "ward_name", "ward_beds", F.explode(F.sequence("lo", "hi")).alias("day")))
    # Midnight is a moment of every day, also when nobody moves then.
    midnights = calendar.select("ward_id", "day", F.lit(0).cast("long").alias("second"), F.lit(0).cast("long").alias("step"),
                                F.lit(0).cast("long").alias("entered"))
    within = Window.partitionBy("ward_id", "day").orderBy("second")
    per_day = (moments.unionByName(midnights).withColumn("so_far", F.sum("step").over(within))
               .groupBy("ward_id", "day")
               .agg(F.sum("step").alias("step"), F.max("so_far").alias("highest"),
                    F.sum(F.when(F.col("second") == 0, F.col("step"))).alias("at_midnight"),
                    F.sum(F.when(F.col("second") > 0, F.col("entered")).otherwise(0)).alias("entered_later"),
                    F.sum(F.col("step") * (F.lit(SECONDS_PER_DAY) - F.col("second"))).alias("seconds")))
    before = F.coalesce(F.sum("step").over(Window.partitionBy("ward_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    days = per_day.withColumn("before", before)
    used = F.col("before") * SECONDS_PER_DAY + F.col("seconds")
    return calendar.join(days, ["ward_id", "day"]).select(
        "ward_id", "day", "ward_name", "ward_beds",
        (F.col("before") + F.col("at_midnight") + F.col("entered_later")).cast("long").alias("in_beds"),
        (F.col("before") + F.col("highest")).cast("long").alias("peak"),
        F.try_divide(used.cast("double"), F.col("ward_beds").cast("double") * SECONDS_PER_DAY).alias("occupancy"))


def revenue_by_ward(adm_prc: DataFrame, bed_stay: DataFrame, ward: DataFrame) -> DataFrame:
    """Charges and their total per month and ward where the patient lay at the time of the procedure.

    Charges are first added up per stay and moment.  Moments and bed stays then meet by stay and day, so a
    stay with very many of both is spread over its days.  Of several beds that fit, the one entered last
    counts, then the lowest ward; charges without a bed go to a null ward."""
    moments = (distinct_charges(adm_prc).groupBy("adm_no", F.col("adprc_date_time").alias("at"))
               .agg(F.count(F.lit(1)).alias("charges"), F.sum(charge_total()).alias("revenue")))
    # A bed is listed for each of its days up to the stay's last charge; later days have nothing to book.
    last = adm_prc.groupBy("adm_no").agg(F.max("adprc_date_time").alias("last_charge"))
    beds = (bed_stay.where(F.col("left_at").isNull() | (F.col("left_at") > F.col("entered_at")))
            .select("adm_no", "ward_id", "entered_at", "left_at").distinct()
            .join(last, "adm_no").where(F.col("entered_at") <= F.col("last_charge"))
            .select("adm_no", "ward_id", "entered_at", "left_at", F.explode(F.sequence(
                F.to_date("entered_at"), F.to_date(F.least("left_at", "last_charge")))).alias("day")))
    fits = ((F.col("entered_at") <= F.col("at")) & (F.col("left_at").isNull() | (F.col("left_at") > F.col("at"))))
    bed = F.when(F.col("entered_at").isNotNull(), F.struct("entered_at", (-F.col("ward_id")).alias("order"), "ward_id"))
    booked = (moments.withColumn("day", F.to_date("at")).join(beds.where(F.col("ward_id").isNotNull()), ["adm_no", "day"], "left")
              .groupBy("adm_no", "at", "charges", "revenue").agg(F.max(F.when(fits, bed)).alias("bed")))
    names = ward.groupBy("ward_id").agg(F.min("ward_name").alias("ward_name"))
    return (booked.groupBy(F.col("bed.ward_id").alias("ward_id"), month_text("at").alias("month"))
            .agg(F.sum("charges").alias("charges"), F.coalesce(F.sum("revenue"), dec("0.00")).cast("decimal(20,2)").alias("revenue"))
            .join(names, "ward_id", "left").select("ward_id", "month", "ward_name", "charges", "revenue"))
