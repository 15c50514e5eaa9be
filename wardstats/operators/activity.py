"""Activity analytics over stays: census, workload, readmissions, episodes,
specialities and doctors sharing patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstats.functions.times import month_text
from wardstats.operators import sequence
from wardstats.operators.reports import distinct_stays

def daily_census(admission: DataFrame) -> DataFrame:
    """Stays in hospital, admitted and discharged per calendar day.

    Stays are reduced to per-day admission and discharge counts (map-side
    combined), and occupancy is a running sum over the day calendar:
    in hospital on ``d`` = admitted on or before ``d`` minus discharged before
    ``d``.  No stay is expanded into its days, so a long open stay costs one row.
    The calendar (one row per day between the first and last admission) is the
    only part that is ordered globally, and its size depends on the date span,
    not on the number of stays.
    """
    stays = (distinct_stays(
        admission.where(F.col("adm_discharge").isNull() | (F.col("adm_discharge") >= F.col("adm_date_time"))))
             .select(F.to_date("adm_date_time").alias("a_day"), F.to_date("adm_discharge").alias("d_day")))
    admitted = stays.groupBy(F.col("a_day").alias("day")).agg(F.count(F.lit(1)).alias("admitted"))
    discharged = (stays.where(F.col("d_day").isNotNull()).groupBy(F.col("d_day").alias("day"))
                  .agg(F.count(F.lit(1)).alias("discharged")))
    bounds = stays.agg(F.min("a_day").alias("lo"), F.max("a_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    days = (calendar.join(admitted, "day", "left").join(discharged, "day", "left")
            .fillna(0, ["admitted", "discharged"]))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Discharges before the first admission day cannot happen (discharge >= admission).
    return (days.withColumn("in_hospital",
                            F.sum("admitted").over(running) - F.sum("discharged").over(running)
                            + F.col("discharged"))
            .select("day", F.col("in_hospital").cast("long").alias("in_hospital"),
                    F.col("admitted").cast("long").alias("admitted"),
                    F.col("discharged").cast("long").alias("discharged")))


def doctor_workload(admission: DataFrame) -> DataFrame:
    stays = (distinct_stays(admission.where(F.col("doctor_id").isNotNull()))
             .withColumn("month", month_text("adm_date_time")))
    return (stays.groupBy("doctor_id", "month")
            .agg(F.count(F.lit(1)).alias("admissions"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.sum(F.when(F.col("adm_discharge").isNull(), 1).otherwise(0)).cast("long").alias("open_stays")))


def readmissions_within_30_days(admission: DataFrame) -> DataFrame:
    """Stays starting at most 30 days after the same patient's previous
    discharge, found by a skew-safe ordered scan (see ``sequence``)."""
    linked = sequence.with_previous_stay(sequence.ordered_stays(admission))
    return (linked.where("continues")
            .select("adm_no", "patient_id", "prev_adm_no",
                    (F.col("gap_seconds") / F.lit(3600.0)).cast("double").alias("gap_hours")))


def readmission_episodes(admission: DataFrame) -> DataFrame:
    """Stays chained into episodes: a stay continuing from the previous one within
    30 days joins its episode.  ``episode_id`` is the first stay's number and
    ``episode_seq`` the position in the episode; chains of any length, and
    patients with any number of stays, work without a per-patient task."""
    linked = sequence.with_previous_stay(sequence.ordered_stays(admission))
    return sequence.with_episodes(linked).select("adm_no", "patient_id", "episode_id", "episode_seq")


def speciality_admissions(admission: DataFrame, doctor_speciality: DataFrame, speciality: DataFrame) -> DataFrame:
    """Stays per speciality of their doctor.  Stays are counted per doctor
    first, so only one row per doctor meets the (small) speciality bridge."""
    per_doctor = (distinct_stays(admission.where(F.col("doctor_id").isNotNull()))
                  .groupBy("doctor_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = doctor_speciality.select("doctor_id", "spec_code").distinct()
    return (per_doctor.join(pairs, "doctor_id", "inner")
            .join(speciality.select("spec_code", "spec_description"), "spec_code", "inner")
            .groupBy("spec_code", "spec_description")
            .agg(F.sum("n").cast("long").alias("admissions"), F.count(F.lit(1)).alias("doctors")))


def doctor_links(admission: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(doctors, links)``: every doctor with a stay of a known patient, and
    undirected doctor-to-doctor links that keep the "shares a patient"
    connectivity.

    A patient with doctors ``d1 < d2 < ... < dk`` contributes the star
    ``d1 - di``, not every pair, so a patient seen by many doctors costs
    ``k`` links rather than ``k * k``.
    """
    pairs = (admission.where(F.col("doctor_id").isNotNull() & F.col("patient_id").isNotNull())
             .select("patient_id", "doctor_id").distinct())
    doctors = pairs.select("doctor_id").distinct()
    hub = pairs.groupBy("patient_id").agg(F.min("doctor_id").alias("hub"))
    star = (pairs.join(hub, "patient_id").where(F.col("doctor_id") != F.col("hub"))
            .select(F.col("hub").alias("a"), F.col("doctor_id").alias("b")).distinct())
    links = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return doctors, links


def connected_components(nodes: DataFrame, links: DataFrame, checkpoint_every: int = 1) -> DataFrame:
    """``(node, label)`` with each component labelled by its smallest node.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which
    shortens long chains by half per round; rounds repeat until no label
    changes.  The label table (one row per node) is checkpointed to the
    session's checkpoint folder every ``checkpoint_every`` rounds, so lineage
    stays short however many rounds are needed.  It is rebalanced before, as
    the number of its partitions would otherwise grow with every round.
    """
    links = links.hint("rebalance").checkpoint(eager=True)
    labels = nodes.select(F.col(nodes.columns[0]).alias("node"), F.col(nodes.columns[0]).alias("label"))
    rounds = 0
    while True:
        offered = links.join(labels, links["a"] == labels["node"]).select(F.col("b").alias("node"), "label")
        hooked = labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("_up"))
        new = (hooked.join(jump, "label", "left")
               .select("node", F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label")))
        rounds += 1
        if rounds % checkpoint_every == 0:
            new = new.hint("rebalance").checkpoint(eager=True)
        changed = (new.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")))
        if changed.isEmpty():
            return new
        labels = new


def doctor_patient_clusters(admission: DataFrame) -> DataFrame:
    """Doctors grouped into clusters connected by shared patients, with the
    cluster's smallest doctor id and its size."""
    doctors, links = doctor_links(admission)
    components = connected_components(doctors, links)
    sizes = components.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "label")
            .select(F.col("node").alias("doctor_id"), F.col("label").alias("cluster_id"), "size"))
