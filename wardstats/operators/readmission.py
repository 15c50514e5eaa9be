"""How likely a patient is to be back within 30 days of a discharge.

A logistic regression on what is known at the discharge: the stay itself and the patient's earlier stays.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstats.functions.times import add_seconds, elapsed_seconds
from wardstats.operators.models import STAY_FEATURES, stay_features
from wardstats.operators.sequence import READMISSION_SECONDS, ordered_stays, with_previous_stay

HISTORY_FEATURES = ["log_earlier_stays", "log_stays_a_year", "is_readmission", "log_days_since_last", "has_last"]
LEAST_RISK = 1e-6
YEAR_SECONDS = 365.25 * 86400


def discharges(admission: DataFrame, latest: datetime) -> DataFrame:
    """Every discharged stay with a patient, what came before it, and ``readmitted``: whether the patient's next
    stay began within 30 days, null where ``latest``, the end of the records, comes too soon to tell."""
    linked = with_previous_stay(ordered_stays(admission)).checkpoint()
    followed = linked.where("continues").select(F.col("prev_adm_no").alias("adm_no"), F.lit(True).alias("followed"))
    first = linked.groupBy("patient_id").agg(F.min("_idx").alias("first_idx"), F.min("adm_date_time").alias("first_admission"))
    earlier = F.col("_idx") - F.col("first_idx")
    # The year added keeps the rate of patients first seen lately from running away.
    years = elapsed_seconds("first_admission", "adm_date_time") / F.lit(YEAR_SECONDS) + 1
    known = F.col("adm_discharge") >= F.col("adm_date_time")  # otherwise earlier stays may lie after this discharge
    has_last = known & F.col("prev_discharge").isNotNull() & (F.col("gap_seconds") >= 0)
    seen = add_seconds("adm_discharge", F.lit(READMISSION_SECONDS)) <= F.lit(latest).cast("timestamp_ntz")
    return (linked.where(F.col("adm_discharge").isNotNull()).join(first, "patient_id").join(followed, "adm_no", "left")
            .select("adm_no", "patient_id", "adm_date_time", "adm_discharge",
                    F.when(seen, F.coalesce("followed", F.lit(False))).alias("readmitted"),
                    F.when(known, F.log1p(earlier)).otherwise(0.0).alias("log_earlier_stays"),
                    F.when(known, F.log1p(earlier / years)).otherwise(0.0).alias("log_stays_a_year"),
                    F.when(known & F.col("continues"), 1.0).otherwise(0.0).alias("is_readmission"),
                    F.when(has_last, F.log1p(F.col("gap_seconds") / 86400.0)).otherwise(0.0).alias("log_days_since_last"),
                    has_last.cast("double").alias("has_last")))


def predict_readmission(admission: DataFrame, adm_prc: DataFrame, patient: DataFrame, proc_catalog: DataFrame,
                        latest: datetime, cutoff: datetime) -> DataFrame:
    """``risk`` of a readmission for every stay discharged after ``cutoff``, learned from those discharged at
    least 30 days before it.  Without examples of both outcomes, every risk is their smoothed share."""
    stays = discharges(admission, latest)
    at_discharge = stay_features(stays.withColumn("seen_at", F.col("adm_discharge")), adm_prc, patient, proc_catalog)
    rows = stays.join(at_discharge.select("adm_no", *STAY_FEATURES), "adm_no").checkpoint()
    start = F.lit(cutoff).cast("timestamp_ntz")
    examples = (rows.where(add_seconds("adm_discharge", F.lit(READMISSION_SECONDS)) <= start)
                .withColumn("label", F.col("readmitted").cast("double")))
    n, back = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    asked = rows.where(F.col("adm_discharge") > start)
    risk = F.lit((back + 0.5) / (n + 1))
    if 0 < back < n:
        model = Pipeline(stages=[VectorAssembler(inputCols=STAY_FEATURES + HISTORY_FEATURES, outputCol="features"),
                                 LogisticRegression(regParam=0.001)]).fit(examples)
        asked, risk = model.transform(asked), vector_to_array("probability")[1]
    return asked.select("adm_no", "patient_id", "adm_discharge", "readmitted",
                        F.greatest(F.lit(LEAST_RISK), F.least(F.lit(1 - LEAST_RISK), risk)).alias("risk"))
