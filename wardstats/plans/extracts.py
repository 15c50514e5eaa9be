"""Jobs that write tables for readers outside the hospital."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from wardstats.operators import extracts
from wardstats.session import new_run_dir
from wardstats.sources.sinks import write_table
from wardstats.sources.tables import Tables


def research_extract(spark: SparkSession, location: str, k: int = 5, key: bytes | None = None) -> DataFrame:
    """Write the stays with their procedures for researchers, at least ``k`` patients alike in age and month.

    Without a ``key`` a new one is drawn and forgotten, so nobody can trace the patients back or match them with
    another extract.  Give the same secret key again to let extracts be matched.  The rows are written in the order
    of their tokens, which tells nothing of the stored tables' order."""
    t = Tables(spark, location)
    rows = extracts.research_extract(t.admission, t.patient, t.adm_prc, key or secrets.token_bytes(32), k)
    return write_table(rows.sort("patient_token", "admitted_month", "stay_days", "procedures"),
                       f"{new_run_dir(spark, 'research_extract')}/tables/research_extract.parquet")
