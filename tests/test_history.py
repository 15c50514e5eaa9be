"""A history extended by later events equals one written in a single run, and tells past states."""

from pyspark.sql import functions as F

from tests.compare import same_rows
from wardstats.plans.history import stay_history
from wardstats.session import new_run_dir
from wardstats.sources.tables import Tables


def _until(spark, location, folder, share):
    """The tables of ``location`` with the discharge feed as it stood after ``share`` of its time."""
    t = Tables(spark, location)
    t.admission.write.parquet(f"{folder}/admission.parquet")
    t.adm_prc.write.parquet(f"{folder}/adm_prc.parquet")
    moments = sorted(r[0] for r in t.discharge_feed.select("received_at").collect())
    t.discharge_feed.where(F.col("received_at") <= F.lit(moments[int(len(moments) * share)]).cast("timestamp_ntz")).write.parquet(
        f"{folder}/discharge_feed.parquet")
    return folder


def test_extending_gives_the_whole_history(spark, odd, tmp_path):
    runs = [new_run_dir(spark, "history-test") for _ in range(4)]
    stay_history(spark, _until(spark, odd, str(tmp_path / "a"), 0.3), run_dir=runs[0])
    stay_history(spark, _until(spark, odd, str(tmp_path / "b"), 0.7), run_dir=runs[1], extends=runs[0])
    extended = stay_history(spark, odd, run_dir=runs[2], extends=runs[1])
    whole = stay_history(spark, odd).collect()
    ok, why = same_rows(extended.collect(), whole)
    assert ok, why
    assert max(r.version for r in whole) > 2
    again = stay_history(spark, odd, run_dir=runs[3], extends=runs[2])  # the same events once more change nothing
    assert same_rows(again.collect(), whole)[0]
