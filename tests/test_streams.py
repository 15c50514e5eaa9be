"""Streams resume after a stop: feed files arrive in two rounds, the second run
reuses the first run's checkpoint, and the final result equals one batch over
the whole feed."""

import os
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from tests.compare import same_rows
from tests.conftest import duck
from wardstats.plans import reference_sql
from wardstats.sources.tables import CHARGE_FEED, Tables
from wardstats.streaming import feeds as streams
from wardstats.streaming.copies import merged_ranges


def _split(location, name, folder, parts=4):
    """Write the feed as ``parts`` files, interleaved so that re-delivered copies
    tend to land in different files."""
    table = pq.read_table(os.path.join(location, f"{name}.parquet"))
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.take(list(range(i, table.num_rows, parts))), path)
        files.append(path)
    return files


def _two_rounds(tmp_path, location, name, start):
    staging = str(tmp_path / "staging")
    files = _split(location, name, staging)
    source = str(tmp_path / "source")
    os.makedirs(source)
    for rnd in (files[:2], files[2:]):
        for f in rnd:
            os.rename(f, os.path.join(source, os.path.basename(f)))
        query = start(source)
        query.awaitTermination()
        assert query.exception() is None


def test_dedup_resumes(spark, odd, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_rounds(tmp_path, odd, "charge_feed",
                lambda src: streams.start_feed_dedup(spark, src, sink, ckpt, max_files=1))
    rows = spark.read.parquet(sink).collect()
    ok, why = same_rows(rows, duck(odd).execute(reference_sql("stream_feed_dedup")).fetchall())
    assert ok, why


def test_charge_gate_resumes(spark, odd, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    catalog = Tables(spark, odd).proc_catalog
    _two_rounds(tmp_path, odd, "charge_feed",
                lambda src: streams.start_charge_gate(spark, src, catalog, sink, ckpt))
    rows = spark.read.parquet(sink).collect()
    ok, why = same_rows(rows, duck(odd).execute(reference_sql("stream_charge_gate")).fetchall())
    assert ok, why


def test_discharge_settlement_resumes(spark, odd, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    t = Tables(spark, odd)
    _two_rounds(tmp_path, odd, "discharge_feed",
                lambda src: streams.start_discharge_settlement(spark, src, t, sink, ckpt,
                                                               max_files=1))
    rows = streams.read_batches(spark, sink, streams.SETTLED_COLUMNS).collect()
    ok, why = same_rows(rows, duck(odd).execute(reference_sql("stream_discharge_settlement")).fetchall())
    assert ok, why


def test_hourly_volume_resumes_and_takes_late_rows(spark, odd, tmp_path):
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _two_rounds(tmp_path, odd, "charge_feed",
                lambda src: streams.start_charge_volume_by_hour(spark, src, sink, ckpt, max_files=1))
    rows = streams.current_hourly_volume(spark, sink).collect()
    ok, why = same_rows(rows, duck(odd).execute(reference_sql("stream_charge_volume_by_hour")).fetchall())
    assert ok, why


def test_seen_numbers_stay_ranges():
    rng, seen = np.random.default_rng(0), set()
    starts = ends = np.empty(0, np.int64)
    for _ in range(50):
        new = rng.integers(0, 400, 20)
        starts, ends = merged_ranges(np.append(starts, new), np.append(ends, new + 1))
        seen |= set(new.tolist())
        assert [n for a, b in zip(starts, ends, strict=True) for n in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_late_copies_are_dropped_and_every_type_survives(spark, tmp_path):
    # Made-up feed rows with numbers beyond what a double can hold, nulls and fractions of a second.
    big = 2**60
    rows = [(n, datetime(2024, 1, 1, 0, 0, 0, 123456), " insert ", big + n if n % 2 else None, "x\ny" if n % 3 else None, Decimal("1.005"), None, None, -n)
            for n in [0, 1, 2, 63, 64, 65, big, big + 1, big + 64]]
    source, sink = str(tmp_path / "source"), str(tmp_path / "sink")
    for part in (rows[:5], rows[3:], rows[::-1]):
        spark.createDataFrame(part, CHARGE_FEED.schema).write.mode("append").parquet(source)
        query = streams.start_feed_dedup(spark, source, sink, str(tmp_path / "checkpoint"))
        query.awaitTermination()
        assert query.exception() is None
    assert sorted(map(tuple, spark.read.parquet(sink).collect())) == rows
