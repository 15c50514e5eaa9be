"""Readmission chains are right when one patient's stays span many partitions."""

import random
from datetime import datetime, timedelta

import pytest

from wardstats.operators import activity, sequence
from wardstats.sources.tables import ADMISSION


def _brute_force(rows):
    by_patient = {}
    for r in rows:
        by_patient.setdefault(r[4], []).append(r)
    episodes, readmissions = {}, {}
    for stays in by_patient.values():
        stays.sort(key=lambda r: (r[1], r[0]))
        prev = None
        for r in stays:
            gap = None if prev is None or prev[2] is None else (r[1] - prev[2]).total_seconds()
            cont = gap is not None and 0 <= gap <= 30 * 86400
            if cont:
                readmissions[r[0]] = (prev[0], gap / 3600.0)
                start, seq = episodes[prev[0]][0], episodes[prev[0]][1] + 1
            else:
                start, seq = r[0], 1
            episodes[r[0]] = (start, seq)
            prev = r
    return episodes, readmissions


@pytest.fixture
def many_partitions(spark):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                           "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_hot_patient_chains(spark, many_partitions):
    # Made-up stays: patient 1 holds most of them, with long chains of readmissions.
    rnd = random.Random(5)
    rows, t, n = [], datetime(2020, 1, 1), 1
    for i in range(600):
        patient = 1 if i % 4 else rnd.randint(2, 40)
        start = t + timedelta(hours=rnd.randint(0, 20000))
        if patient == 1:
            t += timedelta(days=rnd.choice([3, 10, 45]))
            start = t
        end = None if rnd.random() < 0.1 else start + timedelta(hours=rnd.randint(1, 200))
        rows.append((n, start, end, None, patient, 1))
        n += 1
    rows.append(rows[3])  # an exact repeat
    df = spark.createDataFrame(rows, ADMISSION.schema)
    ordered = sequence.ordered_stays(df)
    spread = ordered.where("patient_id = 1").select("_pid").distinct().count()
    assert spread > 1
    episodes, readmissions = _brute_force(list(dict.fromkeys(rows)))
    got = {r.adm_no: (r.episode_id, r.episode_seq) for r in activity.readmission_episodes(df).collect()}
    assert got == episodes
    got = {r.adm_no: (r.prev_adm_no, r.gap_hours) for r in activity.readmissions_within_30_days(df).collect()}
    assert got.keys() == readmissions.keys()
    assert all(got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-9 for k, v in readmissions.items())


def test_components_of_a_long_chain(spark):
    from wardstats.operators.activity import connected_components
    # Made-up graph: a chain 1-2-...-60 plus a separate pair 100-101 and a lone node 200.
    nodes = spark.createDataFrame([(i,) for i in list(range(1, 61)) + [100, 101, 200]], "doctor_id long")
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101)]
    links = spark.createDataFrame(edges + [(b, a) for a, b in edges], "a long, b long")
    got = {r.node: r.label for r in connected_components(nodes, links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100, 200: 200}
