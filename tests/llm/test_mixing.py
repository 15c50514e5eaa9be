"""Mixes against targets shared out step by step, and schedules against numeric integration."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, sentence
from wardstats.llm import mixing


def shared_out(sizes, weights, repeats=3):
    """Every source's words, resharing what exceeds its limit until nothing does."""
    targets, still = {}, set(sizes)
    while still:
        left, total = sum(sizes.values()) - sum(targets.values()), sum(weights[s] for s in still)
        above = {s for s in still if left * weights[s] / total > repeats * sizes[s]}
        targets |= {s: repeats * sizes[s] for s in above} if above else {s: left * weights[s] / total for s in still}
        still = still - above if above else set()
    return targets


def test_sources_reach_their_targets_and_documents_their_turn(spark):
    texts = [sentence(i, 3 + i % 50) for i in range(200)]
    names = ["big"] * 120 + ["é"] * 5 + ["mid"] * 50 + [None] * 24 + ["tiny"]
    docs = documents(spark, texts).drop("source", "n").join(
        spark.createDataFrame(list(enumerate(names)), "n long, source string"), F.col("doc_id") == F.col("n"))
    schedules = [[6, 5, 4], [2, 2, 2], [0.5, 1, 1.5]]
    mixed = mixing.mix_documents(docs, schedules)
    rows, sizes = mixed.collect(), {}
    for name, text in zip(names, texts, strict=True):
        sizes[name] = sizes.get(name, 0) + len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets, taken = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}), dict.fromkeys(sizes, 0)
    for row in rows:
        name, words = names[row.id], [use.words for use in row.uses]
        assert row.target == pytest.approx(targets[name]) and row.source_size == sizes[name] and max([0, *words]) <= row.size
        taken[name] += sum(words)
    assert all(abs(taken[name] - targets[name]) <= 0.5 for name in sizes)
    assert [r.id for r in mixing.mix_documents(docs.repartition(7), schedules).collect()] == [r.id for r in rows]

    # By half time a source has used up what its schedule integrates to by then.
    uses = mixing.training_order(mixed).collect()
    assert [u.position for u in uses] == sorted(u.position for u in uses) and 0 <= uses[0].position and uses[-1].position < 1
    for i, name in enumerate(order):
        if sizes[name] > 1000:
            half = sum(u.words for u in uses if names[u.id] == name and u.position < 0.5)
            first, middle, last = schedules[i % 3]
            assert half / taken[name] == pytest.approx((first + middle) / (first + 2 * middle + last), abs=0.05)


def test_due_times_invert_the_schedule(spark):
    for weights in ([1.0, 3.0], [0.0, 2.0, 0.0], [4.0, 4.0], [1.0, 0.0, 0.0, 5.0]):
        pieces = mixing.segments(F.array(*map(F.lit, weights)))
        whole = spark.range(1).select(mixing.area(pieces)).first()[0]
        grid = np.linspace(0, 1, 100_001)
        height = np.interp(grid, np.linspace(0, 1, len(weights)), weights)
        integral = np.append(0, np.cumsum((height[1:] + height[:-1]) / 2) / 100_000)
        assert whole == pytest.approx(integral[-1], rel=1e-6)
        for row in spark.range(1, 10).select((F.col("id") / 10).alias("share"), mixing.due_time(pieces, F.col("id") / 10 * whole).alias("at")).collect():
            assert np.interp(row.at, grid, integral) == pytest.approx(row.share * whole, abs=1e-4)


def test_odd_rows_are_mixed(spark):
    docs = documents(spark, ODD_TEXTS, [None, None, *range(2, len(ODD_TEXTS) - 1), 3])
    assert mixing.mix_documents(docs, [[1]]).count() == len(ODD_TEXTS)
    assert mixing.mix_documents(docs.where("false"), [[1, 1]]).count() == 0
    silent = mixing.mix_documents(docs.where("text IS NULL"), [[1, 1]]).first()
    assert (silent.size, silent.target, silent.uses) == (0, 0.0, [])
