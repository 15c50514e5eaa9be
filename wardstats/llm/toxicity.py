"""Toxicity by comparing how well a toxic and an ordinary language model explain a text.

Both are Kneser-Ney models over the symbols of words.  They have their own
counts for long contexts and share those for short ones, so spellings that are rare
in both classes are explained equally well by both.

Ordinary words of one language can favour the ordinary model far more than those
of another.  Only what a word's ratio has above a floor counts, so a few toxic
words show in any language, whatever the words around them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import SYMBOL_BITS, fold, labelled_sample, raw, symbol_windows, words

ORDER = 6
SHARED = 2
DISCOUNT = 0.75
CACHED = 500_000
FLOORS = np.arange(0, 6.5, 0.5)
PADDING = 100


def word_grams(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, word)``: the symbol runs of each word, which starts and ends with a space."""
    gap = b" " * (ORDER - 1)
    codes = symbol_windows(gap + gap.join(found) + b" ", ORDER)
    ends, before = codes & 63, codes >> SYMBOL_BITS & 63
    own = (ends > 0) | (before > 0)
    return codes[own], np.repeat(np.arange(len(found)), [len(w) + 1 for w in found])


def tail(codes: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols of each code."""
    return codes & ((1 << SYMBOL_BITS * order) - 1)


@dataclass
class Level:
    """One context length: per distinct run its discounted share of the context, and per context the
    weight left for the shorter one.  The last axis is the class (ordinary, toxic)."""

    runs: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> Level:
        contexts, context = np.unique(runs >> SYMBOL_BITS, return_inverse=True)
        total, kinds = (np.array([np.bincount(context, c, len(contexts)) for c in x.T]).T for x in (counts, counts > 0))
        shares = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[context]
        return cls(runs, shares, contexts, np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0))

    def refine(self, codes: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities of the codes' last symbols, from those given by the shorter contexts."""
        if not len(self.runs):
            return shorter
        at = np.minimum(np.searchsorted(self.runs, codes), len(self.runs) - 1)
        before = np.minimum(np.searchsorted(self.contexts, codes >> SYMBOL_BITS), len(self.contexts) - 1)
        own = np.where((self.runs[at] == codes)[:, None], self.shares[at], 0.0)
        weight = np.where((self.contexts[before] == codes >> SYMBOL_BITS)[:, None], self.weights[before], 1.0)
        return own + weight * shorter


@dataclass
class ClassModels:
    """Kneser-Ney levels from one symbol to ``ORDER``; those up to ``SHARED`` hold the same counts for both classes."""

    levels: list[Level]

    @classmethod
    def fit(cls, runs: np.ndarray, counts: np.ndarray) -> ClassModels:
        """``runs``: distinct codes of ``ORDER`` symbols; ``counts``: their occurrences by class."""
        levels = []
        for order in range(ORDER, 0, -1):
            levels.append(Level.fit(runs, counts))
            shorter, to = np.unique(tail(runs, order - 1), return_inverse=True)
            seen = np.ones_like(counts) if order - 1 <= SHARED < order else counts > 0  # how many different runs continue it
            counts = np.array([np.bincount(to, c, len(shorter)) for c in seen.T]).T.reshape(len(shorter), 2)
            runs = shorter
        return cls(levels[::-1])

    def ratio(self, found: list[bytes]) -> np.ndarray:
        """The log-likelihood ratio of each word, toxic over ordinary."""
        if not found:
            return np.zeros(0)
        codes, word = word_grams(found)
        likelihood = np.full((len(codes), 2), 1 / (1 << SYMBOL_BITS))
        for order, level in enumerate(self.levels, 1):
            likelihood = level.refine(tail(codes, order), likelihood)
        logs = np.log(likelihood)
        return np.bincount(word, logs[:, 1] - logs[:, 0], len(found))


_RATIOS: dict[str, dict[bytes, float]] = {}


def evidence(models: Broadcast[ClassModels], floors: np.ndarray):
    """Column function: for each floor, what the log-likelihood ratios of a text's words have above it, per word.

    Every text counts as ``PADDING`` words longer, so that one odd word does not decide on a short text.
    """
    key = uuid4().hex

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def above(texts: pa.Array) -> pa.Array:
        if key not in _RATIOS:
            _RATIOS.clear()
        known = _RATIOS.setdefault(key, {})
        out = []
        for text in texts.to_pylist():
            found = words(text)
            try:
                ratios = np.fromiter(map(known.__getitem__, found), float, len(found))
            except KeyError:
                if len(known) > CACHED:
                    known.clear()
                new = list({w for w in found if w not in known})
                known.update(zip(new, models.value.ratio(new).tolist(), strict=True))
                ratios = np.fromiter(map(known.__getitem__, found), float, len(found))
            out.append([np.maximum(ratios - floor, 0).sum() / (len(found) + PADDING) for floor in floors])
        return pa.array(out, pa.list_(pa.float64()))
    return above


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array([list(set(words(t))) for t in texts.to_pylist()], pa.list_(pa.binary()))


def _class_models(counted: pa.Table) -> ClassModels:
    found = counted["word"].to_pylist()
    codes, word = word_grams(found) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))
    runs, run = np.unique(codes, return_inverse=True)
    counts = [np.bincount(run, counted[c].to_numpy()[word], len(runs)) for c in ("ordinary", "toxic")]
    return ClassModels.fit(runs, np.array(counts).T.reshape(len(runs), 2))


def decision(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """``(edge, f1)``: the evidence that best separates the classes by F1, halfway to the next lower
    one, and that F1.  Texts without evidence are never toxic."""
    order = np.argsort(-found, kind="stable")
    values = np.append(found[order], 0.0)
    f1 = 2 * np.cumsum(toxic[order]) / (np.arange(1, len(order) + 1) + toxic.sum())
    f1[values[:-1] == values[1:]] = 0
    best = int(np.argmax(f1)) if len(f1) else 0
    if toxic.all() or not f1[best]:
        return float("inf"), 0.0
    return float(values[best:best + 2].mean()), float(f1[best])


def score_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                   label_col: str = "toxic", per_class: int = 2500, held_out_fold: int = 0) -> DataFrame:
    """``(id, held_out, score, predicted)`` for every row of ``docs``; a higher score is more likely toxic.

    The models are learnt from about ``per_class`` labelled documents of each
    class outside ``held_out_fold``.  A fifth of those is kept aside to find
    which floor, and how much evidence above it, best tells the classes apart:
    there the score is 0.5.  Texts without evidence score 0, and so does every
    text if either class has no example.
    """
    sample = labelled_sample(labels, id_col, label_col, per_class, held_out_fold)
    texts = (docs.select(F.col(id_col).alias("id"), raw(text_col).alias("text")).join(F.broadcast(sample), "id")
             .dropDuplicates(["label", "text"])
             .withColumn("tuning", F.pmod(F.xxhash64("id"), F.lit(5)) == 0).persist())
    counted = (texts.where("NOT tuning").select("label", F.explode(_distinct_words("text")).alias("word")).groupBy("word")
               .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")).toArrow())
    models = docs.sparkSession.sparkContext.broadcast(_class_models(counted))
    tuning = texts.where("tuning").select("label", evidence(models, FLOORS)("text").alias("found")).toArrow()
    texts.unpersist()
    found = np.array(tuning["found"].to_pylist()).reshape(-1, len(FLOORS))
    edges = [decision(column, tuning["label"].to_numpy() == 1) for column in found.T]
    best = int(np.argmax([f1 for _, f1 in edges]))
    amount = evidence(models, FLOORS[best:best + 1])(raw(text_col))[0]
    return (docs.select(F.col(id_col), (fold(id_col) == held_out_fold).alias("held_out"), amount.alias("score"))
            .withColumn("score", F.col("score") / (F.col("score") + F.lit(edges[best][0])))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
