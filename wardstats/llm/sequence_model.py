"""Scoring texts with a hidden Markov language model trained on the corpus itself.

A text is a chain of hidden states, each emitting a word.  Every word has emission
probabilities of its own.  Those of frequent words are broadcast; those of all
others stay in a table and are joined to the texts that hold them, so the
vocabulary can grow with the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import fold, kept, raw
from wardstats.session import new_run_dir

END = b"\n"
TILTED = 8192
LOOKED_UP = 1 << 19  # words whose counts are broadcast, 16 MB with eight states
PART = 1 << 23  # tokens a task learns from; each task sends counts of all frequent words it met
BLOCK = 1 << 10  # frequent words whose counts are sent and added together
GROUPED = 1 << 16  # other words, counted once per text, whose counts are added together
CELLS = 1 << 19  # tokens, padding included, whose states a worker holds at once


def tokens(text: bytes | None) -> list[bytes]:
    """Words parted by white space, in lower case, and the end of the text."""
    return [*(text or b"").lower().split(), END]


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, n)`` over all tokens of ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch["text"].to_pylist():
                seen.update(tokens(text))
            found = list(seen)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return (docs.select(raw(text_col).alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


@dataclass
class HiddenMarkov:
    """``start`` (state), ``moves`` (state, next state) and ``emits`` (symbol, state); each a distribution."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Exact log-likelihood of each symbol sequence: forward recursion, scaled at each step."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([np.zeros(0, np.uint16), *texts])
        at = (np.cumsum(sizes) - sizes)[order]
        going = len(texts) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), "right")
        total, state = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1))
        for step, n in enumerate(going):
            state = (state[:n] @ self.moves if step else state[:n]) * self.emits[flat[at[:n] + step]]
            scale = state.sum(1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts of starts, moves and emissions over whole texts."""
        start, moves, emits = (np.zeros_like(x) for x in (self.start, self.moves, self.emits))
        parts, first = sorted(texts, key=len, reverse=True), 0
        while first < len(parts):
            some = parts[first:first + max(1, CELLS // len(parts[first]))]  # texts of similar length
            first += len(some)
            sizes = np.array([len(p) for p in some])
            symbols = np.zeros((sizes[0], len(some)), np.intp)
            for k, part in enumerate(some):
                symbols[:len(part), k] = part
            going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left").tolist()
            forward, seen = np.zeros((2, *symbols.shape, len(self.start)))
            ones = np.ones(len(self.start))
            for t, n in enumerate(going):
                seen[t, :n] = self.emits.take(symbols[t, :n], 0)
                state = (forward[t - 1, :n] @ self.moves if t else self.start) * seen[t, :n]
                scale = 1 / (state @ ones)[:, None]
                np.multiply(state, scale, out=forward[t, :n])
                seen[t, :n] *= scale
            after = np.ones(forward.shape[1:])
            joint = np.zeros_like(moves)
            for t in range(len(going) - 1, 0, -1):
                n = going[t]
                ahead = seen[t, :n] * after[:n]
                joint += forward[t - 1, :n].T @ ahead
                forward[t, :n] *= after[:n]
                after[:n] = ahead @ self.moves.T
            moves += joint * self.moves
            forward[0] *= after
            start += forward[0].sum(0)
            inside = np.flatnonzero(np.arange(len(going))[:, None] < sizes)
            used = symbols.ravel()[inside]
            order = np.argsort(used)
            used = used[order]
            first_of = np.flatnonzero(np.diff(used, prepend=-1))
            emits[used[first_of]] += np.add.reduceat(forward.reshape(-1, len(self.start)).take(inside[order], 0), first_of)
        return start, moves, emits


@dataclass
class Learnt:
    """A model of the frequent words, and what gives the emissions of any other word from its expected counts."""

    start: np.ndarray
    moves: np.ndarray
    expected: np.ndarray
    share: np.ndarray
    whole: float

    @classmethod
    def of(cls, start: np.ndarray, moves: np.ndarray, expected: np.ndarray, share: np.ndarray, whole: float) -> Learnt:
        """``share``: the part of all tokens that each state emits; ``whole``: all tokens and half a count per word."""
        states = len(start)
        return cls((start + 1) / (start.sum() + states), (moves + 1) / (moves.sum(1, keepdims=True) + states), expected.astype(np.float32), share, whole)

    @cached_property
    def emits(self) -> np.ndarray:
        """Emissions of the frequent words, worked out where they are used, as their counts take half the space."""
        return self.emissions(self.expected)

    def emissions(self, expected: np.ndarray) -> np.ndarray:
        """Half a count is added to each word, spread like the states; a word never seen is then as likely in all of them."""
        return (expected + 0.5 * self.share) / (self.share * self.whole)

    def extended(self, symbols: pa.Array, others: np.ndarray, n_others: np.ndarray) -> tuple[HiddenMarkov, list[np.ndarray]]:
        """The model with the other words of some texts added (``others``, ``n_others`` a text), and the texts in its symbols."""
        known, before = len(self.emits), np.cumsum(n_others) - n_others
        texts = [unpacked(t) for t in symbols.to_pylist()]
        texts = [np.where(t >= known, t + np.uint32(b), t) for t, b in zip(texts, before.tolist(), strict=True)]
        return HiddenMarkov(self.start, self.moves, np.concatenate([self.emits, self.emissions(others)])), texts


def packed(symbols: np.ndarray) -> bytes:
    """Symbols as the lowest bytes of all, then the next ones and so on, which compresses better than number by number."""
    return symbols.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(symbols: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(symbols, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def other_words(rare: pa.Array, found: pa.Array, states: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``found`` tells of each text's other words, in order (expected counts by state, then the count), and how many a text has."""
    sizes = pc.list_value_length(rare).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.zeros((sizes.sum(), states + 1))
    slots, told = found.flatten().flatten()
    listed = pc.fill_null(pc.list_value_length(found), 0).to_numpy(zero_copy_only=False)
    values[np.repeat(np.cumsum(sizes) - sizes, listed) + slots.to_numpy()] = told.flatten().to_numpy().reshape(-1, states + 1)
    return values, sizes


def rewritten(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` written to ``path``, in place of an earlier round's if there are any, and read back.

    Files shuffled for them are dropped at once, not when Spark's driver next collects garbage.
    """
    spark, setting = rows.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        rows.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.schema(rows.schema).parquet(path)


def with_found(encoded: DataFrame, told: DataFrame, parts: int) -> DataFrame:
    """``encoded`` with ``found``: what ``told`` says of each text's other words."""
    found = (told.where("slot >= 0").repartition(parts, "row").groupBy("row")
             .agg(F.collect_list(F.struct("slot", "expected")).alias("found")))
    return encoded.repartition(parts, "row").join(found, "row", "left")


def added_up(states: int) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Adds the counts of one block of frequent words, or of some other words; these are told to every text that holds the word."""
    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.float32)
        if key[0].as_py() >= 0:
            total = values.reshape(rows.num_rows, -1).sum(0, np.float64)[None]
            row, slot = pa.array([key[0].as_py()], pa.int64()), pa.array([-1], pa.int32())
        else:
            word = rows["word"].combine_chunks().dictionary_encode().indices.to_numpy()
            total = np.column_stack([np.bincount(word, v) for v in values.reshape(-1, states + 1).T])[word]
            row, slot = rows["row"], rows["slot"]
        ends = np.arange(len(total) + 1, dtype=np.int32) * total.shape[1]
        expected = pa.ListArray.from_arrays(pa.array(ends), pa.array(total.astype(np.float32).ravel()))
        return pa.table({"row": row, "slot": slot, "expected": expected})
    return add


def train(encoded: DataFrame, times: np.ndarray, total: int, whole: float, states: int, rounds: int,
          parts: int) -> tuple[Learnt, DataFrame]:
    """Baum-Welch over the column ``symbols`` of the texts not held out: the model, and a table that tells
    every text, held out or not, the expected counts of its words that are not among the frequent ones.

    At first words are equally likely in every state, but for the most frequent, which are tilted at
    random to tell the states apart.
    """
    tilt = np.random.default_rng(0).gamma(2.0, size=(TILTED, states))[:len(times)]
    expected = times[:TILTED, None] * tilt / tilt.sum(1, keepdims=True)
    share = expected.sum(0) + 1e-3
    share /= share.sum()
    expected = np.concatenate([expected, times[TILTED:, None] * share])
    stay = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    model = Learnt.of(np.zeros(states), stay * 1e6, expected, share, whole)
    spark = encoded.sparkSession
    folders = [new_run_dir(spark, "expected_counts") for _ in range(2)]  # a round reads one and writes the other
    groups = (encoded.agg(F.sum(F.size("rare"))).first()[0] or 0) // GROUPED + 1
    told = None
    for turn in range(rounds):
        shared = spark.sparkContext.broadcast(model)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            learnt = shared.value
            known = len(learnt.emits)
            values = np.zeros((-(-(2 + states + known) // BLOCK) * BLOCK, states))
            total = np.split(values[:2 + states + known], [1, 1 + states, 2 + states])

            def rows(block, word, row, slot, counts):
                counts = np.ascontiguousarray(counts, np.float32)
                counts = pa.Array.from_buffers(pa.binary(4 * counts.shape[1]), len(counts), [None, pa.py_buffer(counts)])
                return pa.RecordBatch.from_arrays([block, word, pa.array(row, pa.int64()), pa.array(slot, pa.int32()), counts.cast(pa.binary())],
                                                  ["block", "word", "row", "slot", "counts"])

            for batch in batches:
                others, sizes = other_words(batch["rare"], batch["found"], states)
                own, texts = learnt.extended(batch["symbols"], others[:, :-1], sizes)
                learning = ~batch["held_out"].to_numpy(zero_copy_only=False)
                start, moves, emits = own.expected_counts([t for t, used in zip(texts, learning.tolist(), strict=True) if used])
                for mine, new in zip(total, (start, moves, emits[known:].sum(0), emits[:known]), strict=True):
                    mine += new
                word, n = batch["rare"].flatten().flatten()
                yield rows(pa.nulls(len(word), pa.int64()), word, np.repeat(batch["row"].to_numpy(), sizes),
                           np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes),
                           np.column_stack([emits[known:], n.to_numpy() * np.repeat(learning, sizes)]))
                own = texts = emits = None  # frees their memory before the totals are copied
            values = values.reshape(-1, BLOCK * states)
            used = np.flatnonzero(values.any(1))
            yield rows(pa.array(used, pa.int64()), pa.nulls(len(used), pa.binary()), used, np.full(len(used), -1), values[used])

        # Texts held out learn of their words in the last round.
        texts = encoded.select("row", "symbols", "rare", "held_out").where("true" if turn == rounds - 1 else "NOT held_out")
        # In the first round the other words say nothing about the states.
        nothing = F.lit(None).cast("array<struct<slot:int,expected:array<float>>>")
        joined = with_found(texts, told, parts) if turn else texts.coalesce(parts).withColumn("found", nothing)
        counted = joined.select("row", "symbols", "rare", "held_out", "found").mapInArrow(
            expect, "block long, word binary, row long, slot int, counts binary")
        group = F.coalesce("block", -1 - F.pmod(F.xxhash64("word"), F.lit(groups)))
        told = rewritten(counted.withColumn("block", group).groupBy("block").applyInArrow(added_up(states), "row long, slot int, expected array<float>"),
                         folders[turn % 2])
        shared.destroy()
        blocks = told.where("slot < 0").toArrow()
        values = np.zeros((-(-(2 + states + len(times)) // BLOCK), BLOCK * states))
        for block, counts in zip(blocks["row"].to_pylist(), blocks["expected"], strict=True):
            values[block] = counts.values.to_numpy()
        start, moves, rest, expected = np.split(values.reshape(-1, states)[:2 + states + len(times)], [1, 1 + states, 2 + states])
        share = expected.sum(0) + rest[0] + 1e-3
        model = Learnt.of(start[0], moves, expected, share / share.sum(), whole)
    return model, told


def score_sequences(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", states: int = 8, rounds: int = 4,
                    held_out_fold: int = 1) -> DataFrame:
    """Log10 probability of every text under the hidden Markov model and under word frequencies.

    Both learn from all texts whose id is not in ``held_out_fold``.  Returns the
    id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (tokens
    found in the training texts), ``train_tokens``, ``base_score`` (each token
    by its frequency, with half a count added) and ``score``.

    Null and empty texts consist of the end alone.  Repeated rows are scored
    each and count as often in training.
    """
    if rounds < 1:
        raise ValueError("the model needs at least one round of training")
    spark = docs.sparkSession
    training = fold(id_col, 5) != held_out_fold
    counts = rewritten(word_counts(docs.where(training), text_col), new_run_dir(spark, "word_counts"))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy((F.col("word") == F.lit(END)).desc(), F.desc("n"), "word").limit(LOOKED_UP).toArrow()
    frequent, times = top["word"].to_pylist() or [END], top["n"].to_numpy() if top.num_rows else np.zeros(1, np.int64)
    whole = total + 0.5 * (distinct + 1)
    lookup = spark.sparkContext.broadcast((frequent, times))

    encoding = T.StructType().add("symbols", "binary").add("n_tokens", "long").add("n_known", "long").add("base", "double") \
        .add("rare", T.ArrayType(T.StructType().add("word", "binary").add("n", "long")))

    @F.arrow_udf(encoding)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words, n = lookup.value
        places = {w: i for i, w in enumerate(words)}
        logs = np.log10(n + 0.5)
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                found = tokens(text)
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                missing = np.flatnonzero(at < 0)
                rare = Counter([found[i] for i in missing.tolist()])
                slots = {w: len(words) + i for i, w in enumerate(rare)}
                known = at[at >= 0]
                at[missing] = [slots[found[i]] for i in missing.tolist()]
                rows.append({"symbols": packed(at), "n_tokens": len(found), "n_known": int((n[known] > 0).sum()),
                             "base": float(logs[known].sum()), "rare": [{"word": w, "n": k} for w, k in rare.items()]})
            yield pa.array(rows, pa.struct([("symbols", pa.binary()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()),
                                            ("rare", pa.list_(pa.struct([("word", pa.binary()), ("n", pa.int64())])))]))

    encoded = kept(docs.select(F.col(id_col).alias("id"), (~training).alias("held_out"), encode(raw(text_col)).alias("e"))
                   .select("id", "held_out", "e.*", F.monotonically_increasing_id().alias("row")), "encoded_texts")
    lookup.destroy()
    parts = max(spark.sparkContext.defaultParallelism, total // PART + 1)
    learnt, told = train(encoded, times, total, whole, states, rounds, parts)
    model = spark.sparkContext.broadcast(learnt)

    @F.arrow_udf(T.StructType().add("score", "double").add("rare_logs", "double").add("rare_known", "long"))
    def likelihood(symbols: pa.Array, rare: pa.Array, found: pa.Array) -> pa.Array:
        others, sizes = other_words(rare, found, states)
        own, texts = model.value.extended(symbols, others[:, :-1], sizes)
        n, text = rare.flatten().flatten()[1].to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        logs = np.bincount(text, n * np.log10(others[:, -1] + 0.5), len(sizes))
        seen = np.bincount(text, n * (others[:, -1] > 0), len(sizes)).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(own.log10_likelihood(texts)), pa.array(logs), pa.array(seen)],
                                          ["score", "rare_logs", "rare_known"])

    scored = with_found(encoded, told, parts).withColumn("s", likelihood("symbols", "rare", "found"))
    return scored.select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.col("s.rare_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("s.rare_logs") - F.col("n_tokens") * float(np.log10(whole))).alias("base_score"), "s.score")
