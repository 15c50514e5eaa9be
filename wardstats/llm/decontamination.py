"""Finding benchmark passages inside documents.

A set join with a prefix filter: a document holds a window of an item only if
it holds every word run (shingle) of that window, so it is enough to look for
the one that is rarest in the corpus.  Where that shingle occurs, the words
around it are compared with the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import hashes, kept, raw, shingle_hashes, words

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
FILTER_BITS = 1 << 22

_WINDOWS = T.ArrayType(T.StructType().add("words", T.ArrayType(T.BinaryType())).add("shingles", T.ArrayType(T.LongType())))


def _windows_of(size: int, shingle: int):
    @F.arrow_udf(_WINDOWS)
    def windows(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            ws = words(text)
            length = min(size, len(ws))
            grams = shingle_hashes(hashes(ws), min(shingle, length)).view(np.int64).tolist() if ws else []
            per = length - min(shingle, length) + 1
            rows.append([{"words": ws[i:i + length], "shingles": grams[i:i + per]}
                         for i in range(len(ws) - length + 1)] if ws else [])
        return pa.array(rows, pa.list_(pa.struct([("words", pa.list_(pa.binary())), ("shingles", pa.list_(pa.int64()))])))
    return windows


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, size: int, shingle: int) -> DataFrame:
    """``(window, item_ids, shingles)``: each distinct window once, with the items holding it."""
    found = F.explode(_windows_of(size, shingle)(raw(text_col)))
    return (items.select(F.col(id_col).cast("string").alias("item_id"), found.alias("w"))
            .groupBy(F.col("w.words").alias("window"), F.col("w.shingles").alias("shingles"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def _slots(shingles: DataFrame) -> np.ndarray:
    """A table of ``FILTER_BITS`` flags, set where a shingle's hash falls: no shingle is missed,
    and the table keeps its size however large the benchmark is."""
    used = shingles.select(F.col("shingle").bitwiseAND(FILTER_BITS - 1).alias("slot")).distinct().toArrow()
    flags = np.zeros(FILTER_BITS, bool)
    flags[used["slot"].to_numpy()] = True
    return flags


def _occurrences(flags, sizes: list[int]):
    """Yields ``(size, positions, hashes)`` of the runs of a text whose flags are set."""
    mask = np.uint64(FILTER_BITS - 1)

    def found(ws: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        one = hashes(ws)
        for size in sizes:
            grams = shingle_hashes(one, size)
            at = np.flatnonzero(flags.value[(grams & mask).astype(np.int64)])
            yield at, grams[at].view(np.int64)
    return found


def benchmark_hits(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text", keep: tuple[str, ...] = ("doc_id",),
                   window_words: int = WINDOW_WORDS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document, the words lying inside any benchmark window and the items concerned.

    Words are compared without ASCII case and punctuation.  A window is
    ``window_words`` consecutive words of an item; a shorter item is one window.

    Returns the columns ``keep`` of ``docs`` with ``n_words``, ``n_hit`` and
    ``item_ids`` (the ids as text, sorted).  Null and empty texts have no words
    and no hits; repeated documents each get their row; with no items nothing is hit.
    Items without an id can be hit but are not listed.
    """
    spark = docs.sparkSession
    windows = kept(benchmark_windows(items, item_id_col, item_text_col, window_words, shingle_words), "benchmark_windows")
    shingles = windows.select(F.explode("shingles").alias("shingle")).distinct()
    sizes = [r[0] for r in windows.select(F.least(F.size("window"), F.lit(shingle_words))).distinct().collect()]

    every = _occurrences(spark.sparkContext.broadcast(_slots(shingles)), sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [grams for text in batch["text"].to_pylist() for _, grams in every(words(text))]
            grams, times = np.unique(np.concatenate([np.empty(0, np.int64), *parts]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(times)], ["shingle", "times"])

    texts = docs.select(raw(text_col).alias("text"))
    frequency = texts.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    ranked = (windows.select("window", "item_ids", F.posexplode("shingles").alias("offset", "shingle"))
              .join(frequency, "shingle")
              .groupBy("window", "item_ids")
              .agg(F.min(F.struct("times", "offset", "shingle")).alias("rarest"), F.count(F.lit(1)).alias("present"))
              .where(F.col("present") == F.size("window") - F.least(F.size("window"), F.lit(shingle_words)) + 1))
    prefixes = kept(ranked.select("window", "item_ids", "rarest.offset", "rarest.shingle"), "benchmark_prefixes")

    rare = _occurrences(spark.sparkContext.broadcast(_slots(prefixes.select("shingle"))), sizes)
    reach = window_words - 1

    @F.arrow_udf(T.StructType().add("n_words", "long").add("found", T.ArrayType(
        T.StructType().add("at", "long").add("shingle", "long").add("first", "long").add("near", T.ArrayType(T.BinaryType())))))
    def candidates(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            ws = words(text)
            rows.append({"n_words": len(ws), "found": [
                {"at": at, "shingle": gram, "first": (first := max(0, at - reach)), "near": ws[first:at + reach + 1]}
                for ats, grams in rare(ws) for at, gram in zip(ats.tolist(), grams.tolist(), strict=True)]})
        near = pa.struct([("at", pa.int64()), ("shingle", pa.int64()), ("first", pa.int64()), ("near", pa.list_(pa.binary()))])
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("found", pa.list_(near))]))

    scanned = kept(docs.select(F.struct(*keep).alias("doc"), candidates(raw(text_col)).alias("c"))
                   .select("doc", "c.*", F.monotonically_increasing_id().alias("row")), "benchmark_candidates")
    start = F.col("c.at") - F.col("offset")
    length = F.size("window")
    spans = (scanned.select("row", "n_words", F.explode("found").alias("c"))
             .join(prefixes, F.col("c.shingle") == F.col("shingle"))
             .where((start >= 0) & (start + length <= F.col("n_words")))
             .where(F.slice("c.near", (start - F.col("c.first") + 1).cast("int"), length) == F.col("window"))
             .select("row", start.alias("start"), (start + length).alias("end"), "item_ids"))
    hits = (spans.groupBy("row")
            .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")))
    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate("spans", zero, lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        (a["n"] + F.greatest(F.lit(0).cast("long"), s["end"] - F.greatest(s["start"], a["end"]))).alias("n")))["n"]
    return (scanned.drop("found").join(hits.select("row", covered.alias("n_hit"), "item_ids"), "row", "left")
            .select("doc.*", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """At least one word in twenty lies inside a benchmark window."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
