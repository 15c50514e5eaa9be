"""Removing lines that several documents share.

The digests of repeated lines are indexed by sharded minimal perfect hashes: a
shard maps each of its digests to a slot of compact arrays that hold a
fingerprint, the number of documents and the document that keeps the line.
The lines of documents are sent to their shard and look themselves up there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import kept, mixed, raw

MIN_CODE_POINTS = 10
SHARD_LINES = 1 << 16
HOT_SHARE = 10_000


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def line_digest(line: bytes) -> bytes | None:
    """128-bit digest of the line's key, or None where the key is too short to count."""
    key = line_key(line)
    if len(key) < MIN_CODE_POINTS or len(key.decode("utf-8", "replace")) < MIN_CODE_POINTS:
        return None
    return xxhash.xxh3_128_digest(key)


@F.arrow_udf(T.ArrayType(T.BinaryType()))
def line_digests(texts: pa.Array) -> pa.Array:
    found = [list({d for line in (t or b"").split(b"\n") if (d := line_digest(line))}) for t in texts.to_pylist()]
    return pa.array(found, pa.list_(pa.binary()))


class PerfectHash:
    """Minimal perfect hash over 64-bit keys, as bit levels.

    A key takes the first level in which no other remaining key falls on its
    bit; its slot is the number of set bits before that one.
    """

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ranks = np.cumsum(bits, dtype=np.int64) - bits

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * 0xD1342543DE82EF95 % 2**64)
        return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], np.unique(keys)
        while len(rest):
            size = 2 * len(rest)
            places = cls._places(rest, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            rest = rest[~alone[places]]
        return cls(np.concatenate([np.zeros(0, bool), *levels]), np.array([len(x) for x in levels], np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slots from 0; -1 for keys that are surely not indexed."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            places = self.starts[level] + self._places(keys[left], level, int(size))
            hit = self.bits[places]
            out[left[hit]] = self.ranks[places[hit]]
            left = left[~hit]
        return out


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """One row holding the arrays of a shard."""
    keys, prints = _halves(rows["line"].tolist())
    index = PerfectHash.build(keys)
    order = np.argsort(index.slots(keys))
    arrays = {"bits": np.packbits(index.bits), "sizes": index.sizes, "prints": prints[order],
              "counts": rows["documents"].to_numpy(np.int64)[order], "owners": rows["owner"].to_numpy(np.int64)[order]}
    return pd.DataFrame({"shard": [rows["shard"].iloc[0]], **{k: [v.tobytes()] for k, v in arrays.items()}})


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per partition, each shard's arrays come first, then the lines sent to it."""
    shard = index = prints = owners = None
    for batch in batches:
        shards = batch["shard"].to_numpy()
        cuts = np.flatnonzero(np.diff(shards)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(shards)], strict=True):
            part = batch.slice(start, end - start)
            if part.num_rows and part["bits"][0].is_valid:
                head = part.slice(0, 1).to_pylist()[0]
                shard, sizes = head["shard"], np.frombuffer(head["sizes"], np.int64)
                bits = np.unpackbits(np.frombuffer(head["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
                index, prints = PerfectHash(bits, sizes), np.frombuffer(head["prints"], np.uint64)
                owners = np.frombuffer(head["owners"], np.int64)
                part = part.slice(1)
            if not part.num_rows:
                continue
            ids = part["id"].to_numpy(zero_copy_only=False)
            known = part["owner"]
            lost = np.asarray(known.is_valid()) & (known.fill_null(0).to_numpy(zero_copy_only=False) != ids)
            if shard == shards[start]:
                keys, checks = _halves(part["line"].to_pylist())
                slots = index.slots(keys)
                lost |= (slots >= 0) & (prints[slots] == checks) & (owners[slots] != ids)
            rows = part.filter(pa.array(lost))
            yield pa.RecordBatch.from_arrays([rows["id"], rows["line"]], ["id", "line"])


def lost_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, lines)``: digests of the lines that each document loses to an earlier one.

    A line in very many documents would crowd one shard; lines holding over one
    in ``HOT_SHARE`` of all rows (so fewer than that many lines) are resolved by
    a broadcast join before their rows are sent anywhere.
    """
    lines = kept(docs.where(F.col(id_col).isNotNull())
                 .select(F.col(id_col).cast("long").alias("id"), F.explode(line_digests(raw(text_col))).alias("line")),
                 "line_digests")
    repeated = kept(lines.groupBy("line")
                    .agg(F.count(F.lit(1)).alias("documents"), F.min("id").alias("owner"), F.max("id").alias("last"))
                    .where("owner < last").drop("last"), "repeated_lines")
    total = lines.count()
    shards = total // SHARD_LINES + 1
    shard = F.pmod(F.xxhash64("line"), F.lit(shards))
    arrays = (repeated.withColumn("shard", shard).groupBy("shard")
              .applyInPandas(_index_shard, "shard long, bits binary, sizes binary, prints binary, counts binary, owners binary"))
    hot = repeated.where(F.col("documents") > total / HOT_SHARE).select("line", "owner")
    probes = (lines.join(F.broadcast(hot), "line", "left")
              .withColumn("shard", F.when(F.col("owner").isNull(), shard)
                          .otherwise(F.pmod(F.xxhash64("id"), F.lit(shards)))))
    found = (arrays.drop("counts").unionByName(probes, allowMissingColumns=True)
             .repartition("shard").sortWithinPartitions("shard", F.col("bits").isNull())
             .mapInArrow(_look_up, "id long, line binary"))
    return found.groupBy("id").agg(F.collect_list("line").alias("lines"))


@F.arrow_udf(T.StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _without(texts: pa.Array, lost: pa.Array) -> pa.Array:
    rows = []
    for text, digests in zip(texts.to_pylist(), lost.to_pylist(), strict=True):
        lines = (text or b"").split(b"\n")
        stay = lines
        if digests:
            gone = set(digests)
            stay = [x for x in lines if line_digest(x) not in gone]
        rows.append((b"\n".join(stay), len(lines), len(lines) - len(stay)))
    text, lines, dropped = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(text, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
        ["text", "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        result: str = "kept_lines") -> DataFrame:
    """``docs`` with a column ``result``: the text left, its lines before, and the lines dropped.

    Lines are equal when they differ only in ASCII case and in white space at
    the ends.  Of lines with at least ten characters found in two or more
    documents, only the document with the smallest id keeps its own (all of
    them, if it repeats the line).  Shorter lines always stay.

    A null text counts as one empty line.  Rows with equal ids are one document.
    Rows without an id keep all their lines and claim none.  An existing column
    named ``result`` is replaced.
    """
    lost = lost_lines(docs, id_col, text_col)
    pairs = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id")).join(lost, "id", "left")
    others = [F.col(f"doc.`{c}`") for c in docs.columns if c != result]
    return pairs.select(*others, _without(F.col(f"doc.`{text_col}`").cast("binary"), "lines").alias(result))
