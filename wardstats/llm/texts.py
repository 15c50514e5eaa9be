"""Helpers the text operators share: words, hashes and tables kept for later steps.

Texts reach Python as UTF-8 bytes, so lower-casing and white space mean their
ASCII forms and every other character is left as it is.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.session import new_run_dir

# Every ASCII character but letters and digits separates words.
_SPACED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256))

_MIX = np.uint64(0x9E3779B97F4A7C15)


def words(text: bytes | None) -> list[bytes]:
    """The lower-cased runs of letters, digits and non-ASCII characters."""
    return text.lower().translate(_SPACED).split() if text else []


def hashes(parts: list[bytes]) -> np.ndarray:
    """One 64-bit hash per part."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; none if there are fewer."""
    n = len(word_hashes) - size + 1
    if n < 1:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _MIX + word_hashes[k:k + n]
    return mixed(total)


def raw(column: str | Column) -> Column:
    """A text column as bytes, which Python then need not decode."""
    return (F.col(f"`{column}`") if isinstance(column, str) else column).cast("binary")


def fold(column: str | Column, folds: int = 5) -> Column:
    """``crc32`` of the id's text modulo ``folds``: a fixed split into folds."""
    return F.pmod(F.crc32(F.coalesce((F.col(column) if isinstance(column, str) else column).cast("string"), F.lit(""))
                          .cast("binary")), F.lit(folds))


def kept(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the cluster's shared folder and read back.

    Later steps then reuse the table instead of computing it again, also after
    an executor is lost.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """``rows`` with ``index``, their place from 0 in the order of the columns ``order``.

    The sorted rows are written once (below a folder called ``name``), so their places stay when tasks
    rerun.  No task sees more than its own range of rows; what is broadcast is one count per partition.
    """
    part = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    ordered = kept(rows.orderBy(*order).withColumns({"part": part, "index": place}), name)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("n_rows"))
    offsets = counts.select("part", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("offset"))
    return (ordered.join(F.broadcast(offsets), "part").withColumn("index", F.col("index") + F.col("offset"))
            .drop("part", "offset"))


def _symbol(byte: int) -> int:
    """Bytes as 64 symbols: white space and controls 0, letters without case 1-26, digits 27, other
    ASCII 28; then continuation bytes by their low five bits (which drops the case of Latin-1
    letters), and three kinds of lead bytes."""
    char = chr(byte)
    if byte < 0x80:
        return 0 if byte <= 0x20 else ord(char.lower()) - 96 if char.isalpha() else 27 if char.isdigit() else 28
    return 29 + (byte & 31) if byte < 0xC0 else 61 if byte == 0xC3 else 62 if byte < 0xE0 else 63


SYMBOLS = bytes(map(_symbol, range(256)))
SYMBOL_BITS = 6


def symbol_windows(text: bytes, order: int) -> np.ndarray:
    """The codes of every run of ``order`` symbols of a text, ``SYMBOL_BITS`` bits each."""
    symbols = np.frombuffer(text.translate(SYMBOLS), np.uint8)
    n = max(0, len(symbols) - order + 1)
    codes = np.zeros(n, np.int64 if order * SYMBOL_BITS > 31 else np.int32)
    for k in range(order):
        codes = (codes << SYMBOL_BITS) | symbols[k:k + n]
    return codes


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_class: int, held_out_fold: int = 0) -> DataFrame:
    """``(id, label)`` of about ``per_class`` labelled rows of each class outside the held-out fold.

    Rows are chosen by a hash of their id, so the choice is the same each time.
    The result is small enough to broadcast whatever the size of ``labels``.
    """
    rows = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
            .where(F.col("label").isin(0, 1) & F.col("id").isNotNull() & (fold("id") != held_out_fold)))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, per_class / max(1, sizes.get(1, 0))).otherwise(per_class / max(1, sizes.get(0, 0)))
    return rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()


def logistic_fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, balanced: bool = True, rounds: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last is the constant.
    If ``balanced``, classes count equally however many rows they have."""
    x = np.column_stack([features, np.ones(len(labels))])
    share = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    share = share if balanced else np.ones(len(labels))
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (share * (labels - p)) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w
