"""Nearest neighbours from one-bit codes, checked on the original vectors.

A vector's direction from the common centre is rotated at random and reduced to
the signs of its components.  Together with one correction factor the signs give
an unbiased estimate of an inner product and a bound on its error.  Vectors that
the bounds cannot rule out are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.texts import kept

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
BOUND = 3.0


def _usable(vector: Column, dimension: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (F.size(vector) == dimension) & finite & F.exists(vector, lambda x: x != 0)


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same each time."""
    return np.linalg.qr(np.random.default_rng(0).normal(size=(dimension, dimension)))[0]


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(packed signs, distance from the centre, inner product of the direction with its code)``."""
    moved = vectors - centre
    length = np.sqrt((moved ** 2).sum(1))
    turned = moved @ turn / np.where(length > 0, length, 1)[:, None]
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def distance_bounds(codes: np.ndarray, length: np.ndarray, match: np.ndarray, query: np.ndarray, turn: np.ndarray,
                    centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distances, one row per query."""
    d = len(centre)
    moved = query - centre
    reach = np.sqrt((moved ** 2).sum(1))
    direction = (moved @ turn / np.where(reach > 0, reach, 1)[:, None]).astype(np.float32)
    signs = np.unpackbits(codes, axis=1, count=d).astype(np.float32) * 2 - 1
    safe = np.maximum(match, 1e-9)
    inner = direction @ signs.T / (np.sqrt(d) * safe)
    error = BOUND * np.sqrt(np.maximum(1 - match ** 2, 0)) / safe / np.sqrt(max(1, d - 1))
    scale = 2 * reach[:, None] * length
    middle = reach[:, None] ** 2 + length ** 2 - scale * inner
    return middle - scale * error, middle + scale * error


def _blocks(vectors: DataFrame, size: int, dimension: int, centre: np.ndarray | None = None) -> DataFrame:
    """Rows of up to ``size`` vectors: ids and vectors, and their codes if there is a centre."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, size) for i in range(0, batch.num_rows, size)):
                values = part["vector"].flatten().to_numpy(zero_copy_only=False)
                columns = [part["id"].to_numpy(), values]
                if centre is not None:
                    columns += encode(values.reshape(-1, dimension).astype(np.float64), centre, rotation(dimension))
                yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names)

    names = ["ids", "vectors"] + ["codes", "lengths", "matches"] * (centre is not None)
    return vectors.mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows nearest to each row for which ``queries`` holds.

    ``score`` is the Euclidean distance of the original vectors in double
    precision; ties go to the smaller id, and a query's own id is left out.

    Vectors that are null, all zero, of another length than most, or that hold
    nulls or non-finite numbers take no part, nor do rows without an id.
    Repeated rows are found each; a query id held by different vectors stands
    for the smallest of them.
    """
    vector = F.col(vector_col)
    sizes = vectors.groupBy(F.size(vector).alias("d")).count().where("d > 0").orderBy(F.desc("count"), "d").first()
    dimension = sizes["d"] if sizes else 1
    kind = vectors.schema[vector_col].dataType.elementType
    dtype = np.float32 if kind.typeName() == "float" else np.float64
    usable = (vectors.where(_usable(vector, dimension) & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("id"), vector.cast("array<float>" if dtype == np.float32 else "array<double>").alias("vector"),
                      queries.alias("asked")))
    means = dict(usable.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col")).collect())
    centre = np.array([means.get(i, 0.0) for i in range(dimension)])

    asked = usable.where("asked").groupBy("id").agg(F.min("vector").alias("vector"))
    query_blocks = kept(_blocks(asked, BLOCK_QUERIES, dimension).withColumn("block", F.monotonically_increasing_id()), "query_blocks")
    blocks = _blocks(usable.select("id", "vector"), BLOCK_VECTORS, dimension, centre)
    numbers = F.array(*[F.lit(r[0]) for r in query_blocks.select("block").orderBy("block").collect()]).cast("array<long>")
    pairs = (blocks.withColumn("block", F.explode(numbers))
             .join(query_blocks.select("block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")), "block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(dimension)
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                base, query = (np.frombuffer(row[c], dtype).reshape(-1, dimension).astype(np.float64) for c in ("vectors", "queries"))
                length, match = (np.frombuffer(row[c], np.float64) for c in ("lengths", "matches"))
                codes = np.frombuffer(row["codes"], np.uint8).reshape(len(ids), -1)
                low, high = distance_bounds(codes, length, match, query, turn, centre)
                most = min(k, len(ids) - 1)  # the query itself may be among them
                enough = np.partition(high, most, axis=1)[:, most]
                found = []
                for q in range(len(query)):
                    near = np.flatnonzero((low[q] <= enough[q]) & (ids != asked_ids[q]))
                    score = np.sqrt(((base[near] - query[q]) ** 2).sum(1))
                    best = np.lexsort((ids[near], score))[:k]
                    found.append((np.full(len(best), asked_ids[q]), ids[near[best]], score[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (pairs.drop("block").mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
