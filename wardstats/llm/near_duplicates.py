"""Grouping near-duplicate documents by the overlap of their word runs, repeats included.

BagMinHash turns a document's multiset of shingles into a short signature whose
entries agree between two documents with a probability equal to their weighted
Jaccard similarity.  Documents agreeing in a whole band of entries become
candidates, and the overlap of their full multisets decides.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardstats.llm.texts import hashes, kept, mixed, raw, shingle_hashes, words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 21, 6
HUB_ROUNDS = 3
BLOCK = 512

_STEP = np.uint64(0x9E3779B97F4A7C15)


def multiset(found: list[bytes], shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes with their counts; a shorter text is one shingle."""
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(shingle_hashes(hashes(found), min(shingle_words, len(found))), return_counts=True)


def signature(shingles: np.ndarray, counts: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """BagMinHash of a non-empty multiset.

    Every shingle owns Poisson processes over the weight intervals [0, 1),
    [1, 2), [2, 4), [4, 8)...  Each point has a time, an entry of the signature
    and a whole-numbered weight within its interval, and counts if the shingle
    has more than that weight.  An entry is the earliest point that falls on it,
    so points are generated in time order only until every entry has one.
    """
    limit = size * (math.log(size) + 2) / counts.sum()
    while True:
        found = [_points(shingles, counts, 0, 1, limit)]
        low, most = 1, int(counts.max())
        while low < most:
            rest = counts > low
            found.append(_points(mixed(shingles[rest] + np.uint64(low)), counts[rest], low, low, limit))
            low *= 2
        time, point, entry = map(np.concatenate, zip(*found, strict=True))
        entry %= np.uint64(size)
        first = np.full(size, np.inf)
        np.minimum.at(first, entry, time)
        if np.isfinite(first).all():
            out, winner = np.empty(size, np.uint64), time == first[entry]
            out[entry[winner]] = point[winner]
            return out
        limit *= 2


def _points(seeds: np.ndarray, counts: np.ndarray, low: int, width: int, limit: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Times up to ``limit``, ids and entries of the points in the weight interval of ``width`` from ``low``."""
    out, clock, drawn = [], np.zeros(len(seeds)), 0
    while len(seeds):
        more = min(4096, int(limit * width) + 1)
        point = mixed(seeds[:, None] + np.arange(drawn + 1, drawn + more + 1, dtype=np.uint64) * _STEP)
        time = np.log((point >> np.uint64(11)) * 2.0**-53 + 2.0**-54)
        time *= -1 / width
        time[:, 0] += clock
        if more > 1:
            time = np.cumsum(time, 1)
        row, column = np.nonzero(time <= limit)
        near, ids = time[row, column], point[row, column]
        choice = mixed(ids)
        if width > 1 or low:
            heavy = low + ((choice >> np.uint64(32)) * (width / 2**32)).astype(np.int64) < counts[row]
            near, ids, choice = near[heavy], ids[heavy], choice[heavy]
        out.append((near, ids, choice & np.uint64(0xFFFFFFFF)))
        going = time[:, -1] <= limit
        seeds, counts, clock, drawn = seeds[going], counts[going], time[going, -1], drawn + more
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band of each signature (row)."""
    bands = signatures.reshape(-1, BANDS, ROWS)
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bands), 1))
    for k in range(ROWS):
        total = mixed(total * _STEP + bands[:, :, k])
    return total.view(np.int64)


def profile(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A multiset as sorted 32-bit numbers: the k-th occurrence of a shingle has its own."""
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.sort((mixed(np.repeat(shingles, counts) + nth.astype(np.uint64) * _STEP) >> np.uint64(32)).astype(np.uint32))


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two profiles."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    shared = int((both[1:] == both[:-1]).sum())
    return shared / max(1, len(both) - shared)


@F.arrow_udf(T.StructType().add("digest", "binary").add("bands", T.ArrayType(T.LongType())).add("profile", "binary"))
def _signed(texts: pa.Array) -> pa.Array:
    digests, profiles, signatures, sizes = [], [], [], [0]
    for text in texts:
        found = words(text.as_py())
        shingles, counts = multiset(found)
        digests.append(xxhash.xxh3_128_digest(b" ".join(found)))
        profiles.append(profile(shingles, counts).tobytes())
        if found:
            signatures.append(signature(shingles, counts))
        sizes.append(BANDS * len(signatures))
    keys = band_keys(np.array(signatures, np.uint64))
    bands = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(keys.ravel()))
    return pa.StructArray.from_arrays([pa.array(digests, pa.binary()), bands, pa.array(profiles, pa.binary())], ["digest", "bands", "profile"])


@F.arrow_udf(T.BooleanType())
def _similar(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = ((np.frombuffer(x.as_buffer(), np.uint32), np.frombuffer(y.as_buffer(), np.uint32)) for x, y in zip(a, b, strict=True))
    return pa.array([overlap(x, y) >= SIMILARITY for x, y in pairs], pa.bool_())


def _linked(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    a, b = (profiles.select(F.col("node").alias(n), F.col("profile").alias(f"{n}_profile")) for n in ("a", "b"))
    return pairs.join(b, "b").join(a, "a").where(_similar("a_profile", "b_profile")).select("a", "b")


def _hubs(buckets: DataFrame, order: Column) -> DataFrame:
    """Pairs of each member with one member of its bucket, where their groups differ."""
    hub = F.min(F.struct(order.alias("o"), F.col("node").alias("b"), F.col("group").alias("of"))).alias("hub")
    hubs = kept(buckets.groupBy("key").agg(hub, F.min("group").alias("x"), F.max("group").alias("y")).where("x < y"), "hubs")
    return (buckets.join(hubs, "key").where(F.col("group") != F.col("hub.of"))
            .select(F.greatest("node", "hub.b").alias("a"), F.least("node", "hub.b").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, label)``: every end of a link with the smallest node that links connect it to.

    In each round a node takes the smallest label of its neighbours and then that label's own.  Every
    round is written, so Spark knows its size and joins small tables without a shuffle."""
    both = kept(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = kept(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
                  .select("node", F.least("node", "label").alias("label"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        old = labels.select("node", "label")
        offered = both.join(old, both["a"] == old["node"]).select(F.col("b").alias("node"), "label", F.lit(None).cast("long").alias("old"))
        best = (old.withColumn("old", F.col("label")).unionByName(offered).groupBy("node")
                .agg(F.min("label").alias("label"), F.max("old").alias("old")))
        up = old.select(F.col("node").alias("label"), F.col("label").alias("up"))
        labels = kept(best.join(up, "label").select("node", F.least("label", "up").alias("label"), (F.least("label", "up") != F.col("old")).alias("moved")),
                      "labels")
    return labels.drop("moved")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (``node``, ``group``) where those that a link connects have become one."""
    a, b = (groups.select(F.col("node").alias(n), F.col("group").alias(f"{n}_group")) for n in ("a", "b"))
    between = links.join(a, "a").join(b, "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    labels = components(between).withColumnRenamed("node", "group")
    return kept(groups.join(labels, "group", "left").select("node", F.coalesce("label", "group").alias("group")), "groups")


def _first_links(both: pa.Table) -> pa.Table:
    """Links from one block of members to another, one for each member and group that it belongs with."""
    rest, whole = both.filter(both["outside"]), both.filter(pa.compute.invert(both["outside"]))
    sides = [[np.frombuffer(p.as_buffer(), np.uint32) for p in t["profile"]] for t in (rest, whole)]
    sizes = np.array([len(p) for p in sides[1]], np.int64)
    kinds, items = np.unique(np.concatenate([np.zeros(0, np.uint32), *sides[1]]), return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    nodes, groups = whole["node"].to_numpy(), whole["group"].to_numpy().copy()
    found = []
    for node, group, own in zip(rest["node"].to_numpy(), rest["group"].to_numpy(), sides[0], strict=True):
        held = np.bincount(owner, np.isin(kinds, own)[items], len(sizes))
        similar = np.flatnonzero((held >= SIMILARITY * (len(own) + sizes - held)) & (groups != group))
        _, first = np.unique(groups[similar], return_index=True)
        found += [(node, n) for n in nodes[similar[first]]]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _remaining_links(grouped: DataFrame, profiles: DataFrame) -> DataFrame:
    """Links of the members outside their bucket's largest group with any member of another group.

    Both sides are dealt into blocks, and a task compares two blocks, so a large
    bucket is never in one place and no pair of members becomes a row.
    """
    largest = kept(grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
                   .agg(F.max(F.struct("n", "group")).alias("top"), F.sum("n").alias("all")).where("top.n < all"), "open_buckets")
    spread = grouped.join(largest, "key").withColumn("outside", F.col("group") != F.col("top.group"))
    wholes, rests = F.ceil(F.col("all") / BLOCK), F.ceil((F.col("all") - F.col("top.n")) / BLOCK)
    number = F.xxhash64("node", F.lit(-1))
    whole = spread.select("key", "node", "group", F.lit(False).alias("outside"),
                          F.explode(F.sequence(F.lit(0).cast("long"), rests - 1)).alias("i"), F.pmod(number, wholes).alias("j"))
    rest = spread.where("outside").select("key", "node", "group", "outside", F.pmod(number, rests).alias("i"),
                                          F.explode(F.sequence(F.lit(0).cast("long"), wholes - 1)).alias("j"))
    return whole.unionByName(rest).join(profiles, "node").groupBy("key", "i", "j").applyInArrow(_first_links, "a long, b long")


def group_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``(id, class_id, class_size)`` for every row of ``docs``.

    Documents are linked when the multisets of their five-word shingles have a
    Jaccard similarity of at least 0.8; a class is what links connect, named by
    its smallest id.  Case and punctuation do not matter.

    Members of a bucket are not compared all with all: each is compared with a
    hub, in up to ``HUB_ROUNDS`` rounds with other hubs, which joins large groups
    by few comparisons.  Only members still apart after that are compared with
    every member of their bucket outside their own group, so no link between
    groups is missed.

    Texts with fewer than five words are one shingle.  Texts without words
    (null, empty) are copies of each other.  Repeated rows are copies too; an
    id that is null never names a class that has another.
    """
    texts = kept(docs.select(F.col(id_col).alias("id"), _signed(raw(text_col)).alias("s"))
                 .select("id", "s.*", F.monotonically_increasing_id().alias("row")), "signatures")
    # Counts are written before they are joined back, so that Spark can split a hot text or bucket.
    distinct = kept(texts.groupBy("digest").agg(F.min("row").alias("node")), "distinct_texts")
    members = texts.select("id", "digest").join(distinct, "digest").select("id", "node")
    buckets = (texts.select(F.col("row").alias("node"), "bands").join(distinct.select("node"), "node")
               .select("node", F.explode("bands").alias("key")))
    shared = kept(buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"), "shared_keys")
    buckets = kept(buckets.join(shared, "key"), "buckets")
    groups = kept(buckets.select("node", F.col("node").alias("group")).distinct(), "groups")
    profiles = kept(texts.select(F.col("row").alias("node"), "profile").join(groups.select("node"), "node"), "profiles")

    for turn in range(HUB_ROUNDS + 1):
        grouped = kept(buckets.join(groups, "node"), "grouped") if turn else buckets.withColumn("group", F.col("node"))
        if turn < HUB_ROUNDS:
            linked = _linked(_hubs(grouped, F.xxhash64("node", F.lit(turn))), profiles)
        else:
            linked = _remaining_links(grouped, profiles)
        found = kept(linked, "found_links")
        if not found.isEmpty():
            groups = _merged(groups, found)

    named = members.join(groups, "node", "left").select("id", F.coalesce("group", "node").alias("group"))
    named = kept(named, "named_groups")
    classes = kept(named.groupBy("group").agg(F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size")), "classes")
    return named.join(classes, "group").select(F.col("id").alias(id_col), "class_id", "class_size")
