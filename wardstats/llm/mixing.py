"""Mixing the documents of many sources by weights that change during training.

A source's schedule gives its weight at equally spaced times of the training, linear in between.  The
schedule's integral is the source's share of all words, up to a limit of repeats; and it says when the
source's words are due.  A source's documents follow one another in a fixed random order, again and
again until its share is reached, and each comes in when the words before it have been used up.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstats.llm.texts import kept

MAX_REPEATS = 3
BUCKET_BITS = 12  # parts in which each source's documents are counted and ordered


def n_words(text: str) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def segments(weights: Column) -> Column:
    """A schedule's pieces between its points, of which there are two at least: ``start``, ``weight`` there, its ``slope``, and the integral ``before``."""
    span = 1 / (F.size(weights) - 1)
    pieces = F.transform(F.slice(weights, 2, F.size(weights) - 1), lambda after, i: F.struct(
        (i * span).alias("start"), weights[i].alias("weight"), ((after - weights[i]) / span).alias("slope"),
        ((after + weights[i]) / 2 * span).alias("area")))
    return F.transform(pieces, lambda piece, i: piece.withField("before", F.aggregate(
        F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda total, earlier: total + earlier["area"])))


def area(pieces: Column) -> Column:
    """The integral of a whole schedule."""
    return F.aggregate(pieces, F.lit(0.0), lambda total, piece: total + piece["area"])


def due_time(pieces: Column, demand: Column) -> Column:
    """When, from 0 to 1, the integral of a schedule reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= demand) & (p["area"] > 0)), -1)
    more = demand - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * more, F.lit(0.0)))
    return piece["start"] + F.coalesce(F.try_divide(2 * more, piece["weight"] + root), F.lit(0.0))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source_size``, ``weight``, ``origin``) with ``target``, the words that the mix takes of each.

    All words are shared by weight.  No source gives more than ``max_repeats`` times its words; what it
    can't give goes to the others.  Sources fill up in the order of room per weight, so one pass over them
    finds the level at which the rest stand.  There is one row per source here, not per document.
    """
    room = F.col("source_size") * F.lit(float(max_repeats))
    fills_at = F.coalesce(F.try_divide(room, "weight"), F.lit(float("inf")))
    order = Window.orderBy("fills_at", "origin")
    full, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(full), F.lit(0.0))
    levels = (sources.withColumns({"room": room, "fills_at": fills_at})
              .withColumn("level", F.try_divide(left, F.sum("weight").over(rest))))
    open_level = F.when(F.col("fills_at") > F.col("level"), F.struct("fills_at", "origin", "level"))
    shared = levels.withColumn("level", F.min(open_level).over(everything)["level"])
    target = F.when(F.col("weight") > 0, F.least("room", F.col("weight") * F.col("level"))).otherwise(0.0)
    return shared.withColumn("target", target).drop("room", "fills_at", "level")


def mix_documents(docs: DataFrame, schedules: list[list[float]], max_repeats: int = MAX_REPEATS, id_col: str = "doc_id",
                  source_col: str = "source", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Every document with its uses in the mix, in the order in which training first meets them.

    ``schedules`` are dealt to the sources in the order of their names (null last) and repeat when there
    are more sources; one of a single weight is constant.  Returns ``id``, ``size`` in words, the ``source_size`` and ``target`` of its source,
    and ``uses``: ``position`` in the training (0 to 1) and ``words`` taken, at most one per repeat.  The
    last use of a source may end within a document, where the target is reached.  Documents without use
    come last.  Rows that share an id are documents of their own.  The result depends only on ids, sources,
    sizes and ``seed``.
    """
    source = F.col(f"`{source_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.concat(F.lit("+"), source), F.lit("-")).alias("origin"),
                       n_words(text_col).alias("size"))
    rows = rows.withColumn("draw", F.xxhash64("id", F.lit(seed)))
    rows = kept(rows.withColumn("bucket", F.shiftrightunsigned("draw", 64 - BUCKET_BITS)), "mix_sizes")

    # Words before each document in its source: those of earlier buckets, then those in its own bucket.
    buckets = rows.groupBy("origin", "bucket").agg(F.sum("size").alias("words"))
    dealt = F.array(*[F.array(*map(F.lit, map(float, s if len(s) > 1 else s * 2))) for s in schedules])
    # "+" sorts before "-", which stands for no source.
    sources = (buckets.groupBy("origin").agg(F.sum("words").alias("source_size"))
               .withColumn("turn", F.row_number().over(Window.orderBy("origin")) - 1)
               .withColumn("pieces", segments(F.get(dealt, F.col("turn") % len(schedules))))
               .withColumn("weight", area(F.col("pieces"))))
    targets = source_targets(sources, max_repeats)
    earlier = Window.partitionBy("origin").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = buckets.select("origin", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")).join(targets, "origin")
    within = Window.partitionBy("origin", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["origin", "bucket"])
              .withColumn("start", F.col("start") + F.col("inside")))

    def use(repeat: Column) -> Column:
        before = F.col("start") + repeat * F.col("source_size")
        words = F.greatest(F.least(F.round("target").cast("long") - before, "size"), F.lit(0))
        demand = F.coalesce(F.try_divide(before * F.col("weight"), "target"), F.lit(0.0))
        return F.struct(due_time(F.col("pieces"), demand).alias("position"), words.cast("long").alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), use), lambda u: u["words"] > 0)
    return (placed.select("id", "size", "source_size", "target", uses.alias("uses"), "draw")
            .orderBy(F.get("uses", F.lit(0))["position"].asc_nulls_last(), "draw", "id").drop("draw"))


def training_order(mixed: DataFrame) -> DataFrame:
    """Every use of every document (``id``, ``position``, ``words``), sorted by position."""
    return mixed.select("id", F.inline("uses")).orderBy("position", "id")
