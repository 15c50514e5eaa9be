"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each of them.

Every row has a digest, its leaf.  The leaves of a group (a source of documents) stand in the order of
their ids; every ``ARITY`` neighbours are hashed into a node, the nodes likewise, until one is left, the
group's subroot.  The subroots of all groups, in the order of the groups, form a last tree, whose top is
the root.

The levels are stored as node rows linked to their parents.  :func:`verify_documents` climbs from the
leaves to the root with a recursive query, so any changed, missing or swapped row is named.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstats.llm.texts import kept, numbered

ARITY = 16
HASHED = ("doc_id", "source", "lang", "n_chars", "text")
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
LEAVES_PER_COPY = 4096  # a node is stored in so many copies that no more leaves climb through one


class Manifest(NamedTuple):
    """``leaves`` (one per row: ``id``, ``copy``, ``leaf``, and the ``parent`` it hangs below at ``slot``),
    ``nodes`` (``node`` and which ``copy`` of it, its ``parent``, of which there are ``parent_copies``, and the
    ``slot`` there, the ``children`` digests it hashes, and ``subroot``, its own digest if it is the top of a
    group), and the ``root``."""

    leaves: DataFrame
    nodes: DataFrame
    root: str


def row_digest(columns: tuple[str, ...] = HASHED) -> Column:
    """SHA-256 of a row's values, each as ``bytes:value``, or ``-`` if null."""
    texts = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]).cast("binary"), 256)


def _key(tree: Column, level: int, place: Column) -> Column:
    return F.concat_ws(" ", F.lit(level), place.cast("long"), tree)


def _linked(members: DataFrame, level: int, n_trees: int) -> DataFrame:
    """``members`` (``tree``, ``place``, ``size`` of their level, ``number`` of their tree) with ``parent`` and ``slot``.
    The top of a group's tree hangs below the tree of subroots, called ``*``."""
    inner, subroot = F.col("size") > 1, (F.col("tree") != "*") & F.lit(n_trees > 1)
    above = F.floor(F.col("place") / ARITY), F.floor(F.col("number") / ARITY)
    return members.withColumns({
        "parent": F.when(inner, _key(F.col("tree"), level + 1, above[0])).when(subroot, _key(F.lit("*"), 1, above[1])),
        "slot": F.when(inner, F.col("place") % ARITY).when(subroot, F.col("number") % ARITY).cast("int")})


def _levels(members: DataFrame, widest: int, n_trees: int) -> tuple[list[DataFrame], DataFrame]:
    """Node rows of every level above ``members`` (``tree``, ``place``, ``size``, ``number``, ``digest``, and how many
    leaves are ``below``), and the members left alone at the top of their trees."""
    nodes, tops, level = [], members.where("size = 1"), 0
    while widest > 1:
        level, widest = level + 1, -(-widest // ARITY)
        runs = (members.where("size > 1").groupBy("tree", F.floor(F.col("place") / ARITY).alias("place"))
                .agg(F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("run"),
                     F.ceil(F.max("size") / ARITY).alias("size"), F.max("number").alias("number"), F.sum("below").alias("below"))
                .withColumn("children", F.array_join("run.digest", ""))
                .withColumn("digest", F.sha2(F.col("children").cast("binary"), 256)))
        members = kept(_linked(runs.drop("run"), level, n_trees).withColumn("node", _key(F.col("tree"), level, F.col("place"))),
                       "manifest_nodes")
        nodes.append(members)
        tops = tops.unionByName(members.where("size = 1").select(*tops.columns))
    return nodes, tops


def _copies(rows: DataFrame, digest: str) -> DataFrame:
    """Rows that share an id, numbered by their digests; nearly always there is one."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("id").orderBy(digest)))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "source",
                   columns: tuple[str, ...] = HASHED) -> Manifest:
    """The manifest of ``docs``.

    Null groups and ids come first, and rows that share an id follow their digests.  An empty table has
    no nodes and the SHA-256 of nothing as its root.  The driver only sees the number of groups, the size
    of the largest, and the root.
    """
    group = F.col(f"`{group_col}`").cast("string")
    tree = F.coalesce(F.concat(F.lit("+"), group), F.lit(""))  # orders null groups first and never equals "*"
    rows = docs.select(tree.alias("tree"), F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("digest"))
    rows = numbered(rows, "manifest_leaves", "tree", "id", "digest")
    trees = numbered(rows.groupBy("tree").agg(F.min("index").alias("first"), F.count(F.lit(1)).alias("size")),
                     "manifest_groups", "tree").withColumnRenamed("index", "number")
    n_trees, widest = trees.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(0))).first()
    members = rows.join(trees, "tree").select("tree", "id", "digest", "size", "number", (F.col("index") - F.col("first")).alias("place"),
                                               F.lit(1).cast("long").alias("below"))
    nodes, subroots = _levels(members.drop("id"), widest, n_trees)
    upper, top = _levels(subroots.select(F.lit("*").alias("tree"), F.col("number").alias("place"), F.lit(n_trees).alias("size"),
                                         F.lit(None).cast("long").alias("number"), "digest", "below"), n_trees, n_trees)
    root = top.select("digest").first()
    leaves = _linked(members, 0, n_trees).select("id", F.col("digest").alias("leaf"), "parent", "slot")
    subroot = F.when((F.col("size") == 1) & (F.col("tree") != "*"), F.col("digest")).alias("subroot")
    stored = docs.sparkSession.createDataFrame([], "node string, parent string, slot int, children string, subroot string, copies long")
    for level in nodes + upper:
        stored = stored.unionByName(level.select("node", "parent", "slot", "children", subroot,
                                                 F.ceil(F.col("below") / LEAVES_PER_COPY).alias("copies")))
    parents = stored.select(F.col("node").alias("parent"), F.col("copies").alias("parent_copies"))
    copied = stored.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies")
    stored = kept(copied.join(parents, "parent", "left"), "manifest_tree")
    return Manifest(_copies(leaves, "leaf"), stored, root[0] if root else _nothing(docs.sparkSession))


def _nothing(spark: SparkSession) -> str:
    return spark.range(1).select(F.sha2(F.lit("").cast("binary"), 256)).first()[0]


# A climb starts below each lowest node, for the up to 16 leaves there at once: they share all siblings
# but those of the first step, so each sibling moves once for all of them.  Each leaf's own hash is
# folded at every step.  Near the root, where all climbs meet, they spread over the copies of a node.
# A digest has 64 characters.
CLIMB = """
WITH RECURSIVE climb AS (
    SELECT l.parent AS start, n.parent, n.parent_copies, n.slot, n.children AS run, CAST('' AS STRING) AS above, n.subroot,
           transform(l.leaves, x -> named_struct('id', x.id, 'leaf', x.leaf, 'slot', x.slot, 'hash',
               CASE WHEN n.node IS NULL THEN x.hash ELSE
                   sha2(concat(left(n.children, 64 * x.slot), x.hash, substr(n.children, 64 * x.slot + 65)), 256) END)) AS leaves
    FROM {leaves} l LEFT JOIN {nodes} n ON n.node = l.parent AND n.copy = 0
    UNION ALL
    SELECT c.start, n.parent, n.parent_copies, n.slot, c.run,
           concat(c.above, left(n.children, 64 * c.slot), substr(n.children, 64 * c.slot + 65)),
           coalesce(c.subroot, n.subroot),
           transform(c.leaves, x -> named_struct('id', x.id, 'leaf', x.leaf, 'slot', x.slot, 'hash',
               sha2(concat(left(n.children, 64 * c.slot), x.hash, substr(n.children, 64 * c.slot + 65)), 256)))
    FROM climb c JOIN {nodes} n ON n.node = c.parent AND n.copy = pmod(xxhash64(c.start), c.parent_copies)
)
SELECT run, above, subroot, leaves FROM climb WHERE parent IS NULL
"""


def verify_documents(manifest: Manifest, docs: DataFrame, id_col: str = "doc_id", columns: tuple[str, ...] = HASHED) -> DataFrame:
    """Each row of the manifest, checked against the row of ``docs`` that has its id today.

    Returns ``id``, ``leaf``, ``subroot`` and ``root`` as stored; ``siblings``, the digests that prove the
    row, from its neighbours up to the root's; ``folded_root``, the root that today's row and the
    siblings give (null if the row is gone); and ``verified``, whether it is the stored root.  Rows that
    ``docs`` has beyond the manifest are not reported; they change the root of a new manifest.
    """
    spark = docs.sparkSession
    today = _copies(docs.select(F.col(f"`{id_col}`").alias("today"), F.col(f"`{id_col}`").alias("id"), row_digest(columns).alias("hash")),
                    "hash").withColumnRenamed("copy", "today_copy").drop("id")
    same = F.col("id").eqNullSafe(F.col("today")) & (F.col("copy") == F.col("today_copy"))
    leaves = (manifest.leaves.join(today, same, "left").groupBy("parent")
              .agg(F.collect_list(F.struct("id", "leaf", "slot", "hash")).alias("leaves")))
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the height of the tree ends the recursion
    try:
        climbed = kept(spark.sql(CLIMB, leaves=leaves, nodes=manifest.nodes), "manifest_climb")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    climbed = climbed.select("run", "above", "subroot", F.inline("leaves"))
    own = F.coalesce(F.concat(F.expr("left(run, 64 * slot)"), F.expr("substr(run, 64 * slot + 65)")), F.lit(""))
    root = F.lit(manifest.root)
    return climbed.select("id", "leaf", F.coalesce("subroot", "leaf").alias("subroot"), root.alias("root"),
                          F.concat(own, "above").alias("siblings"), F.col("hash").alias("folded_root"),
                          F.coalesce(F.col("hash") == root, F.lit(False)).alias("verified"))
