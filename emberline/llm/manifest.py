"""A hash tree over a dataset, with a proof for every document.

Every document is a leaf. The leaves of a source, in the order of their ids,
form a tree in which up to three consecutive nodes become the parent that
hashes them; the sources' roots form one more tree. Whoever holds the one root
can check a single document with the hashes beside its path, without the rest.

Nodes are labelled with the interval of leaves they cover. A node is an
ancestor of a leaf if its interval holds the leaf's rank, and siblings on the
path are the parts of an ancestor's interval without the leaf. Four levels at a
time are kept in one row, a bucket of at most 81 nodes below and 40 above, so
leaves meet all their ancestors of four levels in one join on the bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.graph import store

FANOUT = 3
LEVELS = 4
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<left:string,right:string>>"


def record_digest(fields: Sequence[Column]) -> Column:
    """sha256 over fields: ``-`` for null, else the size in bytes, a colon and the value as text."""
    texts = [x.cast("string") for x in fields]
    return F.sha2(F.concat(*(F.when(x.isNull(), "-").otherwise(F.concat(F.octet_length(x), F.lit(":"), x)) for x in texts)), 256)


def ranked(leaves: DataFrame, tree: str, order: Sequence[str], name: str) -> DataFrame:
    """`leaves` with their 0-based ``low`` in their tree by `order`, and the tree's ``size``; null keys come first.

    Rows are sorted across partitions and numbered within each; the numbers of
    earlier partitions are added from one row per tree and partition. No tree
    has to fit in a task.
    """
    keys = [tree, *order]
    placed = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = store(placed.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), name)
    parts = placed.groupBy(F.col(tree).alias("of"), F.col("part").alias("in")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    earlier = F.coalesce(F.sum("rows").over(Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("of", "in", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("of")).alias("size"))
    met = placed.join(store(starts, f"{name}-starts"), (F.col("part") == F.col("in")) & F.col(tree).eqNullSafe(F.col("of")))
    return met.withColumn("low", F.col("row") + F.col("shift")).drop("of", "in", "part", "row", "shift")


def _parents(below: Column, level: int) -> Column:
    """Nodes over runs of `FANOUT` nodes: their level, interval, digest and children."""
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(below) - 1) / FANOUT).cast("int")), lambda i: F.slice(below, i * FANOUT + 1, FANOUT))
    return F.transform(
        runs,
        lambda run: F.struct(
            F.lit(level).alias("level"),
            F.element_at(run, 1)["low"].alias("low"),
            F.element_at(run, -1)["high"].alias("high"),
            F.sha2(F.array_join(F.transform(run, lambda x: x["digest"]), ""), 256).alias("digest"),
            run.alias("children"),
        ),
    )


def tree_buckets(leaves: DataFrame, name: str) -> list[DataFrame]:
    """All inner nodes over `leaves` (``tree``, ``size``, ``low``, ``digest``), one table per four levels.

    A row holds the ``nodes`` over 81 consecutive nodes of the level below;
    ``low`` is the first leaf it covers. Trees end at their root.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, tables, level = leaves.select("tree", "size", "low", (F.col("low") + 1).alias("high"), "digest"), [], 0
    while FANOUT**level < largest:
        width = FANOUT ** (level + LEVELS)
        rows = nodes.where(F.col("size") > FANOUT**level).groupBy("tree", "size", (F.floor(F.col("low") / width) * width).alias("low"))
        rows = rows.agg(F.sort_array(F.collect_list(F.struct("low", "high", "digest"))).alias("level0"))
        for step in range(LEVELS):
            below = F.transform(f"level{step}", lambda x: F.struct(x["low"], x["high"], x["digest"]))
            here = _parents(below, level + step + 1)
            # Above its root a tree has no nodes.
            rows = rows.withColumn(f"level{step + 1}", F.when(F.col("size") > FANOUT ** (level + step), here))
        found = F.flatten(F.array_compact(F.array(*(f"level{step + 1}" for step in range(LEVELS)))))
        tables.append(store(rows.select("tree", "size", "low", found.alias("nodes")), f"{name}-{level}"))
        top = tables[-1].select("tree", "size", "low", F.element_at("nodes", -1).alias("top"))
        nodes, level = top.select("tree", "size", "low", "top.high", "top.digest"), level + LEVELS
    return tables


def tree_roots(leaves: DataFrame, buckets: list[DataFrame]) -> DataFrame:
    """``tree`` and ``digest`` of every tree's root: the node that covers all leaves."""
    found = leaves.where("size = 1").select("tree", "digest")
    for table in buckets:
        nodes = table.where("low = 0").select("tree", "size", F.explode("nodes").alias("node"))
        found = found.unionByName(nodes.where("node.low = 0 and node.high = size").select("tree", "node.digest"))
    return found


def with_paths(nodes: DataFrame, buckets: list[DataFrame], level: int = 0) -> DataFrame:
    """`nodes` (``tree``, ``low``) with their ``path`` to the root of their tree.

    A path has one entry per level, from the bottom up: the digests of the
    siblings to the left, and of those to the right, each joined.
    """
    if not buckets:
        return nodes.withColumn("path", F.array().cast(_PATH))
    width = FANOUT ** (level + LEVELS)
    above = with_paths(buckets[0].select("tree", "low", F.col("nodes").alias("inside")), buckets[1:], level + LEVELS)
    above = above.select("tree", F.col("low").alias("bucket"), F.col("inside").alias("nodes"), F.col("path").alias("upper"))
    met = nodes.withColumn("bucket", (F.floor(F.col("low") / width) * width)).join(above, ["tree", "bucket"], "left")

    def beside(node: Column) -> Column:
        left = F.filter(node["children"], lambda x: x["high"] <= F.col("low"))
        right = F.filter(node["children"], lambda x: x["low"] > F.col("low"))
        return F.struct(*(F.array_join(F.transform(side, lambda x: x["digest"]), "").alias(name) for side, name in ((left, "left"), (right, "right"))))

    ancestors = F.filter("nodes", lambda x: (x["low"] <= F.col("low")) & (F.col("low") < x["high"]))
    path = F.concat(F.transform(ancestors, beside), F.col("upper"))
    return met.withColumn("path", F.coalesce(path, F.array().cast(_PATH))).drop("bucket", "nodes", "upper")


def folded(path: Column, digest: Column) -> Column:
    """The root that follows from a leaf's digest and the siblings on its path."""
    return F.aggregate(path, digest, lambda found, x: F.sha2(F.concat(x["left"], found, x["right"]), 256))


def document_proofs(docs: DataFrame, received: str = "text", fields: Sequence[str] = FIELDS) -> DataFrame:
    """The hash tree over `docs`, with a proof for every document, checked against the text as received.

    `docs` holds the `fields` and, in column `received`, each document's text
    as it stands in the copy to check. Leaves hash all fields; null and empty
    differ. Rows that repeat a ``doc_id`` are leaves of their own, in the order
    of their digests. Without documents there are no rows. Other columns are
    ignored.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the source's tree), ``root``,
    ``path`` (the siblings up to the root), ``folded_root`` (from the received
    text and the path) and ``verified``.
    """
    copy = [F.col(received if x == "text" else x) for x in fields]
    leaves = docs.select("doc_id", "source", record_digest([F.col(x) for x in fields]).alias("digest"), record_digest(copy).alias("received"))
    leaves = ranked(leaves, "source", ["doc_id", "digest"], "leaves")
    # Sources get numbers in the order of their names; one short row per source is sorted in one task.
    sources = leaves.groupBy("source").agg(F.first("size").alias("leaves"))
    sources = sources.select(F.col("source").alias("name"), (F.row_number().over(Window.orderBy("source")) - 1).cast("long").alias("tree"))
    leaves = leaves.join(store(sources, "sources"), F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    leaves = store(leaves, "numbered-leaves")
    buckets = tree_buckets(leaves, "nodes")
    roots = tree_roots(leaves, buckets)
    tops = store(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("low"), "digest", F.count("*").over(Window.partitionBy()).alias("size")), "subroots")
    upper = tree_buckets(tops, "source-nodes")
    root = tree_roots(tops, upper).select(F.col("digest").alias("root"))
    tops = with_paths(tops, upper).select(F.col("low").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("upper path"))
    # The root is one row.
    tops = store(tops.join(F.broadcast(root)), "source-paths")
    proven = with_paths(leaves, buckets).join(tops, "tree").withColumn("path", F.concat("path", "upper path"))
    proven = proven.withColumn("folded_root", folded(F.col("path"), F.col("received")))
    return proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def path_digest(path: Column) -> Column:
    """sha256 of all siblings on a path, from the bottom up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), ""), 256)
