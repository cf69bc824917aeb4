"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.session import fresh_path, ship_package

#: A task follows about so many links at a time.
LINKS_AT_ONCE = 1_000_000


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: cuts lineage and survives lost executors."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _point_to_least(links: DataFrame, with_self: bool) -> DataFrame:
    """Link every neighbour of a node to the least one among the neighbours (and the node)."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    if with_self:
        least = least.select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's component: columns ``node`` and ``root``.

    `links` has columns ``a`` and ``b``. Alternates two steps until nothing
    changes: every node hangs its larger neighbours, then its smaller ones and
    itself, on the least neighbour. Long chains shrink by half each time, and a
    node with many neighbours is only ever a partial minimum and a join key.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _point_to_least(both, True).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        grouped = _point_to_least(larger, False)
        smaller = grouped.select("a", F.col("least").alias("b")).unionByName(grouped.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = store(smaller.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def _least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links with the least node they lead to, except those that are the least."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, other = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while True:
        x, y = least[one], least[other]
        apart = x != y
        if not apart.any():
            moved = least != np.arange(len(nodes))
            return nodes[moved], nodes[least[moved]]
        np.minimum.at(least, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (least[least] != least).any():
            least = least[least]


def shortened(links: DataFrame) -> DataFrame:
    """Fewer links (``a``, ``b``) with the same components.

    Each task follows the links it holds, a bounded number at a time, and keeps
    one from every node to the least node reached.
    """
    ship_package(links.sparkSession)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def short() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            ends = _least_reached(*(table.column(c).to_numpy() for c in ("a", "b")))
            return pa.RecordBatch.from_arrays([pa.array(x, table.schema.field("a").type) for x in ends], ["a", "b"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LINKS_AT_ONCE:
                yield short()
                held.clear()
        if held:
            yield short()

    return links.select("a", "b").mapInArrow(follow, links.select("a", "b").schema)


def placed_components(links: DataFrame, place: Column) -> DataFrame:
    """`components` of links between nodes that lie near each other.

    Links of one `place` are followed in one task first. Most nodes then have a
    single link, to a smaller node, and take its component in the end. Only the
    others, where places meet, are followed over the whole table.
    """
    links = links.where("a <> b").withColumn("place", place).select("a", "b", "place").repartition("place")
    links = store(shortened(links), "short-links")
    single = links.select(F.explode(F.array("a", "b")).alias("a")).groupBy("a").agg(F.count("*").alias("n")).where("n = 1")
    ends = store(links.join(single.select("a", F.lit(True).alias("single")), "a", "left"), "link-ends")
    roots = components(ends.where("single is null").select("a", "b"))
    last = ends.where("single").join(roots, F.col("b") == F.col("node"), "left").select(F.col("a").alias("node"), F.coalesce("root", "b").alias("root"))
    return roots.unionByName(last)
