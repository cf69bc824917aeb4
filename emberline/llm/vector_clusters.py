"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Rounds of k-means over integer vectors, so that results don't depend on the
order of additions. A few fixed vectors serve as pivots, and every vector's
distance to them is measured and stored once. In each round only the centroids
are measured against the pivots. The difference of two distances to the same
pivot bounds the distance between vector and centroid from below (triangle
inequality), so most centroids that can't be the nearest are ruled out without
looking at the vector; the others get an exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.graph import store
from emberline.session import ship_package
from emberline.sources.tables import read_table

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
PIVOTS = 8
#: Pivots are picked among this many vectors, far from each other.
PIVOT_CHOICE = 512
#: Larger components are held to this limit; squared distances then fit in 64 bits.
LARGEST = 2**27

_SLACK = 1e-9


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``parts``, the components times `scale` rounded down, of all complete, finite vectors."""
    ship_package(vectors.sparkSession)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("embedding")), components), False))
            values = pc.list_flatten(batch.column("embedding")).to_numpy(zero_copy_only=False).astype(np.float64)
            values = values.reshape(-1, components)
            whole = np.isfinite(values).all(axis=1)
            parts = np.clip(np.floor(values[whole] * scale), -LARGEST, LARGEST).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(whole)), _lists(parts)], ["vec_id", "parts"])

    return vectors.select("vec_id", "embedding").mapInArrow(convert, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, parts array<int>")


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)), pa.array(rows.reshape(-1)))


def _rows(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to one point."""
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


def distant_pivots(candidates: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to `count` of the candidates, each as far as possible from those picked before."""
    picked = candidates[:1]
    nearest = np.full(len(candidates), np.iinfo(np.int64).max)
    while 0 < len(picked) < count:
        nearest = np.minimum(nearest, squared_distances(candidates, picked[-1]))
        if not nearest.max():
            break
        picked = np.vstack([picked, candidates[nearest.argmax()]])
    return picked


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.column_stack([squared_distances(vectors, x) for x in pivots]).astype(np.float64))


def nearest_centroids(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, centroid_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; the smaller number wins ties."""
    bound = np.zeros((len(vectors), len(centroids)))
    for pivot in range(to_pivots.shape[1]):
        np.maximum(bound, np.abs(to_pivots[:, pivot, None] - centroid_pivots[None, :, pivot]), out=bound)
    # The slack keeps rounded bounds below the true distance.
    bound = np.square(np.maximum(bound - _SLACK * (to_pivots.max(axis=1, initial=0)[:, None] + 1), 0)) * (1 - _SLACK)
    cluster = bound.argmin(axis=1)
    apart = vectors.astype(np.int64) - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    guess = cluster.copy()
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero((bound[:, number] <= distance) & (guess != number))
        found = squared_distances(vectors[open_rows], centroid)
        closer = (found < distance[open_rows]) | ((found == distance[open_rows]) & (number < cluster[open_rows]))
        cluster[open_rows[closer]], distance[open_rows[closer]] = number, found[closer]
    return cluster, distance


def _moved(measured: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: exact means, rounded down, of the vectors nearest to each."""
    width, to_centroids = centroids.shape[1], pivot_distances(centroids, pivots)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _rows(batch.column("parts"), width)
            cluster, _ = nearest_centroids(vectors, _rows(batch.column("to_pivots"), len(pivots)), centroids, to_centroids)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(vectors[order].astype(np.int64), starts, axis=0)
            counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(counts), _lists(sums)], ["cluster", "n", "sums"])

    parts = measured.select("parts", "to_pivots").mapInArrow(add, "cluster int, n long, sums array<long>").where("n > 0")
    total = parts.select("cluster", "n", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
    moved = centroids.copy()
    # One row per centroid and component reaches the driver.
    for row in total.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(19,0)")).alias("total")).collect():
        moved[row["cluster"], row["at"]] = int(row["total"]) // row["n"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """The nearest centroid of every vector after some rounds of k-means.

    `vectors` has ``vec_id`` and ``embedding``. Vectors that are null, have
    another number of components, or a null or non-finite one, are left out.
    Components are multiplied by `scale` and rounded down; beyond 2**27 they
    are held to that limit. The first centroids are the vectors with the
    smallest sha256 of seed and id; with fewer vectors there are fewer
    centroids. A centroid without vectors stays where it is, and equal
    distances go to the smaller number. Equal rows are vectors of their own.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared), the sums of the
    distances over the cluster and over all (``cluster_inertia``, ``inertia``)
    and ``centroid``, the components of the vector's centroid.
    """
    whole = integer_vectors(vectors, components, scale)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    drawn = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256), "parts")
    sample = np.array([x["parts"] for x in drawn.select("parts").limit(max(clusters, PIVOT_CHOICE)).collect()], np.int64).reshape(-1, components)
    if not len(sample):
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        )
    centroids, pivots = sample[:clusters], distant_pivots(sample)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(_rows(batch.column("parts"), components), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, _lists(distances)], ["vec_id", "parts", "to_pivots"])

    measured = store(whole.mapInArrow(measure, f"vec_id {kind}, parts array<int>, to_pivots array<double>"), "pivot-distances")
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)
    to_centroids = pivot_distances(centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroids(
                _rows(batch.column("parts"), components), _rows(batch.column("to_pivots"), len(pivots)), centroids, to_centroids
            )
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = store(measured.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {x["cluster"]: int(x["total"]) for x in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)")).alias("total")).collect()}
    known = [(number, inertia.get(number, 0), sum(inertia.values()), centroid.tolist()) for number, centroid in enumerate(centroids)]
    summary = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row per centroid.
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def centroid_digest(components: np.ndarray | list[int]) -> str:
    """sha256 of a centroid's components as decimal integers, joined by commas."""
    return hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the whole ``embeddings`` table, each centroid named by a digest of its components."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
