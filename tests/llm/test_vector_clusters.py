from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from emberline.llm.vector_clusters import centroid_digest, cluster_vectors, nearest_centroids, pivot_distances

SCHEMA = "vec_id long, embedding array<float>, cluster string, parts int"


def _vectors(count: int, components: int = 64) -> list[tuple]:
    draw = random.Random(count)
    centres = [[draw.gauss(0, 1) for _ in range(components)] for _ in range(9)]
    rows = [(i, [float(np.float32(x + draw.gauss(0, 0.4))) for x in centres[draw.randrange(9)]], "own", 1) for i in range(count)]
    return rows + [(count + i, rows[0][1], None, None) for i in range(20)]


def _plain(rows: list[tuple], clusters: int = 16, rounds: int = 3) -> tuple[dict, list]:
    kept = {i: [math.floor(64 * x) for x in v] for i, v, *_ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), number) for number, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for v in kept.values():
            members.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(members[n]) for x in zip(*members[n], strict=True)] if n in members else c for n, c in enumerate(centroids)]
    return {i: nearest(v) for i, v in kept.items()}, centroids


def test_clusters_equal_plain_integers(spark):
    rows = _vectors(400) + [
        (900, None, None, 0),
        (901, [], None, 0),
        (902, [1.0] * 63, None, 0),
        (903, [1.0] * 63 + [None], None, 0),
        (904, [1.0] * 63 + [float("nan")], None, 0),
        (905, [float("-inf")] + [0.0] * 63, None, 0),
        (906, [0.0] * 64, None, 0),
    ]
    want, centroids = _plain(rows)
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {x.vec_id: (x.distance, x.cluster) for x in found} == want and len(found) == len(want)
    sums = {}
    for distance, cluster in want.values():
        sums[cluster] = sums.get(cluster, 0) + distance
    assert all(x.cluster_inertia == sums[x.cluster] and x.inertia == sum(sums.values()) and x.centroid == centroids[x.cluster] for x in found)
    assert centroid_digest([1, -2]) == hashlib.sha256(b"1,-2").hexdigest()


def test_few_none_and_huge_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [0.5] * 64, "", 0), (1, [0.5] * 64, "", 0), (2, [3e38] * 64, "", 0)], SCHEMA)).collect()
    assert sorted(x.vec_id for x in few) == [1, 1, 2] and {x.distance for x in few} == {0}


def test_ties_go_to_the_smaller_number():
    vectors, centroids = np.array([[0, 0], [4, 0]]), np.array([[2, 0], [-2, 0], [2, 0], [4, 1]])
    pivots = np.array([[0, 0], [100, 7]])
    cluster, distance = nearest_centroids(vectors, pivot_distances(vectors, pivots), centroids, pivot_distances(centroids, pivots))
    assert cluster.tolist() == [0, 3] and distance.tolist() == [4, 1]
