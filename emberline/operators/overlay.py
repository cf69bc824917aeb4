"""Laying outlines over each other: what several of them cover together, and where two overlap.

Outlines are cut into pieces at every point where they meet or cross, found
through shared grid cells. No outline passes through the inside of a piece, so
a point just beside its middle tells what covers that whole side. A piece bounds
the union of some outlines if only one of its sides is covered by any of them.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.geometry import orientation
from emberline.operators.graph import store
from emberline.operators.spatial import GridIndex, default_cell_size, join_points_in_polygons, polygon_edges
from emberline.session import ship_package

#: How far beside a piece its sides are looked up, in degrees: a tenth of a millimetre on the ground.
BESIDE = 1e-9

Point = tuple[float, float]
_ENDS = ["ax", "ay", "bx", "by"]
_PIECE = ["layer", *_ENDS]
_RINGS = pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))


def _side(a: Column, b: Column, p: Column) -> Column:
    """Exact side (-1, 0, 1) of `p` at the line from `a` to `b`."""
    return orientation(a["x"] - p["x"], a["y"] - p["y"], b["x"] - p["x"], b["y"] - p["y"])


def _spread(rows: DataFrame) -> DataFrame:
    """Rows over all cores: outlines are few bytes, but each costs much geometry."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))


def outline_segments(edges: DataFrame) -> DataFrame:
    """Distinct edges per ``layer``, whatever their direction, as ``a`` and ``b`` with the ``keys`` that have them."""
    a, b = F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")), F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))
    ends = edges.select("layer", "key", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a <> b")
    return ends.groupBy("layer", "a", "b").agg(F.sort_array(F.collect_set("key")).alias("keys"))


def meeting_points(segments: DataFrame, cell_size: float) -> DataFrame:
    """Where a segment is met between its ends: ``layer``, ``a``, ``b``, the ``point``, and ``crossed_by``, the keys of a segment crossing it there."""

    def cells(axis: str) -> Column:
        low, high = F.least(f"a.{axis}", f"b.{axis}"), F.greatest(f"a.{axis}", f"b.{axis}")
        return F.explode(F.sequence(F.floor(low / cell_size), F.floor(high / cell_size)))

    placed = segments.withColumn("cx", cells("x")).withColumn("cy", cells("y"))
    other = placed.select("layer", "cx", "cy", F.col("a").alias("c"), F.col("b").alias("d"), F.col("keys").alias("others"))
    a, b, c, d = (F.col(x) for x in "abcd")

    def apart(axis: str) -> Column:
        low, high = (lambda p, q: F.least(p[axis], q[axis])), (lambda p, q: F.greatest(p[axis], q[axis]))
        return (high(a, b) < low(c, d)) | (high(c, d) < low(a, b))

    pairs = placed.join(other, ["layer", "cx", "cy"]).where((F.struct("a", "b") < F.struct("c", "d")) & ~apart("x") & ~apart("y"))
    pairs = _spread(pairs.select("layer", "a", "b", "keys", "c", "d", "others"))
    pairs = pairs.withColumns({"of_c": _side(a, b, c), "of_d": _side(a, b, d), "of_a": _side(c, d, a), "of_b": _side(c, d, b)})
    pairs = pairs.where("of_c * of_d <= 0 and of_a * of_b <= 0")
    run, rise = b["x"] - a["x"], b["y"] - a["y"]
    over, up = d["x"] - c["x"], d["y"] - c["y"]
    along = ((c["x"] - a["x"]) * up - (c["y"] - a["y"]) * over) / F.nullif(run * up - rise * over, F.lit(0.0))
    crossing = F.struct((a["x"] + along * run).alias("x"), (a["y"] + along * rise).alias("y"))
    crosses = (F.col("of_c") * F.col("of_d") < 0) & (F.col("of_a") * F.col("of_b") < 0)

    def met(segment: tuple[Column, Column], point: Column, where: Column, by: Column) -> Column:
        nobody = F.array().cast("array<string>")
        found = F.struct(segment[0].alias("a"), segment[1].alias("b"), point.alias("point"), F.coalesce(by, nobody).alias("crossed_by"))
        return F.when(where, found)

    def between(p: Column, side: str, ends: tuple[Column, Column]) -> Column:
        inside = p["x"].between(F.least(ends[0]["x"], ends[1]["x"]), F.greatest(ends[0]["x"], ends[1]["x"]))
        inside &= p["y"].between(F.least(ends[0]["y"], ends[1]["y"]), F.greatest(ends[0]["y"], ends[1]["y"]))
        return (F.col(side) == 0) & inside & (p != ends[0]) & (p != ends[1])

    none = F.lit(None).cast("array<string>")
    points = [met((a, b), crossing, crosses, F.col("others")), met((c, d), crossing, crosses, F.col("keys"))]
    points += [met((a, b), p, between(p, side, (a, b)), none) for p, side in ((c, "of_c"), (d, "of_d"))]
    points += [met((c, d), p, between(p, side, (c, d)), none) for p, side in ((a, "of_a"), (b, "of_b"))]
    return pairs.select("layer", F.explode(F.array_compact(F.array(*points))).alias("met")).select("layer", "met.*")


def cut_segments(segments: DataFrame, meetings: DataFrame) -> DataFrame:
    """The pieces of all segments between their meeting points: ``layer``, ``ax``, ``ay``, ``bx``, ``by``."""
    ends = segments.select("layer", "a", "b", F.explode(F.array("a", "b")).alias("point"))
    points = ends.unionByName(meetings.select("layer", "a", "b", "point")).distinct()
    along = (F.col("point.x") - F.col("a.x")) * (F.col("b.x") - F.col("a.x")) + (F.col("point.y") - F.col("a.y")) * (F.col("b.y") - F.col("a.y"))
    following = F.lead("point").over(Window.partitionBy("layer", "a", "b").orderBy(along, "point"))
    pieces = points.select("layer", F.col("point").alias("from"), following.alias("to")).where("to is not null")
    low, high = F.least("from", "to"), F.greatest("from", "to")
    return pieces.select("layer", low["x"].alias("ax"), low["y"].alias("ay"), high["x"].alias("bx"), high["y"].alias("by")).distinct()


def covered_sides(pieces: DataFrame, index: GridIndex) -> DataFrame:
    """Each piece with every polygon of `index` that covers one of its sides: ``key`` and ``side`` (1 left, -1 right)."""
    run, rise = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    beside = F.col("side") * BESIDE / F.hypot(run, rise)
    probes = _spread(pieces).withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1)))).withColumns(
        {"x": (F.col("ax") + F.col("bx")) / 2 - beside * rise, "y": (F.col("ay") + F.col("by")) / 2 + beside * run}
    )
    return join_points_in_polygons(probes, index, key_name="key").drop("x", "y")


def traced_rings(segments: Iterable[tuple[Point, Point]]) -> list[list[Point]]:
    """Closed rings made of directed segments. A path that does not close encloses nothing and is left out."""
    following: dict[Point, list[Point]] = {}
    for start, end in segments:
        following.setdefault(start, []).append(end)
    rings = []
    while following:
        path = [next(iter(following))]
        place = {path[0]: 0}
        while path[-1] in following:
            ends = following[path[-1]]
            point = ends.pop()
            if not ends:
                del following[path[-1]]
            if point not in place:
                place[point] = len(path)
                path.append(point)
                continue
            first = place[point]
            rings.append([*path[first:], point])
            for passed in path[first + 1 :]:
                del place[passed]
            del path[first + 1 :]
    return rings


def dissolved(regions: DataFrame, layer: str, index: GridIndex, key: str = "GEOID", geometry: str = "geometry") -> DataFrame:
    """The union of the outlines of each `layer` value: `layer` and ``g``, outer rings clockwise and holes counter-clockwise.

    `index` is the grid index over the same outlines. Null and empty outlines
    add nothing; a value that has no others has no row. Only the last step, the
    tracing of rings, sees a whole outline at once, without its inner borders.
    """
    ship_package(regions.sparkSession)
    layers = regions.select(F.col(key).alias("key"), F.col(layer).alias("layer"))
    edges = polygon_edges(regions, key, geometry).join(layers, "key")
    segments = store(outline_segments(edges), "segments")
    pieces = cut_segments(segments, meeting_points(segments, index.cell_size))
    covered = covered_sides(pieces, index).join(layers, ["key", "layer"], "left_semi")
    bounds = covered.groupBy(*_PIECE).agg(F.min("side").alias("side"), F.max("side").alias("other")).where("side = other")

    def trace(keys: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        segments = []
        for ax, ay, bx, by, side in zip(*(rows.column(x).to_pylist() for x in [*_ENDS, "side"]), strict=True):
            # The covered side goes to the right.
            segments.append(((bx, by), (ax, ay)) if side == 1 else ((ax, ay), (bx, by)))
        rings = [[{"x": x, "y": y} for x, y in ring] for ring in traced_rings(segments)]
        return pa.table({"layer": pa.array([keys[0].as_py()]), "g": pa.array([rings], _RINGS)})

    traced = bounds.groupBy("layer").applyInArrow(trace, "layer string, g array<array<struct<x:double,y:double>>>")
    return traced.withColumnRenamed("layer", layer)


def overlapping_pairs(regions: DataFrame, index: GridIndex, key: str = "GEOID", geometry: str = "geometry") -> DataFrame:
    """Pairs of outlines with a common inside: both keys, smaller first, and the bounds of all they share.

    The shared area is bounded by pieces that both outlines cover on one side,
    by points where the outlines cross, and by corners of one inside the other.
    """
    edges = polygon_edges(regions, key, geometry).withColumn("layer", F.lit(0))
    segments = store(outline_segments(edges), "segments")
    meetings = store(meeting_points(segments, index.cell_size), "meetings")
    covered = covered_sides(cut_segments(segments, meetings), index).groupBy(*_PIECE, "side").agg(F.collect_set("key").alias("keys")).where("size(keys) > 1")
    one = covered.select("keys", F.col("keys").alias("others"), F.explode(F.array(*(F.struct(F.col(f"{p}x").alias("x"), F.col(f"{p}y").alias("y")) for p in "ab"))).alias("p"))
    crossed = meetings.where("size(crossed_by) > 0").join(segments, ["layer", "a", "b"]).select("keys", F.col("crossed_by").alias("others"), F.col("point").alias("p"))
    corners = segments.select("keys", F.explode(F.array("a", "b")).alias("p")).select("keys", "p", "p.x", "p.y")
    inside = join_points_in_polygons(corners, index, key_name="other").select("keys", F.array("other").alias("others"), "p")
    pairs = one.unionByName(crossed).unionByName(inside).withColumn("one", F.explode("keys")).withColumn("other", F.explode("others")).where("one <> other")
    names = F.least("one", "other").alias(f"{key}_a"), F.greatest("one", "other").alias(f"{key}_b")
    return pairs.groupBy(*names).agg(*(f(f"p.{c}").alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("x", "y")))
