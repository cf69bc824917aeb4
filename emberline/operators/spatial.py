"""Grid-indexed spatial joins between points and polygon outlines.

Spark has no spatial join, and a join with only a containment predicate plans
as a nested loop. Here the outlines are turned into a grid index once, and
points meet it through an ordinary equi-join on the grid cell, which Spark
runs as a broadcast hash join (index size checked) or a shuffled hash join.

Index rows, one per polygon and grid cell the polygon can contain points of:

* ``inside`` cells: no edge of the polygon comes near the cell, and the cell
  centre is inside, so every point of the cell is strictly inside. Points in
  them need no geometry test at all.
* boundary cells (``inside`` false): some edge touches the cell. They carry
  the polygon's edges that lie in the cell's row band and reach the cell or
  its right, which is all a rightward ray from a point of the cell can meet.

Cells a polygon cannot contain points of have no row, so points there drop out
of the join. Cell membership is ``floor(coordinate / cell_size)`` on both
sides; edges are matched to cells with a small margin, so rounding in that
division never hides an edge from a point.

Outlines are ``array<array<struct<x:double,y:double>>>``: a list of rings,
treated with the even-odd rule. An open ring is closed implicitly; edges with
a null or non-finite vertex are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.geometry import edge_sides, ON_EDGE, point_in_edges
from emberline.session import ship_package

_FINITE = 1.7976931348623157e308
# Default upper bound on the broadcast index; above it the join shuffles on the cell.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Rough serialized size of one edge and of one index row without its edges.
_EDGE_BYTES = 40
_ROW_BYTES = 64


def _finite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) <= F.lit(_FINITE))


def polygon_edges(regions: DataFrame, key: str = "GEOID", geometry: str = "geometry") -> DataFrame:
    """One row per outline edge: ``key, ax, ay, bx, by``.

    Null or empty outlines give no rows. Each ring is closed if its last
    vertex differs from its first.
    """
    rings = regions.select(F.col(key).alias("key"), F.explode(geometry).alias("ring")).where(
        F.size("ring") >= 2
    )
    ring = F.col("ring")
    first, last = F.element_at(ring, 1), F.element_at(ring, -1)
    closed = F.when(first.eqNullSafe(last), ring).otherwise(F.concat(ring, F.array(first)))
    rings = rings.select("key", closed.alias("ring"))
    ring = F.col("ring")

    def edge(i: Column) -> Column:
        return F.struct(
            F.element_at(ring, i + 1)["x"].alias("ax"),
            F.element_at(ring, i + 1)["y"].alias("ay"),
            F.element_at(ring, i + 2)["x"].alias("bx"),
            F.element_at(ring, i + 2)["y"].alias("by"),
        )

    edges = rings.select(
        "key", F.explode(F.transform(F.sequence(F.lit(0), F.size(ring) - 2), edge)).alias("e")
    ).select("key", "e.ax", "e.ay", "e.bx", "e.by")
    return edges.where(_finite(F.col("ax")) & _finite(F.col("ay")) & _finite(F.col("bx")) & _finite(F.col("by")))


def default_cell_size(edges: DataFrame, cells_across: int = 8) -> float:
    """Cell size giving about ``cells_across`` cells over the median polygon width or height.

    Reads one number from a small aggregate over the outline table.
    """
    boxes = edges.groupBy("key").agg(
        (F.max(F.greatest("ax", "bx")) - F.min(F.least("ax", "bx"))).alias("w"),
        (F.max(F.greatest("ay", "by")) - F.min(F.least("ay", "by"))).alias("h"),
    )
    row = boxes.select(F.percentile_approx(F.greatest("w", "h"), 0.5).alias("m")).first()
    median = row["m"] if row is not None else None
    if median is None or not math.isfinite(median) or median <= 0:
        return 1.0
    return float(median) / cells_across


def _segment_touches_box(x_lo: Column, y_lo: Column, x_hi: Column, y_hi: Column) -> Column:
    """The edge ``ax, ay, bx, by`` may touch the box: not all corners lie strictly on one side of its line."""
    ax, ay, bx, by = F.col("ax"), F.col("ay"), F.col("bx"), F.col("by")
    dx, dy = bx - ax, by - ay
    sides = [dx * (cy - ay) - dy * (cx - ax) for cx, cy in ((x_lo, y_lo), (x_lo, y_hi), (x_hi, y_lo), (x_hi, y_hi))]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for s in sides[1:]:
        all_pos = all_pos & (s > 0)
        all_neg = all_neg & (s < 0)
    return ~(all_pos | all_neg)


@dataclass
class GridIndex:
    """A grid index over polygon outlines; see the module docstring."""

    cells: DataFrame
    cell_size: float
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES
    _bytes: int | None = None

    def estimated_bytes(self) -> int:
        """Serialized size estimate of the index, from one small aggregate."""
        if self._bytes is None:
            row = self.cells.agg(
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(F.size(F.coalesce("edges", F.array()))), F.lit(0)).alias("edges"),
            ).first()
            self._bytes = int(row["rows"]) * _ROW_BYTES + int(row["edges"]) * _EDGE_BYTES
        return self._bytes

    def join_side(self) -> DataFrame:
        """The index, marked for broadcast when its measured size allows it."""
        if self.estimated_bytes() <= self.broadcast_limit:
            return F.broadcast(self.cells)
        return self.cells


def build_grid_index(
    regions: DataFrame,
    key: str = "GEOID",
    geometry: str = "geometry",
    cell_size: float | None = None,
    broadcast_limit: int = DEFAULT_BROADCAST_BYTES,
    persist: bool = True,
) -> GridIndex:
    """Build the grid index of ``regions``' outlines, keyed by ``key``.

    ``cell_size`` defaults to an eighth of the median outline extent. The
    index is persisted because it feeds both its size check and the join.
    """
    edges = polygon_edges(regions, key, geometry)
    if cell_size is None:
        cell_size = default_cell_size(edges)
    s = float(cell_size)
    eps = s * 1e-9

    def cell(v: Column) -> Column:
        return F.floor(v / F.lit(s))


    e = edges.withColumns(
        {
            "x0": F.least("ax", "bx"),
            "x1": F.greatest("ax", "bx"),
            "y0": F.least("ay", "by"),
            "y1": F.greatest("ay", "by"),
        }
    )
    banded = e.withColumn(
        "cy", F.explode(F.sequence(cell(F.col("y0") - eps), cell(F.col("y1") + eps)))
    )
    edge_struct = F.struct("ax", "ay", "bx", "by")
    bands = banded.groupBy("key", "cy").agg(F.collect_list(edge_struct).alias("band"))

    touched = (
        banded.withColumn("cx", F.explode(F.sequence(cell(F.col("x0") - eps), cell(F.col("x1") + eps))))
        .where(
            _segment_touches_box(
                F.col("cx") * s - eps,
                F.col("cy") * s - eps,
                (F.col("cx") + 1) * s + eps,
                (F.col("cy") + 1) * s + eps,
            )
        )
        .select("key", "cx", "cy")
        .distinct()
    )

    boxes = e.groupBy("key").agg(
        F.min("x0").alias("minx"), F.max("x1").alias("maxx"), F.min("y0").alias("miny"), F.max("y1").alias("maxy")
    )
    all_cells = (
        boxes.withColumn("cx", F.explode(F.sequence(cell(F.col("minx")), cell(F.col("maxx")))))
        .withColumn("cy", F.explode(F.sequence(cell(F.col("miny")), cell(F.col("maxy")))))
        .select("key", "cx", "cy")
    )
    clean = all_cells.join(touched, ["key", "cx", "cy"], "left_anti")

    def right_of(x_left: Column):
        return lambda ed: F.greatest(ed["ax"], ed["bx"]) >= x_left

    centre_x = (F.col("cx") + 0.5) * s
    centre_y = (F.col("cy") + 0.5) * s
    inside = (
        clean.join(bands, ["key", "cy"], "inner")
        .where(point_in_edges(F.filter("band", right_of(centre_x)), centre_x, centre_y))
        .select("cx", "cy", "key", F.lit(True).alias("inside"), F.lit(None).cast(bands.schema["band"].dataType).alias("edges"))
    )
    boundary = touched.join(bands, ["key", "cy"], "inner").select(
        "cx",
        "cy",
        "key",
        F.lit(False).alias("inside"),
        F.filter("band", right_of(F.col("cx") * s - eps)).alias("edges"),
    )
    cells = inside.unionByName(boundary)
    if persist:
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    return GridIndex(cells=cells, cell_size=s, broadcast_limit=broadcast_limit)


def _with_cells(points: DataFrame, x: str, y: str, s: float, located_only: bool = True) -> DataFrame:
    px, py = F.col(x), F.col(y)
    return (points.where(_finite(px) & _finite(py)) if located_only else points).withColumns(
        {"cx": F.floor(px / F.lit(s)), "cy": F.floor(py / F.lit(s))}
    )


def join_points_in_polygons(
    points: DataFrame,
    index: GridIndex,
    x: str = "x",
    y: str = "y",
    key_name: str = "County",
) -> DataFrame:
    """Inner spatial join: each point with every polygon strictly containing it.

    Points with a null or non-finite coordinate and points in no polygon drop
    out; a point in overlapping polygons gives one row per polygon. The
    result is ``points``' columns plus ``key_name``.
    """
    probe = _with_cells(points, x, y, index.cell_size)
    px, py = F.col(x), F.col(y)
    joined = probe.join(index.join_side(), ["cx", "cy"], "inner").where(
        F.col("inside") | point_in_edges(F.col("edges"), px, py)
    )
    return joined.select(*[F.col(c) for c in points.columns], F.col("key").alias(key_name))


def changed_cells(old: GridIndex, new: GridIndex) -> DataFrame:
    """Index rows that differ between two versions of a layer: ``cx, cy, key`` with both versions' ``inside`` and ``edges``.

    Both indexes must have the same cell size. A missing row (the polygon does
    not reach the cell) has null ``inside`` on that side.
    """
    if old.cell_size != new.cell_size:
        raise ValueError("the indexes have different cell sizes")

    def side(index: GridIndex, name: str) -> DataFrame:
        return index.cells.select("cx", "cy", "key", F.col("inside").alias(f"{name}_inside"), F.array_sort("edges").alias(f"{name}_edges"))

    both = side(old, "old").join(side(new, "new"), ["cx", "cy", "key"], "full")
    return both.where(~(F.col("old_inside").eqNullSafe(F.col("new_inside")) & F.col("old_edges").eqNullSafe(F.col("new_edges"))))


def changed_points(points: DataFrame, changed: DataFrame, cell_size: float, x: str = "x", y: str = "y", key_name: str = "County") -> DataFrame:
    """`points` that one version of a layer puts in a polygon and the other does not.

    `changed` comes from `changed_cells`; points elsewhere are never tested.
    Adds the polygon's key and ``change``, ``removed`` or ``added``.
    """
    px, py = F.col(x), F.col(y)

    def within(side: str) -> Column:
        return F.coalesce(F.col(f"{side}_inside") | point_in_edges(F.col(f"{side}_edges"), px, py), F.lit(False))

    met = _with_cells(points, x, y, cell_size).join(changed, ["cx", "cy"]).withColumns({"was": within("old"), "is": within("new")})
    change = F.when(F.col("was"), "removed").otherwise("added")
    return met.where(F.col("was") != F.col("is")).select(*points.columns, F.col("key").alias(key_name), change.alias("change"))


def cell_candidates(index: GridIndex) -> DataFrame:
    """The index with one row per grid cell: ``cx, cy, candidates`` (key, inside, edges).

    Joining points to this form gives exactly one row per point, so
    per-point questions (in no polygon, on some border, in several) need no
    later regrouping.
    """
    return index.cells.groupBy("cx", "cy").agg(
        F.collect_list(F.struct("key", "inside", "edges")).alias("candidates")
    )


def point_status(points: DataFrame, index: GridIndex, x: str = "x", y: str = "y", located_only: bool = True) -> DataFrame:
    """``points`` (finite coordinates only) plus ``inside_keys`` and ``border_keys``.

    Without ``located_only``, points with a null coordinate are kept and lie nowhere.

    ``inside_keys``: polygons strictly containing the point; ``border_keys``:
    polygons on whose outline it lies exactly. Both are sorted and empty for
    a point outside every polygon's reach. The grouped index is broadcast
    under the same size check as the index itself.
    """
    probe = _with_cells(points, x, y, index.cell_size, located_only)
    grouped = cell_candidates(index)
    side = F.broadcast(grouped) if index.estimated_bytes() <= index.broadcast_limit else grouped
    px, py = F.col(x), F.col(y)
    joined = probe.join(side, ["cx", "cy"], "left")
    codes = F.transform(
        F.coalesce("candidates", F.array().cast(grouped.schema["candidates"].dataType)),
        lambda c: F.struct(
            c["key"].alias("key"),
            F.when(c["inside"], F.lit(1)).otherwise(edge_sides(c["edges"], px, py)).alias("code"),
        ),
    )
    with_codes = joined.withColumn("_codes", codes)
    inside = F.filter("_codes", lambda c: (c["code"] < ON_EDGE) & (c["code"] % 2 == 1))
    border = F.filter("_codes", lambda c: c["code"] >= ON_EDGE)
    return with_codes.select(
        *[F.col(c) for c in points.columns],
        F.array_sort(F.transform(inside, lambda c: c["key"])).alias("inside_keys"),
        F.array_sort(F.transform(border, lambda c: c["key"])).alias("border_keys"),
    )


def _segment_distances(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Planar distance from every point to every edge ``ax, ay, bx, by``."""
    ax, ay, bx, by = edges.T
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    px, py = px[:, None], py[:, None]
    along = ((px - ax) * dx + (py - ay) * dy) / np.where(length2 > 0, length2, 1.0)
    t = np.clip(np.where(length2 > 0, along, 0.0), 0.0, 1.0)
    rx, ry = px - (ax + t * dx), py - (ay + t * dy)
    return np.sqrt(rx * rx + ry * ry)


class OutlineSearch:
    """Edges grouped by polygon, with each polygon's bounding box."""

    POINTS, EDGES = 1024, 4096

    def __init__(self, keys: np.ndarray, edges: np.ndarray):
        order = np.argsort(keys, kind="stable")
        self.edges = edges[order]
        self.keys, starts = np.unique(keys[order], return_index=True)
        self.bounds = np.append(starts, len(edges))
        xs, ys = self.edges[:, [0, 2]], self.edges[:, [1, 3]]
        self.low_x, self.high_x = np.minimum.reduceat(xs.min(1), starts), np.maximum.reduceat(xs.max(1), starts)
        self.low_y, self.high_y = np.minimum.reduceat(ys.min(1), starts), np.maximum.reduceat(ys.max(1), starts)

    def improve(self, px: np.ndarray, py: np.ndarray, distance: np.ndarray, key: np.ndarray) -> None:
        """Replace ``distance`` and ``key`` where a polygon here is nearer, or as near with a smaller key."""
        for at in range(0, len(px), self.POINTS):
            part = slice(at, at + self.POINTS)
            self._improve(px[part], py[part], distance[part], key[part])

    def _improve(self, px: np.ndarray, py: np.ndarray, distance: np.ndarray, key: np.ndarray) -> None:
        left, right = self.low_x - px[:, None], px[:, None] - self.high_x
        below, above = self.low_y - py[:, None], py[:, None] - self.high_y
        nearest = np.hypot(np.maximum(np.maximum(left, right), 0), np.maximum(np.maximum(below, above), 0))
        farthest = np.hypot(np.maximum(-left, -right), np.maximum(-below, -above)).min(1)
        # A box's farthest corner bounds the distance to its outline; the margin covers rounding.
        bound = np.minimum(distance, farthest) * (1 + 1e-9)
        for k in np.flatnonzero((nearest <= bound[:, None]).any(0)):
            rows = np.flatnonzero(nearest[:, k] <= np.minimum(bound, distance * (1 + 1e-9)))
            for start in range(self.bounds[k], self.bounds[k + 1], self.EDGES):
                edges = self.edges[start : min(start + self.EDGES, self.bounds[k + 1])]
                found = _segment_distances(px[rows], py[rows], edges).min(1, initial=np.inf)
                better = (found < distance[rows]) | ((found == distance[rows]) & (self.keys[k] < key[rows]))
                distance[rows[better]], key[rows[better]] = found[better], self.keys[k]


def nearest_polygon(
    points: DataFrame,
    regions: DataFrame,
    point_key: str = "line_id",
    key: str = "GEOID",
    geometry: str = "geometry",
    x: str = "x",
    y: str = "y",
    block_edges: int = 1_000_000,
) -> DataFrame:
    """For each point, the polygon whose outline is nearest, with the distance.

    Outline edges are sent to the tasks in blocks of about ``block_edges``,
    so memory stays bounded however many outlines there are, and points are
    never shuffled. Each batch of points rules out polygons by bounding box
    and measures the rest. Ties go to the smallest key. Points without finite
    coordinates drop out; without any outline, key and distance are null.
    Returns ``point_key, key, distance``.
    """
    spark = points.sparkSession
    ship_package(spark)
    edges = polygon_edges(regions, key, geometry).where(F.col("key").isNotNull())
    located = points.select(point_key, F.col(x).alias("x"), F.col(y).alias("y")).where(_finite(F.col("x")) & _finite(F.col("y")))
    n_blocks = math.ceil(edges.count() / block_edges)
    if not n_blocks:
        return located.select(point_key, F.lit(None).cast("string").alias(key), F.lit(None).cast("double").alias("distance"))
    found = located.withColumns({"distance": F.lit(float("inf")), "key": F.lit("")})
    kind = points.schema[point_key].dataType.simpleString()
    for block in range(n_blocks):
        own = edges.where(F.pmod(F.xxhash64("ax", "ay", "bx", "by"), F.lit(n_blocks)) == block).toPandas()
        if own.empty:
            continue
        search = spark.sparkContext.broadcast(
            OutlineSearch(own["key"].astype(str).to_numpy(object), own[["ax", "ay", "bx", "by"]].to_numpy(float))
        )
        found = found.mapInArrow(_nearest_in(search), f"`{point_key}` {kind}, x double, y double, distance double, key string")
    return found.select(point_key, F.col("key").alias(key), "distance")


def _nearest_in(search: Broadcast):
    def improve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, px, py, distance, key = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            distance, key = distance.copy(), key.astype(object)
            search.value.improve(px, py, distance, key)
            columns = [*batch.columns[:3], pa.array(distance), pa.array(key, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return improve
