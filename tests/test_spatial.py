"""Containment and the grid-indexed spatial join against exact brute force."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from emberline.operators.spatial import build_grid_index, join_points_in_polygons, nearest_polygon, point_status

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
REGIONS = StructType([StructField("GEOID", StringType()), StructField("geometry", ArrayType(ArrayType(POINT)))])
POINTS = StructType([StructField("id", LongType()), StructField("x", DoubleType()), StructField("y", DoubleType())])


def ring(*pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


# Outer rings clockwise, holes counter-clockwise.
SHAPES = {
    "sq": [ring((0, 0), (0, 4), (4, 4), (4, 0))],
    "hole": [ring((10, 0), (10, 4), (14, 4), (14, 0)), ring((11, 1), (13, 1), (13, 3), (11, 3))],
    "island": [
        ring((20, 0), (20, 4), (21, 4), (21, 1), (24, 1), (24, 0)),
        ring((22, 2), (22, 3), (23, 3), (23, 2)),
    ],
    "diamond": [ring((32, 0), (30, 2), (32, 4), (34, 2))],
    "overlap": [ring((2, 2), (2, 6), (6, 6), (6, 2))],
    "none": None,
    "empty": [],
}


def exact_inside(rings, px, py) -> bool:
    """Even-odd rule with rational arithmetic; points on an edge are outside."""
    if not rings:
        return False
    p, q = Fraction(px), Fraction(py)
    crossings = 0
    for r in rings:
        for a, b in zip(r, r[1:]):
            ax, ay, bx, by = (Fraction(a["x"]), Fraction(a["y"]), Fraction(b["x"]), Fraction(b["y"]))
            cross = (bx - ax) * (q - ay) - (by - ay) * (p - ax)
            if cross == 0 and min(ax, bx) <= p <= max(ax, bx) and min(ay, by) <= q <= max(ay, by):
                return False
            if (ay > q) != (by > q) and (cross > 0) == (by > ay):
                crossings += 1
    return crossings % 2 == 1


def exact_on_border(rings, px, py) -> bool:
    if not rings:
        return False
    p, q = Fraction(px), Fraction(py)
    for r in rings:
        for a, b in zip(r, r[1:]):
            ax, ay, bx, by = (Fraction(a["x"]), Fraction(a["y"]), Fraction(b["x"]), Fraction(b["y"]))
            cross = (bx - ax) * (q - ay) - (by - ay) * (p - ax)
            if cross == 0 and min(ax, bx) <= p <= max(ax, bx) and min(ay, by) <= q <= max(ay, by):
                return True
    return False


def test_point_cases(spark):
    regions = spark.createDataFrame([(k, v) for k, v in SHAPES.items()], REGIONS)
    cases = [
        (1, 0.0, 0.0),  # vertex
        (2, 0.0, 2.0),  # outer edge
        (3, 2.0, 1.0),  # inside square
        (4, 11.0, 2.0),  # hole edge
        (5, 12.0, 2.0),  # inside the hole
        (6, 10.5, 2.0),  # between outer ring and hole
        (7, 22.5, 2.5),  # in the island
        (8, 21.5, 2.5),  # in the bay next to the island
        (9, 31.0, 1.0),  # on a slanted edge
        (10, 32.0, 2.0),  # diamond centre, level with two vertices
        (11, 3.0, 3.0),  # in two overlapping shapes
        (12, float("nan"), 1.0),
        (13, None, 1.0),
        (14, 100.0, 100.0),  # outside everything
        (15, 31.0, 2.0),  # level with a vertex, inside
    ]
    points = spark.createDataFrame(cases, POINTS)
    expected = {
        (pid, k)
        for pid, x, y in cases
        if x is not None and y is not None and x == x
        for k, rings in SHAPES.items()
        if exact_inside(rings, x, y)
    }
    assert (11, "sq") in expected and (11, "overlap") in expected
    for cell in (0.3, 1.0, 4.0):
        index = build_grid_index(regions, cell_size=cell)
        got = {(r.id, r.County) for r in join_points_in_polygons(points, index).collect()}
        assert got == expected, cell


def test_status_flags_border_and_multiple(spark):
    regions = spark.createDataFrame([(k, v) for k, v in SHAPES.items()], REGIONS)
    points = spark.createDataFrame([(1, 0.0, 0.0), (2, 3.0, 3.0), (3, 31.0, 1.0), (4, 50.0, 50.0)], POINTS)
    index = build_grid_index(regions, cell_size=0.7)
    rows = {r.id: r for r in point_status(points, index).collect()}
    assert rows[1].inside_keys == [] and rows[1].border_keys == ["sq"]
    assert rows[2].inside_keys == ["overlap", "sq"]
    assert rows[3].border_keys == ["diamond"]
    assert rows[4].inside_keys == [] and rows[4].border_keys == []


@pytest.mark.parametrize("cell", [None, 0.05, 0.37])
def test_join_matches_brute_force_on_county_outlines(spark, small_dir, cell):
    counties = spark.read.parquet(f"{small_dir}/counties.parquet").select("GEOID", "geometry")
    outlines = {r.GEOID: [[v.asDict() for v in ring] for ring in r.geometry] if r.geometry else r.geometry for r in counties.collect()}
    rng = random.Random(7)
    verts = [v for rings in outlines.values() if rings for ring in rings for v in ring]
    pts = []
    for i in range(400):
        if i % 4 == 0:
            v = rng.choice(verts)  # exactly on a vertex
            pts.append((i, v["x"], v["y"]))
        else:
            pts.append((i, rng.uniform(-125, -100), rng.uniform(30, 45)))
    points = spark.createDataFrame(pts, POINTS)
    boxes = {
        k: (min(v["x"] for r in rings for v in r), max(v["x"] for r in rings for v in r),
            min(v["y"] for r in rings for v in r), max(v["y"] for r in rings for v in r))
        for k, rings in outlines.items()
        if rings
    }
    expected = set()
    border = set()
    for pid, x, y in pts:
        for k, (x0, x1, y0, y1) in boxes.items():
            if not (x0 <= x <= x1 and y0 <= y <= y1):
                continue
            rings = outlines[k]
            if exact_inside(rings, x, y):
                expected.add((pid, k))
            if exact_on_border(rings, x, y):
                border.add((pid, k))
    index = build_grid_index(counties, cell_size=cell)
    got = {(r.id, r.County) for r in join_points_in_polygons(points, index).collect()}
    assert got == expected
    status = point_status(points, index).collect()
    got_border = {(r.id, k) for r in status for k in r.border_keys}
    assert got_border == border


def test_index_is_broadcast_and_plan_has_no_nested_loop(spark, small_dir):
    counties = spark.read.parquet(f"{small_dir}/counties.parquet")
    points = spark.createDataFrame([(1, -110.0, 35.0)], POINTS)
    index = build_grid_index(counties)
    plan = join_points_in_polygons(points, index)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_null_and_empty_outlines_contain_nothing(spark):
    regions = spark.createDataFrame([("n", None), ("e", [])], REGIONS)
    points = spark.createDataFrame([(1, 0.0, 0.0)], POINTS)
    index = build_grid_index(regions, cell_size=1.0)
    assert join_points_in_polygons(points, index).count() == 0


def test_finite_filter_drops_bad_points(spark):
    regions = spark.createDataFrame([("sq", SHAPES["sq"])], REGIONS)
    pts = spark.createDataFrame([(1, float("inf"), 1.0), (2, 1.0, float("nan")), (3, 1.0, 1.0)], POINTS)
    got = join_points_in_polygons(pts, build_grid_index(regions, cell_size=1.0)).select(F.col("id")).collect()
    assert [r.id for r in got] == [3]


def test_nearest_outline_equals_brute_force_in_any_number_of_blocks(spark):
    regions = spark.createDataFrame(list(SHAPES.items()), REGIONS)
    rng = random.Random(5)
    pts = [(i, rng.uniform(-20, 60), rng.uniform(-20, 30)) for i in range(300)] + [(900, 0.0, 0.0), (901, 2.0, 2.0), (902, None, 1.0)]

    def distance(rings, x, y):
        found = []
        for ring in rings:
            for a, b in zip(ring, ring[1:]):
                dx, dy = b["x"] - a["x"], b["y"] - a["y"]
                length2 = dx * dx + dy * dy
                t = min(1.0, max(0.0, ((x - a["x"]) * dx + (y - a["y"]) * dy) / length2)) if length2 else 0.0
                found.append(math.hypot(x - a["x"] - t * dx, y - a["y"] - t * dy))
        return min(found)

    want = {i: min((round(distance(rings, x, y), 9), k) for k, rings in SHAPES.items() if rings) for i, x, y in pts if x is not None}
    for block_edges in (1_000_000, 5):
        rows = nearest_polygon(spark.createDataFrame(pts, POINTS), regions, point_key="id", block_edges=block_edges).collect()
        assert {r.id: (round(r.distance, 9), r.GEOID) for r in rows} == want and len(rows) == len(want)
    empty = nearest_polygon(spark.createDataFrame(pts, POINTS), regions.where("GEOID = 'none'"), point_key="id").collect()
    assert len(empty) == len(want) and all(r.GEOID is None and r.distance is None for r in empty)
