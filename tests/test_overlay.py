from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from emberline.operators.cleaning import county_index
from emberline.operators.overlay import dissolved, overlapping_pairs, traced_rings
from emberline.plans.common import dated, tagged
from emberline.plans.outlines import county_overlap_pairs, state_intensity_map
from emberline.sources.shapefile import read_shapefile
from emberline.sources.tables import read_counties

SCHEMA = "GEOID string, STATEFP string, geometry array<array<struct<x:double,y:double>>>"


def box(x0, y0, x1, y1):
    """A closed clockwise ring."""
    return [(float(x), float(y)) for x, y in [(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]


def area(ring) -> float:
    """Positive for clockwise rings."""
    return -sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2


def inside(rings, x, y) -> bool:
    crossed = 0
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            crossed += (ay > y) != (by > y) and ax + (y - ay) * (bx - ax) / (by - ay) > x
    return crossed % 2 == 1


SHAPES = [
    ("a", "1", [box(0, 0, 2, 2)]),
    ("b", "1", [box(2, 0, 4, 2)]),  # shares a border with a
    ("c", "1", [box(1, 1, 3, 3)]),  # overlaps both
    ("d", "1", [box(10, 0, 16, 6), box(11, 1, 15, 5)[::-1]]),  # with a hole
    ("e", "1", [box(12, 2, 13, 3)]),  # an island in the hole
    ("f", "1", [box(20, 0, 21, 3)]),
    ("g", "1", [box(21, 1, 22, 2)]),  # ends in the middle of a longer border
    ("h", "2", [box(0.5, 0.5, 1.5, 1.5)]),  # another state's, inside a
    ("i", "2", None),
    ("j", "3", []),
    ("k", "2", [box(30, 0, 31, 1), box(31, 1, 32, 2)]),  # two parts that share a corner
    ("l", "2", [box(30, 0, 31, 1)[::-1]]),  # equal to one part, turned around
]


@pytest.mark.parametrize("order", [1, -1])
def test_union_of_outlines(spark, order):
    regions = spark.createDataFrame(SHAPES[::order], SCHEMA)
    found = {x.STATEFP: [[tuple(p) for p in ring] for ring in x.g] for x in dissolved(regions, "STATEFP", county_index(regions)).collect()}
    assert set(found) == {"1", "2"}
    assert sum(map(area, found["1"])) == pytest.approx(8 + 4 - 2 + 36 - 16 + 1 + 3 + 1) and sum(map(area, found["2"])) == pytest.approx(3)
    assert sorted(round(area(x), 6) for x in found["1"]) == [-16, 1, 4, 10, 36]
    draw = random.Random(1)
    for _ in range(3000):
        x, y = draw.uniform(-1, 33), draw.uniform(-1, 7)
        for state, rings in found.items():
            assert inside(rings, x, y) == any(inside(g, x, y) for _, own, g in SHAPES if own == state and g), (state, x, y)


def test_overlapping_outlines(spark):
    regions = spark.createDataFrame(SHAPES, SCHEMA)
    found = {tuple(x) for x in overlapping_pairs(regions, county_index(regions)).collect()}
    assert found == {
        ("a", "c", 1, 1, 2, 2), ("b", "c", 2, 1, 3, 2), ("a", "h", 0.5, 0.5, 1.5, 1.5), ("c", "h", 1, 1, 1.5, 1.5), ("k", "l", 30, 0, 31, 1)
    }


def test_a_path_that_does_not_close_is_left_out():
    assert traced_rings([((0, 0), (0, 1)), ((0, 1), (1, 0)), ((1, 0), (0, 0)), ((5, 5), (6, 6))]) == [[(0, 0), (0, 1), (1, 0), (0, 0)]]
    assert traced_rings([]) == []


def test_state_map_of_the_tables(spark, small_dir, scratch_dir):
    rows = state_intensity_map(spark, small_dir, "2018-01-01", "2020-12-31", f"{scratch_dir}/layer").collect()
    counties = read_counties(spark, small_dir).select("GEOID", "STATEFP")
    # Made of whole counties, so a record of a state lies in one of them, but for points on a border.
    records = dated(tagged(spark, small_dir)).where("day between '2018-01-01' and '2020-12-31'").join(counties, F.col("County") == F.col("GEOID"))
    least = {x.STATEFP: x.total for x in records.dropDuplicates(["line_id", "STATEFP"]).groupBy("STATEFP").agg(F.sum("frp").alias("total")).collect()}
    assert {x.STATEFP for x in rows} == set(least)
    assert all(least[x.STATEFP] * (1 - 1e-9) <= x.fire_intensity <= least[x.STATEFP] * 1.05 + 50 for x in rows)
    assert all(x.area == pytest.approx(sum(area([tuple(p) for p in ring]) for ring in x.g)) for x in rows)
    assert read_shapefile(spark, f"{scratch_dir}/layer").count() == len(rows)


def test_overlaps_of_the_tables(spark, odd_dir):
    found = county_overlap_pairs(spark, odd_dir).collect()
    assert len(found) == 4 and len({x.GEOID_b for x in found}) == 1
    assert all(x.GEOID_a < x.GEOID_b and x.min_x < x.max_x and x.min_y < x.max_y for x in found)
