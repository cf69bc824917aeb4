from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark import TaskContext

from emberline.operators.hulls import growing_hulls
from emberline.plans.events import fire_event_clusters, fire_progression_map, located_days, progression
from emberline.sources.shapefile import read_shapefile, write_shapefile
from emberline.sources.tables import read_raw

DAY = dt.date(2020, 7, 1)
SCHEMA = "event_id long, day date, x double, y double"


def _cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _area(points) -> float:
    """Area of the hull, found by walking round it from corner to corner and trying every point as the next."""
    points = sorted(set(points))
    at, doubled = points[0], 0
    while len(points) > 1:
        ahead = next(p for p in points if p != at)
        for p in points:
            turn = _cross(at, ahead, p)
            further = abs(p[0] - at[0]) + abs(p[1] - at[1]) > abs(ahead[0] - at[0]) + abs(ahead[1] - at[1])
            if p != at and (turn < 0 or (turn == 0 and further)):
                ahead = p
        doubled += at[0] * ahead[1] - at[1] * ahead[0]
        at = ahead
        if at == points[0]:
            break
    return abs(doubled) / 2


def _ring_area(rings) -> float:
    """Positive for a clockwise ring."""
    return sum(-_cross(ring[0], a, b) / 2 for ring in rings for a, b in zip(ring, ring[1:]))


@pytest.mark.parametrize("batch", [7, 10000])
def test_hulls_equal_a_walk_round_all_points(spark, batch):
    draw = random.Random(batch)
    rows = []
    for event in range(12):
        # The lattice is whole-numbered, so areas are exact. Some events lie on one line, one on one point.
        width, height = (0, 0) if event == 0 else (9, 0) if event < 3 else (draw.randrange(2, 40), draw.randrange(2, 40))
        rows += [(event, DAY + dt.timedelta(draw.randrange(5) * 3), draw.randint(0, width), draw.randint(0, height)) for _ in range(60)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        points = spark.createDataFrame([(e, d, float(x), float(y)) for e, d, x, y in rows], SCHEMA)
        found = {(r.event_id, r.day): r for r in growing_hulls(points).collect()}
        thinned = {(r.event_id, r.acq_date): r for r in progression(points, 5.0).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert set(found) == set(thinned) == {(e, d) for e, d, _, _ in rows}
    last = defaultdict(float)
    for event, day in sorted(found):
        want = _area([(x, y) for e, d, x, y in rows if e == event and d <= day])
        for r in (found[event, day], thinned[event, day]):
            assert r.area == want and r.growth == want - last[event]
            assert _ring_area(r.g) == want and len(r.g) == (want > 0) and all(ring[0] == ring[-1] for ring in r.g)
        assert thinned[event, day].detections == sum((e, d) == (event, day) for e, d, _, _ in rows)
        last[event] = want


def test_perimeters_hold_their_fires(spark, odd_dir, scratch_dir):
    rows = fire_progression_map(spark, odd_dir, f"{scratch_dir}/perimeters").collect()
    events = {r.line_id: r.event_id for r in fire_event_clusters(spark, odd_dir).collect()}
    members = defaultdict(list)
    for r in located_days(read_raw(spark, odd_dir), "line_id").collect():
        members[events[r.line_id]].append((r.day, (r.x, r.y)))
    assert {(r.event_id, r.acq_date) for r in rows} == {(e, day) for e, found in members.items() for day, _ in found}
    assert sum(r.detections for r in rows) == len(events) and any(r.area > 0 for r in rows)
    reached = {}
    for r in sorted(rows, key=lambda r: (r.event_id, r.acq_date)):
        assert r.growth == pytest.approx(r.area - reached.get(r.event_id, 0.0)) and r.growth >= 0
        reached[r.event_id] = r.area
        points = {p for day, p in members[r.event_id] if day <= r.acq_date}
        for ring in r.g:
            assert {(v.x, v.y) for v in ring} <= points
            assert all(_cross(a, b, p) <= 1e-12 for a, b in zip(ring, ring[1:]) for p in points)
    layer = {r.event_id: r for r in read_shapefile(spark, f"{scratch_dir}/perimeters").collect()}
    assert {e: r.area for e, r in layer.items()} == pytest.approx(reached)


def test_a_layer_written_by_many_tasks_is_one_layer_in_order(spark, scratch_dir):
    schema = "name string, n long, g array<array<struct<x:double,y:double>>>"

    def outline(i):
        return [[(float(x), float(y)) for x, y in ((i, 0), (i, 1), (i + 1, 1), (i, 0))]] * (i % 3)

    rows = [("é" * (i // 5) or None, i, outline(i)) for i in range(40)]
    layers = {}
    for tasks in (1, 7):
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, tasks), schema)
        write_shapefile(df, f"{scratch_dir}/layer{tasks}")
        layers[tasks] = {f.name: f.read_bytes() for f in Path(scratch_dir, f"layer{tasks}").iterdir() if not f.name.startswith(".")}
    assert sorted(layers[7]) == [f"part-00000{suffix}" for suffix in (".cpg", ".dbf", ".shp", ".shx")]
    assert layers[7] == layers[1]
    back = read_shapefile(spark, f"{scratch_dir}/layer7").collect()
    assert [(r.name or None, r.n, r.geometry or []) for r in back] == rows


def test_outlines_are_encoded_side_by_side(spark, scratch_dir):
    places = spark.sparkContext.accumulator(0)

    def noted(batches):
        places.add(TaskContext.get().partitionId())
        yield from batches

    rows = spark.range(0, 60, 1, 3).selectExpr("id", "array(array(named_struct('x', 0D, 'y', 0D))) as g")
    write_shapefile(rows.mapInArrow(noted, "id long, g array<array<struct<x:double,y:double>>>"), f"{scratch_dir}/spread")
    assert places.value == 0 + 1 + 2
