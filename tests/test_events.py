from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from emberline.operators.graph import components, placed_components, shortened
from emberline.operators.proximity import in_reached_tiles
from emberline.plans.common import dated, tagged
from emberline.plans.events import (
    burn_intervals,
    confirmations,
    cross_border_fires,
    event_members,
    fire_event_clusters,
    fire_event_summary,
    fire_return_intervals,
    located_days,
    satellite_agreement,
)
from emberline.sources.tables import read_raw

DAY = dt.date(2020, 7, 1)


def _near(a, b, reach) -> bool:
    return abs(a[0] - b[0]) <= reach and abs(a[1] - b[1]) <= reach


def _events(rows: list[tuple], reach: float = 0.02) -> dict:
    """Follow all links from each record, smallest id first. Rows are ``line_id, x, y, day``."""
    grid = {}
    for row in rows:
        grid.setdefault((row[3], math.floor(row[1] / 0.025), math.floor(row[2] / 0.025)), []).append(row)
    found = {}
    for first in sorted(rows):
        if first[0] in found:
            continue
        found[first[0]], waiting = first[0], [first]
        while waiting:
            _, x, y, day = waiting.pop()
            for shift in (-1, 0, 1):
                for i in (-1, 0, 1):
                    for j in (-1, 0, 1):
                        cell = (day + dt.timedelta(shift), math.floor(x / 0.025) + i, math.floor(y / 0.025) + j)
                        for other in grid.get(cell, ()):
                            if other[0] not in found and _near((x, y), other[1:3], reach):
                                found[other[0]] = first[0]
                                waiting.append(other)
    return found


def _scattered(seed: int, count: int) -> list[tuple]:
    """Points on a fine lattice, so that many lie exactly at the reach or on a cell's edge."""
    draw = random.Random(seed)
    return [(i, draw.randrange(-60, 60) / 200, draw.randrange(-40, 40) / 200, DAY + dt.timedelta(draw.randrange(6))) for i in range(count)]


@pytest.mark.parametrize("seed", [1, 2])
def test_events_equal_followed_links(spark, seed):
    rows = _scattered(seed, 500)
    located = spark.createDataFrame(rows, "line_id long, x double, y double, day date")
    assert {x.line_id: x.event_id for x in event_members(located).collect()} == _events(rows)


def test_points_are_sent_to_few_tiles(spark):
    points = spark.range(10_000).select((F.col("id") % 100 / 61).alias("x"), (F.floor(F.col("id") / 100) / 61).alias("y"))
    sent = in_reached_tiles(points, 0.02).groupBy("x", "y").agg(F.count("*").alias("n")).agg(F.sum("n").alias("all"), F.max("n").alias("most")).first()
    assert sent["all"] < 2 * 10_000 and sent["most"] <= 4


def test_components_of_near_nodes(spark):
    draw = random.Random(4)
    near = [(a, a + draw.choice((1, 2, 30))) for a in draw.choices(range(2000), k=1500)]
    links = spark.createDataFrame([*near, *near[:100], (5000, 5000)], "a long, b long").repartition(3)
    want = {tuple(x) for x in components(links).select("node", "root").collect() if x.node != x.root}
    found = {tuple(x) for x in placed_components(links, F.floor(F.col("a") / 100)).select("node", "root").collect() if x.node != x.root}
    assert found == want
    # One link for every node that is not the least of its component, however many there were.
    assert shortened(links.coalesce(1)).count() == len(want)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_events_of_the_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rows = [tuple(x) for x in located_days(read_raw(spark, folder), "line_id").select("line_id", "x", "y", "day").collect()]
    want = _events(rows)
    assert {x.line_id: x.event_id for x in fire_event_clusters(spark, folder).collect()} == want
    summary = {x.event_id: x for x in fire_event_summary(spark, folder).collect()}
    assert set(summary) == set(want.values())
    members = {}
    for row in rows:
        members.setdefault(want[row[0]], []).append(row)
    for event, own in members.items():
        x = summary[event]
        assert (x.detections, x.start_date, x.end_date) == (len(own), min(r[3] for r in own), max(r[3] for r in own))
        assert (x.min_x, x.max_y, x.days) == (min(r[1] for r in own), max(r[2] for r in own), (x.end_date - x.start_date).days + 1)
    counties = {}
    for x in tagged(spark, folder).select("line_id", "County").collect():
        if x.line_id in want:
            counties.setdefault(want[x.line_id], set()).add(x.County)
    crossing = {x.event_id: x for x in cross_border_fires(spark, folder).collect()}
    assert {i: x.counties for i, x in crossing.items()} == {i: sorted(c) for i, c in counties.items() if len(c) > 1}
    assert all(x.county_count == len(x.counties) for x in crossing.values())


def _agreement(rows: list[tuple], reach: float) -> dict:
    by_day = {}
    for satellite, x, y, day in rows:
        by_day.setdefault((day, satellite), []).append((x, y))
    names, found = {x[0] for x in rows}, {}
    for satellite in names:
        for other in names - {satellite}:
            own = [x for x in rows if x[0] == satellite]
            hits = sum(any(_near(x[1:3], p, reach) for p in by_day.get((x[3], other), ())) for x in own)
            found[satellite, other] = (len(own), hits, hits / len(own))
    return found


def test_confirmed_records(spark, small_dir):
    rows = [(f"S{i % 3}", *x[1:]) for i, x in enumerate(_scattered(3, 400))] + [("s0", 9.0, 9.0, DAY)]
    located = spark.createDataFrame(rows, "satellite string, x double, y double, day date")
    for reach in (0.01, 0.005):
        found = {(x.satellite, x.other): (x.records, x.confirmed, x.share) for x in confirmations(located, reach).collect()}
        assert found == _agreement(rows, reach)
    known = located_days(read_raw(spark, small_dir).where("satellite is not null"), "satellite").select("satellite", "x", "y", "day")
    found = {(x.satellite, x.other): (x.records, x.confirmed, x.share) for x in satellite_agreement(spark, small_dir).collect()}
    assert found == _agreement([tuple(x) for x in known.collect()], 0.01)


def test_return_intervals(spark, small_dir):
    rows = [("a", 0.001, 0.0, 2015), ("a", 0.009, 0.0, 2015), ("a", 0.0, 0.005, 2018), ("a", 0.0, 0.0, 2019), ("a", -0.001, 0.0, 2019), ("b", 0.0, 0.0, 2016)]
    table = spark.createDataFrame(rows, "County string, x double, y double, year int").withColumn("day", F.make_date("year", F.lit(7), F.lit(1)))
    assert sorted(map(tuple, burn_intervals(table).collect())) == [("a", 2, 1, 2.0), ("b", 1, 0, None)]
    years = {}
    for x in dated(tagged(spark, small_dir)).select("County", "x", "y", F.year("day").alias("year")).collect():
        years.setdefault((x.County, math.floor(x.x * 100), math.floor(x.y * 100)), set()).add(x.year)
    want = {}
    for (county, *_), burned in years.items():
        gaps = want.setdefault(county, [0, 0, []])
        order = sorted(burned)
        gaps[0], gaps[1] = gaps[0] + 1, gaps[1] + (len(order) > 1)
        gaps[2] += [b - a for a, b in zip(order, order[1:])]
    found = {x.County: (x.burned_cells, x.reburned_cells, x.mean_interval) for x in fire_return_intervals(spark, small_dir).collect()}
    assert found == {c: (n, again, pytest.approx(sum(g) / len(g)) if g else None) for c, (n, again, g) in want.items()}


def test_counties_meet_events_by_cell(spark, small_dir):
    plan = cross_border_fires(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("line_id" in line for line in joins)
