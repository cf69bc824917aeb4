"""Convex hulls that grow as points are added."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from emberline.session import ship_package

#: Hulls with a smaller area count as lines.
LEAST_AREA = 1e-9

Point = tuple[float, float]


def _turn(a: Point, b: Point, c: Point) -> float:
    """Twice the signed area of a triangle; positive when it turns left."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def convex_hull(points: Iterable[Point]) -> list[Point]:
    """The corners of the convex hull, clockwise; points on one line give its two ends."""
    ordered = sorted(set(points))
    if len(ordered) < 3:
        return ordered
    sides = []
    for run in (ordered, ordered[::-1]):
        side: list[Point] = []
        for p in run:
            while len(side) > 1 and _turn(side[-2], side[-1], p) >= 0:
                side.pop()
            side.append(p)
        sides += side[:-1]
    return sides


def hull_area(corners: list[Point]) -> float:
    """The area within clockwise corners, measured from the first one to keep small areas exact."""
    return -sum(_turn(corners[0], a, b) for a, b in zip(corners[1:], corners[2:])) / 2


def _day_rows(rows: list[tuple]) -> pa.RecordBatch:
    """Closed days (event, day number, ring, area, growth) as one batch."""
    events, days, rings, areas, growths = zip(*rows) if rows else ((),) * 5
    x, y = np.array([p for ring in rings for p in ring], float).reshape(-1, 2).T
    ends = pa.array(np.cumsum([0, *map(len, rings)]), pa.int32())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(events, pa.int64()),
            pa.array(days, pa.int32()).cast(pa.date32()),
            pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(x), pa.array(y)], names=["x", "y"])),
            pa.array(areas, pa.float64()),
            pa.array(growths, pa.float64()),
        ],
        names=["event_id", "day", "g", "area", "growth"],
    )


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Follow one event after another, day by day; only the hull so far is kept between batches."""
    event = day = None
    corners: list[Point] = []
    area = 0.0

    def closed_day() -> tuple:
        nonlocal area
        now = hull_area(corners) if len(corners) > 2 else 0.0
        before, area = area, max(area, now if now >= LEAST_AREA else 0.0)
        return event, day, [*corners, corners[0]] if area else [], area, area - before

    for batch in batches:
        rows = []
        events, days = batch.column("event_id").to_numpy(), batch.column("day").cast(pa.int32()).to_numpy()
        points = list(zip(batch.column("x").to_pylist(), batch.column("y").to_pylist()))
        starts = np.flatnonzero(np.r_[True, (events[1:] != events[:-1]) | (days[1:] != days[:-1])]) if len(points) else np.array([], int)
        for start, end, own, at in zip(starts.tolist(), [*starts[1:].tolist(), len(points)], events[starts].tolist(), days[starts].tolist()):
            if day is not None and (own, at) != (event, day):
                rows.append(closed_day())
            if own != event:
                corners, area = [], 0.0
            event, day = own, at
            corners = convex_hull([*corners, *points[start:end]])
        yield _day_rows(rows)
    if day is not None:
        yield _day_rows([closed_day()])


def growing_hulls(points: DataFrame) -> DataFrame:
    """Per event and day, the hull of its points up to that day as ``g``, with ``area`` and ``growth``.

    `points` has ``event_id``, ``day``, ``x`` and ``y``. An event's points pass
    one task in order of days and are not held there.
    """
    ship_package(points.sparkSession)
    ordered = points.select("event_id", "day", "x", "y").repartition("event_id").sortWithinPartitions("event_id", "day")
    rings = ordered.mapInArrow(_grow, "event_id bigint, day date, g array<struct<x:double,y:double>>, area double, growth double")
    return rings.selectExpr("event_id", "day", "if(size(g) > 0, array(g), array()) as g", "area", "growth")
