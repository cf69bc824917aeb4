"""SQL for analysts: named tables, bound values, and functions that make points and test containment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

POINT = "STRUCT<x: DOUBLE, y: DOUBLE>"

MAKE_POINT_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION make_point(x DOUBLE, y DOUBLE) RETURNS {POINT}
RETURN CASE WHEN abs(x) < double('Infinity') AND abs(y) < double('Infinity') THEN named_struct('x', x, 'y', y) END
"""


def _rounding_error(a: str, b: str) -> str:
    """What the double product of two numbers lost to rounding, from products of their halves."""

    def high(v: str) -> str:
        return f"({v} * 134217729D - ({v} * 134217729D - {v}))"

    def low(v: str) -> str:
        return f"({v} - {high(v)})"

    return f"({low(a)} * {low(b)} - ((({a} * {b} - {high(a)} * {high(b)}) - {low(a)} * {high(b)}) - {high(a)} * {low(b)}))"


# A point outside the box around the outline is outside; Spark works out a bound outline's box once, not per point. For
# the others, edges are moved so that the point is the origin. A ray to the right crosses an inside point's outline an
# odd number of times; an edge through the origin makes the count null, and with it the answer false.
CONTAINS_POINT_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION contains_point(outline ARRAY<ARRAY<{POINT}>>, p {POINT}) RETURNS BOOLEAN
RETURN p IS NOT NULL
AND coalesce(p.x BETWEEN array_min(flatten(outline).x) AND array_max(flatten(outline).x), true)
AND coalesce(p.y BETWEEN array_min(flatten(outline).y) AND array_max(flatten(outline).y), true)
AND coalesce(aggregate(
  transform(
    flatten(transform(filter(outline, r -> size(r) > 1), r -> transform(r, (v, i) -> named_struct(
      'ax', v.x - p.x, 'ay', v.y - p.y, 'bx', r[(i + 1) % size(r)].x - p.x, 'by', r[(i + 1) % size(r)].y - p.y)))),
    e -> named_struct('e', e, 'side', CASE
      WHEN e.ax * e.by > e.ay * e.bx THEN 1
      WHEN e.ax * e.by < e.ay * e.bx THEN -1
      ELSE int(sign({_rounding_error("e.ax", "e.by")} - {_rounding_error("e.ay", "e.bx")})) END)),
  0,
  (crossings, s) -> crossings + CASE
    WHEN s.side = 0 AND s.e.ax * s.e.bx <= 0 AND s.e.ay * s.e.by <= 0 THEN NULL
    WHEN (s.e.ay > 0) != (s.e.by > 0) AND (s.side > 0) = (s.e.by > s.e.ay) THEN 1
    ELSE 0 END) % 2 = 1, false)
"""

#: Detections and their intensity per day inside the outline ``:perimeter``.
PERIMETER_REPORT_SQL = """
SELECT day AS acq_date, count(*) AS detections, sum(frp) AS total_frp
FROM detections
WHERE contains_point(:perimeter, make_point(x, y))
GROUP BY day
"""


def sql_over_views(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame] | None = None,
    args: Mapping[str, object | Column] | None = None,
) -> DataFrame:
    """Bind ``views`` as session temporary views (a name can be rebound) and run ``query``.

    Values go in through ``args`` as named parameters (``:name`` in the
    query), never pasted into the query text. ``make_point(x, y)`` gives a
    point, null without two finite coordinates; ``contains_point(outline,
    point)`` tells whether the point lies strictly inside, by the even-odd rule.
    """
    for statement in (MAKE_POINT_SQL, CONTAINS_POINT_SQL):
        spark.sql(statement)
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(args or {}))
