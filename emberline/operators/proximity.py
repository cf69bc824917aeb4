"""Which points have others within reach, without comparing all pairs.

Two points are near when their x and their y each differ by at most `reach`.
Points are dealt to square cells with sides just under `reach`, so points of
one cell are always near each other. For a point and another cell, what counts
is the cell's outermost points toward it: if any point of the cell is near, one
of those is. A cell keeps them as four staircases, one for each direction a
neighbour can lie in. However many points crowd into a cell, its neighbours
meet a few of them. Cells and points meet by tiles of several cells, so only
points beside the edge of a tile are sent to more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Crowded cells are thinned in so many parts before they meet in one task.
PARTS = 32
#: Cells along the side of a tile.
TILE = 8
#: Leaves room for rounding, for coordinates up to ten million times the reach.
_SIDE = 1 - 1e-7
_POINTS = "array<struct<x:double,y:double>>"


def cell_of(value: Column, reach: float) -> Column:
    return F.floor(value / (reach * _SIDE))


def _outermost(points: DataFrame, group: Sequence[str]) -> DataFrame:
    """The points of each group with nothing further out, with a mark for each of the four directions."""
    marks = {}
    for side, x in (("left", F.col("x").asc()), ("right", F.col("x").desc())):
        low = Window.partitionBy(*group).orderBy(x, F.col("y").asc()).rowsBetween(Window.unboundedPreceding, -1)
        high = Window.partitionBy(*group).orderBy(x, F.col("y").desc()).rowsBetween(Window.unboundedPreceding, -1)
        marks[f"low_{side}"] = F.coalesce(F.col("y") < F.min("y").over(low), F.lit(True))
        marks[f"high_{side}"] = F.coalesce(F.col("y") > F.max("y").over(high), F.lit(True))
    return points.withColumns(marks).where(" or ".join(marks))


def outer_points(points: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """The outermost points of every cell: `keys`, ``cx``, ``cy``, ``x``, ``y`` and the four marks.

    `points` has `keys` (groups that are kept apart, not null), ``x`` and ``y``.
    """
    cell = [*keys, "cx", "cy"]
    placed = points.select(*keys, cell_of(F.col("x"), reach).alias("cx"), cell_of(F.col("y"), reach).alias("cy"), "x", "y").distinct()
    thinned = _outermost(placed.withColumn("part", F.pmod(F.xxhash64("x", "y"), F.lit(PARTS))), [*cell, "part"])
    return _outermost(thinned.select(*cell, "x", "y"), cell)


def cell_outlines(outer: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per cell with its four staircases (``low_left`` and so on) as lists of points."""
    point = F.struct("x", "y")
    stairs = [F.collect_list(F.when(F.col(x), point)).alias(x) for x in ("low_left", "high_left", "low_right", "high_right")]
    return outer.groupBy(*keys, "cx", "cy").agg(*stairs)


def _span(value: Column, reach: float) -> tuple[Column, Column]:
    """The first and the last cell within reach of a coordinate."""
    wide = reach * (1 + 1e-9)
    return cell_of(value - wide, reach), cell_of(value + wide, reach)


def _tile(cell: Column) -> Column:
    return F.floor(cell / TILE)


def in_reached_tiles(points: DataFrame, reach: float) -> DataFrame:
    """`points`, once for every tile within reach, as ``tile_x`` and ``tile_y``: one for most points, four at most."""
    for c in ("x", "y"):
        points = points.withColumn(f"tile_{c}", F.explode(F.sequence(*map(_tile, _span(F.col(c), reach)))))
    return points


def near_cells(points: DataFrame, outlines: DataFrame, keys: Sequence[str], reach: float) -> DataFrame:
    """`points` (`keys`, ``x``, ``y``, any others) paired with every cell that holds a point near them.

    Adds the cell as ``near_x`` and ``near_y`` with the other columns of
    `outlines`, whose names must not repeat those of `points` except `keys`.
    """
    cells = outlines.withColumnsRenamed({"cx": "near_x", "cy": "near_y"})
    cells = cells.withColumns({f"tile_{c}": _tile(F.col(f"near_{c}")) for c in ("x", "y")})
    beside = F.col("near_x").between(*_span(F.col("x"), reach)) & F.col("near_y").between(*_span(F.col("y"), reach))
    right, up = F.col("near_x") >= cell_of(F.col("x"), reach), F.col("near_y") >= cell_of(F.col("y"), reach)
    facing = F.when(right & up, F.col("low_left")).when(right, F.col("high_left")).when(up, F.col("low_right")).otherwise(F.col("high_right"))
    near = F.exists(facing.cast(_POINTS), lambda p: (F.abs(p["x"] - F.col("x")) <= reach) & (F.abs(p["y"] - F.col("y")) <= reach))
    met = in_reached_tiles(points, reach).join(cells, [*keys, "tile_x", "tile_y"]).where(beside & near)
    return met.drop("tile_x", "tile_y", "low_left", "high_left", "low_right", "high_right")
