"""Planar point-versus-polygon predicates as Spark Column expressions.

A polygon is handled as a list of edges, each a struct ``<ax, ay, bx, by>``
running from vertex ``a`` to vertex ``b``. Containment uses the even-odd rule
with a rightward ray: a point is inside when the ray crosses an odd number of
edges and the point lies on no edge. Holes and islands need no special
handling because every ring contributes its edges.

The side test is exact on the stored doubles. With ``u = a - p`` and
``w = b - p`` the sign of ``ux*wy - uy*wx`` decides both the crossing and the
on-edge case. The two products are compared as rounded doubles first;
rounding is monotone, so unequal rounded products already give the exact
sign. Only when they round to the same double are their exact rounding errors
computed (Dekker's two-product) and compared. The differences ``a - p`` are
exact whenever vertex and point coordinates share a sign and lie within a
factor of two of each other, which covers points near an outline anywhere
but across the zero meridian or the equator.

Everything here is built from Spark's own higher-order functions, so it runs
inside the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1: splits a double into two halves whose products are exact.
_SPLITTER = 134217729.0
# Added to an edge's code when the point lies on that edge; larger than any
# crossing count a single edge list can reach.
ON_EDGE = 1 << 24


def _product_error(a: Column, b: Column) -> Column:
    """Exact error of the rounded product ``a*b``: ``a*b - fl(a*b)``."""
    p = a * b
    ta = a * _SPLITTER
    a_hi = ta - (ta - a)
    a_lo = a - a_hi
    tb = b * _SPLITTER
    b_hi = tb - (tb - b)
    b_lo = b - b_hi
    return a_lo * b_lo - (((p - a_hi * b_hi) - a_lo * b_hi) - a_hi * b_lo)


def orientation(ux: Column, uy: Column, wx: Column, wy: Column) -> Column:
    """Exact sign (-1, 0, 1) of ``ux*wy - uy*wx``."""
    h1 = ux * wy
    h2 = uy * wx
    tie = F.signum(_product_error(ux, wy) - _product_error(uy, wx)).cast("int")
    return F.when(h1 > h2, F.lit(1)).when(h1 < h2, F.lit(-1)).otherwise(tie)


def edge_code(e: Column, px: Column, py: Column) -> Column:
    """``ON_EDGE`` when the point lies on edge ``e``; else 1 when the rightward ray crosses it, else 0.

    The half-open rule ``(ay > py) != (by > py)`` counts a vertex at the
    ray's height once for the two edges that meet there. Such an edge needs the
    exact side only where the point lies between its ends from left to right.
    """
    ax, ay, bx, by = e["ax"], e["ay"], e["bx"], e["by"]
    side = orientation(ax - px, ay - py, bx - px, by - py)
    straddles = (ay > py) != (by > py)
    crossing = (
        F.when((px < ax) & (px < bx), F.lit(1))
        .when((px > ax) & (px > bx), F.lit(0))
        .when(side == 0, F.lit(ON_EDGE))
        .when((side > 0) == (by > ay), F.lit(1))
        .otherwise(F.lit(0))
    )
    touches_end_height = ((ay == py) | (by == py)) & px.between(F.least(ax, bx), F.greatest(ax, bx))
    return (
        F.when(straddles, crossing)
        .when(touches_end_height & (side == 0), F.lit(ON_EDGE))
        .otherwise(F.lit(0))
    )


def edge_sides(edges: Column, px: Column, py: Column) -> Column:
    """Sum of ``edge_code`` over an edge list.

    ``>= ON_EDGE`` means the point is on some edge; otherwise the value is the
    crossing count of the rightward ray.
    """
    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + edge_code(e, px, py))


def point_in_edges(edges: Column, px: Column, py: Column) -> Column:
    """Strictly inside by the even-odd rule and on no edge."""
    total = edge_sides(edges, px, py)
    return (total < F.lit(ON_EDGE)) & ((total % 2) == 1)
