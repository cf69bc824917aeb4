"""County outline checks and the shapefile round trip.

Ring measures are computed with Spark's higher-order functions over the
outline arrays, one row per county, with no explode and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import first_number, parse_number
from emberline.operators.cleaning import county_index
from emberline.operators.graph import store
from emberline.operators.overlay import dissolved, overlapping_pairs
from emberline.operators.spatial import join_points_in_polygons
from emberline.plans.common import date_range, dated
from emberline.session import fresh_path
from emberline.sources.shapefile import read_shapefile, write_shapefile
from emberline.sources.tables import read_counties, read_raw, read_table

_MAX = 1.7976931348623157e308


def signed_area2(ring: Column) -> Column:
    """Twice the shoelace signed area of a ring (x right, y up; negative is clockwise).

    Pairs run over consecutive vertices with wrap-around, so a closed ring's
    repeated vertex adds nothing and an open ring is still measured.
    """
    n = F.size(ring)

    def term(i: Column) -> Column:
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        return a["x"] * b["y"] - b["x"] * a["y"]

    return F.when(
        n >= 1, F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), term), F.lit(0.0), lambda acc, t: acc + t)
    )


def _bad_vertex(v: Column) -> Column:
    return v.isNull() | v["x"].isNull() | v["y"].isNull() | ~(F.abs(v["x"]) <= _MAX) | ~(F.abs(v["y"]) <= _MAX)


def outline_summary(counties: DataFrame) -> DataFrame:
    """Rings, turning, vertices and bounds per county outline; all null for a null outline."""
    g = F.col("geometry")
    areas = F.transform(g, signed_area2)
    vertices = F.flatten(g)
    xs = F.filter(F.transform(vertices, lambda v: v["x"]), lambda v: v.isNotNull())
    ys = F.filter(F.transform(vertices, lambda v: v["y"]), lambda v: v.isNotNull())

    def keep(c: Column) -> Column:
        return F.when(g.isNotNull(), c)

    return counties.select(
        "GEOID",
        keep(F.size(g).cast("int")).alias("ring_count"),
        keep(F.size(F.filter(areas, lambda a: a < 0)).cast("int")).alias("outer_count"),
        keep(F.size(F.filter(areas, lambda a: a > 0)).cast("int")).alias("holes"),
        keep(F.aggregate(F.transform(g, lambda r: F.size(r)), F.lit(0), lambda acc, n: acc + n).cast("int")).alias(
            "vertex_count"
        ),
        keep(F.array_min(xs)).alias("min_x"),
        keep(F.array_min(ys)).alias("min_y"),
        keep(F.array_max(xs)).alias("max_x"),
        keep(F.array_max(ys)).alias("max_y"),
    )


def county_outline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: ring count, outer rings, holes, vertex count and bounding box."""
    return outline_summary(read_counties(spark, tables_dir))


def county_outline_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: flags for outlines the spatial jobs cannot use as they are."""
    return outline_flags(read_counties(spark, tables_dir))


def outline_flags(counties: DataFrame) -> DataFrame:
    """Per outline, what is wrong with it, and whether it can be used."""
    g = F.col("geometry")
    present = g.isNotNull() & (F.size(g) > 0)
    no_outline = ~present
    open_ring = present & F.exists(
        g, lambda r: (F.size(r) > 0) & ~F.element_at(r, 1).eqNullSafe(F.element_at(r, -1))
    )
    short_ring = present & F.exists(g, lambda r: F.coalesce(F.size(r), F.lit(-1)) < 4)
    bad_vertex = present & F.exists(g, lambda r: r.isNull() | F.exists(r, _bad_vertex))
    wrong_turn = present & ~F.coalesce(signed_area2(F.element_at(g, 1)) < 0, F.lit(False))
    flags = counties.select(
        "GEOID",
        no_outline.alias("no_outline"),
        F.coalesce(open_ring, F.lit(False)).alias("open_ring"),
        F.coalesce(short_ring, F.lit(False)).alias("short_ring"),
        F.coalesce(bad_vertex, F.lit(False)).alias("bad_vertex"),
        F.coalesce(wrong_turn, F.lit(False)).alias("wrong_turn"),
    )
    any_flag = F.col("no_outline") | F.col("open_ring") | F.col("short_ring") | F.col("bad_vertex") | F.col("wrong_turn")
    return flags.withColumn("is_usable", ~any_flag)


ROUNDTRIP_COLUMNS = ["GEOID", "STATEFP", "COUNTYFP", "NAME", "NAMELSAD", "ALAND", "AWATER", "geometry"]


def county_shapefile_roundtrip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write county outlines and attributes as one UTF-8 shapefile layer and read it back.

    Fails when ``path`` exists. Text loses trailing blanks and empty
    outlines come back null, as the format dictates; everything else returns
    unchanged, coordinates bit for bit.
    """
    counties = read_counties(spark, tables_dir).select(*ROUNDTRIP_COLUMNS)
    out = path or fresh_path(spark, "counties_layer")
    write_shapefile(counties, out)
    back = read_shapefile(spark, out)
    return back.select(*ROUNDTRIP_COLUMNS)


def county_overlap_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of county outlines that overlap, with the bounds of the area they share.

    Outlines with open or short rings or bad vertices are left out.
    """
    counties = read_counties(spark, tables_dir)
    sound = outline_flags(counties).where("not (no_outline or open_ring or short_ring or bad_vertex)")
    counties = counties.join(sound, "GEOID", "left_semi").select("GEOID", "geometry")
    return overlapping_pairs(counties, county_index(counties))


def state_intensity_map(
    spark: SparkSession,
    tables_dir: str,
    start: str | dt.date = "2016-01-01",
    end: str | dt.date = "2017-12-31",
    shapefile: str | None = None,
) -> DataFrame:
    """State outlines dissolved from their counties, with area and total intensity in an inclusive date range.

    A detection counts once per state, also where its counties overlap or on a
    border between them. Writes the rows as one polygon shapefile layer.
    """
    lo, hi = date_range(start, end)
    counties = read_counties(spark, tables_dir).select("GEOID", "STATEFP", "geometry")
    index = county_index(counties)
    outlines = store(dissolved(counties, "STATEFP", index), "state-outlines")
    states = county_index(outlines.select(F.col("STATEFP").alias("GEOID"), F.col("g").alias("geometry")), index.cell_size)
    raw = dated(read_raw(spark, tables_dir)).where(F.col("day").between(F.lit(lo), F.lit(hi)))
    points = raw.select(parse_number("x").alias("x"), parse_number("y").alias("y"), first_number("frp").alias("frp"))
    totals = join_points_in_polygons(points, states, key_name="STATEFP").groupBy("STATEFP").agg(F.sum("frp").alias("fire_intensity"))
    area = F.aggregate(F.transform("g", signed_area2), F.lit(0.0), lambda total, x: total - x / 2)
    names = read_table(spark, tables_dir, "states").select("STATEFP", "NAME")
    result = totals.join(outlines, "STATEFP").join(names, "STATEFP", "left").select("STATEFP", "NAME", "g", area.alias("area"), "fire_intensity")
    result = store(result, "state-intensity")
    write_shapefile(result, shapefile or fresh_path(spark, "state-intensity-map"))
    return result
