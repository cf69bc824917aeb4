"""Fire events: detections chained by closeness in space and time, and what they tell."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import first_number, parse_iso_date, parse_number, read_once
from emberline.operators.graph import placed_components, store
from emberline.operators.hulls import growing_hulls
from emberline.operators.proximity import cell_of, cell_outlines, near_cells, outer_points
from emberline.plans.common import dated, tagged
from emberline.session import fresh_path
from emberline.sources.shapefile import write_shapefile
from emberline.sources.tables import read_raw

EVENT_REACH = 0.02
CONFIRM_REACH = 0.01
PLACE_CELLS, PLACE_DAYS = 64, 64
CELL = ["day", "cx", "cy"]


def located_days(raw: DataFrame, *others: str) -> DataFrame:
    """Records with a readable point and date: the named columns, ``x``, ``y`` and ``day``."""
    typed = read_once(raw, point_x=parse_number("x"), point_y=parse_number("y"), day=parse_iso_date("acq_date"))
    located = typed.where("point_x is not null and point_y is not null and day is not null")
    return located.select(*others, F.col("point_x").alias("x"), F.col("point_y").alias("y"), "day")


def in_cells(located: DataFrame, reach: float = EVENT_REACH) -> DataFrame:
    return located.withColumns({"cx": cell_of(F.col("x"), reach), "cy": cell_of(F.col("y"), reach)})


def event_cells(located: DataFrame, reach: float = EVENT_REACH) -> tuple[DataFrame, DataFrame]:
    """The event of every cell and day (``day``, ``cx``, ``cy``, ``detections``, ``event_id``), and their outermost points.

    `located` has ``line_id``, ``x``, ``y`` and ``day``. Records are linked
    when x and y each differ by at most `reach` and the days by at most one.
    Records of one cell and day are linked anyway, so cells are the nodes whose
    links are followed, and a crowded cell is one node. An event is named by the
    smallest ``line_id`` in it.
    """
    crowds = in_cells(located, reach).groupBy(*CELL).agg(F.min("line_id").alias("node"), F.count("*").alias("detections"))
    cells = store(crowds, "event-cells")
    outer = store(outer_points(located, ["day"], reach).join(cells.drop("detections"), CELL), "event-edges")
    outlines = cell_outlines(outer, ["day", "node"])
    probes = outer.select(F.col("node").alias("a"), "x", "y", F.explode(F.array("day", F.date_add("day", 1))).alias("day"))
    links = near_cells(probes, outlines, ["day"], reach).withColumnRenamed("node", "b")
    # Fires are followed within a stretch of ground and time first.
    place = F.hash(*(F.floor(F.col(c) / PLACE_CELLS) for c in ("near_x", "near_y")), F.floor(F.unix_date("day") / PLACE_DAYS))
    events = cells.join(placed_components(links, place), "node", "left").select(*CELL, "detections", F.coalesce("root", "node").alias("event_id"))
    return store(events, "events"), outer


def with_events(located: DataFrame, reach: float = EVENT_REACH) -> DataFrame:
    """Every located record with its ``event_id``."""
    events, _ = event_cells(located, reach)
    return in_cells(located, reach).join(events.drop("detections"), CELL).drop("cx", "cy")


def event_members(located: DataFrame, reach: float = EVENT_REACH) -> DataFrame:
    """The event of every located record: ``line_id`` and ``event_id``, the smallest ``line_id`` in it."""
    return with_events(located, reach).select("line_id", "event_id")


def fire_event_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated and located record with its fire event, joined through chains of near records."""
    return event_members(located_days(read_raw(spark, tables_dir), "line_id"))


def fire_event_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, duration, total intensity and extent of every fire event."""
    records = located_days(read_raw(spark, tables_dir).withColumn("frp", first_number("frp")), "line_id", "frp")
    days = F.datediff(F.max("day"), F.min("day")) + 1
    return (
        with_events(records)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("detections"),
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            days.alias("days"),
            F.sum("frp").alias("total_frp"),
            *(f(c).alias(f"{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("x", "y")),
        )
    )


def progression(members: DataFrame, reach: float = EVENT_REACH) -> DataFrame:
    """Every event's perimeter, area and growth on each day it was detected.

    `members` has ``event_id``, ``day``, ``x`` and ``y``. Only the outermost
    points of each grid cell and day can shape a perimeter, so the points that
    one event sends to a task grow with its ground and its days, not with its
    detections.
    """
    counts = members.groupBy("event_id", "day").agg(F.count("*").alias("detections"))
    return perimeters(outer_points(members, ["event_id", "day"], reach), counts)


def perimeters(outer: DataFrame, counts: DataFrame) -> DataFrame:
    """`progression` from the outermost points of every event, day and cell, and each event's ``detections`` by day."""
    hulls = growing_hulls(outer)
    return hulls.join(counts, ["event_id", "day"]).select("event_id", F.col("day").alias("acq_date"), "detections", "g", "area", "growth")


def fire_progression_map(spark: SparkSession, tables_dir: str, shapefile: str | None = None) -> DataFrame:
    """How each fire grew day by day; writes every event's last perimeter as one polygon shapefile layer."""
    events, outer = event_cells(located_days(read_raw(spark, tables_dir), "line_id"))
    counts = events.groupBy("event_id", "day").agg(F.sum("detections").alias("detections"))
    days = store(perimeters(outer.join(events.drop("detections"), CELL), counts), "fire-progression")
    last = days.groupBy("event_id").agg(*(F.max_by(c, "acq_date").alias(c) for c in ("g", "area")), F.max("acq_date").alias("acq_date"))
    write_shapefile(last, shapefile or fresh_path(spark, "fire-perimeters"))
    return days


def cross_border_fires(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fire events with records in two or more counties, with those counties in order.

    A cell's records of one day belong to one event, so counties are gathered per cell first.
    """
    events, _ = event_cells(located_days(read_raw(spark, tables_dir), "line_id"))
    places = in_cells(dated(tagged(spark, tables_dir))).select("County", *CELL).distinct()
    touched = places.join(events, CELL).select("event_id", "County").distinct()
    counties = touched.groupBy("event_id").agg(F.count("*").cast("int").alias("county_count"), F.sort_array(F.collect_list("County")).alias("counties"))
    return counties.where("county_count >= 2")


def confirmations(located: DataFrame, reach: float = CONFIRM_REACH) -> DataFrame:
    """How many records of each satellite every other satellite confirms nearby on the same day.

    `located` has ``satellite``, ``x``, ``y`` and ``day``. Copies of a record
    are counted first and then looked up once.
    """
    points = store(located.groupBy("satellite", "day", "x", "y").agg(F.count("*").alias("records")), "satellite-points")
    outlines = cell_outlines(outer_points(points.withColumnRenamed("satellite", "other"), ["day", "other"], reach), ["day", "other"])
    met = near_cells(points, outlines, ["day"], reach).where("satellite <> other")
    confirmed = met.groupBy("satellite", "day", "x", "y", "other").agg(F.first("records").alias("n")).groupBy("satellite", "other").agg(F.sum("n").alias("n"))
    totals = store(points.groupBy("satellite").agg(F.sum("records").alias("records")), "satellites")
    # Every pair of satellites is a row of the report, met or not.
    pairs = totals.join(totals.select(F.col("satellite").alias("other")), F.col("satellite") != F.col("other"))
    found = F.coalesce("n", F.lit(0))
    return pairs.join(confirmed, ["satellite", "other"], "left").select(
        "satellite", "other", "records", found.alias("confirmed"), (found / F.col("records")).alias("share")
    )


def satellite_agreement(spark: SparkSession, tables_dir: str, reach: float = CONFIRM_REACH) -> DataFrame:
    """Share of each satellite's records that another one confirms within `reach` on the same day."""
    return confirmations(located_days(read_raw(spark, tables_dir).where("satellite is not null"), "satellite"), reach)


def burn_intervals(detections: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Per county, how many ground cells burned, how many again in a later year, and the mean years between.

    `detections` has ``County``, ``x``, ``y`` and ``day``. A cell's burned years
    are first reduced to one row each. The steps from one burned year to the
    next add up to the last year less the first.
    """
    cell = ["County", *(F.floor(F.col(c) * cells_per_degree).alias(f"c{c}") for c in ("x", "y"))]
    years = detections.select(*cell, F.year("day").alias("year")).distinct()
    cells = years.groupBy("County", "cx", "cy").agg((F.count("*") - 1).alias("steps"), (F.max("year") - F.min("year")).alias("span"))
    return cells.groupBy("County").agg(
        F.count("*").alias("burned_cells"),
        F.count_if(F.col("steps") > 0).alias("reburned_cells"),
        F.try_divide(F.sum("span"), F.sum("steps")).alias("mean_interval"),
    )


def fire_return_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the same ground burns again in each county."""
    return burn_intervals(dated(tagged(spark, tables_dir)))
