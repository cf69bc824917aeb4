"""Typing of raw detection records and the tagging of points with counties."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.parsing import first_number, parse_number, read_once
from emberline.operators.spatial import GridIndex, build_grid_index, join_points_in_polygons
from emberline.session import fresh_path

# The eight covariates measured around each detection, in model order.
COVARIATES = ["ELEV_mean", "SLP_mean", "EVT_mean", "EVH_mean", "CH_mean", "TEMP_ave", "TEMP_min", "TEMP_max"]
# The 17 delivered text fields of a detection record, in delivery order.
TEXT_FIELDS = [
    "x",
    "y",
    "acq_date",
    "frp",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "daynight",
    *COVARIATES,
]
# Columns of the prepared (county-tagged) detection table, in order.
PREPARED_COLUMNS = ["line_id", "x", "y", "acq_date", "frp", "acq_time", *COVARIATES, "County"]


def clean_detections(raw: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Type the text fields: coordinates, ``frp`` and covariates become doubles.

    ``frp`` is read from the text before its first comma. ``acq_date`` and
    ``acq_time`` stay as delivered. ``keep`` names extra columns carried in
    front (``line_id`` by default).
    """
    return read_once(raw, point_x=parse_number("x"), point_y=parse_number("y")).select(
        *[F.col(c) for c in keep],
        F.col("point_x").alias("x"),
        F.col("point_y").alias("y"),
        F.col("acq_date"),
        first_number("frp").alias("frp"),
        F.col("acq_time"),
        *[parse_number(c).alias(c) for c in COVARIATES],
    )


def county_index(counties: DataFrame, cell_size: float | None = None) -> GridIndex:
    """Grid index over the county outlines, keyed by ``GEOID``.

    Built anew for every job, so it always reflects the outlines as they are,
    and written to the shared work folder, because the job reads it twice: for
    the size check and for the join.
    """
    index = build_grid_index(counties.select("GEOID", "geometry"), key="GEOID", cell_size=cell_size, persist=False)
    path = fresh_path(counties.sparkSession, "county-index")
    index.cells.write.parquet(path)
    return replace(index, cells=counties.sparkSession.read.parquet(path))


def tag_detections(
    cleaned: DataFrame,
    counties: DataFrame | None = None,
    index: GridIndex | None = None,
) -> DataFrame:
    """Pair every cleaned record with each county strictly containing its point.

    Records with a null coordinate and points in no county drop out; a point
    in overlapping counties gives one row per county, in column ``County``.
    """
    if index is None:
        if counties is None:
            raise ValueError("pass counties or a prepared index")
        index = county_index(counties)
    return join_points_in_polygons(cleaned, index, key_name="County")
