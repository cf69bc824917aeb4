"""Pieces shared by the jobs: loading, tagging, date windows and monthly totals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date
from emberline.operators.cleaning import clean_detections, county_index, tag_detections
from emberline.sources.tables import read_counties, read_raw


def parse_bound(value: str | dt.date, name: str) -> dt.date:
    """A date bound given as ``yyyy-MM-dd`` text or a date; ``ValueError`` otherwise."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    try:
        return dt.date.fromisoformat(str(value).strip())
    except ValueError as err:
        raise ValueError(f"{name} must be a yyyy-MM-dd date, got {value!r}") from err


def date_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validated inclusive range; a reversed range is an error."""
    lo, hi = parse_bound(start, "start"), parse_bound(end, "end")
    if lo > hi:
        raise ValueError(f"date range is reversed: {lo} > {hi}")
    return lo, hi


def tagged(
    spark: SparkSession,
    tables_dir: str,
    keep: Sequence[str] = ("line_id",),
    counties: DataFrame | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Tagged detections (cleaned records paired with containing counties).

    ``counties`` restricts the outlines, e.g. to one state; by default all
    counties of ``tables_dir`` are used. ``prepared`` is the path of a stored
    prepared table, whose rows are then taken instead of the raw records.
    """
    if prepared is not None:
        rows = spark.read.parquet(prepared)
        return rows if counties is None else rows.join(counties.select(F.col("GEOID").alias("County")), "County", "left_semi")
    raw = read_raw(spark, tables_dir)
    if counties is None:
        counties = read_counties(spark, tables_dir)
    return tag_detections(clean_detections(raw, keep), index=county_index(counties))


def dated(df: DataFrame, name: str = "day") -> DataFrame:
    """Rows whose ``acq_date`` is exactly ``yyyy-MM-dd`` naming a real day, with that date as ``name``."""
    return df.withColumn(name, parse_iso_date("acq_date")).where(F.col(name).isNotNull())


def monthly_totals(tagged_df: DataFrame, keys: Sequence[str] = ("County",)) -> DataFrame:
    """Per key and calendar month of dated tagged detections: ``month`` (first day), ``detections``, ``total_fire_intensity``."""
    return (
        dated(tagged_df)
        .groupBy(*keys, F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("detections"), F.sum("frp").alias("total_fire_intensity"))
    )
