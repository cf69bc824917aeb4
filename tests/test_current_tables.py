"""Jobs follow their tables: a change between two runs in one session shows in the second."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from emberline.functions.parsing import acq_hour
from emberline.operators.cleaning import TEXT_FIELDS
from emberline.plans.core import county_detection_counts
from emberline.sources.delimited import _strip_cr
from emberline.sources.shapefile import write_shapefile

SQUARE = [[(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (0.0, 0.0)]]


def _write_tables(spark, folder: str, outline) -> None:
    fields = ", ".join(f"{x} string" for x in TEXT_FIELDS)
    record = (1, dt.datetime(2020, 7, 1), "0.5", "0.5", "2020-07-01", "2.5", *[None] * (len(TEXT_FIELDS) - 4))
    spark.createDataFrame([record], f"line_id long, received_at timestamp, {fields}").write.mode("overwrite").parquet(f"{folder}/fire_points_raw.parquet")
    county = ("06001", "06", "001", "A", "A County", 1, 1, "0.5", "0.5", outline)
    schema = (
        "GEOID string, STATEFP string, COUNTYFP string, NAME string, NAMELSAD string, ALAND long, AWATER long, "
        "INTPTLAT string, INTPTLON string, geometry array<array<struct<x:double,y:double>>>"
    )
    spark.createDataFrame([county], schema).write.mode("overwrite").parquet(f"{folder}/counties.parquet")


def test_changed_outline_changes_the_counts(spark, scratch_dir):
    _write_tables(spark, scratch_dir, SQUARE)
    assert [x["detections"] for x in county_detection_counts(spark, scratch_dir).collect()] == [1]
    _write_tables(spark, scratch_dir, [[(x + 5, y) for x, y in SQUARE[0]]])
    assert [x["detections"] for x in county_detection_counts(spark, scratch_dir).collect()] == [0]


def test_only_the_last_carriage_return_goes(spark):
    row = spark.range(1).select(_strip_cr(F.lit("a\r\r")).alias("two"), acq_hour(F.lit("0142\n")).alias("hour")).first()
    assert row["two"] == "a\r" and row["hour"] is None


def test_text_too_long_for_a_shapefile_is_an_error(spark, scratch_dir):
    county = spark.createDataFrame([("x" * 300, SQUARE)], "NAME string, geometry array<array<struct<x:double,y:double>>>")
    with pytest.raises(Exception, match="NAME"):
        write_shapefile(county, f"{scratch_dir}/layer")
