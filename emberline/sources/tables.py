"""Readers for the named tables the jobs work on.

Every table lives in one folder as ``<folder>/<name>.parquet``; jobs take the
folder as an argument. Parquet scans keep Spark's column pruning and filter
pushdown, so a job that needs three columns reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_DETECTIONS = "fire_points_raw"
DELIVERED_LINES = "fire_lines"
COUNTIES = "counties"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed detection records: ids, arrival time and every field as text."""
    return read_table(spark, tables_dir, RAW_DETECTIONS)


def read_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County outlines and attributes."""
    return read_table(spark, tables_dir, COUNTIES)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered tab-delimited files, one row per line."""
    return read_table(spark, tables_dir, DELIVERED_LINES)
