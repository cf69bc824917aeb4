"""Jobs over delivered tab-delimited files: ingest, per-file report, preparation from files."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date
from emberline.operators.cleaning import COVARIATES, clean_detections, county_index, tag_detections
from emberline.session import fresh_path
from emberline.sources.delimited import classify_lines, file_report, read_delivered_lines, records_from_lines
from emberline.sources.shapefile import read_shapefile
from emberline.sources.sinks import write_parquet
from emberline.sources.tables import read_counties, read_lines



def ingest_delivered_files(
    spark: SparkSession,
    tables_dir: str,
    records_path: str | None = None,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Parse delivered files with each file's own header; quarantine malformed lines.

    Appends parsed records to the raw record table at ``records_path`` and
    malformed lines to the quarantine table at ``quarantine_path`` (fresh
    paths by default). The classified lines are persisted so both outputs
    come from one read and one header join. Returns the parsed records.
    """
    classified = classify_lines(read_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    records = records_from_lines(classified)
    malformed = classified.where(F.col("kind") == "malformed").select("file_name", "line_no", "line")
    write_parquet(malformed, quarantine_path or fresh_path(spark, "quarantined_lines"), mode="append")
    out = records_path or fresh_path(spark, "delivered_records")
    write_parquet(records, out, mode="append")
    classified.unpersist()
    return spark.read.parquet(out)


def delivery_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, header width, records, blank and malformed lines, CRLF and byte-order mark."""
    return file_report(read_lines(spark, tables_dir))


def _prepare(lines: DataFrame, counties: DataFrame, keep: list[str], output: str, quarantine: str) -> DataFrame:
    """Write well-formed lines as tagged records to ``output`` and malformed ones to ``quarantine``."""
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    malformed = classified.where(F.col("kind") == "malformed").select("file_name", "line_no", "line")
    write_parquet(malformed, quarantine, mode="overwrite")
    cleaned = clean_detections(records_from_lines(classified), keep=keep)
    columns = [*keep, "x", "y", "acq_date", "frp", "acq_time", *COVARIATES, "County"]
    write_parquet(tag_detections(cleaned, index=county_index(counties)).select(*columns), output, mode="overwrite")
    classified.unpersist()
    return lines.sparkSession.read.parquet(output)


def prepare_from_files(
    spark: SparkSession, tables_dir: str, output: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The preparation job end to end from delivered files.

    Parses each file with its own header, reads numbers as the prepared
    table does, tags points with every county containing them and writes the
    result as Parquet, replacing earlier output. Malformed lines go to the
    quarantine table.
    """
    output, quarantine = output or fresh_path(spark, "prepared_from_files"), quarantine_path or fresh_path(spark, "quarantined_lines")
    return _prepare(read_lines(spark, tables_dir), read_counties(spark, tables_dir), ["file_name", "line_no"], output, quarantine)


def prepare_from_paths(
    spark: SparkSession, files: str, counties: str, output: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The preparation job from a folder of tab-delimited files and a county shapefile, zipped or not.

    Works as ``prepare_from_files`` does, without its two line columns. A
    shapefile without a ``GEOID`` attribute is a ``ValueError``.
    """
    outlines = read_shapefile(spark, counties)
    if "GEOID" not in outlines.columns:
        raise ValueError(f"no GEOID attribute in {counties}")
    output, quarantine = output or fresh_path(spark, "prepared_from_paths"), quarantine_path or fresh_path(spark, "quarantined_lines")
    return _prepare(read_delivered_lines(spark, files), outlines, [], output, quarantine)


def delivery_delay_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: its records, the dated ones, their earliest and latest date and the days between."""
    lines = read_lines(spark, tables_dir)
    day = parse_iso_date("acq_date")
    dates = records_from_lines(classify_lines(lines), ["acq_date"]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count(day).alias("dated"), F.min(day).alias("first_date"), F.max(day).alias("last_date")
    )
    return lines.select("file_name").distinct().join(dates, "file_name", "left").select(
        "file_name",
        F.coalesce("records", F.lit(0)).alias("records"),
        F.coalesce("dated", F.lit(0)).alias("dated"),
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("spread_days"),
    )
