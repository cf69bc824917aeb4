"""Data-quality jobs over raw detection records: flags, quarantine, copies, arrival delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date, utc_day
from emberline.operators.validation import FLAGS, first_arrivals, first_reason, with_flags
from emberline.session import fresh_path
from emberline.sources.sinks import write_parquet
from emberline.sources.tables import read_raw


def validate_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw record: the four validation flags and ``is_valid``."""
    return with_flags(read_raw(spark, tables_dir)).select("line_id", *FLAGS, "is_valid")


def quarantine_detections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Split raw records into accepted and quarantined sets in one pass.

    Writes one Parquet table partitioned by ``reason``: accepted records sit
    unchanged under the null partition, rejected ones under the name of their
    first failing flag, so every record lands in exactly one output, once.
    Returns the quarantined records' ``line_id``, ``received_at`` and ``reason``.
    """
    raw = read_raw(spark, tables_dir)
    labelled = with_flags(raw).select(*raw.columns, first_reason().alias("reason"))
    path = output or fresh_path(spark, "quarantine")
    write_parquet(labelled, path, mode="overwrite", partition_by=["reason"])
    written = spark.read.parquet(path)
    return written.where(F.col("reason").isNotNull()).select("line_id", "received_at", "reason")


def accepted_records(spark: SparkSession, path: str) -> DataFrame:
    """The accepted output of ``quarantine_detections``, with the raw columns only."""
    written = spark.read.parquet(path)
    return written.where(F.col("reason").isNull()).drop("reason")


def dedupe_detections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Collapse re-delivered copies: per group, the first arrival and the group size.

    Writes the first-arrival records unchanged (raw columns) as a
    deduplicated raw table and returns ``line_id``, ``received_at``, ``copies``.
    """
    raw = read_raw(spark, tables_dir)
    firsts = first_arrivals(raw)
    path = output or fresh_path(spark, "deduplicated")
    write_parquet(firsts.select(*raw.columns), path)
    return firsts.select("line_id", "received_at", "copies")


def detection_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival month: records, each flag's count, valid records and re-deliveries.

    Re-deliveries are counted without pairing records: every group of copies
    has exactly one first arrival, so per month they are the records minus
    the first arrivals that fell in that month. Both sides are plain
    aggregations.
    """
    raw = read_raw(spark, tables_dir)
    month = F.trunc(utc_day("received_at"), "month")
    counts = (
        with_flags(raw)
        .groupBy(month.alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            *[F.count_if(F.col(f)).alias(f) for f in FLAGS],
            F.count_if("is_valid").alias("valid"),
        )
    )
    firsts = (
        first_arrivals(raw)
        .groupBy(F.trunc(utc_day("received_at"), "month").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("first_arrivals"))
    )
    joined = counts.join(firsts, "arrival_month", "left")
    return joined.select(
        "arrival_month",
        "records",
        *FLAGS,
        "valid",
        (F.col("records") - F.coalesce("first_arrivals", F.lit(0))).alias("redelivered"),
    )


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per acquisition month of dated records: same-day, late and very late deliveries and the worst delay."""
    raw = read_raw(spark, tables_dir).select("acq_date", "received_at")
    day = parse_iso_date("acq_date")
    lateness = F.datediff(utc_day("received_at"), day)
    d = raw.select(F.date_format(day, "yyyy-MM").alias("acq_month"), lateness.alias("lateness")).where(
        F.col("acq_month").isNotNull()
    )
    return d.groupBy("acq_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness") <= 0).alias("same_day"),
        F.count_if(F.col("lateness") >= 1).alias("late"),
        F.count_if(F.col("lateness") >= 8).alias("very_late"),
        F.max("lateness").cast("int").alias("max_lateness"),
    )
