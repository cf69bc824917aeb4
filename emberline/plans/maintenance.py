"""Keeping the prepared table current: merge by detection, refresh by acquisition month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date, year_month_label
from emberline.operators.cleaning import COVARIATES, PREPARED_COLUMNS, clean_detections, county_index, tag_detections
from emberline.operators.graph import store
from emberline.session import fresh_path
from emberline.sources.tables import read_counties, read_raw

# Delivered fields that identify one detection, compared as exact text.
DETECTION_KEY = ["x", "y", "acq_date", "acq_time", "satellite", "frp"]
UPSERT_COLUMNS = ["line_id", "received_at", "x", "y", "acq_date", "frp", "acq_time", *COVARIATES, "County"]


def tag_with_key(raw: DataFrame, counties: DataFrame) -> DataFrame:
    """Prepared rows plus ``received_at`` and ``detection``, the struct of the identifying texts."""
    keyed = raw.withColumn("detection", F.struct(*[F.col(c).alias(c) for c in DETECTION_KEY]))
    cleaned = clean_detections(keyed, keep=("line_id", "received_at", "detection"))
    return tag_detections(cleaned, index=county_index(counties))


def merge_detections(existing: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """Keep, per detection, the record with the latest ``received_at`` (then the largest ``line_id``).

    ``existing`` and ``arriving`` are keyed prepared rows (``tag_with_key``).
    The winner of each detection comes from a grouped maximum, which
    partial aggregation keeps cheap even for a detection delivered very
    often; its rows (one per county) are then picked by ``line_id``. Rows
    seen twice collapse, so merging the same batch again changes nothing,
    and the result does not depend on batch order. Whole rows are dealt by
    ``line_id`` once, for both steps; the maximum moves a digest of the texts.
    """
    rows = arriving if existing is None else existing.unionByName(arriving)
    digest = F.unhex(F.md5(F.to_json("detection").cast("binary")))
    rows = rows.withColumn("digest", digest).repartition("line_id").dropDuplicates(["line_id", "County"])
    winners = rows.groupBy("digest").agg(F.max(F.struct("received_at", "line_id")).alias("w")).select(
        F.col("w.line_id").alias("line_id")
    )
    return rows.join(winners, "line_id", "left_semi").drop("digest")


def upsert_prepared_detections(
    spark: SparkSession, tables_dir: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge all raw records, in ``batches`` arrival-ordered batches, into a table holding each detection once.

    The table at ``output`` may exist already; it is kept by acquisition
    month, and a merge rewrites only the months in which it changes a row.
    Copies of a detection share its date, so they meet in one month.
    Returns the rows without the key column.
    """
    raw = read_raw(spark, tables_dir)
    counties = read_counties(spark, tables_dir)
    path = output or fresh_path(spark, "upserted")
    bounds = raw.agg(F.min("line_id").alias("lo"), F.max("line_id").alias("hi")).first()
    lo, hi = bounds["lo"] or 0, bounds["hi"] or 0
    step = max(1, (hi - lo + batches) // batches)
    for b in range(batches):
        part = raw.where((F.col("line_id") >= lo + b * step) & (F.col("line_id") < lo + (b + 1) * step))
        rows = tag_with_key(part, counties).withColumn("part", month_part(F.col("acq_date")))
        refresh_partitions(rows, path, merge_detections)
    return spark.read.schema(rows.schema).parquet(path).select(*UPSERT_COLUMNS)


def month_part(acq_date: F.Column) -> F.Column:
    """Partition value: ``yyyy-MM`` of a valid ``yyyy-MM-dd`` date, null for undated rows."""
    return year_month_label(parse_iso_date(acq_date))


def add_unseen(existing: DataFrame | None, arriving: DataFrame) -> DataFrame:
    """All rows of both, a record and county seen twice kept once."""
    rows = arriving if existing is None else existing.unionByName(arriving)
    return rows.dropDuplicates(["line_id", "County"])


def refresh_partitions(
    new_rows: DataFrame, table_path: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame] = add_unseen
) -> None:
    """Merge ``new_rows`` into the table at ``table_path``, rewriting only the month partitions that change.

    ``merge`` combines the current rows of the months at hand with the new
    rows. Months in which that brings no new row keep their files, so a
    rerun writes nothing. The merged rows and the months are stored before the
    overwrite, because it replaces files they were read from.
    """
    spark = new_rows.sparkSession
    new_rows = store(new_rows, "new-rows")
    try:
        current = spark.read.schema(new_rows.schema).parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        changed = merge(None, new_rows)
    else:
        # A null month is one partition too, so months are matched null-safe.
        touched = new_rows.select(F.col("part").alias("month")).distinct()
        current = current.join(touched, F.col("part").eqNullSafe(F.col("month")), "left_semi")
        merged = store(merge(current, new_rows), "merged-rows")
        months = store(merged.join(current, ["line_id", "County"], "left_anti").select(F.col("part").alias("month")).distinct(), "months")
        changed = merged.join(months, F.col("part").eqNullSafe(F.col("month")), "left_semi")
    (
        # One month may hold much of the table; the hint splits it over several tasks.
        changed.hint("rebalance", "part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(table_path)
    )


def prepared_partition_refresh(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str | dt.datetime = "2021-01-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Bring the month-partitioned prepared table up to ``cutoff``, then refresh it with later arrivals.

    Records received after the cut-off, late ones included, rewrite only
    the months they belong to. Months that the table at ``output`` already
    holds in full keep their files. Returns the whole table after the refresh.
    """
    raw = read_raw(spark, tables_dir)
    index = county_index(read_counties(spark, tables_dir))
    path = output or fresh_path(spark, "prepared_by_month")
    if not isinstance(cutoff, dt.datetime):
        cutoff = dt.datetime.fromisoformat(str(cutoff))
    if cutoff.tzinfo is None:
        cutoff = cutoff.replace(tzinfo=dt.timezone.utc)

    def prepared(rows: DataFrame) -> DataFrame:
        tagged_rows = tag_detections(clean_detections(rows), index=index)
        return tagged_rows.select(*PREPARED_COLUMNS, month_part(F.col("acq_date")).alias("part"))

    later = F.col("received_at") > F.lit(cutoff)
    refresh_partitions(prepared(raw.where(~later)), path)
    rows = prepared(raw.where(later))
    refresh_partitions(rows, path)
    # Read with the known schema so the month labels stay text.
    return spark.read.schema(rows.schema).parquet(path).select(*PREPARED_COLUMNS, "part")
