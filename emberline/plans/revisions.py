"""What changes afterwards: revised county outlines, and totals that grow after they are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date, utc_day, year_month_label
from emberline.operators.cleaning import PREPARED_COLUMNS, clean_detections, county_index, tag_detections
from emberline.operators.graph import store
from emberline.operators.spatial import changed_cells, changed_points
from emberline.operators.validation import first_arrivals
from emberline.plans.maintenance import month_part, refresh_partitions
from emberline.session import fresh_path
from emberline.sources.tables import read_counties, read_raw

_UNDATED = "__HIVE_DEFAULT_PARTITION__"


def tag_changes(cleaned: DataFrame, old: DataFrame, revised: DataFrame) -> DataFrame:
    """Cleaned records with each county that only one of two county layers puts them in, and the ``change``.

    The layers' grid indexes are compared cell by cell, and only records in
    cells that differ are tested again.
    """
    before = county_index(old)
    after = county_index(revised, cell_size=before.cell_size)
    changed = store(changed_cells(before, after), "changed-cells")
    return changed_points(cleaned, changed, before.cell_size)


def apply_tag_changes(spark: SparkSession, changes: DataFrame, table: str) -> list[str | None]:
    """Bring the prepared table at `table` (by month, column ``part``) to the changed tags; returns the months rewritten.

    Months without a change keep their files. Rows that are there already, or
    gone already, change nothing, so the same changes can be applied again.
    """
    columns = [*PREPARED_COLUMNS, "part"]
    current = spark.read.schema(changes.select(*columns).schema).parquet(table)
    key, same_part = ["line_id", "County"], F.col("part").eqNullSafe(F.col("month"))
    removed, added = (changes.where(F.col("change") == x).select(*columns) for x in ("removed", "added"))
    missing = added.join(current, key, "left_anti")
    stale = current.join(removed.select(*key), key, "left_semi")
    months = missing.unionByName(stale).select(F.col("part").alias("month")).distinct().checkpoint()
    kept = current.join(months, same_part, "left_semi").join(removed.select(*key), key, "left_anti")
    # The overwrite replaces files these rows were read from.
    rows = kept.unionByName(missing).checkpoint()
    rows.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    for month in (x.month for x in months.join(rows, same_part, "left_anti").collect()):
        # An overwrite by partition leaves months alone that got no rows.
        rows.drop("part").limit(0).write.mode("overwrite").parquet(f"{table.rstrip('/')}/part={_UNDATED if month is None else month}")
    return [x.month for x in months.collect()]


def retag_revised_outlines(spark: SparkSession, tables_dir: str, revised: DataFrame, table: str | None = None) -> DataFrame:
    """Replace the county layer by a `revised` one: every tag that changes, with the prepared table brought up to date.

    `table` is a prepared table kept by month and tagged with the counties of
    `tables_dir`; a new one is made without it. Returns ``line_id``,
    ``County`` and ``change`` (``removed`` or ``added``).
    """
    cleaned, counties = clean_detections(read_raw(spark, tables_dir)), read_counties(spark, tables_dir)
    part = month_part(F.col("acq_date")).alias("part")
    if table is None:
        table = fresh_path(spark, "prepared-by-month")
        refresh_partitions(tag_detections(cleaned, counties).select(*PREPARED_COLUMNS, part), table)
    changes = store(tag_changes(cleaned, counties, revised).select("*", part), "tag-changes")
    apply_tag_changes(spark, changes, table)
    return changes.select("line_id", "County", "change")


def published_total_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's monthly total as published at the month's end, and what later arrivals added.

    Copies count once, as their first arrival. A month is published when the
    next one begins (UTC).
    """
    tagged = tag_detections(clean_detections(first_arrivals(read_raw(spark, tables_dir)), ["received_at"]), read_counties(spark, tables_dir))
    dated = tagged.withColumn("day", parse_iso_date("acq_date")).where("day is not null")
    in_time = utc_day("received_at") < F.add_months(F.trunc("day", "month"), 1)

    def total(chosen: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(chosen, F.col("frp"))), F.lit(0.0))

    months = dated.groupBy("County", year_month_label("day").alias("year_month")).agg(
        F.count_if(in_time).alias("published_detections"),
        F.count_if(~in_time).alias("late_detections"),
        total(in_time).alias("published_total"),
        total(~in_time).alias("late_total"),
    )
    return months.withColumn("final_total", F.col("published_total") + F.col("late_total"))
