"""Per-county time series built on daily and monthly totals of tagged detections.

Every job first aggregates detections to one row per county and day or
month. Map-side partial aggregation collapses even the busiest county before
the shuffle, and the windows that follow then see at most one row per day or
month of the record per county, however many detections lie behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.parsing import year_month_label
from emberline.plans.common import dated, monthly_totals, tagged


def rolling_30day_intensity(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per county and detection day: that day's ``frp`` and the trailing ``days``-day total."""
    daily = (
        dated(tagged(spark, tables_dir))
        .groupBy("County", F.col("day").alias("acq_date"))
        .agg(F.sum("frp").alias("day_frp"))
    )
    day_no = F.unix_date("acq_date")
    w = Window.partitionBy("County").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select("County", "acq_date", "day_frp", F.sum("day_frp").over(w).alias("rolling_30d_frp"))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county-month's total against the calendar month before it."""
    totals = monthly_totals(tagged(spark, tables_dir)).select("County", "month", "total_fire_intensity")
    w = Window.partitionBy("County").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_total = F.lag("total_fire_intensity").over(w)
    with_prev = totals.select(
        "*",
        F.when(F.add_months(prev_month, 1) == F.col("month"), prev_total).alias("prev_total"),
    )
    return with_prev.select(
        "County",
        year_month_label("month").alias("year_month"),
        "total_fire_intensity",
        "prev_total",
        (F.col("total_fire_intensity") - F.col("prev_total")).alias("change"),
    )


def peak_fire_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and year: the month with the largest total (earliest on ties) and its share of the year."""
    totals = monthly_totals(tagged(spark, tables_dir)).where(F.col("total_fire_intensity").isNotNull())
    per_year = totals.groupBy("County", F.year("month").alias("year")).agg(
        F.max(F.struct(F.col("total_fire_intensity"), (-F.month("month")).alias("neg_month"))).alias("peak"),
        F.sum("total_fire_intensity").alias("year_total"),
    )
    peak_total = F.col("peak.total_fire_intensity")
    return per_year.select(
        "County",
        "year",
        (-F.col("peak.neg_month")).alias("peak_month"),
        peak_total.alias("peak_total"),
        "year_total",
        F.when(F.col("year_total") != 0, peak_total / F.col("year_total")).alias("peak_share"),
    )


def year_to_date_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total per county within each calendar year, month by month."""
    totals = monthly_totals(tagged(spark, tables_dir))
    w = (
        Window.partitionBy("County", F.year("month"))
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.select(
        "County",
        year_month_label("month").alias("year_month"),
        "total_fire_intensity",
        F.sum("total_fire_intensity").over(w).alias("ytd_total"),
    )


def dense_monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each county's months from its first to its last detection month, gaps filled with zero."""
    totals = monthly_totals(tagged(spark, tables_dir)).persist()
    spans = totals.groupBy("County").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = spans.select(
        "County", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month")
    )
    filled = months.join(totals, ["County", "month"], "left")
    return filled.select(
        "County",
        year_month_label("month").alias("year_month"),
        F.coalesce("detections", F.lit(0)).alias("detections"),
        F.when(F.col("detections").isNull(), F.lit(0.0)).otherwise(F.col("total_fire_intensity")).alias(
            "total_fire_intensity"
        ),
    )


def county_month_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Z-score of each county-month total against that county's own months."""
    totals = monthly_totals(tagged(spark, tables_dir)).where(F.col("total_fire_intensity").isNotNull())
    w = Window.partitionBy("County")
    n = F.count(F.lit(1)).over(w)
    mean = F.avg("total_fire_intensity").over(w)
    sd = F.stddev_samp("total_fire_intensity").over(w)
    scored = totals.select(
        "County",
        year_month_label("month").alias("year_month"),
        "total_fire_intensity",
        F.when((n >= 3) & (sd != 0), (F.col("total_fire_intensity") - mean) / sd).alias("z"),
    )
    return scored.withColumn("is_anomaly", F.col("z").isNotNull() & (F.abs("z") >= threshold))


def county_fire_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and year: the first and last day with detections and the days between."""
    days = dated(tagged(spark, tables_dir))
    season = days.groupBy("County", F.year("day").alias("year")).agg(F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    return season.withColumn("season_days", F.datediff("last_date", "first_date"))
