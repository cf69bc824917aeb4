"""Approximate and sampled views of tagged detections.

Quantiles and distinct counts use Spark's mergeable sketches (the quantile
summary behind ``percentile_approx`` and HyperLogLog++ behind
``approx_count_distinct``): each task keeps a bounded summary per county and
only summaries cross the shuffle, so a county holding a large share of all
records costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.plans.common import dated, tagged

# Rank accuracy of the quantile summary: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-day estimate.
DISTINCT_RSD = 0.01


def approx_frp_quantiles_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: exact count of non-null ``frp`` and approximate median and 90th percentile."""
    t = tagged(spark, tables_dir).where(F.col("frp").isNotNull())
    q = F.percentile_approx("frp", [0.5, 0.9], QUANTILE_ACCURACY)
    return t.groupBy("County").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "County", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def approx_fire_days_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: estimated number of distinct detection days and the exact detection count."""
    d = dated(tagged(spark, tables_dir))
    return d.groupBy("County").agg(
        F.approx_count_distinct("day", DISTINCT_RSD).alias("fire_days"), F.count(F.lit(1)).alias("detections")
    )


def keep_with_probability(fraction: float, seed: int, *keys: Column | str) -> Column:
    """Repeatable Bernoulli choice from a hash of the seed and the row's keys alone."""
    h = F.xxhash64(F.lit(seed), *keys)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return unit < F.lit(float(fraction))


def sample_detections_by_county(
    spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """About ``fraction`` of each county's tagged detections, the same rows on every run."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    t = tagged(spark, tables_dir).select("line_id", "County")
    return t.where(keep_with_probability(fraction, seed, "line_id", "County"))
