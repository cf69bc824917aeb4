"""County statistics for emission inventories and for finding clusters of high intensity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.parsing import year_month_label
from emberline.operators.cleaning import clean_detections, county_index, tag_detections
from emberline.operators.graph import store
from emberline.operators.validation import first_arrivals
from emberline.plans.common import dated, tagged
from emberline.plans.outlines import outline_flags
from emberline.sources.tables import read_counties, read_raw

SECONDS_PER_DAY = 86_400
#: Kilograms of biomass burned per megajoule of radiated energy.
BIOMASS_PER_MJ = 0.368
#: A score this high is exceeded by chance in 2.5% of cases.
HOT_SCORE = 1.96


def monthly_emissions(detections: DataFrame) -> DataFrame:
    """Energy and burned biomass per county and month.

    `detections` has ``County``, ``day``, ``satellite``, ``daynight`` and
    ``frp`` in megawatts, without copies. A satellite's pass sees a fire's power
    at one moment, so a day's energy is the mean over its passes, held for a day.
    """
    passes = detections.where("frp is not null").groupBy("County", "day", "satellite", "daynight").agg(F.sum("frp").alias("power"))
    days = passes.groupBy("County", "day").agg((F.avg("power") * SECONDS_PER_DAY).alias("energy"))
    months = days.groupBy("County", year_month_label("day").alias("year_month"))
    energy = months.agg(F.count("*").alias("burning_days"), F.sum("energy").alias("energy_mj"))
    return energy.withColumn("biomass_kg", F.col("energy_mj") * BIOMASS_PER_MJ)


def county_fire_emissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Radiated energy and burned biomass per county and month, each detection counted once however often delivered."""
    firsts = first_arrivals(read_raw(spark, tables_dir))
    cleaned = clean_detections(firsts, keep=("satellite", "daynight"))
    return monthly_emissions(dated(tag_detections(cleaned, index=county_index(read_counties(spark, tables_dir)))))


def neighbours(counties: DataFrame) -> DataFrame:
    """Pairs of outlines with a vertex in common, each pair both ways: ``GEOID`` and ``other``."""
    corners = counties.select("GEOID", F.explode(F.flatten("geometry")).alias("v")).select("GEOID", "v.x", "v.y").distinct()
    met = corners.join(corners.withColumnRenamed("GEOID", "other"), ["x", "y"]).where("GEOID <> other")
    return met.select("GEOID", "other").distinct()


def hot_spots(totals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Getis-Ord Gi* of ``total_frp`` over every county and its neighbours.

    The score compares their sum with what as many counties drawn at random
    would have, in standard deviations. It is null where that can't vary.
    """
    around = pairs.join(totals.select(F.col("GEOID").alias("other"), "total_frp"), "other")
    sums = around.groupBy("GEOID").agg(F.count("*").alias("near"), F.sum("total_frp").alias("near_frp"))
    whole = totals.agg(F.count("*").alias("n"), F.avg("total_frp").alias("m"), F.stddev_pop("total_frp").alias("s")).first()
    n, k = F.lit(float(whole["n"])), F.coalesce("near", F.lit(0)) + 1
    spread = F.lit(whole["s"]) * F.sqrt(F.try_divide(n * k - k * k, n - 1))
    above = F.col("total_frp") + F.coalesce("near_frp", F.lit(0.0)) - k * F.lit(whole["m"])
    scored = totals.join(sums, "GEOID", "left").select("GEOID", (k - 1).cast("int").alias("neighbours"), "total_frp", F.try_divide(above, spread).alias("z"))
    return scored.withColumn("is_hot", F.coalesce(F.col("z") >= HOT_SCORE, F.lit(False)))


def significant_hot_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties whose intensity, together with their neighbours', is higher than chance explains."""
    counties = read_counties(spark, tables_dir)
    usable = counties.join(outline_flags(counties).where("is_usable"), "GEOID", "left_semi")
    sums = tagged(spark, tables_dir).groupBy(F.col("County").alias("GEOID")).agg(F.sum("frp").alias("frp"))
    totals = usable.select("GEOID").join(sums, "GEOID", "left").select("GEOID", F.coalesce("frp", F.lit(0.0)).alias("total_frp"))
    return hot_spots(store(totals, "county-totals"), neighbours(usable))
