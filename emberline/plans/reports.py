"""The four standing reports made from one stored prepared table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.model import TunedModel
from emberline.plans.core import intensity_map, monthly_intensity, prepare_detections, rank_counties, single_county
from emberline.plans.model import intensity_model, tuned_model
from emberline.session import fresh_path
from emberline.sources.tables import read_counties


def reports_from_prepared_table(
    spark: SparkSession,
    tables_dir: str,
    prepared: str | None = None,
    name: str = "Ember Valley",
    state: str = "06",
    tuned: TunedModel | None = None,
) -> DataFrame:
    """Map, monthly series, regression and ranking, with the point tagging paid for once.

    ``prepared`` is the path of a stored prepared table; without one the job
    writes it first. Every report writes its own files as it does by itself.
    Returns all reports' rows in one table, ``report`` naming the source.
    """
    if prepared is None:
        prepared = fresh_path(spark, "prepared")
        prepare_detections(spark, tables_dir, prepared)
    code = single_county(read_counties(spark, tables_dir), name, state).first()["GEOID"]
    tuned = tuned or tuned_model(spark, tables_dir, prepared=prepared)
    month = F.format_string("%04d-%02d", "Year", "Month")
    reports = [
        _rows(intensity_map(spark, tables_dir, prepared=prepared), "intensity_map", F.col("GEOID"), F.col("fire_intensity")),
        _rows(
            monthly_intensity(spark, tables_dir, name, state, prepared=prepared),
            "monthly_intensity", F.lit(code), F.col("total_fire_intensity"), year_month=F.col("year_month"),
        ),
        _rows(
            intensity_model(spark, tables_dir, tuned=tuned),
            "intensity_model", F.col("County"), F.col("fire_intensity"), year_month=month, prediction=F.col("prediction"),
        ),
        _rows(
            rank_counties(spark, tables_dir, state, prepared=prepared),
            "rank_counties", F.col("GEOID"), F.col("total_fire_intensity"), position=F.col("position"),
        ),
    ]
    result = reports[0]
    for report in reports[1:]:
        result = result.unionByName(report)
    return result


def _rows(
    report: DataFrame,
    name: str,
    county: Column,
    intensity: Column,
    year_month: Column | None = None,
    position: Column | None = None,
    prediction: Column | None = None,
) -> DataFrame:
    return report.select(
        F.lit(name).alias("report"),
        county.alias("County"),
        (F.lit(None) if year_month is None else year_month).cast("string").alias("year_month"),
        (F.lit(None) if position is None else position).cast("int").alias("position"),
        intensity.alias("fire_intensity"),
        (F.lit(None) if prediction is None else prediction).cast("double").alias("prediction"),
    )
