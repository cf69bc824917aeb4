"""The main jobs: prepare detections, map, monthly series and rankings.

Each job takes a Spark session and the folder holding the named tables, runs
end to end (writing its outputs where the job calls for it) and returns its
result as a DataFrame. Builders without I/O sit next to them so the same
logic can run over any DataFrames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date, year_month_label
from emberline.operators.cleaning import COVARIATES, PREPARED_COLUMNS
from emberline.plans.common import date_range, dated, tagged
from emberline.session import fresh_path
from emberline.sources.sinks import write_csv, write_csv_single, write_parquet
from emberline.sources.tables import read_counties


# ---------------------------------------------------------------- preparation


def prepare_detections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean raw records, tag each with every county containing its point, write the prepared table.

    The table is written as Parquet to ``output`` (a fresh folder under the
    work root by default), replacing earlier output, and returned as read
    back. Rerunning after a failed run leaves the same table.
    """
    prepared = tagged(spark, tables_dir).select(*PREPARED_COLUMNS)
    path = output or fresh_path(spark, "prepared")
    write_parquet(prepared, path, mode="overwrite")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- lookups


def lookup_county(counties: DataFrame, name: str, state: str) -> DataFrame:
    """Counties whose ``NAME`` and ``STATEFP`` equal the given text exactly.

    The name is compared as data (a literal), never pasted into query text.
    """
    return counties.where((F.col("NAME") == F.lit(name)) & (F.col("STATEFP") == F.lit(state)))


def county_lookup(spark: SparkSession, tables_dir: str, name: str = "Ember Valley", state: str = "06") -> DataFrame:
    """GEOID, NAME and NAMELSAD of the counties with this exact name in this state (zero, one or more)."""
    return lookup_county(read_counties(spark, tables_dir), name, state).select("GEOID", "NAME", "NAMELSAD")


def single_county(counties: DataFrame, name: str, state: str) -> DataFrame:
    """The one county row with this name and state; ``ValueError`` when none or several match."""
    match = lookup_county(counties, name, state)
    found = match.select("GEOID").limit(2).collect()
    if len(found) != 1:
        kind = "unknown" if not found else "ambiguous"
        raise ValueError(f"{kind} county name {name!r} in state {state!r}")
    return match


# ---------------------------------------------------------------- map


def intensity_by_county(tagged_df: DataFrame, counties: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Total ``frp`` per county for dated detections in ``[start, end]``, with name and outline ``g``.

    Aggregates before the join, so outlines never enter the shuffle.
    """
    totals = (
        dated(tagged_df)
        .where(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("County")
        .agg(F.sum("frp").alias("fire_intensity"))
    )
    shapes = counties.select("GEOID", "NAME", F.col("geometry").alias("g"))
    return totals.join(shapes, totals["County"] == shapes["GEOID"], "inner").select(
        "GEOID", "NAME", "g", "fire_intensity"
    )


def intensity_map(
    spark: SparkSession,
    tables_dir: str,
    start: str = "2016-01-01",
    end: str = "2017-12-31",
    shapefile: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Choropleth data: total intensity per county in an inclusive date range, with outlines.

    Writes the rows as one polygon shapefile layer (``fire_intensity``
    shortened to ``fire_inten``) at ``shapefile``, a fresh path by default;
    fails when that path exists. A malformed or reversed range is a
    ``ValueError``. With ``prepared``, the path of a stored prepared table,
    that table's rows are mapped instead of the raw records.
    """
    from emberline.sources.shapefile import write_shapefile

    lo, hi = date_range(start, end)
    counties = read_counties(spark, tables_dir)
    result = intensity_by_county(tagged(spark, tables_dir, counties=counties, prepared=prepared), counties, lo, hi)
    result = result.persist()
    write_shapefile(result, shapefile or fresh_path(spark, "intensity_map"))
    return result


# ---------------------------------------------------------------- monthly series


def monthly_series(tagged_df: DataFrame) -> DataFrame:
    """``year_month`` and ``total_fire_intensity`` of dated detections, in time order."""
    return (
        dated(tagged_df)
        .groupBy(year_month_label("day").alias("year_month"))
        .agg(F.sum("frp").alias("total_fire_intensity"))
        .orderBy("year_month")
    )


def monthly_intensity(
    spark: SparkSession,
    tables_dir: str,
    name: str = "Ember Valley",
    state: str = "06",
    csv_path: str | None = None,
    prepared: str | None = None,
) -> DataFrame:
    """Monthly total intensity of the one county with this name in this state.

    Only that county's outline is indexed, so the spatial join touches only
    points near it. Writes the series as CSV with a header at ``csv_path``
    (a fresh path by default). Fails with ``ValueError`` on an unknown or
    ambiguous name. ``prepared`` works as in ``intensity_map``.
    """
    county = single_county(read_counties(spark, tables_dir), name, state)
    series = monthly_series(tagged(spark, tables_dir, counties=county, prepared=prepared))
    path = csv_path or fresh_path(spark, "monthly_intensity")
    write_csv(series, path)
    return spark.read.option("header", True).schema(series.schema).csv(path).orderBy("year_month")


# ---------------------------------------------------------------- rankings


def rank_by_total(totals: DataFrame, partition: list[str] | None = None) -> Window:
    """Window ordering totals highest first, nulls last, ties by name then code."""
    order = [F.col("total_fire_intensity").desc_nulls_last(), F.col("county_name").asc(), F.col("GEOID").asc()]
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*order)


def county_ranking(tagged_df: DataFrame, counties: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Counties by total intensity in ``[start, end]``, with 1-based ``position``."""
    totals = (
        dated(tagged_df)
        .where(F.col("day").between(F.lit(start), F.lit(end)))
        .groupBy("County")
        .agg(F.sum("frp").alias("total_fire_intensity"))
    )
    named = totals.join(
        counties.select("GEOID", F.col("NAME").alias("county_name")), totals["County"] == F.col("GEOID")
    )
    return (
        named.select(
            F.row_number().over(rank_by_total(named)).alias("position"),
            "GEOID",
            "county_name",
            "total_fire_intensity",
        )
        .orderBy("position")
    )


def rank_counties(
    spark: SparkSession,
    tables_dir: str,
    state: str = "06",
    start: str = "2020-01-01",
    end: str = "2020-12-31",
    csv_path: str | None = None,
    display: bool = True,
    prepared: str | None = None,
) -> DataFrame:
    """Rank one state's counties by total intensity in an inclusive date range.

    Only that state's outlines are indexed. Writes the whole ranking as one
    CSV file with a header and, with ``display``, prints the first 10 rows.
    ``prepared`` works as in ``intensity_map``.
    """
    lo, hi = date_range(start, end)
    counties = read_counties(spark, tables_dir).where(F.col("STATEFP") == F.lit(state))
    ranking = county_ranking(tagged(spark, tables_dir, counties=counties, prepared=prepared), counties, lo, hi).persist()
    write_csv_single(ranking, csv_path or fresh_path(spark, "rank_counties"))
    if display:
        ranking.show(10, truncate=False)
    return ranking


def state_year_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counties ranked within every state and calendar year in one pass.

    One shuffle groups by county and year; the ranking window is partitioned
    by state and year, so no single task sees more than one state-year.
    """
    counties = read_counties(spark, tables_dir)
    totals = (
        dated(tagged(spark, tables_dir))
        .groupBy("County", F.year("day").alias("year"))
        .agg(F.sum("frp").alias("total_fire_intensity"))
    )
    named = totals.join(
        counties.select("GEOID", "STATEFP", F.col("NAME").alias("county_name")), totals["County"] == F.col("GEOID")
    )
    w = rank_by_total(named, ["STATEFP", "year"])
    return named.select(
        "STATEFP",
        "year",
        "GEOID",
        "county_name",
        "total_fire_intensity",
        F.row_number().over(w).alias("position"),
    )


def top_counties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` counties with the largest total intensity over all records, dated or not.

    Totals are aggregated per county first, so the top-k only orders one row
    per county.
    """
    counties = read_counties(spark, tables_dir)
    totals = (
        tagged(spark, tables_dir)
        .groupBy("County")
        .agg(F.sum("frp").alias("total_fire_intensity"))
        .where(F.col("total_fire_intensity").isNotNull())
    )
    top = totals.orderBy(F.col("total_fire_intensity").desc(), F.col("County").asc()).limit(k)
    w = Window.orderBy(F.col("total_fire_intensity").desc(), F.col("GEOID").asc())
    named = top.join(counties.select("GEOID", "NAME"), top["County"] == F.col("GEOID"))
    return named.select(
        F.row_number().over(w).alias("position"), "GEOID", "NAME", "total_fire_intensity"
    ).orderBy("position")


# ---------------------------------------------------------------- per-county profiles


def county_month_features_of(tagged_df: DataFrame) -> DataFrame:
    """Feature table: per county and month, covariate means and total intensity."""
    return (
        dated(tagged_df)
        .groupBy("County", F.year("day").alias("Year"), F.month("day").alias("Month"))
        .agg(*[F.avg(c).alias(c) for c in COVARIATES], F.sum("frp").alias("fire_intensity"))
        .select(*COVARIATES, "fire_intensity", "Year", "Month", "County")
    )


def county_month_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, year and month: mean of each covariate and total intensity of dated detections."""
    return county_month_features_of(tagged(spark, tables_dir))


def county_detection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every county with its detection count, dated count, total intensity and first and last date."""
    counties = read_counties(spark, tables_dir)
    stats = (
        tagged(spark, tables_dir)
        .withColumn("day", parse_iso_date("acq_date"))
        .groupBy("County")
        .agg(
            F.count(F.lit(1)).alias("detections"),
            F.count("day").alias("dated"),
            F.sum("frp").alias("total_frp"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )
    joined = counties.select("GEOID").join(stats, F.col("GEOID") == stats["County"], "left")
    return joined.select(
        "GEOID",
        F.coalesce("detections", F.lit(0)).alias("detections"),
        F.coalesce("dated", F.lit(0)).alias("dated"),
        "total_frp",
        "first_date",
        "last_date",
    )


def county_fire_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per 1,000 km² of land for every county with land area."""
    counties = read_counties(spark, tables_dir).where(F.col("ALAND") > 0)
    counts = tagged(spark, tables_dir).groupBy("County").agg(F.count(F.lit(1)).alias("n"))
    joined = counties.select("GEOID", "ALAND").join(counts, F.col("GEOID") == counts["County"], "left")
    detections = F.coalesce("n", F.lit(0))
    return joined.select(
        "GEOID",
        detections.alias("detections"),
        (detections / (F.col("ALAND") / F.lit(1e9))).alias("density"),
    )


def covariate_profile_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: detection count and mean of each covariate over its tagged detections."""
    counties = read_counties(spark, tables_dir).select("GEOID", "STATEFP")
    t = tagged(spark, tables_dir)
    with_state = t.join(counties, t["County"] == counties["GEOID"])
    return with_state.groupBy("STATEFP").agg(
        F.count(F.lit(1)).alias("detections"), *[F.avg(c).alias(c) for c in COVARIATES]
    )


def period_comparison(
    spark: SparkSession,
    tables_dir: str,
    start_a: str = "2016-01-01",
    end_a: str = "2017-12-31",
    start_b: str = "2018-01-01",
    end_b: str = "2019-12-31",
) -> DataFrame:
    """Per county, total intensity in range A and in range B and their difference.

    One pass: each detection adds to A, B or both by conditional sums.
    """
    a0, a1 = date_range(start_a, end_a)
    b0, b1 = date_range(start_b, end_b)
    d = dated(tagged(spark, tables_dir))
    in_a = F.col("day").between(F.lit(a0), F.lit(a1))
    in_b = F.col("day").between(F.lit(b0), F.lit(b1))
    totals = (
        d.where(in_a | in_b)
        .groupBy("County")
        .agg(
            F.coalesce(F.sum(F.when(in_a, F.col("frp"))), F.lit(0.0)).alias("total_a"),
            F.coalesce(F.sum(F.when(in_b, F.col("frp"))), F.lit(0.0)).alias("total_b"),
        )
    )
    return totals.withColumn("change", F.col("total_b") - F.col("total_a"))


# ---------------------------------------------------------------- monthly tables


def monthly_totals_all_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county and month: detections and total intensity; undated detections in a null month."""
    t = tagged(spark, tables_dir).withColumn("day", parse_iso_date("acq_date"))
    return t.groupBy("County", year_month_label("day").alias("year_month")).agg(
        F.count(F.lit(1)).alias("detections"), F.sum("frp").alias("total_fire_intensity")
    )


def state_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and month: detections and total intensity of dated tagged detections.

    Detections are first summed per county and month, then the small county
    table attaches the state, so the join sees one row per county-month.
    """
    counties = read_counties(spark, tables_dir).select("GEOID", "STATEFP")
    per_county = (
        dated(tagged(spark, tables_dir))
        .groupBy("County", year_month_label("day").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("frp").alias("total"))
    )
    joined = per_county.join(counties, per_county["County"] == counties["GEOID"])
    return joined.groupBy("STATEFP", "year_month").agg(
        F.sum("n").alias("detections"), F.sum("total").alias("total_fire_intensity")
    )
