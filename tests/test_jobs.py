"""Job-level laws: totals that must add up, outputs that must cover every record, errors that must fire."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date
from emberline.plans import core, delivery, maintenance, model, outlines, quality, series, sketches
from emberline.plans.common import dated, tagged
from emberline.sources.sql import sql_over_views


def test_intensity_map_total_equals_qualifying_detections(spark, small_dir, scratch_dir):
    result = core.intensity_map(spark, small_dir, shapefile=f"{scratch_dir}/map")
    total = result.agg(F.sum("fire_intensity")).first()[0]
    t = tagged(spark, small_dir).withColumn("d", parse_iso_date("acq_date"))
    want = t.where(F.col("d").between("2016-01-01", "2017-12-31")).agg(F.sum("frp")).first()[0]
    assert total == pytest.approx(want)
    assert result.select("GEOID").distinct().count() == result.count()
    assert os.path.exists(f"{scratch_dir}/map/part-00000.shp")
    with pytest.raises(FileExistsError):
        core.intensity_map(spark, small_dir, shapefile=f"{scratch_dir}/map")


@pytest.mark.parametrize("start,end", [("2017-12-31", "2016-01-01"), ("2016-13-01", "2017-01-01"), ("bad", "2017-01-01")])
def test_bad_date_range_is_an_error(spark, small_dir, start, end):
    with pytest.raises(ValueError):
        core.intensity_map(spark, small_dir, start=start, end=end)


def test_monthly_intensity_needs_exactly_one_county(spark, small_dir, scratch_dir):
    with pytest.raises(ValueError):
        core.monthly_intensity(spark, small_dir, name="No Such County", csv_path=f"{scratch_dir}/a")
    # One name belongs to two records in state 06 (a county and a city).
    dup = (
        spark.read.parquet(f"{small_dir}/counties.parquet")
        .where("STATEFP = '06'")
        .groupBy("NAME")
        .count()
        .where("count > 1")
        .first()
    )
    if dup is not None:
        with pytest.raises(ValueError):
            core.monthly_intensity(spark, small_dir, name=dup["NAME"], csv_path=f"{scratch_dir}/b")
    series_rows = core.monthly_intensity(spark, small_dir, csv_path=f"{scratch_dir}/c").collect()
    labels = [r.year_month for r in series_rows]
    assert labels == sorted(labels) and len(set(labels)) == len(labels)


def test_rank_counties_orders_and_matches_state_year_rankings(spark, mid_dir, scratch_dir):
    ranking = core.rank_counties(spark, mid_dir, csv_path=f"{scratch_dir}/rank", display=False).collect()
    assert [r.position for r in ranking] == list(range(1, len(ranking) + 1))
    totals = [r.total_fire_intensity for r in ranking if r.total_fire_intensity is not None]
    assert totals == sorted(totals, reverse=True)
    yearly = (
        core.state_year_rankings(spark, mid_dir)
        .where("STATEFP = '06' AND year = 2020")
        .orderBy("position")
        .collect()
    )
    assert [(r.GEOID, r.position) for r in yearly] == [(r.GEOID, r.position) for r in ranking]


def test_quarantine_puts_every_record_in_one_output(spark, odd_dir, scratch_dir):
    out = f"{scratch_dir}/q"
    rejected = quality.quarantine_detections(spark, odd_dir, output=out)
    accepted = quality.accepted_records(spark, out)
    raw = spark.read.parquet(f"{odd_dir}/fire_points_raw.parquet")
    ids = [r.line_id for r in rejected.select("line_id").union(accepted.select("line_id")).collect()]
    assert sorted(ids) == sorted(r.line_id for r in raw.select("line_id").collect())
    valid = quality.validate_detections(spark, odd_dir).where("is_valid").count()
    assert accepted.count() == valid
    assert set(accepted.columns) == set(raw.columns)


def test_dedupe_copies_add_up_and_quality_summary_balances(spark, odd_dir):
    raw_count = spark.read.parquet(f"{odd_dir}/fire_points_raw.parquet").count()
    firsts = quality.dedupe_detections(spark, odd_dir)
    assert firsts.agg(F.sum("copies")).first()[0] == raw_count
    summary = quality.detection_quality_summary(spark, odd_dir).collect()
    assert sum(r.records for r in summary) == raw_count
    assert sum(r.redelivered for r in summary) == raw_count - firsts.count()
    flagged = quality.validate_detections(spark, odd_dir).where("NOT is_valid").count()
    assert sum(r.records - r.valid for r in summary) == flagged


def test_time_series_laws(spark, small_dir):
    monthly = core.monthly_totals_all_counties(spark, small_dir).where("year_month IS NOT NULL")
    state = core.state_monthly_totals(spark, small_dir)
    assert state.agg(F.sum("detections")).first()[0] == monthly.agg(F.sum("detections")).first()[0]
    dense = series.dense_monthly_series(spark, small_dir)
    assert dense.agg(F.sum("detections")).first()[0] == monthly.agg(F.sum("detections")).first()[0]
    ytd = series.year_to_date_intensity(spark, small_dir)
    last = ytd.withColumn("y", F.substring("year_month", 1, 4)).groupBy("County", "y").agg(
        F.max_by("ytd_total", "year_month").alias("ytd"), F.sum("total_fire_intensity").alias("sum")
    )
    for r in last.collect():
        assert r.ytd == pytest.approx(r.sum)


def test_sample_is_repeatable_and_partition_independent(spark, small_dir):
    a = {tuple(r) for r in sketches.sample_detections_by_county(spark, small_dir).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in sketches.sample_detections_by_county(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b and a


def test_split_depends_only_on_the_key(spark, small_dir):
    s1 = {tuple(r) for r in model.train_test_split(spark, small_dir).collect()}
    features = core.county_month_features(spark, small_dir).repartition(5)
    from emberline.operators.model import usable_rows, with_split

    s2 = {tuple(r) for r in with_split(usable_rows(features)).select("County", "Year", "Month", "is_train", "fold").collect()}
    assert s1 == s2
    assert all((r[4] is None) == (not r[3]) for r in s1)


def test_least_squares_recovers_a_planted_relation(spark):
    # Rows made up for the test: the label is an exact linear function of the covariates.
    from emberline.operators.cleaning import COVARIATES
    from emberline.operators.model import build_pipeline

    import random

    rng = random.Random(3)
    rows = []
    for _ in range(60):
        feats = [rng.uniform(-10.0, 10.0) for _ in COVARIATES]
        label = 5.0 + sum((k + 1) * v for k, v in enumerate(feats))
        rows.append((*feats, label))
    df = spark.createDataFrame(rows, [*COVARIATES, "fire_intensity"])
    pipeline, _ = build_pipeline(fitIntercept=True, regParam=0.0, solver="normal")
    fitted = pipeline.fit(df).transform(df)
    err = fitted.agg(F.max(F.abs(F.col("prediction") - F.col("fire_intensity")))).first()[0]
    assert err < 1e-6


def test_shapefile_round_trip_keeps_outlines_bit_for_bit(spark, small_dir, scratch_dir):
    back = outlines.county_shapefile_roundtrip(spark, small_dir, path=f"{scratch_dir}/layer")
    src = {r.GEOID: r for r in spark.read.parquet(f"{small_dir}/counties.parquet").collect()}
    got = {r.GEOID: r for r in back.collect()}
    assert set(got) == set(src)
    for k, r in src.items():
        g = got[k]
        assert g.NAME == r.NAME.rstrip(" ") and g.NAMELSAD == r.NAMELSAD.rstrip(" ")
        assert (g.ALAND, g.AWATER, g.STATEFP, g.COUNTYFP) == (r.ALAND, r.AWATER, r.STATEFP, r.COUNTYFP)
        if not r.geometry:
            assert g.geometry is None
        else:
            assert [[(v.x, v.y) for v in ring] for ring in g.geometry] == [[(v.x, v.y) for v in ring] for ring in r.geometry]
    with pytest.raises(FileExistsError):
        outlines.county_shapefile_roundtrip(spark, small_dir, path=f"{scratch_dir}/layer")


def test_outline_summary_law(spark, small_dir):
    rows = outlines.county_outline_summary(spark, small_dir).collect()
    for r in rows:
        if r.ring_count is not None:
            assert r.outer_count + r.holes == r.ring_count


def test_delivery_report_balances(spark, small_dir):
    for r in delivery.delivery_file_report(spark, small_dir).collect():
        assert r.records + r.blank + r.malformed == r.lines - 1
    parsed = delivery.ingest_delivered_files(spark, small_dir)
    report = delivery.delivery_file_report(spark, small_dir)
    assert parsed.count() == report.agg(F.sum("records")).first()[0]


def _files(folder):
    return {str(f.relative_to(folder)): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_partition_refresh_equals_full_preparation_and_a_rerun_keeps_every_file(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/months"
    table = maintenance.prepared_partition_refresh(spark, small_dir, output=out)
    prepared = core.prepare_detections(spark, small_dir, output=f"{scratch_dir}/prepared")
    assert sorted(map(str, table.drop("part").collect())) == sorted(map(str, prepared.collect()))
    before = _files(out)
    maintenance.prepared_partition_refresh(spark, small_dir, output=out)
    assert _files(out) == before


def test_refresh_rewrites_only_the_months_of_new_rows(spark, scratch_dir):
    out, schema = f"{scratch_dir}/months", "line_id long, County string, part string"
    maintenance.refresh_partitions(spark.createDataFrame([(1, "a", "2019-01"), (2, "a", "2019-02"), (3, "b", None)], schema), out)
    before = _files(out)
    maintenance.refresh_partitions(spark.createDataFrame([(2, "a", "2019-02"), (3, "b", None), (4, "a", "2019-01")], schema), out)
    after = _files(out)
    kept = {x for x in before if "2019-01" not in x}
    assert len(kept) == 2 and all(after[x] == before[x] for x in kept)
    rows = spark.read.schema(schema).parquet(out).collect()
    assert {tuple(r) for r in rows} == {(1, "a", "2019-01"), (4, "a", "2019-01"), (2, "a", "2019-02"), (3, "b", None)} and len(rows) == 4


def test_upsert_gives_one_record_per_detection_in_any_batch_order(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/fire_points_raw.parquet")
    counties = spark.read.parquet(f"{small_dir}/counties.parquet")
    keyed = maintenance.tag_with_key(raw, counties).withColumn("part", maintenance.month_part(F.col("acq_date"))).persist()
    once = maintenance.merge_detections(None, keyed)
    # Rows are dealt by record alone, which serves both steps of the merge.
    assert not re.search(r"hashpartitioning\(line_id#\d+L?, County", once._jdf.queryExecution().executedPlan().toString())
    want = sorted((r.line_id, r.County) for r in once.collect())
    assert once.groupBy("detection").agg(F.countDistinct("line_id").alias("n")).where("n > 1").count() == 0
    late, early = keyed.where("line_id % 2 = 0"), keyed.where("line_id % 2 = 1")
    for name, batches in (("a", (early, late)), ("b", (late, early, late))):
        for batch in batches:
            maintenance.refresh_partitions(batch, f"{scratch_dir}/{name}", maintenance.merge_detections)
        assert sorted((r.line_id, r.County) for r in spark.read.parquet(f"{scratch_dir}/{name}").collect()) == want
    # The job merges into the table that is there.
    job = maintenance.upsert_prepared_detections(spark, small_dir, output=f"{scratch_dir}/a")
    assert sorted((r.line_id, r.County) for r in job.collect()) == want


def test_containment_in_sql_leaves_out_edges_and_holes(spark):
    outline = "array(array({}), array({}))".format(
        *(", ".join(f"make_point({x}, {y})" for x, y in ring) for ring in (((0, 0), (0, 4), (4, 4), (4, 0), (0, 0)), ((1, 1), (3, 1), (3, 3), (1, 3), (1, 1))))
    )
    cases = {(0.5, 0.5): True, (2, 2): False, (0, 2): False, (4, 4): False, (1, 2): False, (9, 1): False, ("null", 1): False}
    query = "SELECT " + ", ".join(f"contains_point({outline}, make_point({x}, {y}))" for x, y in cases)
    assert list(sql_over_views(spark, query).first()) == list(cases.values())


def test_season_and_delivery_delay_follow_their_neighbours(spark, small_dir):
    season = series.county_fire_season(spark, small_dir).groupBy("County").agg(F.min("first_date").alias("a"), F.max("last_date").alias("b"))
    counts = core.county_detection_counts(spark, small_dir).where("first_date IS NOT NULL")
    assert {tuple(r) for r in season.collect()} == {(r.GEOID, r.first_date, r.last_date) for r in counts.collect()}
    delay = delivery.delivery_delay_by_file(spark, small_dir)
    report = delivery.delivery_file_report(spark, small_dir)
    assert {(r.file_name, r.records) for r in delay.collect()} == {(r.file_name, r.records) for r in report.collect()}
    assert delay.where("spread_days < 0 OR dated > records OR (dated = 0) != (spread_days IS NULL)").count() == 0
