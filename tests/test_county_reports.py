"""County reports against plain sums over the tagged detections, single-file CSV output, and tuning on one validation fold."""

from __future__ import annotations

import csv
import math
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.functions.parsing import parse_iso_date
from emberline.operators.cleaning import COVARIATES
from emberline.operators.model import LABEL, build_pipeline, prepare_rows, rmse, tune_holdout
from emberline.plans import core
from emberline.plans.common import tagged
from emberline.sources.sinks import write_csv_single


@pytest.fixture(scope="module")
def detections(spark, small_dir):
    return tagged(spark, small_dir).withColumn("day", parse_iso_date("acq_date")).collect()


@pytest.fixture(scope="module")
def counties(spark, small_dir):
    return {r.GEOID: r for r in spark.read.parquet(f"{small_dir}/counties.parquet").drop("geometry").collect()}


def _total(rows):
    known = [r.frp for r in rows if r.frp is not None]
    return math.fsum(known) if known else None


def _means(rows):
    known = [[r[c] for r in rows if r[c] is not None] for c in COVARIATES]
    return [math.fsum(x) / len(x) if x else None for x in known]


def _grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


@pytest.mark.parametrize("k", [3, 10, 10_000])
def test_top_counties_are_the_largest_totals(spark, small_dir, detections, counties, k):
    totals = {county: _total(rows) for county, rows in _grouped(detections, lambda r: r.County).items()}
    ranked = sorted((x for x in totals if totals[x] is not None), key=lambda x: (-totals[x], x))[:k]
    got = core.top_counties(spark, small_dir, k).collect()
    assert [(r.position, r.GEOID, r.NAME) for r in got] == [(i, x, counties[x].NAME) for i, x in enumerate(ranked, 1)]
    assert [r.total_fire_intensity for r in got] == pytest.approx([totals[x] for x in ranked])


def test_county_months_hold_means_and_totals(spark, small_dir, detections):
    want = _grouped((r for r in detections if r.day), lambda r: (r.County, r.day.year, r.day.month))
    got = {(r.County, r.Year, r.Month): r for r in core.county_month_features(spark, small_dir).collect()}
    assert set(got) == set(want)
    for key, rows in want.items():
        for value, expected in zip([*(got[key][c] for c in COVARIATES), got[key].fire_intensity], [*_means(rows), _total(rows)], strict=True):
            assert value == (expected if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-9))


def test_state_profiles_and_densities(spark, small_dir, detections, counties):
    states = _grouped(detections, lambda r: counties[r.County].STATEFP)
    got = {r.STATEFP: r for r in core.covariate_profile_by_state(spark, small_dir).collect()}
    assert {x: r.detections for x, r in got.items()} == {x: len(rows) for x, rows in states.items()}
    for state, rows in states.items():
        assert [got[state][c] for c in COVARIATES] == [x if x is None else pytest.approx(x, rel=1e-9, abs=1e-9) for x in _means(rows)]

    count = {x: len(rows) for x, rows in _grouped(detections, lambda r: r.County).items()}
    density = {r.GEOID: (r.detections, r.density) for r in core.county_fire_density(spark, small_dir).collect()}
    land = {x: r.ALAND for x, r in counties.items() if r.ALAND and r.ALAND > 0}
    assert density == {x: (count.get(x, 0), pytest.approx(count.get(x, 0) / (area / 1e9))) for x, area in land.items()}


def test_a_single_csv_file_keeps_header_and_order(spark, scratch_dir):
    rows = [(3, "Ember, Valley", date(2020, 1, 2)), (1, 'the "old" county', None), (2, "Año Nuevo", date(2019, 5, 6))] * 40
    df = spark.createDataFrame(rows, "n int, name string, day date").repartition(5).orderBy(F.desc("n"), "name")
    write_csv_single(df, f"{scratch_dir}/report")
    (part,) = Path(f"{scratch_dir}/report").glob("*.csv")
    with part.open(encoding="utf-8", newline="") as f:
        header, *lines = csv.reader(f, escapechar="\\", doublequote=False)
    assert header == ["n", "name", "day"]
    assert lines == [[str(n), name, str(day or "")] for n, name, day in sorted(rows, key=lambda r: -r[0])]
    with pytest.raises(Exception, match="(?i)already exists"):
        write_csv_single(df, f"{scratch_dir}/report")


def test_one_validation_fold_picks_the_settings(spark, small_dir):
    rows = prepare_rows(core.county_month_features(spark, small_dir))
    tuned = tune_holdout(rows)
    scores = [score for _, score in tuned.scores]
    best = scores.index(min(scores))
    assert len(scores) == 64 and len(set(scores)) > 4
    assert tuned.settings == tuned.scores[best][0]
    # The winner's score again, from a plain fit on the other folds.
    train = rows.where("is_train")
    pipeline, regression = build_pipeline()
    chosen = pipeline.copy({regression.getParam(name): value for name, value in tuned.settings.items()})
    assert rmse(chosen.fit(train.where("fold <> 0")).transform(train.where("fold = 0"))) == pytest.approx(scores[best], rel=1e-6)
    predicted = tuned.predictions.select("is_train", LABEL, "prediction").collect()
    assert len(predicted) == rows.where("NOT is_train").count() > 0
    assert all(not r.is_train and math.isfinite(r.prediction) for r in predicted)
    rows.unpersist()
