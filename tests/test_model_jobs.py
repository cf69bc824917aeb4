"""The regression jobs on one tuned model: scaling, grid scores, chosen settings, predictions, and the stored-table reports."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from emberline.operators.cleaning import COVARIATES
from emberline.operators.model import KEYS, LABEL
from emberline.plans import core, model, reports


@pytest.fixture(scope="module")
def prepared(spark, small_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("prepared") / "table")
    core.prepare_detections(spark, small_dir, path)
    return path


@pytest.fixture(scope="module")
def tuned(spark, small_dir, prepared):
    return model.tuned_model(spark, small_dir, prepared=prepared)


def _by_key(df):
    return {tuple(r[k] for k in KEYS): r for r in df.collect()}


def test_scaling_divides_by_the_training_spread(spark, small_dir):
    split = _by_key(model.train_test_split(spark, small_dir))
    rows = {k: r for k, r in _by_key(core.county_month_features(spark, small_dir)).items() if k in split}
    scaled = _by_key(model.scale_covariates(spark, small_dir))
    assert set(scaled) == set(split)
    for c in COVARIATES:
        spread = statistics.stdev(r[c] for k, r in rows.items() if split[k].is_train)
        assert all(scaled[k][c] == pytest.approx(r[c] / spread, rel=1e-9) for k, r in rows.items())


def test_the_lowest_grid_score_is_picked(spark, small_dir, tuned):
    scores = model.candidate_grid_scores(spark, small_dir, tuned=tuned).collect()
    assert [r.candidate for r in scores] == list(range(64)) and all(math.isfinite(r.mean_rmse) for r in scores)
    assert len({tuple(r[x] for x in model.SETTING_NAMES) for r in scores}) == 64
    best = min(scores, key=lambda r: (r.mean_rmse, r.candidate))
    chosen = model.best_model_params(spark, small_dir, tuned=tuned).first()
    assert tuple(chosen) == tuple(best[x] for x in model.SETTING_NAMES) + (best.mean_rmse,)


def test_predictions_cover_the_held_out_rows_and_give_the_reported_error(spark, small_dir, tuned):
    split = _by_key(model.train_test_split(spark, small_dir))
    held_out = {k for k, r in split.items() if not r.is_train}
    found = _by_key(model.intensity_model(spark, small_dir, tuned=tuned))
    assert set(found) == held_out
    assert tuned.test_rmse == pytest.approx(math.sqrt(statistics.fmean((r[LABEL] - r.prediction) ** 2 for r in found.values())))
    assert model.prediction_count(spark, small_dir).first().predictions == len(held_out)
    preview = model.prediction_preview(spark, small_dir, tuned=tuned).collect()
    assert [tuple(r[k] for k in KEYS) for r in preview] == sorted(held_out)[:20]


def test_baseline_error_is_that_of_the_training_mean(spark, small_dir):
    split = _by_key(model.train_test_split(spark, small_dir))
    rows = _by_key(core.county_month_features(spark, small_dir))
    mean = statistics.fmean(rows[k][LABEL] for k, r in split.items() if r.is_train)
    test = [rows[k][LABEL] for k, r in split.items() if not r.is_train]
    found = model.baseline_rmse(spark, small_dir).first()
    assert (found.train_rows, found.test_rows) == (len(split) - len(test), len(test))
    assert found.train_mean == pytest.approx(mean)
    assert found.rmse == pytest.approx(math.sqrt(statistics.fmean((x - mean) ** 2 for x in test)))


def test_reports_from_a_stored_table_equal_those_from_raw_records(spark, small_dir, prepared, tuned):
    found = reports.reports_from_prepared_table(spark, small_dir, prepared, tuned=tuned).persist()

    def rows(name, *columns):
        return sorted((tuple(r) for r in found.where(F.col("report") == name).select(*columns).collect()), key=str)

    def same(got, want):
        want = sorted(map(tuple, want.collect()), key=str)
        assert [r[:-1] for r in got] == [r[:-1] for r in want] != []
        assert [r[-1] for r in got] == pytest.approx([r[-1] for r in want])

    same(rows("intensity_map", "County", "fire_intensity"), core.intensity_map(spark, small_dir).select("GEOID", "fire_intensity"))
    same(rows("monthly_intensity", "year_month", "fire_intensity"), core.monthly_intensity(spark, small_dir))
    same(
        rows("rank_counties", "position", "County", "fire_intensity"),
        core.rank_counties(spark, small_dir, display=False).select("position", "GEOID", "total_fire_intensity"),
    )
    assert found.where("report = 'intensity_model' AND prediction IS NOT NULL").count() == tuned.predictions.count()
