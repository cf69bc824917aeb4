"""Jobs of the intensity regression: split, scaling, tuning, scoring and yardsticks."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.cleaning import COVARIATES
from emberline.operators.graph import store
from emberline.operators.model import (
    TunedModel,
    GRID_ELASTIC_NET,
    KEYS,
    LABEL,
    build_pipeline,
    prediction_rows,
    prepare_rows,
    rmse,
    scaled_features,
    tune_cross_validation,
    tune_holdout,
    usable_rows,
    with_folds,
    with_split,
)
from emberline.plans.common import parse_bound, tagged
from emberline.plans.core import county_month_features_of
from emberline.session import fresh_path

SETTING_NAMES = ["fitIntercept", "elasticNetParam", "regParam", "maxIter", "tol"]


def tuned_model(spark: SparkSession, tables_dir: str, parallelism: int = 16, prepared: str | None = None) -> TunedModel:
    """Cross-validated model for the tables as they are now, or for the stored table at ``prepared``.

    Tuning is deterministic (hash split, fixed folds, fixed grid order). The
    reports below take its result, to share one run.
    """
    return tune_cross_validation(prepare_rows(_features(spark, tables_dir, prepared)), parallelism)


def _features(spark: SparkSession, tables_dir: str, prepared: str | None = None) -> DataFrame:
    return county_month_features_of(tagged(spark, tables_dir, prepared=prepared))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(usable_rows(_features(spark, tables_dir)))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usable county-month: whether it trains and, if so, its cross-validation fold."""
    return _split(spark, tables_dir).select(*KEYS, "is_train", "fold")


def scale_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable county-month's covariates divided by their training-set sample standard deviation."""
    return scaled_features(_split(spark, tables_dir))


def prediction_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of held-out county-months the model scores."""
    return _split(spark, tables_dir).agg(F.count_if(~F.col("is_train")).alias("predictions"))


def baseline_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE on the test rows of always predicting the training mean."""
    rows = _split(spark, tables_dir).persist()
    train_mean = rows.where("is_train").agg(F.avg(LABEL)).scalar()
    test = ~F.col("is_train")
    return rows.agg(
        F.count_if("is_train").alias("train_rows"),
        F.count_if(test).alias("test_rows"),
        F.avg(F.when(F.col("is_train"), F.col(LABEL))).alias("train_mean"),
        F.sqrt(F.avg(F.when(test, F.pow(F.col(LABEL) - train_mean, 2)))).alias("rmse"),
    )


def intensity_model(spark: SparkSession, tables_dir: str, parallelism: int = 16, report: bool = True, tuned: TunedModel | None = None) -> DataFrame:
    """Tune the elastic-net regression by 5-fold cross-validation and score the held-out county-months.

    Prints the test RMSE and the winning candidate's five settings when
    ``report`` is set; returns key, unscaled features, label and prediction
    of every test row.
    """
    tuned = tuned or tuned_model(spark, tables_dir, parallelism)
    if report:
        print(f"test RMSE: {tuned.test_rmse}")
        print("best settings: " + ", ".join(f"{k}={tuned.settings[k]}" for k in SETTING_NAMES))
    return prediction_rows(tuned.predictions)


def candidate_grid_scores(spark: SparkSession, tables_dir: str, parallelism: int = 16, tuned: TunedModel | None = None) -> DataFrame:
    """Mean 5-fold RMSE of each of the 64 candidates, with its position in grid order."""
    tuned = tuned or tuned_model(spark, tables_dir, parallelism)
    data = [(i, *[s[k] for k in SETTING_NAMES], m) for i, (s, m) in enumerate(tuned.scores)]
    schema = "candidate int, fitIntercept boolean, elasticNetParam double, regParam double, maxIter int, tol double, mean_rmse double"
    return spark.createDataFrame(data, schema)


def best_model_params(spark: SparkSession, tables_dir: str, parallelism: int = 16, tuned: TunedModel | None = None) -> DataFrame:
    """The five settings of the candidate cross-validation picked, and its mean RMSE."""
    tuned = tuned or tuned_model(spark, tables_dir, parallelism)
    score = dict((tuple(sorted(s.items())), m) for s, m in tuned.scores)[tuple(sorted(tuned.settings.items()))]
    schema = "fitIntercept boolean, elasticNetParam double, regParam double, maxIter int, tol double, mean_rmse double"
    return spark.createDataFrame([(*[tuned.settings[k] for k in SETTING_NAMES], score)], schema)


def intensity_model_holdout(spark: SparkSession, tables_dir: str, parallelism: int = 16) -> DataFrame:
    """Tune on one train-validation split (fold 0 validates), refit on all training rows, score the test rows."""
    rows = prepare_rows(_features(spark, tables_dir))
    tuned = tune_holdout(rows, parallelism)
    return prediction_rows(tuned.predictions)


def least_squares_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least squares with an intercept on the scaled covariates; predictions for the test rows."""
    rows = prepare_rows(_features(spark, tables_dir))
    pipeline, _ = build_pipeline(fitIntercept=True, regParam=0.0, elasticNetParam=GRID_ELASTIC_NET[0], solver="normal")
    model = pipeline.fit(rows.where("is_train"))
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select(*KEYS, LABEL, "prediction")


def prediction_preview(spark: SparkSession, tables_dir: str, n: int = 20, parallelism: int = 16, tuned: TunedModel | None = None) -> DataFrame:
    """The first ``n`` held-out predictions by county, year and month."""
    predictions = intensity_model(spark, tables_dir, parallelism, report=False, tuned=tuned)
    return predictions.orderBy(*KEYS).limit(n).select(*KEYS, LABEL, "prediction")


def save_model(features: DataFrame, path: str, parallelism: int = 16) -> TunedModel:
    """Tune on all usable county-months of `features` and save the fitted pipeline, scaling included, at `path`."""
    tuned = tune_cross_validation(prepare_rows(features, split=with_folds), parallelism)
    tuned.model.write().save(path)
    return tuned


def score_months(features: DataFrame, path: str) -> DataFrame:
    """Predictions of the model saved at `path` for every county-month with all eight covariates."""
    known = features.where(" and ".join(f"{c} is not null and not isnan({c})" for c in COVARIATES))
    return prediction_rows(PipelineModel.load(path).transform(known))


def score_with_saved_model(
    spark: SparkSession, tables_dir: str, cutoff: str | dt.date = "2021-01-01", model: str | None = None, parallelism: int = 16, report: bool = True
) -> DataFrame:
    """Train on the months before `cutoff`, save the model, and score the months from then on with it as loaded.

    `model` is a new path for the saved model. With ``report`` the RMSE of the
    scored months whose intensity is known is printed.
    """
    first = parse_bound(cutoff, "cutoff")
    if first.day != 1:
        raise ValueError(f"cutoff must be the first day of a month, got {first}")
    features = store(_features(spark, tables_dir), "month-features")
    later = F.make_date("Year", "Month", F.lit(1)) >= F.lit(first)
    path = model or fresh_path(spark, "intensity-model")
    save_model(features.where(~later), path, parallelism)
    scored = score_months(features.where(later), path)
    if report:
        print(f"RMSE from {first} on: {rmse(scored)}")
    return scored
