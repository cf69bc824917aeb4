"""The county-month intensity regression on MLlib.

Rows are county-months of the feature table; the label is the month's total
intensity and the features are the eight covariate means. The pipeline
assembles the features, divides each by its sample standard deviation
(without centring) and fits an elastic-net linear regression, so scaling is
always learned on the rows the regression is fitted on.

The split into training and test rows, and the cross-validation folds, come
from an MD5 hash of the row key with a salt. They therefore depend on the
county, year and month alone, never on partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.operators.cleaning import COVARIATES

LABEL = "fire_intensity"
KEYS = ["County", "Year", "Month"]
SPLIT_SALT = "split42"
FOLD_SALT = "fold42"
TRAIN_PERCENT = 80
FOLDS = 5

# The candidate settings, in grid order (the first setting varies slowest).
GRID_FIT_INTERCEPT = [True, False]
GRID_ELASTIC_NET = [0.0, 0.3, 0.8, 1.0]
GRID_REG_PARAM = [0.01, 0.0001]
GRID_MAX_ITER = [10, 100]
GRID_TOL = [1e-4, 1e-2]


def key_hash(salt: str) -> Column:
    """The first 8 hex digits of ``md5('salt:County:Year:Month')`` as an integer."""
    text = F.concat_ws(":", F.lit(salt), F.col("County"), F.col("Year").cast("string"), F.col("Month").cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def usable_rows(features: DataFrame) -> DataFrame:
    """County-months with every feature and the label present and not NaN."""
    ok = F.lit(True)
    for c in [*COVARIATES, LABEL]:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return features.where(ok)


def with_split(features: DataFrame) -> DataFrame:
    """Add ``is_train`` (hash mod 100 below 80) and ``fold`` (0-4 for training rows, null for test rows)."""
    is_train = (key_hash(SPLIT_SALT) % 100) < TRAIN_PERCENT
    return features.withColumns(
        {"is_train": is_train, "fold": F.when(is_train, (key_hash(FOLD_SALT) % FOLDS).cast("int"))}
    )


def with_folds(features: DataFrame) -> DataFrame:
    """Every row as a training row, with its cross-validation fold."""
    return features.withColumns({"is_train": F.lit(True), "fold": (key_hash(FOLD_SALT) % FOLDS).cast("int")})


def build_pipeline(features: Sequence[str] = COVARIATES, label: str = LABEL, **params) -> tuple[Pipeline, LinearRegression]:
    """Assembler, scaler (divide by sample std, no centring) and linear regression as one pipeline."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="attributes")
    scaler = StandardScaler(inputCol="attributes", outputCol="features", withMean=False, withStd=True)
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction", maxIter=1000, **params)
    return Pipeline(stages=[assembler, scaler, lr]), lr


def candidate_grid(lr: LinearRegression) -> list[dict]:
    """The 64 candidate settings in grid order."""
    return (
        ParamGridBuilder()
        .addGrid(lr.fitIntercept, GRID_FIT_INTERCEPT)
        .addGrid(lr.elasticNetParam, GRID_ELASTIC_NET)
        .addGrid(lr.regParam, GRID_REG_PARAM)
        .addGrid(lr.maxIter, GRID_MAX_ITER)
        .addGrid(lr.tol, GRID_TOL)
        .build()
    )


def settings_of(param_map: dict) -> dict:
    """A candidate's five settings by name."""
    return {p.name: v for p, v in param_map.items()}


def params_for(lr: LinearRegression, candidate: dict) -> dict:
    """A candidate's settings as parameters of `lr`; Spark ignores parameters that belong to another instance."""
    return {lr.getParam(name): value for name, value in settings_of(candidate).items()}


def rmse(predictions: DataFrame, label: str = LABEL) -> float | None:
    """Root mean squared error of ``prediction`` against the label."""
    row = predictions.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse")).first()
    return None if row is None else row["rmse"]


@dataclass
class TunedModel:
    model: PipelineModel
    settings: dict
    scores: list[tuple[dict, float]]
    predictions: DataFrame
    test_rmse: float | None


def prepare_rows(features: DataFrame, partitions: int = 4, split: Callable[[DataFrame], DataFrame] = with_split) -> DataFrame:
    """Usable rows with their `split`, persisted in a few partitions for the many fits that read them.

    The table has one row per county and month, so its size is bounded by
    the county list and the length of the record, not by detection volume.
    The aggregation behind it keeps its own parallelism.
    """
    rows = split(usable_rows(features)).repartition(partitions, *KEYS)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def _prepared_fold(fit_part: DataFrame, other_parts: Sequence[DataFrame]) -> list[DataFrame]:
    """Scale ``fit_part`` and each of ``other_parts`` with a scaler learned on ``fit_part`` alone."""
    assembler = VectorAssembler(inputCols=COVARIATES, outputCol="attributes")
    scaler = StandardScaler(inputCol="attributes", outputCol="features", withMean=False, withStd=True)
    prep = Pipeline(stages=[assembler, scaler]).fit(fit_part)
    return [
        prep.transform(part).select("features", LABEL).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
        for part in (fit_part, *other_parts)
    ]


def _fold_rmses(valid: DataFrame, models: list) -> list[float]:
    """RMSE of every fitted candidate on one validation set, in one aggregation pass.

    Every row meets the candidates as one constant list of intercepts and
    coefficients, so the generated code stays small however many there are.
    """
    fitted = F.lit([[float(m.intercept), *map(float, m.coefficients.toArray())] for m in models])
    rows = valid.select(LABEL, vector_to_array("features").alias("x")).select(LABEL, "x", F.posexplode(fitted).alias("i", "w"))
    terms = F.zip_with("x", F.slice("w", 2, len(COVARIATES)), lambda x, w: x * w)
    pred = F.aggregate(terms, F.element_at("w", 1), lambda total, term: total + term)
    scores = rows.groupBy("i").agg(F.sqrt(F.avg(F.pow(F.col(LABEL) - pred, 2))).alias("rmse")).collect()
    found = {row["i"]: row["rmse"] for row in scores}
    return [float("inf") if found.get(i) is None else found[i] for i in range(len(models))]


def _fit_candidates(train_sets: list[DataFrame], grid: list[dict], parallelism: int) -> list[list]:
    """Fit every candidate on every training set with MLlib, ``parallelism`` fits at a time."""
    _, lr = build_pipeline()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fits = [[pool.submit(lr.copy(params_for(lr, candidate)).fit, rows) for candidate in grid] for rows in train_sets]
        return [[fit.result() for fit in own] for own in fits]


def _pick(metrics: list[float]) -> int:
    """Lowest score; the earlier candidate wins a tie."""
    return int(min(range(len(metrics)), key=lambda i: (metrics[i], i)))


def _refit_and_score(rows: DataFrame, grid: list[dict], best: int, metrics: list[float]) -> TunedModel:
    pipeline, lr = build_pipeline()
    model = pipeline.copy(params_for(lr, grid[best])).fit(rows.where("is_train"))
    predictions = model.transform(rows.where(~F.col("is_train")))
    scores = [(settings_of(pm), m) for pm, m in zip(grid, metrics)]
    return TunedModel(model, settings_of(grid[best]), scores, predictions, rmse(predictions))


def tune_cross_validation(rows: DataFrame, parallelism: int = 16) -> TunedModel:
    """Pick the candidate with the lowest mean 5-fold RMSE and refit it on all training rows.

    As in MLlib's ``CrossValidator`` with ``foldCol``: for each fold the
    scaler and the regression are fitted on the other folds and scored on
    it; the fold RMSEs are averaged per candidate. The scaler is fitted once
    per fold (it does not depend on the candidate), the 320 regressions run
    concurrently, and each fold's 64 scores come from one pass.
    """
    _, lr = build_pipeline()
    grid = candidate_grid(lr)
    train = rows.where("is_train")
    fits, valids = [], []
    for k in range(FOLDS):
        fit_k, valid_k = _prepared_fold(train.where(F.col("fold") != k), [train.where(F.col("fold") == k)])
        fits.append(fit_k)
        valids.append(valid_k)
    models = _fit_candidates(fits, grid, parallelism)
    per_fold = [_fold_rmses(valids[k], models[k]) for k in range(FOLDS)]
    metrics = [sum(per_fold[k][i] for k in range(FOLDS)) / FOLDS for i in range(len(grid))]
    for df in fits + valids:
        df.unpersist()
    return _refit_and_score(rows, grid, _pick(metrics), metrics)


def tune_holdout(rows: DataFrame, parallelism: int = 16, validation_fold: int = 0) -> TunedModel:
    """Pick by RMSE on one validation fold of the training rows, then refit on all training rows."""
    _, lr = build_pipeline()
    grid = candidate_grid(lr)
    train = rows.where("is_train")
    fit_part, valid_part = _prepared_fold(
        train.where(F.col("fold") != validation_fold), [train.where(F.col("fold") == validation_fold)]
    )
    models = _fit_candidates([fit_part], grid, parallelism)[0]
    metrics = _fold_rmses(valid_part, models)
    fit_part.unpersist()
    valid_part.unpersist()
    return _refit_and_score(rows, grid, _pick(metrics), metrics)


def prediction_rows(predictions: DataFrame) -> DataFrame:
    """Key, unscaled features, label and prediction of scored rows."""
    return predictions.select(*KEYS, *COVARIATES, LABEL, "prediction")


def scaled_features(rows: DataFrame) -> DataFrame:
    """Every usable row's features divided by their training-row sample standard deviation."""
    assembler = VectorAssembler(inputCols=COVARIATES, outputCol="attributes")
    scaler = StandardScaler(inputCol="attributes", outputCol="scaled", withMean=False, withStd=True)
    assembled = assembler.transform(rows)
    model = scaler.fit(assembled.where("is_train"))
    out = model.transform(assembled).withColumn("_s", vector_to_array("scaled"))
    return out.select(*KEYS, *[F.col("_s")[i].alias(c) for i, c in enumerate(COVARIATES)])
