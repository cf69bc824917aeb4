from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel

from emberline.operators.cleaning import COVARIATES
from emberline.plans.model import score_with_saved_model


def test_scores_come_from_the_saved_model(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/model"
    rows = score_with_saved_model(spark, small_dir, "2020-07-01", path, report=False).collect()
    assert rows and all((x.Year, x.Month) >= (2020, 7) for x in rows)
    fitted = PipelineModel.load(path)
    scale, line = fitted.stages[1].std.toArray(), fitted.stages[2]
    for x in rows:
        inputs = [x[c] / s if s else 0.0 for c, s in zip(COVARIATES, scale, strict=True)]
        assert x.prediction == pytest.approx(line.intercept + sum(w * v for w, v in zip(line.coefficients, inputs, strict=True)))


@pytest.mark.parametrize("cutoff", ["2020-07-02", "July"])
def test_cutoff_must_start_a_month(spark, small_dir, cutoff):
    with pytest.raises(ValueError, match="cutoff"):
        score_with_saved_model(spark, small_dir, cutoff)
