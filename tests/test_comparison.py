"""Tests that tree model evaluation scores each combination of bins once."""

import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from propensity import FeatureSpec
from propensity.models import BoostedModel, BoostedSettings, Dataset, comparison
from propensity.operators.metrics import evaluate
from tests import brute_force
from tests.support import to_pandas


def test_evaluation_scores_each_bin_once_and_counts_every_row(spark, monkeypatch):
    outcome = when(pmod(xxhash64("id"), 4000) < col("id"), "yes").otherwise("no")
    df = spark.range(3000).withColumns({"x": col("id").cast("int"), "y": outcome})
    data = Dataset.prepare(
        df, FeatureSpec(key="id", categorical=(), numeric=("x",), outcome="y")
    )
    model = BoostedModel.fit(data.training, BoostedSettings(2, 8, 2))
    row_counts = []

    def spy_evaluate(scores, *args):
        row_counts.append(scores.count())
        return evaluate(scores, *args)

    monkeypatch.setattr(comparison, "evaluate", spy_evaluate)
    metrics = comparison.evaluate_on_test(
        {"only": (model, data.training)}, data.test_cells
    ).first()
    scored = to_pandas(model.score(data.test_rows()))
    auc = brute_force.auc(scored.label, scored.probability)
    accuracy = (scored.prediction == scored.label).mean()
    assert metrics[2:] == pytest.approx((len(scored), auc, accuracy))
    assert row_counts == [16]
