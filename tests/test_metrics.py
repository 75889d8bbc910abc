import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, rand, when

from propensity.operators import curves, metrics, sketched_curves
from propensity.plans import score_log
from propensity.plans.score_log_sql import ROC_AUC, ROC_CURVE
from propensity.sources.tables import create_dataframe
from tests import brute_force
from tests.support import to_pandas, collect_sorted_rows, run_duckdb

SCORED_SCHEMA = "probability double, label double"


@pytest.fixture(scope="module")
def large_log(spark):
    """Scores for three models: uniform, tightly clustered, and tied for half the rows."""
    df = spark.range(90_000, numPartitions=4).withColumn("merit", rand(1))
    score, model_id = col("merit"), col("id") % 3
    tied = when(score.between(0.2, 0.7), 0.3).otherwise(score)
    probability = (
        when(model_id == 0, score)
        .when(model_id == 1, 0.5 + score * 1e-9)
        .otherwise(tied)
    )
    label = (rand(2) < score**8).cast("double")
    return df.withColumns(
        {"model_name": model_id, "probability": probability, "label": label}
    )


def test_tied_scores_get_half_credit_and_share_one_roc_point(spark):
    rows = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.3, 0.0), (0.1, 1.0), (0.1, 0.0)]
    scored_df = create_dataframe(spark, rows, SCORED_SCHEMA)
    log_loss = -math.log(0.9 * 0.8 * 0.2 * 0.7 * 0.1 * 0.9) / 6
    assert metrics.evaluate(scored_df).first() == pytest.approx(
        (6, 3, 3, 2 / 3, 2 / 3, log_loss)
    )
    assert collect_sorted_rows(curves.roc_curve(scored_df)) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.8, 1 / 3, 2 / 3),
        (3, 0.3, 2 / 3, 2 / 3),
        (4, 0.1, 1, 1),
    ]


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.floats(0, 1) | st.just(0.5),
            st.sampled_from([0.0, 1.0]),
            st.integers(1, 4),
        ),
        min_size=20,
    )
)
def test_weighted_auc_matches_pairwise_reference(spark, rows):
    actual = metrics.evaluate(
        create_dataframe(spark, rows, f"{SCORED_SCHEMA}, n int"), weight="n"
    ).first()
    scores, labels = zip(*[row[:2] for row in rows for _ in range(row[2])])
    assert actual.auc == pytest.approx(brute_force.auc(labels, scores))
    assert actual.accuracy == pytest.approx(brute_force.accuracy(labels, scores))


def test_auc_does_not_overflow_when_pair_count_exceeds_long_range(spark):
    rows = [(0.9, 1.0, 3 * 10**12), (0.5, 1.0, 10**12), (0.5, 0.0, 10**13)]
    metrics_df = metrics.evaluate(
        create_dataframe(spark, rows, f"{SCORED_SCHEMA}, n bigint"), weight="n"
    )
    assert metrics_df.first().auc == pytest.approx(0.875)


def test_auc_matches_mllib_without_binning(large_log):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    assert metrics.evaluate(large_log).first().auc == pytest.approx(
        evaluator.evaluate(large_log)
    )


def test_best_threshold_uses_training_scores_and_picks_highest_on_ties(spark):
    train_rows = [(0.9, 1.0), (0.7, 0.0), (0.6, 1.0), (0.2, 0.0)]
    rows = [("m", "train", *row) for row in train_rows] + [("m", "test", 0.95, 1.0)]
    scored_df = create_dataframe(
        spark, rows, f"model string, data_split string, {SCORED_SCHEMA}"
    )
    assert collect_sorted_rows(curves.best_threshold(scored_df, ["model"])) == [
        ("m", 0.9, 0.5, 0.0, 1.0, None)
    ]


def assert_close_auc(estimates, exact):
    assert [row[:3] for row in collect_sorted_rows(estimates)] == [
        row[:3] for row in collect_sorted_rows(exact)
    ]
    for estimate, expected in zip(
        collect_sorted_rows(estimates), collect_sorted_rows(exact)
    ):
        assert estimate[3] == pytest.approx(expected[3], abs=0.0012)


def assert_close_curves(approx, exact):
    assert set(approx.model_name) == set(exact.model_name)
    for name, exact_curve in exact.groupby("model_name"):
        points = approx[approx.model_name == name].sort_values("point_no")
        assert list(points.point_no) == list(range(len(points))) and len(points) <= 1001
        assert (np.diff(points.threshold[1:]) < 0).all()
        assert tuple(points.iloc[-1][["fpr", "tpr"]]) == (1, 1)
        assert len(points.merge(exact_curve, on=["threshold", "fpr", "tpr"])) == len(
            points
        )
        min_distances = np.ones(len(exact_curve))
        for fpr, tpr in zip(points.fpr, points.tpr):
            distances = np.maximum(
                abs(exact_curve.fpr.to_numpy() - fpr),
                abs(exact_curve.tpr.to_numpy() - tpr),
            )
            min_distances = np.minimum(min_distances, distances)
        assert min_distances.max() <= 0.003


def test_sketches_stay_within_error_bounds_on_tied_and_clustered_scores(large_log):
    group_cols = ["model_name"]
    exact_df = metrics.evaluate(large_log, group_cols).select(
        *group_cols, "yes_rows", "no_rows", "auc"
    )
    assert_close_auc(sketched_curves.sketched_auc(large_log, group_cols), exact_df)
    approx_df = sketched_curves.sketched_roc_curve(large_log, group_cols)
    assert_close_curves(
        to_pandas(approx_df), to_pandas(curves.roc_curve(large_log, group_cols))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_sketch_jobs_stay_within_error_bounds(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_close_auc(
        score_log.approx_auc(spark, data_dir), run_duckdb(data_dir, ROC_AUC)
    )
    approx_df = score_log.approx_roc_curve(spark, data_dir)
    assert_close_curves(
        to_pandas(approx_df), to_pandas(run_duckdb(data_dir, ROC_CURVE))
    )
