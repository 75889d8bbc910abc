"""Compare the logistic regression jobs against a reference model fitted on all oversampled rows."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, when

from propensity import FeatureSpec
from propensity.campaign import SPEC
from propensity.models import (
    BoostedModel,
    BoostedSettings,
    Dataset,
    LogisticModel,
    LogisticSettings,
    TreeModel,
    TreeSettings,
    logistic,
)
from propensity.models.segments import SegmentModels
from propensity.plans import explanations, fitting, outcomes, scoring
from propensity.plans.cleaning_sql import IQR_FENCES
from propensity.plans.outcomes_sql import MERGE_OUTCOMES
from propensity.sources.output import OutputFolder
from propensity.streaming.outcomes_sql import LATEST_OUTCOME
from tests import brute_force, odd_tables
from tests.brute_force import ReferenceEncoder, ReferenceLogisticRegression
from tests.support import to_pandas, collect_sorted_rows, run_duckdb


@pytest.fixture(scope="module")
def sets(odd_dir):
    return brute_force.load_train_test_sets(odd_dir)


@pytest.fixture(scope="module")
def open_calls(odd_dir, sets):
    """Return the deduplicated open calls with their expected status and probability."""
    calls = to_pandas(
        run_duckdb(odd_dir, "SELECT DISTINCT * FROM open_calls ORDER BY call_id")
    )
    bounds = {
        name: pair
        for name, _, _, _, *pair in collect_sorted_rows(run_duckdb(odd_dir, IQR_FENCES))
    }
    in_bounds = np.all(
        [calls[name].between(*pair) for name, pair in bounds.items()], axis=0
    )
    is_valid = calls.balance >= 0
    calls["probability"] = (
        ReferenceLogisticRegression(sets[0])
        .score(calls[is_valid & in_bounds])
        .probability
    )
    conditions = [~is_valid, ~in_bounds, calls.probability.isna()]
    return calls.assign(
        status=np.select(conditions, ["invalid", "outlier", "unseen"], "scored")
    )


def assert_same_scores(actual, expected, columns):
    actual, expected = (
        df.sort_values("call_id")[columns] for df in (to_pandas(actual), expected)
    )
    pd.testing.assert_frame_equal(
        actual.reset_index(drop=True),
        expected.reset_index(drop=True),
        check_dtype=False,
        atol=1e-5,
    )


def test_fit_scores_match_reference(spark, odd_dir, sets):
    expected = ReferenceLogisticRegression(sets[0]).score(pd.concat(sets))
    expected["prediction"] = (expected.probability > 0.5).astype(float)
    scored = fitting.logistic_fit(spark, odd_dir)
    assert_same_scores(scored, expected, scored.columns)


def test_coefficients_align_with_feature_slots(spark, odd_dir, sets):
    report = to_pandas(explanations.logistic_coefficients(spark, odd_dir))
    reference = ReferenceLogisticRegression(sets[0])
    by_slot = report.sort_values("slot")
    expected = [reference.intercept, *reference.coefficients]
    assert list(by_slot.coefficient) == pytest.approx(expected, abs=1e-5)
    assert list(by_slot.column_name[-3:]) == list(SPEC.numeric)
    ranked = report.dropna(subset="coefficient_rank").sort_values("coefficient_rank")
    assert ranked.coefficient.is_monotonic_decreasing and len(ranked) == len(report) - 1


def test_batched_fit_matches_reference_at_every_grid_point(odd_data, sets):
    grid = LogisticModel.default_grid
    for params, model in zip(
        grid, logistic.fit_models([(odd_data.training, p) for p in grid])
    ):
        reference = ReferenceLogisticRegression(
            sets[0], params.penalty, params.l1_share
        )
        assert model.intercept == pytest.approx(reference.intercept, abs=1e-5)
        assert model.coefficients == pytest.approx(reference.coefficients, abs=1e-5)
        assert np.array_equal(
            np.array(model.coefficients) == 0, reference.coefficients == 0
        )


def test_batched_fit_matches_mllib(odd_data):
    training = odd_data.training.without_fold(1)
    settings = LogisticSettings(0.1)
    [batched_model] = logistic.fit_models([(training, settings)])
    mllib_model = LogisticModel.fit(training, settings)
    assert mllib_model.coefficients == pytest.approx(
        batched_model.coefficients, abs=1e-4
    )


def test_tuning_selects_best_mean_auc_across_folds(spark, odd_dir, sets):
    train = sets[0]
    cv_results = to_pandas(fitting.logistic_tune(spark, odd_dir)).sort_values(
        "point_no"
    )
    assert list(cv_results.penalty) == [0.01] * 3 + [0.5] * 3 + [2.0] * 3
    assert list(cv_results.l1_share) == [0.0, 0.5, 1.0] * 3
    for row in cv_results.itertuples():
        aucs = [
            ReferenceLogisticRegression(
                train[train.fold != fold], row.penalty, row.l1_share
            ).judge(held_out)[1]
            for fold, held_out in train.groupby("fold")
        ]
        assert row.mean_auc == pytest.approx(np.mean(aucs), abs=1e-4)
    assert list(cv_results.index[cv_results.is_best]) == [cv_results.mean_auc.idxmax()]


def test_out_of_fold_scores_use_models_trained_on_other_folds(spark, odd_dir, sets):
    train = sets[0]
    folds = train.groupby("fold")
    scored = [
        ReferenceLogisticRegression(train[train.fold != fold]).score(rows)
        for fold, rows in folds
    ]
    expected = train.assign(probability=pd.concat(scored).probability).drop_duplicates(
        "call_id"
    )
    assert expected.probability.isna().any()
    actual = fitting.out_of_fold_scores(spark, odd_dir)
    assert_same_scores(actual, expected, actual.columns)


def test_per_branch_models_match_reference(spark, odd_dir, sets, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    train, test = sets
    encoder = ReferenceEncoder(train)
    expected = encoder.known(test).drop_duplicates("call_id").assign(train_rows=0)
    for branch_id, rows in train.groupby("branch_id"):
        if rows.label.nunique() == 2:
            branch_scores = ReferenceLogisticRegression(rows, encoder=encoder).score(
                expected[expected.branch_id == branch_id]
            )
            expected.loc[branch_scores.index, "probability"] = branch_scores.probability
            expected.loc[branch_scores.index, "train_rows"] = len(rows)
    assert (expected.branch_id.notna() & expected.probability.isna()).any()
    actual = fitting.branch_models(spark, odd_dir)
    assert_same_scores(actual, expected, actual.columns)


def test_segment_models_support_string_keys_and_large_feature_offsets(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    spec = FeatureSpec(key="id", categorical=(), numeric=("x",), outcome="y")
    is_rising = col("id") % 2 == 0
    step = col("id") % 7
    df = spark.range(200).select(
        "id",
        when(is_rising, "rising").otherwise("falling").alias("area"),
        (2_000_000_000 + step).alias("x"),
        when(is_rising == (step > 3), "yes").otherwise("no").alias("y"),
    )
    training = Dataset.prepare(df, spec, keep=["area"]).training
    models = SegmentModels.fit(training, "area", LogisticSettings(penalty=0.01))
    scored = to_pandas(models.score(df))
    assert ((scored.probability > 0.5) == (scored.y == "yes")).all()


def test_ablation_refits_without_each_column(spark, odd_dir, sets):
    train, test = sets
    report = to_pandas(fitting.column_ablation(spark, odd_dir)).set_index("left_out")
    assert set(report.index) == {"none", *SPEC.inputs}
    for excluded_col, row in report.iterrows():
        reference = ReferenceLogisticRegression(
            train, encoder=ReferenceEncoder(train, excluded_col)
        )
        assert row.slot_count == len(reference.coefficients)
        assert row.auc == pytest.approx(reference.judge(test)[1], abs=1e-4)
        assert row.auc_drop == report.auc["none"] - row.auc


def test_oversampled_and_baseline_models_use_same_test_set(spark, odd_dir, sets):
    train, test = sets
    source_call_ids = to_pandas(run_duckdb(odd_dir, "SELECT call_id FROM bank_calls"))
    baseline_train = source_call_ids.merge(train.drop_duplicates("call_id"))
    assert collect_sorted_rows(fitting.oversampling_effect(spark, odd_dir)) == [
        pytest.approx(
            (name, len(rows), *ReferenceLogisticRegression(rows).judge(test)), abs=1e-4
        )
        for name, rows in (("oversampled", train), ("plain", baseline_train))
    ]


def test_each_open_call_has_one_score_or_rejection_reason(
    spark, odd_dir, open_calls, tmp_path
):
    no_history_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    odd_tables.write(no_history_dir, {"open_calls": odd_tables.build()["open_calls"]})
    initial_scores = scoring.score_open_calls(spark, odd_dir, output_dir)
    scores = scoring.score_open_calls(spark, no_history_dir, output_dir, retrain=False)
    assert collect_sorted_rows(scores) == collect_sorted_rows(initial_scores)
    assert set(open_calls.status) == {"invalid", "outlier", "unseen", "scored"}
    expected = open_calls.assign(prediction=open_calls.probability.round())
    assert_same_scores(scores, expected, scores.columns)


def test_follow_up_list_returns_top_calls_per_known_branch(spark, odd_dir, open_calls):
    branches = to_pandas(run_duckdb(odd_dir, "SELECT * FROM branches"))
    ranked = open_calls.dropna(subset="probability").merge(branches)
    ranked = ranked.sort_values(["probability", "call_id"], ascending=[False, True])
    ranked["list_rank"] = ranked.groupby("branch_id").cumcount() + 1
    assert ranked.list_rank.max() > 20
    actual = scoring.follow_up_list(spark, odd_dir)
    assert_same_scores(actual, ranked[ranked.list_rank <= 20], actual.columns)


def test_late_arriving_outcomes_are_evaluated_by_month(spark, odd_dir, open_calls):
    is_reopened = open_calls.call_id.isin(odd_tables.HISTORY_IDS)
    scored = open_calls[open_calls.probability.notna() & ~is_reopened]
    scored = scored.merge(
        to_pandas(run_duckdb(odd_dir, LATEST_OUTCOME)), on="call_id", how="left"
    )
    months = scored.called_at.dt.strftime("%Y-%m-01").fillna("None")
    report = collect_sorted_rows(outcomes.later_outcome_check(spark, odd_dir))
    assert {str(row[0]) for row in report} == set(months)
    for month, *metrics in report:
        calls = scored[months == str(month)]
        labeled = calls.dropna(subset="y")
        labels_and_scores = labeled.y == "yes", labeled.probability
        counts = [len(calls), len(labeled), labels_and_scores[0].sum()]
        accuracy = brute_force.accuracy(*labels_and_scores) if len(labeled) else None
        assert metrics == pytest.approx(
            [*counts, brute_force.auc(*labels_and_scores), accuracy], abs=1e-4
        )


def test_retraining_fits_from_scratch_on_merged_history(spark, odd_dir, sets, tmp_path):
    odd_tables.write(tmp_path, {"bank_calls": run_duckdb(odd_dir, MERGE_OUTCOMES)})
    new_train, new_test = brute_force.load_train_test_sets(tmp_path)
    test = ReferenceEncoder(sets[0]).known(ReferenceEncoder(new_train).known(new_test))
    assert collect_sorted_rows(outcomes.retrain_after_outcomes(spark, odd_dir)) == [
        pytest.approx(
            (name, len(rows), *ReferenceLogisticRegression(rows).judge(test)), abs=1e-4
        )
        for name, rows in (("new", new_train), ("old", sets[0]))
    ]


def test_single_class_input_fails_fit_and_yields_null_fold_metrics(spark, tmp_path):
    calls = odd_tables.build()["bank_calls"]
    odd_tables.write(tmp_path, {"bank_calls": calls.filter(pc.field("y") == "no")})
    for job in (fitting.logistic_fit, fitting.tree_fit, fitting.boosted_fit):
        with pytest.raises(ValueError, match="both classes"):
            job(spark, str(tmp_path))
    cv_results = to_pandas(fitting.tree_tune(spark, str(tmp_path)))
    assert cv_results.mean_auc.isna().all() and list(
        cv_results.point_no[cv_results.is_best]
    ) == [1]
    for job in (fitting.out_of_fold_scores, fitting.branch_models):
        scores = to_pandas(job(spark, str(tmp_path)))
        assert len(scores) > 0 and scores.probability.isna().all()


def test_score_reasons_are_mean_centered_log_odds_contributions(
    spark, odd_dir, sets, open_calls
):
    reference = ReferenceLogisticRegression(sets[0])
    scored = open_calls[open_calls.status == "scored"]
    feature_means = reference.encoder.features(sets[0]).mean(axis=0)
    terms = (
        reference.encoder.features(scored) - feature_means
    ) * reference.coefficients
    slot_counts = [sets[0][name].nunique() - 1 for name in SPEC.categorical] + [
        1
    ] * len(SPEC.numeric)

    reasons = to_pandas(scoring.score_reasons(spark, odd_dir)).sort_values(
        ["call_id", "reason_rank"]
    )
    for name, column_terms in zip(
        SPEC.inputs, np.split(terms, np.cumsum(slot_counts), axis=1)
    ):
        actual = reasons.contribution[reasons.column_name == name]
        assert list(actual) == pytest.approx(column_terms.sum(axis=1), abs=1e-4)
    for _, call in reasons.groupby("call_id"):
        assert list(call.reason_rank) == [1, 2, 3, 4, 5, 6, 7]
        assert call.contribution.abs().is_monotonic_decreasing
        log_odds = call.base_log_odds + call.contribution.sum()
        assert list(call.probability) == pytest.approx(
            list(1 / (1 + np.exp(-log_odds))), abs=1e-9
        )


def test_backtest_trains_each_month_on_prior_data_only(spark, odd_dir, empty_dir):
    calls = to_pandas(
        run_duckdb(odd_dir, "SELECT * FROM bank_calls WHERE called_at IS NOT NULL")
    )
    calls["month"], calls["label"] = (
        calls.called_at.dt.to_period("M"),
        (calls.y == "yes") * 1.0,
    )
    valid, expected = calls[calls.balance >= 0], []
    for month in sorted(set(calls.month)):
        is_past = (valid.called_at < month.start_time) & (
            valid.loaded_at < month.start_time
        )
        if not is_past.any():
            expected.append((month.start_time.date(), 0, 0, None, None))
            continue
        is_usable = valid.y.isin(["yes", "no"]) & valid[list(SPEC.inputs)].notna().all(
            axis=1
        )
        for name in SPEC.numeric:
            is_usable &= valid[name].between(
                *brute_force.fences(valid[name][is_past].dropna())
            )
        train = valid[is_usable & is_past]
        test = valid[is_usable & (valid.month == month)]
        class_counts = train.y.value_counts()
        train = train.loc[
            train.index.repeat(class_counts.max() // train.y.map(class_counts))
        ]
        expected.append(
            (
                month.start_time.date(),
                len(train),
                *ReferenceLogisticRegression(train).judge(test),
            )
        )

    report = collect_sorted_rows(fitting.monthly_backtest(spark, odd_dir))
    assert len(report) > 2 and report == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]
    assert fitting.monthly_backtest(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("depth, winner", [(0, "logistic"), (1, "tree")])
def test_rollout_scores_with_best_model_across_families(
    spark, odd_dir, open_calls, monkeypatch, tmp_path, depth, winner
):
    # The logistic model predicts a constant, so all three tie at depth 0 and the two stumps tie at depth 1.
    monkeypatch.setattr(LogisticModel, "default_grid", [LogisticSettings(2.0, 1.0)])
    monkeypatch.setattr(TreeModel, "default_grid", [TreeSettings(depth)])
    monkeypatch.setattr(
        BoostedModel, "default_grid", [BoostedSettings(depth, tree_count=1)]
    )
    scores = scoring.best_model_rollout(spark, odd_dir, str(tmp_path))

    output = OutputFolder(spark, str(tmp_path))
    ranking = output.read("ranking").orderBy("point_rank").collect()
    assert [row.mean_auc for row in ranking] == sorted(
        (r.mean_auc for r in ranking), reverse=True
    )
    assert set(
        collect_sorted_rows(scores.select("family", "point_no", "mean_auc"))
    ) == {ranking[0][1:4]}
    assert ranking[0].family == output.read("test_quality").first().variant == winner
    assert_same_scores(scores, open_calls, ["call_id", "status"])
    assert scores.where("(status = 'scored') = (probability IS NULL)").isEmpty()
