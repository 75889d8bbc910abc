"""Jobs that fit, tune and compare models on the call history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from propensity.campaign import (
    SPEC,
    history_dataset,
    is_valid,
    fit_outlier_fences,
    read_table,
    valid_calls,
)
from propensity.models import (
    BoostedModel,
    Dataset,
    LogisticModel,
    LogisticSettings,
    Model,
    TreeModel,
    backtest,
    comparison,
    cross_validate,
)
from propensity.models.logistic import fit_models, score_out_of_fold
from propensity.models.segments import SegmentModels
from propensity.operators import sampling
from propensity.operators.sampling import FOLD_COUNT, in_split
from propensity.plans.cleaning import remove_outliers
from propensity.runtime import run_concurrently

__all__ = [
    "boosted_fit",
    "boosted_learning_curve",
    "boosted_tune",
    "branch_models",
    "column_ablation",
    "logistic_fit",
    "logistic_tune",
    "monthly_backtest",
    "out_of_fold_scores",
    "oversampling_effect",
    "split_order_effect",
    "tree_fit",
    "tree_tune",
]


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model with L2 penalty 1.0, and score the training and test sets."""
    return _fit_and_score(LogisticModel, history_dataset(spark, data_dir))


def tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 5, and score the training and test sets."""
    return _fit_and_score(TreeModel, history_dataset(spark, data_dir))


def boosted_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 20 gradient-boosted trees of depth 5, and score the training and test sets."""
    return _fit_and_score(BoostedModel, history_dataset(spark, data_dir))


def logistic_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the logistic model's penalty and L1 ratio by five-fold cross-validation."""
    return _tune(LogisticModel, spark, data_dir)


def tree_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the decision tree's depth by five-fold cross-validation."""
    return _tune(TreeModel, spark, data_dir)


def boosted_tune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the depth, bin count and number of boosted trees by five-fold cross-validation."""
    return _tune(BoostedModel, spark, data_dir)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training call with a logistic model fitted on the other folds."""
    data = history_dataset(spark, data_dir, folds=FOLD_COUNT)
    training_rows = data.rows.filter(in_split("train"))
    scored = score_out_of_fold(training_rows, data.training, LogisticSettings())
    return scored.select(SPEC.key, "fold", "label", "probability").dropDuplicates(
        [SPEC.key]
    )


def branch_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic model for every branch and score each test call with its branch's model.

    All branches share the same outlier fences, train/test split, oversampling factor and encoding.
    """
    valid = valid_calls(spark, data_dir)
    data = Dataset.prepare(
        fit_outlier_fences(valid).keep(valid), SPEC, keep=["branch_id"]
    )
    models = SegmentModels.fit(data.training, "branch_id", LogisticSettings())
    test_calls = (
        data.test_rows().select(SPEC.key, "branch_id", "label", *SPEC.inputs).distinct()
    )
    return models.score(test_calls).drop(*SPEC.inputs)


def boosted_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test metrics per boosting iteration, to show where they plateau."""
    data = history_dataset(spark, data_dir)
    return comparison.learning_curve(BoostedModel.fit(data.training), data)


def column_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the logistic model without each feature in turn, to measure its contribution."""
    return comparison.ablation(history_dataset(spark, data_dir), LogisticSettings())


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the logistic model by month, training only on calls made and loaded earlier."""
    calls = read_table(spark, data_dir, "bank_calls").dropna(subset="called_at")
    available_at = greatest("called_at", "loaded_at")
    return backtest.backtest_by_month(
        calls, SPEC, is_valid(), col("called_at"), available_at
    )


def oversampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic models trained with and without oversampling on the same test set."""
    data = history_dataset(spark, data_dir)
    training_sets = {"oversampled": data.training, "plain": data.training.plain()}
    models = fit_models(
        [(training, LogisticSettings()) for training in training_sets.values()]
    )
    variants = {
        name: (model, training_sets[name]) for name, model in zip(training_sets, models)
    }
    return comparison.evaluate_on_test(variants, data.test_cells)


def split_order_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much oversampling before the split inflates a deep tree's test metrics.

    With ``oversample_first``, copies of a call can land in both splits, leaking training data
    into the test set. All other jobs use the ``split_first`` order.
    """
    clean = remove_outliers(spark, data_dir)

    def fit_and_evaluate(variant: str, data: Dataset) -> DataFrame:
        deepest_tree = TreeModel.fit(data.training, TreeModel.default_grid[-1])
        return comparison.judge_on_both_splits(
            {variant: (deepest_tree, data.training)}, data.test_cells
        )

    def evaluate_split_first() -> DataFrame:
        return fit_and_evaluate("split_first", Dataset.prepare(clean, SPEC))

    def evaluate_oversample_first() -> DataFrame:
        split_rows = sampling.oversample_then_split(
            clean.filter(SPEC.has_inputs()), SPEC
        )
        return fit_and_evaluate(
            "oversample_first", Dataset.from_split(split_rows, SPEC, oversample=False)
        )

    baseline_metrics, leaky_metrics = run_concurrently(
        spark, [evaluate_split_first, evaluate_oversample_first]
    )
    return baseline_metrics.unionByName(leaky_metrics)


def _fit_and_score(family: type[Model], data: Dataset) -> DataFrame:
    model = family.fit(data.training)
    # Score before oversampling so the model is applied only once per call.
    scored = model.score(data.rows.filter(model.encoding.knows()))
    oversampled = data.training.balance.oversample_training(scored, SPEC)
    return oversampled.select(
        "data_split", SPEC.key, "label", "probability", "prediction"
    )


def _tune(family: type[Model], spark: SparkSession, data_dir: str) -> DataFrame:
    training = history_dataset(spark, data_dir, folds=FOLD_COUNT).training
    return cross_validate(family, training).table(spark)
