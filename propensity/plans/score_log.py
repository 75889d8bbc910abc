"""Evaluation jobs for the bank's previous models, based on their logged scores.

Only records with a known label and a score in [0, 1] are evaluated. Unless a job states
otherwise, duplicates and repeated scores for a call are all included, regardless of split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from propensity.campaign import SPEC, read_table, usable_scores
from propensity.operators import curves, isotonic, metrics, sketched_curves
from propensity.operators.joins import join_skewed_lookup
from propensity.operators.quantiles import exact_quantiles
from propensity.operators.ranking import latest_per_key
from propensity.operators.sampling import SPLITS, in_split
from propensity.runtime import materialize
from propensity.sources.output import OutputFolder

__all__ = [
    "accuracy",
    "approx_auc",
    "approx_roc_curve",
    "best_threshold",
    "branch_scorecard",
    "confusion_by_campaign",
    "confusion_by_contact",
    "gains_by_decile",
    "paired_model_comparison",
    "recalibrate_scores",
    "roc_auc",
    "roc_curve",
    "score_calibration",
    "score_quartiles",
    "scorecard",
]

MODEL_COLUMN = "model_name"
FIVE_NUMBER_SUMMARY_COLUMNS = ("min_score", "q1", "q2", "q3", "max_score")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    metrics_df = metrics.evaluate(_read_usable_scores(spark, data_dir), [MODEL_COLUMN])
    return metrics_df.select(MODEL_COLUMN, "yes_rows", "no_rows", "auc")


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC to within 0.002 in one pass, without ranking the log."""
    return sketched_curves.sketched_auc(
        _read_usable_scores(spark, data_dir), [MODEL_COLUMN]
    )


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy and the majority-class baseline."""
    return metrics.accuracy(_read_usable_scores(spark, data_dir), [MODEL_COLUMN])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with one point per distinct score."""
    return curves.roc_curve(_read_usable_scores(spark, data_dir), [MODEL_COLUMN])


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, downsampled to at most 1,001 exact points for plotting."""
    return sketched_curves.sketched_roc_curve(
        _read_usable_scores(spark, data_dir), [MODEL_COLUMN]
    )


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's AUC and accuracy on the train and test splits to detect overfitting."""
    return metrics.scorecard(
        _read_usable_scores(spark, data_dir), [MODEL_COLUMN], SPLITS
    )


def confusion_by_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix by contact channel."""
    test_df = _read_usable_scores(spark, data_dir).filter(in_split("test"))
    confusion_df = metrics.compute_confusion_matrix(
        test_df, [MODEL_COLUMN, "contact", SPEC.outcome]
    )
    return confusion_df.select(
        MODEL_COLUMN, "contact", "prediction", "label", SPEC.outcome, "row_count"
    )


def confusion_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test confusion matrix by number of contact attempts."""
    return metrics.compute_confusion_matrix(
        _read_usable_scores(spark, data_dir).filter(in_split("test")),
        [MODEL_COLUMN, "campaign"],
    )


def branch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC and accuracy per branch to find where it underperforms.

    Scores for unmatched calls and calls without a branch are grouped under a null branch.
    """
    call_branches_df = read_table(spark, data_dir, "bank_calls").select(
        SPEC.key, "branch_id"
    )
    joined_df = join_skewed_lookup(
        _read_usable_scores(spark, data_dir), call_branches_df.distinct(), SPEC.key
    )
    group_cols = [MODEL_COLUMN, "branch_id"]
    metrics_df = metrics.evaluate(
        materialize(joined_df.select(*group_cols, "label", "probability")), group_cols
    )
    return metrics_df.join(
        read_table(spark, data_dir, "branches"), "branch_id", "left"
    ).select(
        MODEL_COLUMN,
        "branch_id",
        "branch_name",
        "row_count",
        "yes_rows",
        "auc",
        "accuracy",
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's threshold from its training ROC curve and evaluate it on the test set."""
    return curves.best_threshold(_read_usable_scores(spark, data_dir), [MODEL_COLUMN])


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains (share of positives captured) by decile, highest scores first."""
    gains_df = curves.compute_gains(
        _read_usable_scores(spark, data_dir),
        [MODEL_COLUMN],
        tie_break="score_id",
        tiers=10,
    )
    return gains_df.withColumnRenamed("tier", "decile")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed acceptance rates to measure score inflation."""
    return metrics.compute_calibration_curve(
        _read_usable_scores(spark, data_dir), [MODEL_COLUMN]
    )


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact five-number summary of scores per model and class."""
    group_cols = [MODEL_COLUMN, SPEC.outcome]
    values_df = _read_usable_scores(spark, data_dir).select(
        *group_cols, col("probability").alias("value"), lit(1).alias("weight")
    )
    return exact_quantiles(values_df, group_cols, parts=4).select(
        *group_cols,
        col("value_count").alias("row_count"),
        *[
            get("quantiles", index).alias(name)
            for index, name in enumerate(FIVE_NUMBER_SUMMARY_COLUMNS)
        ],
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the calls both scored, using their latest score per call."""
    order_cols = ["scored_at", "score_id"]
    is_correct = metrics.is_correct().alias("right")
    results_df = _read_usable_scores(spark, data_dir).select(
        MODEL_COLUMN, SPEC.key, *order_cols, is_correct
    )
    latest_df = latest_per_key(results_df, [MODEL_COLUMN, SPEC.key], order_cols)
    pairs_df = metrics.compare_model_pairs(latest_df, MODEL_COLUMN, SPEC.key)
    return pairs_df.withColumnRenamed("shared_cases", "shared_calls")


def recalibrate_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an isotonic calibration map for each model and apply it to the model's test scores.

    The maps are fitted on the training split only and correct the score inflation caused by
    oversampling. Writes ``calibrated_scores`` and ``maps``, which ``isotonic.calibrate`` can
    apply to future scores.
    """
    output = OutputFolder(spark, output_dir)
    scores_df = _read_usable_scores(spark, data_dir)
    maps_df = output.publish(
        "maps",
        isotonic.fit_calibration_maps(
            scores_df.filter(in_split("train")), [MODEL_COLUMN]
        ),
    )
    score_cols = ["score_id", MODEL_COLUMN, SPEC.key, "label", "probability"]
    test_df = scores_df.filter(in_split("test")).select(*score_cols).distinct()
    calibrated_df = isotonic.calibrate(
        test_df, maps_df, [MODEL_COLUMN]
    ).withColumnRenamed("probability", "score")
    return output.publish("calibrated_scores", calibrated_df)


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_scores(read_table(spark, data_dir, "score_log"))
