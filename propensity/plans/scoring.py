"""Batch scoring jobs for open calls (calls with no outcome yet)."""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from propensity import campaign
from propensity.campaign import SPEC, read_table
from propensity.models import LogisticModel, Scorer, cross_validate, explain
from propensity.models.comparison import evaluate_on_test
from propensity.models.scorer import FAMILIES
from propensity.operators.ranking import top_n_per_group
from propensity.operators.sampling import FOLD_COUNT
from propensity.runtime import run_concurrently
from propensity.sources.output import OutputFolder
from propensity.sources.tables import create_dataframe

__all__ = ["best_model_rollout", "follow_up_list", "score_open_calls", "score_reasons"]

SCORE_COLUMNS = (SPEC.key, "status", "probability", "prediction")
FOLLOW_UPS_PER_BRANCH = 20
RANKING_SCHEMA = (
    "point_rank int, family string, point_no int, mean_auc double, settings string"
)


def score_open_calls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Score each open call, or record why it could not be scored.

    Saves the outlier fences, encoding and model together as ``scorer``, scores using only the
    saved artifact, and writes one row per call to ``scores``. If ``retrain`` is false and a saved
    scorer exists, it is reused and the call history is not read.
    """
    output = OutputFolder(spark, output_dir)
    scorer = load_or_train_scorer(data_dir, output, retrain)
    return output.publish("scores", _compute_scores(spark, data_dir, scorer))


def best_model_rollout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune all three model families, publish the best model, and use it to score the open calls.

    All candidates are cross-validated on the same five folds; ties go to the simpler family, then
    to the earlier grid point. Writes the candidate ``ranking``, the best model as ``scorer``, its
    ``test_quality``, and the ``scores`` produced by the saved scorer.
    """
    output = OutputFolder(spark, output_dir)
    fences, data = campaign.history_dataset_with_fences(
        spark, data_dir, folds=FOLD_COUNT
    )
    data.training.require_both_classes()
    cv_tasks = [
        partial(cross_validate, family, data.training) for family in FAMILIES.values()
    ]
    candidates = [
        (family_name, point_no, mean_auc, json.dumps(asdict(params)))
        for family_name, cv_result in zip(FAMILIES, run_concurrently(spark, cv_tasks))
        for point_no, (params, mean_auc) in enumerate(
            zip(cv_result.grid, cv_result.mean_aucs), start=1
        )
    ]
    candidates.sort(key=lambda candidate: candidate[2] or 0.0, reverse=True)
    ranking = [(rank, *candidate) for rank, candidate in enumerate(candidates, start=1)]
    output.publish("ranking", create_dataframe(spark, ranking, RANKING_SCHEMA))

    family_name, point_no, mean_auc, _ = candidates[0]
    model = FAMILIES[family_name].fit(
        data.training, FAMILIES[family_name].default_grid[point_no - 1]
    )
    scorer_path = output.save("scorer", partial(Scorer(fences, model).save, spark))
    output.publish(
        "test_quality",
        evaluate_on_test({family_name: (model, data.training)}, data.test_cells),
    )
    scores_df = _compute_scores(
        spark, data_dir, Scorer.load(spark, scorer_path)
    ).select(
        SPEC.key,
        lit(family_name).alias("family"),
        lit(point_no).alias("point_no"),
        lit(mean_auc).cast("double").alias("mean_auc"),
        *SCORE_COLUMNS[1:],
    )
    return output.publish("scores", scores_df)


def score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's contribution to the log odds of every scored open call."""
    fences, data = campaign.history_dataset_with_fences(spark, data_dir)
    model = LogisticModel.fit(data.training)
    calls_df = (
        read_table(spark, data_dir, "open_calls")
        .select(SPEC.key, *SPEC.inputs)
        .distinct()
    )
    assessed_df = Scorer(fences, model).assess(calls_df, campaign.is_valid())
    contributions_df = explain.feature_contributions(
        assessed_df.filter(col("status") == "scored"), model, data.training
    )
    return contributions_df.select(
        SPEC.key,
        "column_name",
        "contribution",
        "reason_rank",
        "base_log_odds",
        "probability",
    )


def follow_up_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring open calls for each branch in the ``branches`` table."""
    candidates_df = scored_open_calls(spark, data_dir, "branch_id", "customer_id")
    order_cols = [desc("probability"), SPEC.key]
    top_calls_df = top_n_per_group(
        candidates_df, ["branch_id"], order_cols, FOLLOW_UPS_PER_BRANCH
    )
    return top_calls_df.join(
        read_table(spark, data_dir, "branches"), "branch_id"
    ).select(
        "branch_id", "list_rank", "branch_name", SPEC.key, "customer_id", "probability"
    )


def train_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    """Fit the outlier fences, encoding and untuned logistic model on the call history."""
    fences, data = campaign.history_dataset_with_fences(spark, data_dir)
    return Scorer(fences, LogisticModel.fit(data.training))


def load_or_train_scorer(
    data_dir: str, output: OutputFolder, retrain: bool = False
) -> Scorer:
    """Load the saved scorer, first training and saving one if none exists or ``retrain`` is set."""
    spark = output.spark
    if retrain or not output.has("scorer"):
        output.save("scorer", partial(train_scorer(spark, data_dir).save, spark))
    return Scorer.load(spark, output.location("scorer"))


def scored_open_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the ID, ``probability`` and ``columns`` of scorable open calls, deduplicated by ID."""
    calls_df = read_table(spark, data_dir, "open_calls")
    assessed_df = train_scorer(spark, data_dir).assess(calls_df, campaign.is_valid())
    scored_df = assessed_df.filter(col("status") == "scored")
    return scored_df.select(SPEC.key, "probability", *columns).dropDuplicates(
        [SPEC.key]
    )


def _compute_scores(spark: SparkSession, data_dir: str, scorer: Scorer) -> DataFrame:
    assessed_df = scorer.assess(
        read_table(spark, data_dir, "open_calls"), campaign.is_valid()
    )
    return assessed_df.select(*SCORE_COLUMNS).distinct()
