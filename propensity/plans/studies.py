"""End-to-end modelling pipelines: prepare, fit, tune, evaluate, explain and publish."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from propensity import campaign
from propensity.campaign import SPEC
from propensity.models import (
    BoostedModel,
    Dataset,
    LogisticModel,
    Model,
    TrainingSet,
    TreeModel,
    cross_validate,
    explain,
    load_model,
)
from propensity.models.comparison import Variants, judge_on_both_splits
from propensity.models.tuning import settings_table
from propensity.operators import curves, metrics
from propensity.operators.outliers import compute_fences
from propensity.operators.reshape import union_tagged
from propensity.operators.sampling import FOLD_COUNT
from propensity.plans import exports, training_data
from propensity.runtime import run_concurrently, materialize
from propensity.sources.csv_files import FileNamingStrategy, default_file_naming
from propensity.sources.output import OutputFolder
from propensity.sources.tables import register_temp_view, create_dataframe

__all__ = ["boosted_study", "full_study", "logistic_study", "tree_study"]

METRIC_COLUMNS = ("row_count", "auc", "accuracy")


def logistic_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, tune and evaluate the logistic model, and report test predictions by contact channel.

    Saves the untuned and tuned models, the ``search`` results and the ``scorecard``. For the tuned
    model, writes ``roc_curve``, ``coefficients``, ``confusion_by_contact`` and
    ``test_predictions``, which is also registered as the temp view ``logistic_predictions``.
    """
    return _evaluate_on_history(LogisticModel, spark, data_dir, output_dir)


def tree_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, tune and evaluate the decision tree, and report test predictions by contact attempts.

    Saves the untuned and tuned models, the ``search`` results and the ``scorecard``. For the tuned
    model, writes ``nodes``, ``importances``, ``confusion_by_campaign`` and ``test_predictions``,
    which is also registered as the temp view ``tree_predictions``.
    """
    return _evaluate_on_history(TreeModel, spark, data_dir, output_dir)


def boosted_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, tune and evaluate the boosted trees, and publish their test predictions.

    Saves the untuned and tuned models, the ``search`` results and the ``scorecard``. For the tuned
    model, writes ``importances`` and ``test_predictions``, which is also registered as the temp
    view ``boosted_predictions``.
    """
    return _evaluate_on_history(BoostedModel, spark, data_dir, output_dir)


def full_study(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    naming: FileNamingStrategy = default_file_naming,
) -> DataFrame:
    """Build models, reports and a combined scorecard for all model families from CSV exports.

    Rerun with the same ``output_dir`` to resume an interrupted run: committed tables and models
    are reused as is. Use a new ``output_dir`` to process new files.
    """
    output = OutputFolder(spark, output_dir, resume=True)
    csv_dir = csv_dir.rstrip("/")
    [source_dir] = output.publish(
        "source", create_dataframe(spark, [[csv_dir]], "csv_dir string")
    ).first()
    if source_dir != csv_dir:
        raise ValueError(
            f"{output.path} holds a study of {source_dir}, not of {csv_dir}"
        )
    if output.is_finished("scorecard"):
        return output.read("scorecard")

    lines_df = exports.load_exports(csv_dir, output, naming)
    valid_df = exports.select_parsed_calls(lines_df).filter(campaign.is_valid())
    fences_df = output.publish("fences", compute_fences(valid_df, SPEC.numeric))
    audit_tables = {
        **exports.build_profile_reports(lines_df),
        **exports.build_cleaning_results(valid_df, fences_df),
    }
    clean_df = output.publish_all(audit_tables)["clean_calls"]
    training_data.publish_train_test_sets(clean_df, output)
    data = Dataset.prepare(
        clean_df, SPEC, folds=FOLD_COUNT, store=partial(output.publish, "cells")
    )

    families = (LogisticModel, TreeModel, BoostedModel)
    evaluation_tasks = [
        partial(
            evaluate_model_family,
            family,
            data,
            output / family.family,
            family is LogisticModel,
        )
        for family in families
    ]
    scorecards = {
        family.family: scorecard_df.select("variant", "data_split", *METRIC_COLUMNS)
        for family, scorecard_df in zip(
            families, run_concurrently(spark, evaluation_tasks)
        )
    }
    return output.publish("scorecard", union_tagged("family", scorecards))


def evaluate_model_family(
    family: type[Model], data: Dataset, output: OutputFolder, with_plain: bool = False
) -> DataFrame:
    """Evaluate a model family and return each variant's hyperparameters and train/test metrics.

    Saves ``untuned_model``, ``tuned_model`` and, if ``with_plain`` is set, a ``plain_model`` fitted
    without oversampling. Writes ``search``, ``scorecard`` and the tuned model's reports. Its
    ``test_predictions`` are also registered as the temp view ``<family>_predictions``.
    """
    data.training.require_both_classes()
    variants = _fit_variants(family, data.training, output, with_plain)
    tuned_model, _ = variants["tuned"]
    publish_tasks = [
        partial(_publish_scorecard, variants, data, output),
        partial(_publish_reports, tuned_model, data, output),
    ]
    return run_concurrently(output.spark, publish_tasks)[0]


def _evaluate_on_history(
    family: type[Model], spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    data = campaign.history_dataset(spark, data_dir, folds=FOLD_COUNT)
    return evaluate_model_family(family, data, OutputFolder(spark, output_dir))


def _fit_variants(
    family: type[Model],
    training_set: TrainingSet,
    output: OutputFolder,
    with_plain: bool,
) -> Variants:
    """Fit and save the variants concurrently, or load those saved by an interrupted run."""
    spark = output.spark
    training_sets = {"untuned": training_set, "tuned": training_set}
    if with_plain:
        training_sets["plain"] = training_set.plain()

    def load_or_fit(variant: str) -> Model:
        model_name = f"{variant}_model"
        if output.is_finished(model_name):
            return load_model(spark, output.location(model_name))
        params = (
            _select_best_params(family, training_set, output)
            if variant == "tuned"
            else None
        )
        model = family.fit(training_sets[variant], params)
        output.save(model_name, partial(model.save, spark))
        return model

    models = run_concurrently(
        spark, [partial(load_or_fit, variant) for variant in training_sets]
    )
    return {
        variant: (model, training_sets[variant])
        for variant, model in zip(training_sets, models)
    }


def _select_best_params(
    family: type[Model], training_set: TrainingSet, output: OutputFolder
) -> Any:
    if not output.is_finished("search"):
        output.publish(
            "search", cross_validate(family, training_set).table(output.spark)
        )
    best_row = output.read("search").filter("is_best").first()
    return family.default_grid[best_row.point_no - 1]


def _publish_scorecard(
    variants: Variants, data: Dataset, output: OutputFolder
) -> DataFrame:
    if output.is_finished("scorecard"):
        return output.read("scorecard")
    params_by_variant = {
        variant: model.settings for variant, (model, _) in variants.items()
    }
    tuned_model, _ = variants["tuned"]
    params_df = settings_table(
        output.spark, "variant string", params_by_variant, tuned_model.default_grid
    )
    scorecard_df = judge_on_both_splits(variants, data.test_cells).join(
        params_df, "variant"
    )
    columns = ["variant", "data_split", *params_df.columns[1:], *METRIC_COLUMNS]
    return output.publish("scorecard", scorecard_df.select(*columns))


def _publish_reports(model: Model, data: Dataset, output: OutputFolder) -> None:
    """Publish the model's test predictions and its family-specific diagnostic reports."""
    spark = output.spark
    test_df = data.test_rows().drop("data_split", "fold")
    if not isinstance(model, LogisticModel) and not output.is_finished(
        "test_predictions"
    ):
        # Cleaning, splitting and tree scoring in one stage generates code too large for the JVM
        # to compile.
        test_df = materialize(test_df)
    predictions_df = output.publish("test_predictions", model.score(test_df))
    register_temp_view(predictions_df, f"{model.family}_predictions")
    if isinstance(model, LogisticModel):
        reports = {
            "roc_curve": curves.roc_curve(predictions_df),
            "coefficients": explain.coefficient_table(spark, model),
            "confusion_by_contact": metrics.compute_confusion_matrix(
                predictions_df, ["contact", SPEC.outcome]
            ),
        }
    else:
        reports = {"importances": explain.column_importances(spark, model)}
    if isinstance(model, TreeModel):
        reports["nodes"] = explain.node_table(spark, model)
        reports["confusion_by_campaign"] = metrics.compute_confusion_matrix(
            predictions_df, ["campaign"]
        )
    output.publish_all(reports)
