"""Compare multiple fitted models, or one model's boosting stages, in a single evaluation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from propensity.models.base import Model
from propensity.models.dataset import Dataset, TrainingSet
from propensity.models.logistic import LogisticSettings, fit_models, score_models
from propensity.models.trees import BoostedModel
from propensity.operators.metrics import evaluate
from propensity.operators.reshape import union_tagged
from propensity.operators.sampling import SPLITS
from propensity.runtime import materialize
from propensity.sources.tables import create_dataframe

# Maps each variant name to its fitted model and training set.
Variants = Mapping[str, tuple[Model, TrainingSet]]


def judge_on_both_splits(variants: Variants, test_df: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``auc`` and ``accuracy`` per ``variant`` and ``data_split``.

    Each model is evaluated on its own training set and on a shared test set.
    """
    shared_test_df = _filter_known_categories(variants, test_df)
    eval_dfs = {
        name: training.cells().unionByName(shared_test_df)
        for name, (_, training) in variants.items()
    }
    metrics = _compute_metrics(variants, eval_dfs)
    rows = [
        (name, split, *metrics.get((name, split), (0, None, None)))
        for name in variants
        for split in SPLITS
    ]
    schema = "variant string, data_split string, row_count bigint, auc double, accuracy double"
    return create_dataframe(test_df.sparkSession, rows, schema)


def evaluate_on_test(variants: Variants, test_df: DataFrame) -> DataFrame:
    """Return one row of metrics per ``variant``, using test rows that every model can encode."""
    metrics = _compute_metrics(
        variants, dict.fromkeys(variants, _filter_known_categories(variants, test_df))
    )
    rows = [
        (name, training.row_count, *metrics.get((name, "test"), (0, None, None)))
        for name, (_, training) in variants.items()
    ]
    schema = "variant string, train_rows bigint, test_rows bigint, auc double, accuracy double"
    return create_dataframe(test_df.sparkSession, rows, schema)


def learning_curve(model: BoostedModel, data: Dataset) -> DataFrame:
    """Compute ``row_count``, ``log_loss`` and ``auc`` for both splits at each ``tree_count``."""
    stages = {count: count for count in range(1, model.settings.tree_count + 1)}
    eval_df = data.training.cells().unionByName(data.known_test_cells())
    vectors = model.bins.vectors(eval_df, model.encoding, keep=["data_split"])
    scored_df = materialize(model.score_stages(vectors, stages, "tree_count"))
    metrics_df = evaluate(scored_df, ["tree_count", "data_split"], "weight")
    metrics = {
        (row.tree_count, row.data_split): (row.row_count, row.log_loss, row.auc)
        for row in metrics_df.collect()
    }
    rows = [
        (count, split, *metrics.get((count, split), (0, None, None)))
        for count in stages
        for split in SPLITS
    ]
    schema = "tree_count int, data_split string, row_count bigint, log_loss double, auc double"
    return create_dataframe(eval_df.sparkSession, rows, schema)


def ablation(data: Dataset, settings: LogisticSettings) -> DataFrame:
    """Compute the logistic model's test AUC with all features and with each one ``left_out``."""
    training_sets = [
        data.training,
        *map(data.training.without_column, data.spec.inputs),
    ]
    models = fit_models([(training, settings) for training in training_sets])
    scored_df = score_models(data.known_test_cells(), models, "model_no")
    aucs = dict(
        evaluate(scored_df, ["model_no"], "weight").select("model_no", "auc").collect()
    )
    rows = []
    for model_no, (left_out, model) in enumerate(
        zip(["none", *data.spec.inputs], models)
    ):
        auc = aucs.get(model_no)
        auc_drop = None if auc is None else aucs[0] - auc
        rows.append((left_out, len(model.coefficients), auc, auc_drop))
    schema = "left_out string, slot_count int, auc double, auc_drop double"
    return create_dataframe(scored_df.sparkSession, rows, schema)


def _filter_known_categories(variants: Variants, df: DataFrame) -> DataFrame:
    for model, _ in variants.values():
        df = df.filter(model.encoding.knows())
    return df


def _compute_metrics(
    variants: Variants, eval_dfs: Mapping[str, DataFrame]
) -> dict[tuple[str, str], tuple]:
    """Compute row count, AUC and accuracy on each variant's data, keyed by (variant, split)."""
    scored_dfs = {
        name: model.score_cells(eval_dfs[name], ["data_split"])
        for name, (model, _) in variants.items()
    }
    keys = ["variant", "data_split"]
    # Evaluation reads its input twice, so materialize the scores to avoid recomputing them.
    metrics_df = evaluate(
        materialize(union_tagged("variant", scored_dfs)), keys, "weight"
    )
    return {
        (row.variant, row.data_split): (row.row_count, row.auc, row.accuracy)
        for row in metrics_df.collect()
    }
