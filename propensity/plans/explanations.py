"""Explainability reports for the untuned models trained on the call history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from propensity.campaign import history_dataset
from propensity.models import BoostedModel, LogisticModel, TreeModel, explain
from propensity.runtime import run_concurrently

__all__ = [
    "boosted_importances",
    "column_importances",
    "logistic_coefficients",
    "tree_importances",
    "tree_nodes",
]


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the logistic model's named coefficients, largest first, with its intercept."""
    model = LogisticModel.fit(history_dataset(spark, data_dir).training)
    return explain.coefficient_table(spark, model)


def tree_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree's feature importance for each feature vector slot."""
    model = TreeModel.fit(history_dataset(spark, data_dir).training)
    return explain.slot_importances(spark, model)


def boosted_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted model's feature importance for each feature vector slot."""
    model = BoostedModel.fit(history_dataset(spark, data_dir).training)
    return explain.slot_importances(spark, model)


def column_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the input columns by feature importance for the decision tree and boosted models."""
    training = history_dataset(spark, data_dir).training
    fit_tasks = [
        partial(model_cls.fit, training) for model_cls in (TreeModel, BoostedModel)
    ]
    tree_df, boosted_df = (
        explain.column_importances(spark, model)
        for model in run_concurrently(spark, fit_tasks)
    )
    return tree_df.unionByName(boosted_df)


def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision tree as a human-readable node table that other systems can score with."""
    model = TreeModel.fit(history_dataset(spark, data_dir).training)
    return explain.node_table(spark, model)
