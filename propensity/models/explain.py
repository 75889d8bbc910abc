"""Export fitted models as small tables for inspection and for scoring in other systems.

Every value is labelled with its feature vector slot. A categorical column spans several slots, so
the index of a coefficient or importance is not the index of an input column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, sort_array, struct

from propensity.models.dataset import TrainingSet
from propensity.models.logistic import LogisticModel
from propensity.models.trees import StagedModel, TreeModel
from propensity.operators.encoding import Encoding
from propensity.operators.metrics import DECISION_THRESHOLD
from propensity.sources.tables import create_dataframe

SLOT_SCHEMA = "slot int, column_name string, category string"


def slot_table(spark: SparkSession, encoding: Encoding) -> DataFrame:
    """Return the input column and category for each feature vector slot."""
    rows = [(index, *slot) for index, slot in enumerate(encoding.layout.slots)]
    return create_dataframe(spark, rows, SLOT_SCHEMA)


def coefficient_table(spark: SparkSession, model: LogisticModel) -> DataFrame:
    """Return the coefficients by descending signed value, then the intercept as slot -1."""
    slots = model.encoding.layout.slots
    rows = [
        (index, *slots[index], model.coefficients[index], rank)
        for rank, index in enumerate(_argsort_descending(model.coefficients), start=1)
    ]
    rows.append((-1, "intercept", None, model.intercept, None))
    return create_dataframe(
        spark, rows, f"{SLOT_SCHEMA}, coefficient double, coefficient_rank int"
    )


def feature_contributions(
    df: DataFrame, model: LogisticModel, training: TrainingSet
) -> DataFrame:
    """Explode each row the model can encode into one row per input feature, without a shuffle.

    ``contribution`` is the feature's effect on the log odds minus its mean effect over the
    training set. A row's contributions plus ``base_log_odds`` sum to its log odds.
    ``reason_rank`` ranks them by descending magnitude, breaking ties by ``column_name``.
    """
    effects = {name: model.effect_of(name) for name in training.spec.inputs}
    weight = col("weight")
    mean_exprs = [F.sum(effect * weight) / F.sum(weight) for effect in effects.values()]
    mean_effects = dict(zip(effects, training.cells().agg(*mean_exprs).first()))
    entries = [
        struct(
            (-F.abs(effect - mean_effects[name])).alias("order"),
            lit(name).alias("column_name"),
            (effect - mean_effects[name]).alias("contribution"),
        )
        for name, effect in effects.items()
    ]
    ranked_df = df.select(
        "*", posexplode(sort_array(array(entries))).alias("_at", "_reason")
    )
    return ranked_df.withColumns(
        {
            "column_name": col("_reason.column_name"),
            "contribution": col("_reason.contribution"),
            "reason_rank": col("_at") + 1,
            "base_log_odds": lit(model.intercept + sum(mean_effects.values())),
        }
    ).drop("_at", "_reason")


def slot_importances(spark: SparkSession, model: StagedModel) -> DataFrame:
    """Return each slot's importance as a fraction of the total split gain."""
    slots = model.encoding.layout.slots
    rows = [
        (index, *slots[index], value) for index, value in enumerate(model.importances())
    ]
    return create_dataframe(spark, rows, f"{SLOT_SCHEMA}, importance double")


def column_importances(spark: SparkSession, model: StagedModel) -> DataFrame:
    """Sum slot importances per input column and rank them descending, breaking ties by name."""
    encoding = model.encoding
    importances_by_column = {
        name: [] for name in sorted([*encoding.categories, *encoding.numeric])
    }
    for slot, importance in zip(encoding.layout.slots, model.importances()):
        importances_by_column[slot.column_name].append(importance)
    totals = [
        (name, len(vals), sum(vals, 0.0))
        for name, vals in importances_by_column.items()
    ]
    order = _argsort_descending([total for _, _, total in totals])
    rows = [
        (model.family, *totals[index], rank)
        for rank, index in enumerate(order, start=1)
    ]
    return create_dataframe(
        spark,
        rows,
        "family string, column_name string, slot_count int, importance double, importance_rank int",
    )


def node_table(spark: SparkSession, model: TreeModel) -> DataFrame:
    """Return one row per tree node, with thresholds in the units of the input columns."""
    slots = model.encoding.layout.slots
    rows = [
        (
            node.node_id,
            node.depth,
            node.slot,
            *((None, None) if node.slot is None else slots[node.slot]),
            node.threshold,
            node.row_count,
            node.yes_rows,
            node.impurity,
            float(node.yes_share > DECISION_THRESHOLD),
        )
        for _, node in sorted(model.nodes.items())
    ]
    return create_dataframe(
        spark,
        rows,
        f"node_id int, depth int, {SLOT_SCHEMA}, threshold double, row_count bigint, "
        "yes_rows bigint, impurity double, prediction double",
    )


def _argsort_descending(values: Sequence[float]) -> list[int]:
    """Return the indexes that sort ``values`` in descending order. The sort is stable."""
    return sorted(range(len(values)), key=lambda index: -values[index])
