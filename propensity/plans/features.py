"""Jobs that encode model features and detect unseen categories and drift in open calls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from propensity.campaign import (
    MODELLING_COLUMNS,
    SPEC,
    history_dataset,
    read_table,
    valid_calls,
)
from propensity.models import explain
from propensity.operators import drift, encoding, sampling
from propensity.plans.cleaning import remove_outliers
from propensity.sources.output import OutputFolder

__all__ = [
    "category_index",
    "encode_features",
    "feature_shift",
    "feature_slots",
    "string_index",
    "unseen_categories",
]


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of each categorical feature and the outcome by training set frequency."""
    training, _ = sampling.split_then_oversample(remove_outliers(spark, data_dir), SPEC)
    return encoding.category_index(training, [*SPEC.categorical, SPEC.outcome])


def string_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and test sets with indexed categories, for tools that expect codes."""
    training, test = sampling.split_then_oversample(
        remove_outliers(spark, data_dir), SPEC
    )
    index = encoding.category_index(training, SPEC.categorical)
    indexed = encoding.with_category_indexes(
        training.unionByName(test), index, SPEC.categorical
    )
    index_columns = [f"{name}_index" for name in SPEC.categorical]
    label = SPEC.label().alias("label")
    return indexed.select("data_split", SPEC.key, *index_columns, *SPEC.numeric, label)


def feature_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feature vector slot to its input column and category."""
    fitted_encoding = history_dataset(spark, data_dir, store=None).training.encoding
    return explain.slot_table(spark, fitted_encoding)


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoding on the training set and encode both splits as labelled feature vectors.

    Saves the ``encoding`` for reuse on other tables, and writes test rows with categories unseen
    in training to ``set_aside``.
    """
    output = OutputFolder(spark, output_dir)
    data = history_dataset(spark, data_dir, store=None)
    fitted_encoding = data.training.encoding
    output.save("encoding", partial(fitted_encoding.save, spark))
    output.publish(
        "set_aside",
        data.rows.filter(~fitted_encoding.knows()).select(*MODELLING_COLUMNS),
    )
    return fitted_encoding.encode(data.repeated_rows()).select(
        "data_split", SPEC.key, "label", "features"
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the category values in open calls that the fitted encoding cannot handle."""
    usable = sampling.split_usable_rows(remove_outliers(spark, data_dir), SPEC)
    training = usable.filter(sampling.in_split("train"))
    open_calls = read_table(spark, data_dir, "open_calls")
    unseen = encoding.unseen_categories(
        open_calls, training, SPEC.categorical, SPEC.key
    )
    return unseen.withColumnRenamed("key_count", "call_count")


def feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution shift between valid historical and open calls."""
    history = valid_calls(spark, data_dir)
    open_calls = valid_calls(spark, data_dir, "open_calls")
    shift = drift.compute_distribution_shift(
        history, open_calls, SPEC.categorical, SPEC.numeric
    )
    return shift.withColumnsRenamed(
        {"old_values": "history_values", "new_values": "open_values"}
    )
