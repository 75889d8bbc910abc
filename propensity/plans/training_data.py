"""Jobs that build oversampled training sets, holdout test sets and folds from cleaned calls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from propensity.campaign import SPEC, read_table
from propensity.operators import sampling
from propensity.operators.sampling import ClassBalance, in_split
from propensity.plans.cleaning import remove_outliers
from propensity.sources.output import OutputFolder

__all__ = [
    "class_distribution",
    "class_rows",
    "kfold_assign",
    "oversample",
    "oversample_then_split",
    "prepare_training_data",
    "split_sizes",
    "train_test_split",
]


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure class imbalance after cleaning."""
    return sampling.class_distribution(remove_outliers(spark, data_dir), SPEC.outcome)


def class_rows(
    spark: SparkSession, data_dir: str, outcome: str = SPEC.positive
) -> DataFrame:
    """Return the cleaned calls of one class, by default the positive class (customer accepted)."""
    return remove_outliers(spark, data_dir).filter(col(SPEC.outcome) == outcome)


def oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the cleaned, labelled calls by oversampling the minority class."""
    return sampling.oversample(remove_outliers(spark, data_dir), SPEC)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each call to a deterministic 70/30 train/test split, reproducible across engines."""
    calls_df = read_table(spark, data_dir, "bank_calls")
    return calls_df.select(
        SPEC.key, SPEC.outcome, sampling.assign_split(SPEC.key).alias("data_split")
    )


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and class balance of each split before and after oversampling."""
    return _compute_class_sizes(remove_outliers(spark, data_dir))


def prepare_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the history, split it 70/30 by call, and oversample the training set.

    Writes ``training_set``, ``test_set`` and their sizes per class in ``split_sizes``.
    """
    return publish_train_test_sets(
        remove_outliers(spark, data_dir), OutputFolder(spark, output_dir)
    )


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign training rows to five deterministic folds, keeping a call's duplicates in one fold."""
    # Assign folds before oversampling so the hash is computed only once per input row.
    clean_df = remove_outliers(spark, data_dir).withColumn(
        "fold", sampling.assign_fold(SPEC.key)
    )
    train_df, _ = sampling.split_then_oversample(clean_df, SPEC)
    return train_df.select(SPEC.key, SPEC.outcome, "fold")


def oversample_then_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample before a random row-level split to show which calls leak across train and test."""
    calls_df = remove_outliers(spark, data_dir).select(SPEC.key, SPEC.outcome)
    split_df = sampling.oversample_then_split(calls_df, SPEC)
    return sampling.compute_split_overlap(split_df, [SPEC.key, SPEC.outcome])


def publish_train_test_sets(clean_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the training set, test set and split size report, and return the union of both sets."""
    split_row_count = F.sum("rows_after").over(Window.partitionBy("data_split"))
    sizes_df = output.publish(
        "split_sizes",
        _compute_class_sizes(clean_df).withColumn("set_rows", split_row_count),
    )
    class_counts = (
        sizes_df.filter(in_split("train")).select(SPEC.label(), "rows_before").collect()
    )
    train_df, test_df = sampling.split_then_oversample(
        clean_df, SPEC, ClassBalance(dict(class_counts))
    )
    published = output.publish_all({"training_set": train_df, "test_set": test_df})
    return published["training_set"].unionByName(published["test_set"])


def _compute_class_sizes(clean_df: DataFrame) -> DataFrame:
    return sampling.split_sizes(clean_df, SPEC).withColumnRenamed(
        "key_count", "call_count"
    )
