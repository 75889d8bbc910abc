"""Train/test splits, cross-validation folds and class balancing by oversampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from propensity.functions.arithmetic import floor_ratio
from propensity.functions.columns import column
from propensity.functions.hashing import portable_hash
from propensity.runtime import get_shuffle_partitions
from propensity.spec import FeatureSpec

# The default seed, training fraction and number of cross-validation folds.
SEED = 42
TRAIN_FRACTION = 0.7
FOLD_COUNT = 5

SPLITS = ("train", "test")
SPLIT_RESOLUTION = 10_000
FIRST_CHUNK_SIZE = 32
COPIES_PER_CHUNK = 10_000


def assign_split(
    key: str, train_fraction: float = TRAIN_FRACTION, seed: int = SEED
) -> Column:
    """Assign ``train`` or ``test`` by hashing the key.

    Rows with the same key share a split, which is stable when rows are added, removed or reordered.
    """
    return _split_for_bucket(
        portable_hash(column(key), str(seed)) % SPLIT_RESOLUTION, train_fraction
    )


def assign_fold(key: str, num_folds: int = FOLD_COUNT, seed: int = SEED) -> Column:
    """Assign a zero-based cross-validation fold by hashing the key, independently of the split."""
    return (portable_hash(column(key), f"fold{seed}") % num_folds).cast("int")


def in_split(name: str) -> Column:
    return col("data_split") == name


def split_usable_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Keep the rows that have a label and all inputs, and prepend a ``data_split`` column."""
    usable_df = df.filter(spec.has_label() & spec.has_inputs())
    return usable_df.select(assign_split(spec.key).alias("data_split"), "*")


def replicate(df: DataFrame, num_copies: int) -> DataFrame:
    """Replicate each row so that it appears ``num_copies`` times in total."""
    return _replicate_with_index(df, lit(num_copies)).drop("_copy")


@dataclass(frozen=True)
class ClassBalance:
    """Row counts per label (0.0 and 1.0), used to balance the classes by oversampling.

    Each minority row appears ``floor(majority / minority)`` times in total, so the minority class
    ends up above half the majority's size and never exceeds it. Oversampling is deterministic.
    """

    rows: Mapping[float, int]

    @classmethod
    def measure(cls, df: DataFrame, spec: FeatureSpec) -> ClassBalance:
        return cls(
            dict(df.filter(spec.has_label()).groupBy(spec.label()).count().collect())
        )

    @property
    def has_both_classes(self) -> bool:
        return len(self.rows) == 2

    def repeats(self, label: float) -> int:
        """Return how many times a row of this class appears after oversampling."""
        return max(self.rows.values()) // self.rows[label] if label in self.rows else 1

    def oversample(self, df: DataFrame, label: Column) -> DataFrame:
        """Oversample the minority class. Rows with a null ``label`` appear once."""
        minority_label = max((0.0, 1.0), key=self.repeats)
        num_copies = when(
            label.eqNullSafe(minority_label), self.repeats(minority_label)
        ).otherwise(1)
        return _replicate_with_index(df, num_copies).drop("_copy")

    def oversample_training(self, df: DataFrame, spec: FeatureSpec) -> DataFrame:
        """Oversample the minority class in the training set, leaving the test set unchanged."""
        return self.oversample(df, when(in_split("train"), spec.label()))


def oversample(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Return the labelled rows with the minority class oversampled by an integer factor."""
    return ClassBalance.measure(df, spec).oversample(
        df.filter(spec.has_label()), spec.label()
    )


def oversample_then_split(
    df: DataFrame,
    spec: FeatureSpec,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Oversample, then assign every row, including each copy, to a ``data_split`` independently.

    Identical rows are counted and their copies indexed. The split is a hash of the seed, the row
    and the copy index, so it does not depend on partitioning, row order or retries.
    """
    balance = ClassBalance.measure(df, spec)
    repeats = when(spec.label() == 1.0, balance.repeats(1.0)).otherwise(
        balance.repeats(0.0)
    )
    input_cols = [column(name) for name in df.columns]
    counts_df = (
        df.filter(spec.has_label()).groupBy(*input_cols).agg(count("*").alias("_rows"))
    )
    bucket = pmod(xxhash64(lit(seed), *input_cols, "_copy"), SPLIT_RESOLUTION)
    replicated_df = _replicate_with_index(counts_df, col("_rows") * repeats)
    return replicated_df.select(
        *input_cols, _split_for_bucket(bucket, train_fraction).alias("data_split")
    )


def split_then_oversample(
    df: DataFrame, spec: FeatureSpec, balance: ClassBalance | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return training and test sets with disjoint keys, oversampling only the training set.

    Pass the training set's ``balance``, if known, to avoid an extra pass to compute it.
    """
    split_df = split_usable_rows(df, spec)
    train_df, test_df = (
        split_df.filter(in_split(s)).withColumn("data_split", lit(s)) for s in SPLITS
    )
    return (balance or ClassBalance.measure(train_df, spec)).oversample(
        train_df, spec.label()
    ), test_df


def split_sizes(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count distinct keys, and rows before and after oversampling, per split and class.

    The counts describe the output of ``split_then_oversample``.
    """
    sizes_df = (
        split_usable_rows(df, spec)
        .groupBy("data_split", spec.outcome)
        .agg(
            count_distinct(spec.key).alias("key_count"), count("*").alias("rows_before")
        )
    )
    rows_before = col("rows_before")
    majority_count = F.max(rows_before).over(Window.partitionBy("data_split"))
    repeats = when(
        in_split("train"), floor_ratio(majority_count, rows_before)
    ).otherwise(1)
    return sizes_df.withColumn("rows_after", rows_before * repeats)


def compute_split_overlap(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each key's rows per ``data_split``, flagging keys found in both sets as ``in_both``."""
    train_count, test_count = (count_if(in_split(name)) for name in SPLITS)
    return df.groupBy(*by).agg(
        count("*").alias("total_rows"),
        train_count.alias("train_rows"),
        test_count.alias("test_rows"),
        ((train_count > 0) & (test_count > 0)).alias("in_both"),
    )


def class_distribution(df: DataFrame, outcome_col: str) -> DataFrame:
    """Return each class's row count, imbalance ratio to the majority class, and rank by size."""
    counts_df = df.groupBy(outcome_col).agg(count("*").alias("row_count"))
    # The unpartitioned window runs over one row per class, not the full table.
    size_window = Window.orderBy(desc("row_count"), asc_nulls_last(outcome_col))
    majority_count = first("row_count").over(size_window)
    return counts_df.select(
        "*",
        floor_ratio(majority_count, col("row_count")).alias("imbalance_ratio"),
        row_number().over(size_window).alias("size_rank"),
    )


def _split_for_bucket(bucket: Column, train_fraction: float) -> Column:
    return when(bucket < round(train_fraction * SPLIT_RESOLUTION), "train").otherwise(
        "test"
    )


def _replicate_with_index(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row ``num_copies`` times, with a zero-based index in ``_copy``.

    A small first chunk is exploded without a shuffle. The remaining chunks are repartitioned and
    then exploded; Spark prunes that branch when constant folding shows that it is empty.
    """
    num_copies = num_copies.cast("long")

    def explode_chunks(
        chunks_df: DataFrame, start: Column, chunk_size: int
    ) -> DataFrame:
        copy_indices = sequence(start, least(start + chunk_size, num_copies) - 1)
        return chunks_df.withColumn("_copy", explode(copy_indices))

    last_index = greatest(num_copies - 1, lit(FIRST_CHUNK_SIZE))
    chunk_starts = sequence(lit(FIRST_CHUNK_SIZE), last_index, lit(COPIES_PER_CHUNK))
    chunks_df = df.filter(num_copies > FIRST_CHUNK_SIZE).withColumn(
        "_start", explode(chunk_starts)
    )
    repartitioned_df = chunks_df.repartition(get_shuffle_partitions(df.sparkSession))
    first_chunk_df = explode_chunks(df.filter(num_copies > 0), lit(0), FIRST_CHUNK_SIZE)
    return first_chunk_df.unionByName(
        explode_chunks(repartitioned_df, col("_start"), COPIES_PER_CHUNK).drop("_start")
    )
