"""Running totals ordered by a numeric column, for groups of any size.

An ordered window sorts each group in a single task. To avoid that, values are first split into
range buckets. Each bucket of each group is sorted independently, and only the per-bucket subtotals
are combined in one task. Bucket boundaries are constants in the query plan, so assignment is
deterministic across task retries. They affect load balance only, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    desc_nulls_first,
    first,
    isnull,
    lit,
    percentile,
    shiftright,
)
from pyspark.sql.types import ByteType, IntegerType, ShortType

from propensity.functions.columns import literal_array
from propensity.operators.sketches import sketch_weighted_values
from propensity.runtime import get_shuffle_partitions

RANGE_COLUMN = "_range"
RANGES_PER_TASK = 4
MAX_RANGES = 20_000


@dataclass(frozen=True)
class RangeBuckets:
    """Contiguous range buckets over a numeric column, numbered in ascending order.

    Integers of up to 32 bits need no cut points: their upper 16 bits give at most 65,536 buckets
    of at most 65,536 distinct values. Other types are split at approximate quantiles, which adapt
    to tightly clustered data. Equal values share a bucket, so pre-aggregate them to avoid skew.
    """

    column: str
    cuts: tuple[float, ...] | None = None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> RangeBuckets:
        """Fit buckets to ``df``. Sketching scans the column once and shuffles no input rows."""
        if isinstance(df.schema[column].dataType, (ByteType, ShortType, IntegerType)):
            return cls(column)
        num_buckets = min(
            RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_RANGES
        )
        quantile_levels = literal_array(
            [index / num_buckets for index in range(1, num_buckets)], "double"
        )
        sketch_df = sketch_weighted_values(df, col(column), [], 4 * num_buckets)
        [quantiles] = sketch_df.agg(
            percentile("value", quantile_levels, col("weight"))
        ).first()
        cuts = sorted({cut for cut in quantiles or [] if math.isfinite(cut)})
        return cls(column, tuple(cuts or [0.0]))

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's bucket ID, which is null for a null value."""
        if self.cuts is None:
            return df.withColumn(RANGE_COLUMN, shiftright(self.column, 16))
        splits = [-math.inf, *self.cuts, math.inf]
        return Bucketizer(
            splits=splits, inputCol=self.column, outputCol=RANGE_COLUMN
        ).transform(df)


def cumulative_window(
    partition_cols: Sequence[str], *order_cols: Column | str
) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    frame = (Window.unboundedPreceding, Window.currentRow)
    return Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(*frame)


def full_partition_window(
    partition_cols: Sequence[str], *order_cols: Column | str
) -> WindowSpec:
    """Return an unbounded window. With the same ordering, it shares ``cumulative_window``'s sort."""
    return cumulative_window(partition_cols, *order_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def compute_range_subtotals(
    bucketed_df: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return each measure's sum, ``<measure>_before`` and ``<measure>_total`` by group and bucket."""
    subtotals = bucketed_df.groupBy(*group_cols, RANGE_COLUMN).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    order = _sort_order(RANGE_COLUMN, descending)
    running_window = cumulative_window(group_cols, order)
    group_window = full_partition_window(group_cols, order)
    return subtotals.select(
        "*",
        *[
            (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in measures],
    )


def with_running_totals(
    counts: DataFrame,
    buckets: RangeBuckets,
    group_cols: Sequence[str],
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive running total ``<measure>_through`` and group total ``<measure>_total``.

    ``counts`` has one row per group and value of ``buckets.column``; nulls sort first.
    Each bucket is prefixed with an offset row holding the sums of all preceding buckets.
    This takes one shuffle of ``counts`` and no join.
    """
    bucketed_df = buckets.assign(counts)
    offsets_df = compute_range_subtotals(
        bucketed_df, group_cols, measures, descending
    ).select(
        *group_cols,
        RANGE_COLUMN,
        lit(True).alias("_opening"),
        *[col(f"{name}_before").alias(name) for name in measures],
        *[f"{name}_total" for name in measures],
    )
    bucket_window = cumulative_window(
        [*group_cols, RANGE_COLUMN],
        desc("_opening"),
        _sort_order(buckets.column, descending),
    )
    totals = bucketed_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *counts.columns,
        "_opening",
        *[
            F.sum(name).over(bucket_window).alias(f"{name}_through")
            for name in measures
        ],
        *[
            first(f"{name}_total").over(bucket_window).alias(f"{name}_total")
            for name in measures
        ],
    )
    return totals.filter(isnull("_opening")).drop("_opening")


def _sort_order(name: str, descending: bool) -> Column:
    return desc_nulls_first(name) if descending else asc_nulls_first(name)
