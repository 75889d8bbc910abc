"""Per-column distribution drift between two tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, try_divide, when

from propensity.functions.columns import column, nan_as_null
from propensity.operators.joins import with_group_totals
from propensity.operators.ordered import RangeBuckets, with_running_totals
from propensity.operators.reshape import unpivot
from propensity.sources.tables import create_dataframe

COUNT_COLUMNS = ("old_values", "new_values")


def compute_distribution_shift(
    old_df: DataFrame,
    new_df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """Return each column's non-null counts (``old_values``, ``new_values``) and exact ``distance``.

    The distance ranges from 0 to 1: total variation for categorical columns, Kolmogorov-Smirnov
    for numeric columns. It is null if either side has no values.
    """
    columns = [*categorical_cols, *numeric_cols]
    combined_df = old_df.select(
        *map(column, columns), lit(False).alias("_new")
    ).unionByName(new_df.select(*map(column, columns), lit(True).alias("_new")))
    diffs = create_dataframe(
        old_df.sparkSession,
        [(name, 0, 0, None) for name in columns],
        "column_name string, old_values bigint, new_values bigint, distance double",
    )
    if categorical_cols:
        diffs = diffs.unionByName(
            _compute_proportion_diffs(combined_df, categorical_cols).select(
                *diffs.columns
            )
        )
    if numeric_cols:
        diffs = diffs.unionByName(
            _compute_cdf_diffs(combined_df, numeric_cols).select(*diffs.columns)
        )
    is_numeric = col("column_name").isin(list(numeric_cols))
    # Cap at 1, since rounding error across many differences could push the result just above it.
    total_variation = when(F.sum("distance") > 2, 1.0).otherwise(F.sum("distance") / 2)
    return diffs.groupBy("column_name").agg(
        *[F.sum(count_col).alias(count_col) for count_col in COUNT_COLUMNS],
        when(is_numeric, F.max("distance"))
        .otherwise(total_variation)
        .alias("distance"),
    )


def _compute_proportion_diffs(
    combined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    long_df = unpivot(
        combined_df, {name: column(name).cast("string") for name in columns}, ["_new"]
    )
    counts = with_group_totals(
        _count_old_and_new_values(long_df), ["column_name"], COUNT_COLUMNS
    )
    return counts.withColumn("distance", _abs_proportion_diff(""))


def _compute_cdf_diffs(combined_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = unpivot(
        combined_df,
        {name: nan_as_null(combined_df, name) for name in columns},
        ["_new"],
    )
    buckets = RangeBuckets.of(long_df, "value")
    totals = with_running_totals(
        _count_old_and_new_values(long_df), buckets, ["column_name"], COUNT_COLUMNS
    )
    return totals.withColumn("distance", _abs_proportion_diff("_through"))


def _count_old_and_new_values(long_df: DataFrame) -> DataFrame:
    is_new = col("_new")
    return (
        long_df.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            count_if(~is_new).alias("old_values"), count_if(is_new).alias("new_values")
        )
    )


def _abs_proportion_diff(suffix: str) -> Column:
    old_share, new_share = (
        try_divide(f"{name}{suffix}", f"{name}_total") for name in COUNT_COLUMNS
    )
    return F.abs(old_share - new_share)
