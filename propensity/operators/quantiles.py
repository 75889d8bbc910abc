"""Quantiles without interpolation: the k-th q-quantile is the value at rank ``ceil(k * n / q)``.

Spark's exact percentile functions collect all distinct values of a group in one task. These
operators compute the same results from counts per range bucket. Nulls and NaN are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    explode,
    flatten,
    isnull,
    lit,
    nvl2,
    sort_array,
    when,
)

from propensity.functions.arithmetic import floor_ratio
from propensity.functions.columns import nan_as_null
from propensity.operators.joins import join_null_safe
from propensity.operators.ordered import (
    RANGE_COLUMN,
    RangeBuckets,
    compute_range_subtotals,
    with_running_totals,
    cumulative_window,
    full_partition_window,
)
from propensity.operators.reshape import deduplicate_with_weights, unpivot, row_weight
from propensity.operators.sketches import sketch_weighted_values
from propensity.runtime import materialize

RANK_ERROR = 0.0001


class QuantileCuts(NamedTuple):
    """A column's value count and interior quantiles (excluding the minimum and maximum)."""

    value_count: int
    points: Sequence[float]


def unpivot_numeric(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Unpivot numeric columns into ``by``, ``column_name``, ``value`` and ``weight``.

    Missing values are kept with weight 0, so that an all-null column is still reported.
    """
    weighted_df = df.withColumn("_weight", row_weight(weight))
    long_df = unpivot(
        weighted_df, {name: nan_as_null(df, name) for name in columns}, [*by, "_weight"]
    )
    if not by:
        column_names = explode(lit(list(columns))).alias("column_name")
        placeholders_df = df.sparkSession.range(1, numPartitions=1).select(column_names)
        long_df = long_df.unionByName(placeholders_df, allowMissingColumns=True)
    effective_weight = nvl2("value", "_weight", lit(0)).alias("weight")
    return long_df.select(*by, "column_name", "value", effective_weight)


def exact_quantiles(df: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Compute the exact quantiles that divide each group into ``parts`` equal-weight intervals.

    ``df`` has the columns ``by``, ``value`` and ``weight``. The result has ``by``,
    ``value_count`` and ``quantiles``, an array of ``parts + 1`` values from the minimum to the
    maximum, which is empty for an all-null group.
    """
    buckets = RangeBuckets.of(df, "value")
    if buckets.cuts is None:
        ranked_df = with_running_totals(
            deduplicate_with_weights(df, [*by, "value"], "weight"),
            buckets,
            by,
            ["weight"],
        )
    else:
        ranked_df = _rank_near_quantiles(buckets.assign(df), by, parts)
    return _select_quantiles(ranked_df, by, parts)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``exact_quantiles`` for several columns, with a row per group and ``column_name``."""
    return exact_quantiles(
        unpivot_numeric(df, columns, by), [*by, "column_name"], parts
    )


def fit_quantile_cuts(
    df: DataFrame, columns: Sequence[str], parts: int, weight: str | None = None
) -> dict[str, QuantileCuts]:
    """Collect each column's exact interior quantiles for use as literals in later query plans."""
    long_df = unpivot_numeric(df, columns, weight=weight)
    quantile_rows = exact_quantiles(long_df, ["column_name"], parts).collect()
    cuts = {
        row.column_name: QuantileCuts(row.value_count, row.quantiles[1:-1])
        for row in quantile_rows
    }
    return {name: cuts[name] for name in columns}


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    parts: int,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Approximate ``exact_quantiles`` of an unweighted column in one pass, shuffling only sketches.

    Every quantile is an observed value within ``rank_error * n`` ranks of the exact quantile.
    """
    # The window runs over a bounded number of sketch points per group, not the full table.
    ranked_df = sketch_weighted_values(
        df, col(value_col), by, round(2 / rank_error)
    ).withColumns(
        {
            "weight_through": F.sum("weight").over(cumulative_window(by, "value")),
            "weight_total": F.sum("weight").over(full_partition_window(by, "value")),
        }
    )
    return _select_quantiles(ranked_df, by, parts)


def approx_column_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute ``approx_quantiles`` for several columns, with a row per ``column_name``."""
    long_df = unpivot_numeric(df, columns)
    return approx_quantiles(long_df, "value", ["column_name"], parts, rank_error)


def _select_quantiles(ranked_df: DataFrame, by: Sequence[str], parts: int) -> DataFrame:
    """Derive each group's ``value_count`` and ``quantiles`` from cumulative weights."""
    cumulative_weight = col("weight_through")
    quantile_count = _count_quantiles_between(
        cumulative_weight - col("weight"), cumulative_weight, parts
    )
    quantile_values = when(
        quantile_count > 0, array_repeat("value", quantile_count.cast("int"))
    )
    return (
        ranked_df.filter((quantile_count > 0) | isnull("value"))
        .groupBy(*by)
        .agg(
            F.max("weight_total").alias("value_count"),
            sort_array(flatten(collect_list(quantile_values))).alias("quantiles"),
        )
    )


def _rank_near_quantiles(
    bucketed_df: DataFrame, by: Sequence[str], parts: int
) -> DataFrame:
    """Compute running totals only for the range buckets that contain a quantile.

    Aggregating by value barely reduces high-cardinality data. Aggregating by bucket does, and
    it identifies the few buckets that need to be shuffled and sorted.
    """
    weight_before = col("weight_before")
    contains_quantile = (
        _count_quantiles_between(weight_before, weight_before + col("weight"), parts)
        > 0
    )
    target_buckets_df = compute_range_subtotals(bucketed_df, by, ["weight"]).filter(
        contains_quantile | isnull(RANGE_COLUMN)
    )
    candidates_df = join_null_safe(
        bucketed_df, materialize(target_buckets_df.drop("weight")), [*by, RANGE_COLUMN]
    )
    counts_df = deduplicate_with_weights(
        candidates_df,
        [*by, RANGE_COLUMN, "weight_before", "weight_total", "value"],
        "weight",
    )
    bucket_running_total = F.sum("weight").over(
        cumulative_window([*by, RANGE_COLUMN], "value")
    )
    return counts_df.withColumn("weight_through", weight_before + bucket_running_total)


def _count_quantiles_between(
    lower_rank: Column, upper_rank: Column, parts: int
) -> Column:
    """Count the quantiles whose rank is in ``(lower_rank, upper_rank]``."""

    def count_up_to(rank: Column) -> Column:
        return when(
            rank > 0, floor_ratio(rank * parts, col("weight_total")) + 1
        ).otherwise(0)

    return count_up_to(upper_rank) - count_up_to(lower_rank)
