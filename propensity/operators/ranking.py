"""Top-N and latest-record selection per group, with map-side reduction before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
)

from propensity.functions.columns import nan_as_null
from propensity.operators.reshape import unpivot

BUCKETS_PER_RANK = 10


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``list_rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) Spark applies the
    limit in every task before the shuffle, so even a skewed group shuffles only ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("list_rank", rank).filter(col("list_rank") <= n)


def find_extremes(df: DataFrame, key: str, columns: Sequence[str], n: int) -> DataFrame:
    """Return the top and bottom ``n`` distinct records per column, breaking ties by ascending key.

    A first pass hashes the keys into buckets and computes each bucket's min and max. Buckets share
    no keys, so the ``n``-th largest max and ``n``-th smallest min are safe pruning thresholds.
    Only the rows that meet a threshold are deduplicated and sorted.
    """
    value = col("value")
    long_df = unpivot(df, {name: nan_as_null(df, name) for name in columns}, [key])
    non_null_df = long_df.filter(value.isNotNull())
    thresholds_df = (
        non_null_df.groupBy("column_name", pmod(F.hash(key), lit(BUCKETS_PER_RANK * n)))
        .agg(F.max(value).alias("high"), F.min(value).alias("low"))
        .groupBy("column_name")
        .agg(
            get(sort_array(collect_list("high"), asc=False), n - 1).alias("high"),
            get(sort_array(collect_list("low")), n - 1).alias("low"),
        )
    )
    is_high = value >= coalesce("high", value)
    is_low = value <= coalesce("low", value)
    directions = array_compact(array(when(is_high, "highest"), when(is_low, "lowest")))
    # The thresholds have one row per column, so they are safe to broadcast.
    candidates_df = (
        non_null_df.join(broadcast(thresholds_df), "column_name")
        .filter(is_high | is_low)
        .distinct()
    )
    exploded_df = candidates_df.withColumn("direction", explode(directions))
    desc_if_highest = when(col("direction") == "highest", value).desc()
    group_cols = ["column_name", "direction"]
    top_df = top_n_per_group(exploded_df, group_cols, [desc_if_highest, value, key], n)
    return top_df.select(*group_cols, "list_rank", key, value.alias("column_value"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by the ``order_by`` columns, with nulls sorting lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
