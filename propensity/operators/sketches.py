"""Two-stage sketch aggregation that keeps one task per input split, for any number of splits.

A plain aggregate sends every task's sketch to a single reducer. Here the sketches are first merged
into a fixed number of partition buckets, and only one summary per bucket is passed downstream. Scan
tasks stay short and cheap to retry, and no input rows are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
)

from propensity.functions.columns import column, literal_array

PARTITION_BUCKETS = 64
# Counters per potential frequent key. Keeps the count error below 10% of the frequency threshold.
COUNTERS_PER_SHARE = 32


def group_by_partition_bucket(df: DataFrame, by: Sequence[str] = ()) -> GroupedData:
    """Group ``df`` by the ``by`` columns and a bucket derived from the partition ID."""
    return df.withColumn("_lane", spark_partition_id() % PARTITION_BUCKETS).groupBy(
        *by, "_lane"
    )


def sketch_weighted_values(
    df: DataFrame, value: Column, by: Sequence[str], points: int
) -> DataFrame:
    """Summarize ``value`` as at most ``points`` weighted values per group and partition bucket.

    The result has ``by``, ``value`` (a double) and ``weight``. It contains only observed values,
    including the minimum. A group's weights sum to its value count ``n``, and a rank in the sketch
    is within ``2 * n / points`` of the true rank. Nulls are ignored; an all-null bucket yields one
    row with a null value and weight 0.
    """
    percentiles = literal_array(
        [point / points for point in range(1, points + 1)], "double"
    )
    sketch = percentile_approx(value.cast("double"), percentiles, points)
    per_bucket_df = group_by_partition_bucket(df, by).agg(
        count(value).alias("_count"), sketch.alias("_values")
    )

    def rank_at(point: Column) -> Column:
        return ceil(point / points * col("_count"))

    weight = coalesce(rank_at(col("_point") + 1) - rank_at(col("_point")), lit(0))
    return (
        per_bucket_df.select(
            *by, "_count", posexplode_outer("_values").alias("_point", "value")
        )
        .select(*by, "value", weight.alias("weight"))
        .filter((col("weight") > 0) | isnull("value"))
    )


def find_frequent_keys(df: DataFrame, key: str, k: int) -> list:
    """Return the heavy hitters: all non-null keys that occur in more than ``1 / k`` of the rows.

    Less frequent keys may be included, but none below a third of that threshold. Buckets that omit
    a key from their top items undercount it by at most a quarter of the threshold in total.
    """
    num_top_items = lit(4 * k)
    max_items_tracked = lit(COUNTERS_PER_SHARE * k)
    top_items = call_function(
        "approx_top_k", column(key), num_top_items, max_items_tracked
    )
    frequent_df = (
        group_by_partition_bucket(df)
        .agg(count("*").alias("rows"), top_items.alias("leaders"))
        .agg(
            F.sum("rows").alias("rows"),
            flatten(collect_list("leaders")).alias("leaders"),
        )
        .select("rows", inline("leaders"))
        .groupBy("item", "rows")
        .agg(F.sum("count").alias("count"))
        .filter(isnotnull("item") & (2 * k * col("count") >= col("rows")))
    )
    return [row.item for row in frequent_df.collect()]
