"""Exact isotonic calibration of scores, for any number of models at once.

The pool adjacent violators algorithm (PAVA) merges adjacent scores until the positive rate is
strictly increasing. Merge order does not affect the result, so each score bucket is pooled
independently and only the resulting pools are combined per model. These are few: ``n`` rows yield
at most about ``n ** (2 / 3)`` strictly increasing rates.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from propensity.functions.columns import all_of
from propensity.operators.metrics import is_positive
from propensity.operators.ordered import RANGE_COLUMN, RangeBuckets
from propensity.runtime import materialize


def fit_calibration_maps(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fit a calibration map per group, returning the ``rate`` at each ``probability`` breakpoint.

    The map is the non-decreasing function that minimizes squared error on the scored rows.
    """
    probability = col("probability")
    per_score = scored_df.groupBy(*group_cols, probability).agg(
        count_if(is_positive()).alias("yes_rows"), count("*").alias("row_count")
    )
    bucketed_df = RangeBuckets.of(scored_df, "probability").assign(per_score)
    initial_pools = bucketed_df.withColumns(
        {"low": probability, "high": probability}
    ).drop("probability")
    pools = _pool_adjacent_violators(
        _pool_adjacent_violators(initial_pools, [*group_cols, RANGE_COLUMN]), group_cols
    )
    breakpoints = explode(array_distinct(array("low", "high"))).alias("probability")
    return pools.select(
        *group_cols, breakpoints, (col("yes_rows") / col("row_count")).alias("rate")
    )


def calibrate(
    scored_df: DataFrame, calibration_maps: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``calibrated_score``, which is null for groups without a calibration map.

    A map is linear between its breakpoints and constant outside them. Its segments are joined on
    score bucket, so each row is compared only with the few segments that overlap its bucket.
    """
    window = Window.partitionBy(*group_cols).orderBy("probability")
    probability = col("probability")
    buckets = RangeBuckets.of(calibration_maps, "probability")
    is_first = row_number().over(window) == 1
    next_probability = lead(probability).over(window)
    first_bucket = when(is_first, 0).otherwise(col(RANGE_COLUMN)).cast("int")
    last_bucket = lead(RANGE_COLUMN, 1, len(buckets.cuts)).over(window).cast("int")
    slope = (lead("rate").over(window) - col("rate")) / (next_probability - probability)
    segment_struct = struct(
        *group_cols,
        when(is_first, -math.inf).otherwise(probability).alias("start"),
        coalesce(next_probability, lit(math.inf)).alias("end"),
        probability.alias("point"),
        "rate",
        coalesce(slope, lit(0.0)).alias("slope"),
    )
    segments = (
        buckets.assign(calibration_maps)
        .select(
            segment_struct.alias("_map"),
            sequence(first_bucket, last_bucket).alias("_reached"),
        )
        .withColumn("_reached", explode("_reached"))
    )

    segment = col("_map")
    join_condition = all_of(col(name).eqNullSafe(segment[name]) for name in group_cols)
    join_condition &= col(RANGE_COLUMN).cast("int") == col("_reached")
    join_condition &= (segment["start"] <= probability) & (probability < segment["end"])
    calibrated_score = segment["rate"] + segment["slope"] * greatest(
        probability - segment["point"], lit(0.0)
    )
    joined_df = buckets.assign(scored_df).join(
        materialize(segments), join_condition, "left"
    )
    return joined_df.withColumn("calibrated_score", calibrated_score).drop(
        RANGE_COLUMN, "_map", "_reached"
    )


def _pool_adjacent_violators(pools: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge adjacent pools within each group until the positive rate is strictly increasing."""
    pool_cols = ["low", "high", "yes_rows", "row_count"]

    def pool_group(group: pa.Table) -> pa.Table:
        sorted_pools, stack = group.sort_by("low"), []
        for low, high, positives, row_count in zip(
            *(sorted_pools[name].to_pylist() for name in pool_cols)
        ):
            while stack and stack[-1][2] * row_count >= positives * stack[-1][3]:
                low, _, prev_positives, prev_row_count = stack.pop()
                positives = positives + prev_positives
                row_count = row_count + prev_row_count
            stack.append((low, high, positives, row_count))
        keys = {name: group[name][: len(stack)] for name in group_cols}
        return pa.table(keys | dict(zip(pool_cols, zip(*stack))))

    projected_df = pools.select(*group_cols, *pool_cols)
    return projected_df.groupBy(*group_cols).applyInArrow(
        pool_group, projected_df.schema.toNullable()
    )
