"""Exact ranking metrics: ROC curve, optimal threshold and cumulative gains.

Inputs are scored rows as described in ``operators.metrics``. Sorting is distributed, so neither
a model's rows nor a block of tied scores is sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from propensity.functions.arithmetic import ceil_ratio, floor_ratio
from propensity.operators.joins import join_null_safe
from propensity.operators.metrics import class_counts, is_positive
from propensity.operators.ordered import (
    RangeBuckets,
    with_running_totals,
    cumulative_window,
    full_partition_window,
)
from propensity.operators.sampling import SPLITS, in_split
from propensity.runtime import materialize


def roc_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return the origin (point 0) and a point per distinct score, for groups with both classes."""
    counts = scored_df.groupBy(*group_cols, "probability").agg(*class_counts(weight))
    totals = with_running_totals(
        counts.withColumn("points", lit(1)),
        RangeBuckets.of(scored_df, "probability"),
        group_cols,
        ["points", "yes_rows", "no_rows"],
        descending=True,
    )
    return compute_roc_points(totals, group_cols)


def compute_roc_points(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Convert running totals of ``points``, ``yes_rows`` and ``no_rows`` into a ROC curve."""
    point = struct(
        col("points_through").alias("point_no"),
        col("probability").alias("threshold"),
        _cumulative_rate("no_rows").alias("fpr"),
        _cumulative_rate("yes_rows").alias("tpr"),
    )
    origin = expr(
        "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    )
    points = when(col("points_through") == 1, array(origin, point)).otherwise(
        array(point)
    )
    has_both_classes = (col("yes_rows_total") > 0) & (col("no_rows_total") > 0)
    return totals.filter(has_both_classes).select(*group_cols, inline(points))


def best_threshold(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the training score maximizing Youden's J (``tpr - fpr``), with each split's rates.

    Ties go to the highest score. Test rows are included in the same running totals to avoid
    a second pass, but they do not affect which threshold is selected.
    """
    splits_df = scored_df.filter(col("data_split").isin(*SPLITS))
    class_filters = {"tpr": is_positive(), "fpr": ~is_positive()}
    count_aggs = {
        f"{split}_{rate}": count_if(in_split(split) & class_filter)
        for split in SPLITS
        for rate, class_filter in class_filters.items()
    }
    counts = splits_df.groupBy(*group_cols, "probability").agg(
        *[c.alias(name) for name, c in count_aggs.items()]
    )
    buckets = RangeBuckets.of(splits_df, "probability")
    totals = with_running_totals(
        counts, buckets, group_cols, list(count_aggs), descending=True
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(18)") * col(right).cast("decimal(18)")

    # Compare tpr - fpr over a common denominator so that near ties are resolved exactly.
    youden_numerator = multiply_as_decimal(
        "train_tpr_through", "train_fpr_total"
    ) - multiply_as_decimal("train_fpr_through", "train_tpr_total")
    candidate = struct(
        youden_numerator.alias("merit"),
        col("probability").alias("threshold"),
        *[_cumulative_rate(name).alias(name) for name in count_aggs],
    )
    return (
        totals.filter(
            "train_tpr + train_fpr > 0 AND train_tpr_total > 0 AND train_fpr_total > 0"
        )
        .groupBy(*group_cols)
        .agg(F.max(candidate).alias("best"))
        .select(*group_cols, "best.*")
        .drop("merit")
    )


def compute_gains(
    scored_df: DataFrame, group_cols: Sequence[str], tie_break: str, tiers: int = 10
) -> DataFrame:
    """Compute each group's cumulative gains and lift over equal-sized tiers, highest scores first.

    The row at position i of n is in ``tier`` ``ceil(tiers * i / n)``. Tied scores are ordered
    by the numeric column ``tie_break``; rows that also tie on that column must be duplicates.
    """
    segments = _split_ranking_by_tier(scored_df, group_cols, tie_break, tiers)
    per_tier = segments.groupBy(*group_cols, col("tier").cast("int").alias("tier")).agg(
        F.sum("rows").alias("row_count"),
        F.sum("yes_rows").alias("yes_rows"),
        F.min("probability").alias("min_score"),
    )
    group_window = full_partition_window(group_cols, "tier")
    total_positives = F.sum("yes_rows").over(group_window)
    total_rows = F.sum("row_count").over(group_window)
    cumulative_positives = F.sum("yes_rows").over(cumulative_window(group_cols, "tier"))
    return per_tier.select(
        "*",
        try_divide(cumulative_positives, total_positives).alias("captured_share"),
        try_divide(
            col("yes_rows") / col("row_count"), total_positives / total_rows
        ).alias("lift"),
    )


def _split_ranking_by_tier(
    scored_df: DataFrame, group_cols: Sequence[str], tie_break: str, tiers: int
) -> DataFrame:
    """Split the ranking into single-``tier`` segments, each with row counts and a minimum score.

    Most blocks of tied scores fall within one tier and need no internal ordering. Only those that
    cross a tier boundary, fewer than ``tiers`` per group, are ranked by ``tie_break``.
    """
    row_count = count("*").alias("rows")
    positive_count = count_if(is_positive()).alias("yes_rows")
    score_blocks = with_running_totals(
        scored_df.groupBy(*group_cols, "probability").agg(row_count, positive_count),
        RangeBuckets.of(scored_df, "probability"),
        group_cols,
        ["rows"],
        descending=True,
    ).withColumnRenamed("rows_total", "group_rows")
    rows_before = col("rows_through") - col("rows")
    segments = materialize(
        score_blocks.groupBy(
            *group_cols,
            "group_rows",
            _tier_for_position(rows_before + 1, tiers).alias("tier"),
            _tier_for_position(col("rows_through"), tiers).alias("last_tier"),
        ).agg(
            F.sum("rows").alias("rows"),
            F.sum("yes_rows").alias("yes_rows"),
            F.min("probability").alias("probability"),
            F.min(rows_before).alias("block_start"),
        )
    )

    block_keys = [*group_cols, "probability"]
    multi_tier_df = segments.filter("tier < last_tier").select(
        *block_keys, "group_rows", "block_start"
    )
    duplicate_counts = materialize(
        join_null_safe(scored_df, multi_tier_df, block_keys)
        .groupBy(*multi_tier_df.columns, tie_break)
        .agg(row_count, F.max("label").cast("long").alias("label"))
    )
    ranked_df = with_running_totals(
        duplicate_counts,
        RangeBuckets.of(duplicate_counts, tie_break),
        block_keys,
        ["rows"],
    )
    output_cols = [*block_keys, "tier", "rows", "yes_rows"]
    single_tier_df = segments.filter("tier = last_tier").select(*output_cols)
    return single_tier_df.unionByName(
        _split_at_tier_boundaries(ranked_df, tiers).select(*output_cols)
    )


def _split_at_tier_boundaries(ranked_df: DataFrame, tiers: int) -> DataFrame:
    """Split each run of duplicate rows across the tiers it overlaps."""
    end = col("block_start") + col("rows_through")
    start = end - col("rows")
    spanned_tiers = explode(
        sequence(_tier_for_position(start + 1, tiers), _tier_for_position(end, tiers))
    )

    def get_tier_end(tier: Column) -> Column:
        return floor_ratio(tier * col("group_rows"), lit(tiers))

    overlap = least(end, get_tier_end(col("tier"))) - greatest(
        start, get_tier_end(col("tier") - 1)
    )
    # A group with fewer rows than tiers leaves some tiers empty.
    segments = ranked_df.withColumn("tier", spanned_tiers).filter(overlap > 0)
    return segments.withColumns({"rows": overlap, "yes_rows": overlap * col("label")})


def _tier_for_position(position: Column, tiers: int) -> Column:
    return ceil_ratio(position * tiers, col("group_rows"))


def _cumulative_rate(measure: str) -> Column:
    return try_divide(f"{measure}_through", f"{measure}_total")
