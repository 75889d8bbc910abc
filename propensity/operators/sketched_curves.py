"""AUC and ROC curves from quantile sketches, for logs too large to rank in full.

Only sketches and counts are shuffled. The error bounds are rank-based, so they hold even when
scores are tied or tightly clustered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    desc,
    flatten,
    get,
    lit,
    posexplode,
    sort_array,
    when,
)

from propensity.operators.curves import compute_roc_points
from propensity.operators.joins import join_null_safe
from propensity.operators.metrics import (
    class_counts,
    merge_auc_partials,
    is_positive,
    auc_from_wins,
)
from propensity.operators.ordered import cumulative_window, full_partition_window
from propensity.operators.quantiles import approx_quantiles
from propensity.runtime import materialize


def sketched_auc(
    scored_df: DataFrame, by: Sequence[str], points: int = 1000
) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` in a single pass.

    Each class is approximated by ``points`` evenly spaced quantiles, whose CDF is everywhere
    within ``1 / (2 * points)`` plus the sketch error of the true CDF. The AUC computed from
    the two approximations is therefore within 0.0012 of the true AUC at the default size.
    """
    midpoints = F.filter("quantiles", lambda _, index: index % 2 == 1)
    midpoints_df = _approx_class_quantiles(scored_df, by, 2 * points).select(
        *by,
        "label",
        "value_count",
        posexplode(midpoints).alias("position", "probability"),
    )
    class_count_once = when(col("position") == 0, col("value_count")).otherwise(0)
    per_score_df = (
        midpoints_df.groupBy(*by, "probability")
        .agg(
            *class_counts(),
            F.sum(when(is_positive(), class_count_once).otherwise(0)).alias("all_yes"),
            F.sum(when(~is_positive(), class_count_once).otherwise(0)).alias("all_no"),
        )
        .withColumn("wins", col("yes_rows") * 0.5 * col("no_rows"))
    )
    return merge_auc_partials(
        per_score_df, by, "probability", ["all_yes", "all_no"]
    ).select(
        *by,
        col("all_yes").alias("yes_rows"),
        col("all_no").alias("no_rows"),
        auc_from_wins().alias("auc_estimate"),
    )


def sketched_roc_curve(
    scored_df: DataFrame, by: Sequence[str], steps: int = 500
) -> DataFrame:
    """Compute a ROC curve of at most ``2 * steps + 1`` points, each with exact TPR and FPR.

    The thresholds are ``steps`` quantiles of each class, so neither rate changes by much more than
    ``1 / steps`` between adjacent points, except where the full curve also jumps.
    """
    quantiles_df = _approx_class_quantiles(scored_df, by, steps)
    lower_bounds = F.slice("quantiles", 1, steps)
    merged_bounds = sort_array(array_distinct(flatten(collect_list(lower_bounds))))
    thresholds_df = materialize(
        quantiles_df.groupBy(*by).agg(merged_bounds.alias("thresholds"))
    )
    joined_df = join_null_safe(
        scored_df.select(*by, "label", "probability"), thresholds_df, by
    )
    counts_df = (
        _floor_to_threshold(joined_df, 2 * steps)
        .groupBy(*by, "probability")
        .agg(*class_counts())
    )

    running_window = cumulative_window(by, desc("probability"))
    group_window = full_partition_window(by, desc("probability"))
    totals_df = counts_df.select(
        "*",
        count("*").over(running_window).alias("points_through"),
        *[
            F.sum(name).over(running_window).alias(f"{name}_through")
            for name in ("yes_rows", "no_rows")
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in ("yes_rows", "no_rows")
        ],
    )
    return compute_roc_points(totals_df, by).withColumn(
        "point_no", col("point_no").cast("int")
    )


def _approx_class_quantiles(
    scored_df: DataFrame, by: Sequence[str], parts: int
) -> DataFrame:
    """Return ``value_count`` and approximate score ``quantiles`` per group and label."""
    return approx_quantiles(scored_df, "probability", [*by, "label"], parts)


def _floor_to_threshold(df: DataFrame, max_thresholds: int) -> DataFrame:
    """Round each probability down to one of its row's sorted ``thresholds`` by binary search."""
    df = df.withColumn("_at", lit(0))
    index = col("_at")
    probability = col("probability")
    for bit in reversed(range((max_thresholds - 1).bit_length())):
        candidate_index = index + 2**bit
        meets_threshold = get("thresholds", candidate_index) <= probability
        df = df.withColumn(
            "_at", when(meets_threshold, candidate_index).otherwise(index)
        )
    return df.withColumn("probability", get("thresholds", index))
