"""Evaluation metrics over scored rows, for any number of models or segments at once.

Scored rows have a ``label`` (1.0 or 0.0) and a ``probability`` of the positive class that is
neither null nor NaN. A probability above 0.5 predicts the positive class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from propensity.operators.ordered import RANGE_COLUMN, RangeBuckets, cumulative_window
from propensity.operators.reshape import row_weight

DECISION_THRESHOLD = 0.5


def prediction() -> Column:
    """Return 1.0 where the probability exceeds the decision threshold, otherwise 0.0."""
    return (col("probability") > DECISION_THRESHOLD).cast("double")


def is_correct() -> Column:
    return prediction() == col("label")


def is_positive() -> Column:
    return col("label") == 1.0


def class_counts(weight: str | None = None) -> list[Column]:
    """Return aggregates that count positives (``yes_rows``) and negatives (``no_rows``)."""
    weight_expr = row_weight(weight)
    positive = is_positive()
    return [
        F.sum(when(positive, weight_expr).otherwise(0)).alias("yes_rows"),
        F.sum(when(~positive, weight_expr).otherwise(0)).alias("no_rows"),
    ]


def confusion_count_aggs() -> dict[str, Column]:
    """Return aggregates that count each cell of the confusion matrix."""
    positive, correct = is_positive(), is_correct()
    return {
        "true_yes": count_if(positive & correct),
        "false_yes": count_if(~positive & ~correct),
        "true_no": count_if(~positive & correct),
        "false_no": count_if(positive & ~correct),
    }


def evaluate(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute row and class counts, ``auc``, ``accuracy`` and ``log_loss`` per group.

    The AUC is exact: the fraction of (positive, negative) pairs in which the positive scores
    higher, with ties counting half. It is null if either class is absent. Pairs are never
    enumerated; counts are aggregated by score, then by bucket, then by group. Rows with a null
    label contribute only to ``row_count``.
    """
    positives = col("yes_rows")
    negatives = col("no_rows")
    probability = col("probability")
    per_score = (
        scored_df.groupBy(*group_cols, "probability")
        .agg(F.sum(row_weight(weight)).alias("row_count"), *class_counts(weight))
        .withColumns(
            {
                "wins": positives * 0.5 * negatives,
                "right_rows": when(
                    probability > DECISION_THRESHOLD, positives
                ).otherwise(negatives),
                "loss": _log_loss_sum(positives, probability)
                + _log_loss_sum(negatives, 1 - probability),
            }
        )
    )
    sum_cols = ["row_count", "right_rows", "loss"]
    bucketed_df = RangeBuckets.of(scored_df, "probability").assign(per_score)
    per_bucket = merge_auc_partials(
        bucketed_df, [*group_cols, RANGE_COLUMN], "probability", sum_cols
    )
    return merge_auc_partials(per_bucket, group_cols, RANGE_COLUMN, sum_cols).select(
        *group_cols,
        "row_count",
        "yes_rows",
        "no_rows",
        auc_from_wins().alias("auc"),
        try_divide("right_rows", positives + negatives).alias("accuracy"),
        try_divide("loss", positives + negatives).alias("log_loss"),
    )


def merge_auc_partials(
    partials: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge partial AUC aggregates over consecutive score ranges into one row per group.

    Each partial has ``yes_rows``, ``no_rows`` and ``wins``, the Mann-Whitney U within its range.
    Its positives also outrank all negatives in the partials that precede it by ``order_col``.
    """
    negatives_below = F.sum("no_rows").over(
        cumulative_window(group_cols, order_col)
    ) - col("no_rows")
    wins = col("wins") + col("yes_rows").cast("double") * negatives_below
    totals = [
        F.sum(name).alias(name) for name in ("yes_rows", "no_rows", "wins", *sum_cols)
    ]
    return partials.withColumn("wins", wins).groupBy(*group_cols).agg(*totals)


def auc_from_wins() -> Column:
    """Compute the AUC from a row returned by ``merge_auc_partials``."""
    return try_divide("wins", col("yes_rows").cast("double") * col("no_rows"))


def accuracy(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy and the majority-class baseline per group."""
    row_count = count("*")
    correct_count = count_if(is_correct())
    positive_count = count_if(is_positive())
    return scored_df.groupBy(*group_cols).agg(
        row_count.alias("row_count"),
        correct_count.alias("right_rows"),
        try_divide(correct_count, row_count).alias("accuracy"),
        try_divide(
            greatest(positive_count, row_count - positive_count), row_count
        ).alias("majority_share"),
    )


def scorecard(
    scored_df: DataFrame, group_cols: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Pivot row count, AUC and accuracy by ``data_split`` to help detect overfitting."""
    metrics_df = evaluate(
        scored_df.filter(col("data_split").isin(*splits)), [*group_cols, "data_split"]
    )

    def get_split_metric(split: str, metric: str) -> Column:
        return F.max(when(col("data_split") == split, col(metric)))

    return metrics_df.groupBy(*group_cols).agg(
        *[
            coalesce(get_split_metric(s, "row_count"), lit(0)).alias(f"{s}_rows")
            for s in splits
        ],
        *[get_split_metric(s, "auc").alias(f"{s}_auc") for s in splits],
        *[get_split_metric(s, "accuracy").alias(f"{s}_accuracy") for s in splits],
    )


def compute_confusion_matrix(
    scored_df: DataFrame, group_cols: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count rows by group, ``prediction`` and ``label``."""
    grouped = scored_df.groupBy(*group_cols, prediction().alias("prediction"), "label")
    return grouped.agg(F.sum(row_weight(weight)).alias("row_count"))


def compute_calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width probability bins."""
    bin_index = least(floor(col("probability") * num_bins), lit(num_bins - 1)).cast(
        "int"
    )
    return scored_df.groupBy(*group_cols, bin_index.alias("band")).agg(
        count("*").alias("row_count"),
        avg("probability").alias("mean_score"),
        avg("label").alias("yes_share"),
    )


def compare_model_pairs(outcomes_df: DataFrame, model_col: str, key: str) -> DataFrame:
    """Build a contingency table of ``right`` for each model pair, over the cases both scored.

    ``outcomes_df`` has one row per model and key. To avoid a self-join, each case is reduced to a
    pattern (its sorted list of models and outcomes) and identical patterns are counted. Only the
    distinct patterns, whose number depends on the models, are exploded into model pairs.
    """
    outcome = struct(col(model_col).alias("model"), "right")
    patterns = (
        outcomes_df.groupBy(key)
        .agg(sort_array(collect_list(outcome)).alias("pattern"))
        .groupBy("pattern")
        .agg(count("*").alias("cases"))
    )
    remaining_outcomes = F.slice("pattern", col("position") + 2, size("pattern"))
    pairs = patterns.select("*", posexplode("pattern").alias("position", "a")).select(
        "cases", "a", explode(remaining_outcomes).alias("b")
    )
    a_correct = col("a.right")
    b_correct = col("b.right")
    cells = {
        "both_right": a_correct & b_correct,
        "only_a_right": a_correct & ~b_correct,
        "only_b_right": ~a_correct & b_correct,
    }
    cells["both_wrong"] = ~a_correct & ~b_correct
    return pairs.groupBy(
        col("a.model").alias("model_a"), col("b.model").alias("model_b")
    ).agg(
        F.sum("cases").alias("shared_cases"),
        *[
            F.sum(col("cases") * cell.cast("long")).alias(name)
            for name, cell in cells.items()
        ],
    )


def _log_loss_sum(row_count: Column, probability: Column) -> Column:
    """Return the total log loss of ``row_count`` rows with this true-class probability."""
    loss_per_row = coalesce(-log(probability), lit(float("inf")))
    return when(row_count > 0, row_count * loss_per_row).otherwise(0.0)
