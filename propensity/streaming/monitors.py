"""Small monitoring reports maintained as streaming aggregations.

State has one row per class, per day, or per model and day, so it does not grow with record count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    sequence,
    to_date,
)

from propensity.campaign import SPEC, is_valid, stream_table, usable_scores
from propensity.functions.arithmetic import floor_ratio
from propensity.operators import metrics, profile
from propensity.sources.output import OutputFolder
from propensity.streaming import sinks

__all__ = ["stream_daily_classes", "stream_rolling_accuracy", "stream_summary"]

WINDOW_DAYS = 7


def stream_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain numeric statistics and null counts for valid calls, per outcome, in ``summary``."""
    valid_calls = stream_table(spark, data_dir, "bank_calls").filter(is_valid())
    summary = profile.summarize(valid_calls, SPEC.numeric, by=[SPEC.outcome]).drop(
        "row_count"
    )
    return sinks.publish_streaming_aggregate(
        OutputFolder(spark, output_dir), "summary", summary
    )


def stream_daily_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the class balance per call date in ``daily_classes``, including late records."""
    calls = stream_table(spark, data_dir, "bank_calls")
    day, label = to_date("called_at"), SPEC.label()
    positives = count_if(label == 1.0)
    negatives = count_if(label == 0.0)
    daily_counts = (
        calls.filter(is_valid() & col("called_at").isNotNull())
        .groupBy(day.alias("call_day"))
        .agg(
            positives.alias("yes_rows"),
            negatives.alias("no_rows"),
            count_if(label.isNull()).alias("other_rows"),
            count_if(to_date("loaded_at") > day).alias("late_rows"),
            floor_ratio(
                greatest(positives, negatives), least(positives, negatives)
            ).alias("imbalance_ratio"),
        )
    )
    return sinks.publish_streaming_aggregate(
        OutputFolder(spark, output_dir), "daily_classes", daily_counts
    )


def stream_rolling_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each logged model's seven-day rolling confusion counts in ``rolling_accuracy``.

    Scores are pre-aggregated by day, so only daily counts are exploded into their seven windows.
    """
    confusion_aggs = metrics.confusion_count_aggs()
    daily_counts = (
        usable_scores(stream_table(spark, data_dir, "score_log"))
        .groupBy("model_name", to_date("scored_at").alias("day"))
        .agg(*[count.alias(name) for name, count in confusion_aggs.items()])
    )

    def aggregate_windows(daily_df: DataFrame) -> DataFrame:
        window_starts = explode(sequence(date_sub("day", WINDOW_DAYS - 1), "day"))
        correct_count = col("true_yes") + col("true_no")
        return (
            daily_df.withColumn("window_start", window_starts)
            .groupBy("model_name", "window_start")
            .agg(*[F.sum(name).alias(name) for name in confusion_aggs])
            .withColumn("accuracy", correct_count / sum(map(col, confusion_aggs)))
        )

    output = OutputFolder(spark, output_dir)
    return sinks.publish_streaming_aggregate(
        output, "rolling_accuracy", daily_counts, finish=aggregate_windows
    )
