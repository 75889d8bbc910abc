"""Data profiling reports. Each needs a single pass, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from propensity.functions.columns import column, composite_key, nan_as_null
from propensity.operators.joins import with_group_totals
from propensity.operators.reshape import (
    deduplicate_with_weights,
    aggregate_per_column,
    unpivot,
    unpivot_categorical,
)
from propensity.operators.sketches import group_by_partition_bucket
from propensity.sources.tables import create_dataframe

# A HyperLogLog sketch of 2**14 registers has a standard error of about 0.8%.
SKETCH_BITS = 14
# Types for which casting to string preserves equality and usually reduces size.
JOINABLE_TYPES = ("string", "tinyint", "smallint", "int")


def describe_schema(rows: DataFrame) -> DataFrame:
    """Return each column's position, name, type and nullability."""
    fields = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(rows.schema, start=1)
    ]
    schema = "column_no int, column_name string, type_name string, nullable boolean"
    return create_dataframe(rows.sparkSession, fields, schema)


def shape(rows: DataFrame) -> DataFrame:
    """Return the row and column counts as a single row."""
    return rows.agg(
        count("*").alias("row_count"), lit(len(rows.columns)).alias("column_count")
    )


def preview(rows: DataFrame, n: int = 10, order: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows, untruncated. Pass ``order`` for a deterministic result."""
    return (rows.orderBy(*map(column, order)) if order else rows).limit(n)


def summarize(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, minimum and maximum for each column.

    String columns get a null mean and standard deviation, even if their values look numeric. Min
    and max keep the columns' type if they share one, and are cast to string otherwise. Also
    supports streaming DataFrames.
    """
    return aggregate_per_column(
        rows, columns, partial(_summary_aggs, rows, columns, lit(True)), by
    )


def summarize_subsets(
    rows: DataFrame, tag_col: str, subsets: Mapping[str, Column]
) -> DataFrame:
    """Summarize all columns for each named filter in one pass, with its name in ``tag_col``."""
    summaries = [
        struct(
            lit(subset).alias(tag_col),
            lit(name).alias("column_name"),
            *[
                expr.alias(stat)
                for stat, expr in _summary_aggs(
                    rows, rows.columns, condition, name
                ).items()
            ],
        )
        for subset, condition in subsets.items()
        for name in rows.columns
    ]
    return rows.agg(array(*summaries).alias("_reports")).select(inline("_reports"))


def compute_value_ranges(rows: DataFrame) -> DataFrame:
    """Return each column's null count, and its min and max as doubles if numeric, else strings."""

    def build_aggs(name: str) -> dict[str, Column]:
        value, null = column(name), lit(None)
        is_numeric = isinstance(rows.schema[name].dataType, NumericType)
        numeric_value, text_value = (value, null) if is_numeric else (null, value)
        return {
            "null_count": count_if(value.isNull()),
            "min_number": F.min(numeric_value.cast("double")),
            "max_number": F.max(numeric_value.cast("double")),
            "min_text": F.min(text_value.cast("string")),
            "max_text": F.max(text_value.cast("string")),
        }

    return aggregate_per_column(rows, rows.columns, build_aggs)


def null_counts(rows: DataFrame) -> DataFrame:
    """Count nulls per column. NaN, empty strings and placeholder values do not count as null."""
    row_count = count("*")
    return aggregate_per_column(
        rows,
        rows.columns,
        lambda name: {
            "row_count": row_count,
            "null_count": row_count - count(column(name)),
        },
    )


def estimate_distinct_counts(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate (HyperLogLog) distinct count."""

    def build_partial_agg(name: str) -> Column:
        value = column(name)
        # Hash first so the sketch accepts any type and does not skip empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)
        return struct(count(value).alias("values"), sketch.alias("sketch")).alias(name)

    def build_final_aggs(name: str) -> dict[str, Column]:
        return {
            "value_count": coalesce(F.sum(column(name)["values"]), lit(0)),
            "distinct_estimate": hll_sketch_estimate(
                hll_union_agg(column(name)["sketch"])
            ),
        }

    return aggregate_per_column(
        group_by_partition_bucket(rows).agg(*map(build_partial_agg, rows.columns)),
        rows.columns,
        build_final_aggs,
    )


def duplicate_count(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count total, distinct and duplicate rows, comparing on ``columns`` (default: all)."""
    row_count = coalesce(F.sum("weight"), lit(0))
    distinct_count = count("*")
    key_cols = [
        column(name).alias(f"_{i}") for i, name in enumerate(columns or rows.columns)
    ]
    keys_df = rows.select(*key_cols)
    return _deduplicate_with_counts(keys_df).agg(
        row_count.alias("row_count"),
        distinct_count.alias("distinct_count"),
        (row_count - distinct_count).alias("surplus_count"),
    )


def category_distribution(
    rows: DataFrame, columns: Sequence[str], outcome_col: str
) -> DataFrame:
    """Return the row count and within-class proportion per column, category and class."""
    return _compute_class_proportions(
        unpivot_categorical(rows, columns, [outcome_col]), "category", outcome_col
    )


def compute_histogram(
    rows: DataFrame, widths: Mapping[str, int], outcome_col: str
) -> DataFrame:
    """Return the row count and within-class proportion per column, bin and class.

    Each bin starts at a multiple of its column's bin width. Missing values get a separate bin.
    """
    bin_starts = {
        name: floor(nan_as_null(rows, name) / width) * width
        for name, width in widths.items()
    }
    binned_df = unpivot(rows, bin_starts, [outcome_col]).withColumnRenamed(
        "value", "bin_start"
    )
    return _compute_class_proportions(binned_df, "bin_start", outcome_col)


def _summary_aggs(
    rows: DataFrame, columns: Sequence[str], inside: Column, name: str
) -> dict[str, Column]:
    data_types = {rows.schema[col_name].dataType for col_name in columns}
    min_max_type = data_types.pop() if len(data_types) == 1 else "string"
    row_count = count_if(inside)
    value = when(inside, column(name))
    is_numeric = isinstance(rows.schema[name].dataType, NumericType)
    null_double = lit(None).cast("double")
    return {
        "row_count": row_count,
        "value_count": count(value),
        "null_count": row_count - count(value),
        "mean_value": avg(value.cast("double")) if is_numeric else null_double,
        "std_dev": stddev_samp(value) if is_numeric else null_double,
        "min_value": F.min(value).cast(min_max_type),
        "max_value": F.max(value).cast(min_max_type),
    }


def _deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Return the occurrence count of each distinct row in ``weight``.

    Each shuffled column costs a fixed-width slot plus padding, which can exceed the size of a short
    value, so strings and small integers are packed into one composite key.
    """
    packable_cols = [
        name for name, type_name in rows.dtypes if type_name in JOINABLE_TYPES
    ]
    if len(packable_cols) < 2:
        return deduplicate_with_weights(rows, rows.columns)
    keys_df = rows.withColumn("_joined", composite_key(packable_cols)).drop(
        *packable_cols
    )
    # AQE coalesces partitions by byte size, so shorter keys would mean more keys, and more memory,
    # per task. Below a cross join it coalesces only very small partitions.
    single_row_df = broadcast(rows.sparkSession.range(1, numPartitions=1).select())
    return deduplicate_with_weights(keys_df, keys_df.columns).crossJoin(single_row_df)


def _compute_class_proportions(
    long_df: DataFrame, value_col: str, outcome_col: str
) -> DataFrame:
    counts_df = long_df.groupBy("column_name", value_col, outcome_col).agg(
        count("*").alias("row_count")
    )
    proportion = (col("row_count") / col("row_count_total")).alias("class_share")
    totals_df = with_group_totals(
        counts_df, ["column_name", outcome_col], ["row_count"]
    )
    return totals_df.select(*counts_df.columns, proportion)
