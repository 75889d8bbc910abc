"""Reshaping operators for processing many columns or duplicate rows in a single pass."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, inline, lit, posexplode, struct

from propensity.functions.columns import column, literal_array


def row_weight(weight_col: str | None) -> Column:
    """Return each row's frequency weight: ``weight_col`` if given, otherwise 1."""
    return (column(weight_col) if weight_col else lit(1)).cast("long")


def deduplicate_with_weights(
    df: DataFrame, columns: Sequence[str], weight_col: str | None = None
) -> DataFrame:
    """Deduplicate on ``columns``, with each combination's total frequency in ``weight``."""
    return df.groupBy(*map(column, columns)).agg(
        F.sum(row_weight(weight_col)).alias("weight")
    )


def unpivot(
    df: DataFrame, values: Mapping[str, Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot named expressions to long format: ``id_cols``, ``column_name`` and ``value``."""
    # Unlike DataFrame.unpivot, a generator lets two plan branches reuse the downstream shuffle.
    exploded = posexplode(array(*values.values())).alias("column_name", "value")
    column_name = get(literal_array(values, "string"), "column_name")
    return df.select(*map(column, id_cols), exploded).withColumn(
        "column_name", column_name
    )


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns, casting their values to string in ``category``."""
    long_df = unpivot(
        df, {name: column(name).cast("string") for name in columns}, id_cols
    )
    return long_df.withColumnRenamed("value", "category")


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the same statistics for every column in one aggregation, with a row per column."""
    summaries = [
        struct(
            lit(name).alias("column_name"),
            *[expr.alias(stat) for stat, expr in build_aggs(name).items()],
        )
        for name in columns
    ]
    wide_df = df.groupBy(*by).agg(array(*summaries).alias("_reports"))
    return wide_df.select(*by, inline("_reports"))


def union_tagged(tag_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, prepending a ``tag_col`` column with each row's source table name."""
    tagged_dfs = [
        df.select(lit(name).alias(tag_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)
