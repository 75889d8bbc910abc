"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import StructType

from propensity.operators.joins import KeyFilter
from propensity.runtime import checkpoint, materialize, ship_library

MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def utf8_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, with nulls replaced by empty bytes."""
    return text_or_empty(name).cast("binary")


def document_key() -> Column:
    """Return a document's join key. The text hash disambiguates null or duplicate ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def arrow_function(return_type: str) -> Callable[[Callable], Callable[..., Column]]:
    """Return an Arrow UDF decorator, shipping this package to the executors for the UDF to use."""
    ship_library(SparkSession.active())
    return arrow_udf(return_type)


def map_batches(
    rows: DataFrame, function: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` after shipping this package to the executors."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def unused_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    struct_col = unused_column_name(rows, "fields")
    staged_df = rows.withColumn(struct_col, struct)
    fields = staged_df.schema[struct_col].dataType.names
    return staged_df.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def join_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results``, which must have one row per ``key``.

    The results are materialized first. Spark then broadcasts them only if their measured size
    allows, and is otherwise free to split a skewed partition across several tasks.
    """
    key_col = unused_column_name(rows, "key")
    result_cols = [column for column in results.columns if column != "key"]
    materialized_df = materialize(results).withColumnRenamed("key", key_col)
    return (
        rows.withColumn(key_col, key)
        .drop(*result_cols)
        .join(materialized_df, key_col, "left")
        .drop(key_col)
    )


def join_sparse_results(rows: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Like ``join_results`` for wide rows, but scan twice to avoid shuffling unmatched rows."""
    key_col = unused_column_name(rows, "key")
    result_cols = [column for column in results.columns if column != "key"]
    materialized_df = materialize(results).withColumnRenamed("key", key_col)
    candidates_df, unmatched_df = split_by_bloom_filter(
        rows.withColumn(key_col, key).drop(*result_cols), materialized_df, key_col
    )
    joined_df = candidates_df.join(materialized_df, key_col, "left")
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).drop(key_col)


def split_by_bloom_filter(
    rows: DataFrame, materialized_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return rows whose ``key`` may occur in ``materialized_df``, and the rest, without a shuffle."""
    hash_col = unused_column_name(rows, "hash")
    key_hash = xxhash64(key)
    key_filter = KeyFilter.of(
        materialized_df.select(key_hash.alias(hash_col)), hash_col
    )
    probe_df = rows.withColumn(hash_col, key_hash)
    return key_filter.may_match(probe_df).drop(hash_col), key_filter.cannot_match(
        probe_df
    ).drop(hash_col)


def prepare_build_side(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize a join's build side, hinting broadcast if it is small, else shuffle hash."""
    materialized_df = materialize(df)
    [total_bytes] = materialized_df.agg(
        F.sum(row_bytes.cast("long") + ROW_OVERHEAD_BYTES)
    ).first()
    return materialized_df.hint(
        "broadcast" if (total_bytes or 0) <= MAX_BROADCAST_BYTES else "shuffle_hash"
    )


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and clean up its upstream shuffle files, which may hold document text."""
    checkpointed_df = checkpoint(rows)
    rows.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) rows into a ``spans`` array per ``key``."""
    window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    starts_new_span = coalesce(col("start") > prev_max_end, lit(True))
    return (
        spans.groupBy("key", "start")
        .agg(F.max("end").alias("end"))
        .withColumn("opens", starts_new_span)
        .withColumn("run", count_if("opens").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(sort_array(collect_list(F.struct("start", "end"))).alias("spans"))
    )


def total_span_length(spans: Column | str) -> Column:
    """Return the total length of an array of disjoint spans."""
    zero = lit(0).cast("long")
    return aggregate(spans, zero, lambda total, span: total + span.end - span.start)
