"""Read CSV directories as numbered lines for ``operators.csv_lines`` to validate and parse.

Files are read as plain text, so malformed lines are never dropped. Large files are split across
tasks. Multiline fields are not supported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    substring_index,
    url_decode,
)

from propensity.functions.columns import column
from propensity.runtime import materialize
from propensity.sources.tables import file_stream_reader

# Maps a file path to its delivery key and display name. Files with the same delivery key are
# treated as one logical file, concatenated in path order.
FileNamingStrategy = Callable[[Column], tuple[Column, Column]]


def default_file_naming(path: Column) -> tuple[Column, Column]:
    """Treat each file as a separate delivery, using its base name as the display name."""
    return path, substring_index(path, "/", -1)


def read_lines(
    spark: SparkSession, csv_dir: str, naming: FileNamingStrategy = default_file_naming
) -> DataFrame:
    """Read all lines as ``file_name``, ``line_no`` (1-based), ``line_text`` and ``line_id``.

    Sorting by ``line_id`` orders files by name and preserves the line order within each file.
    """
    return number_lines(
        _with_split_metadata(spark.read.text(csv_dir, recursiveFileLookup=True)), naming
    )


def stream_lines(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Stream lines from files arriving in a directory. Pass each batch to ``number_lines``."""
    reader = file_stream_reader(spark, "value string")
    return _with_split_metadata(reader.text(csv_dir, recursiveFileLookup=True))


def with_positions(raw_df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increments by one per line within each file split."""
    return raw_df.withColumn("position", monotonically_increasing_id())


def number_lines(
    raw_df: DataFrame, naming: FileNamingStrategy = default_file_naming
) -> DataFrame:
    """Assign line numbers to rows that come directly from a file scan.

    A line number is the position within the file split plus the line count of preceding splits,
    so no task has to read a whole file. Positions are materialized first because a re-read after
    the cluster is resized could split the files differently.

    A micro-batch has stable splits, so it may instead be passed in cached, with ``with_positions``
    already applied. Any additional input columns are preserved.
    """
    split_keys = ["file_path", "split_start"]
    lines_df = (
        raw_df if "position" in raw_df.columns else materialize(with_positions(raw_df))
    )
    passthrough_cols = lines_df.drop(*split_keys, "position", "line_no").columns
    split_stats_df = lines_df.groupBy(split_keys).agg(
        count("*").alias("size"), F.max("position").alias("last")
    )
    delivery_key, file_name = naming(percent_decode(col("file_path")))
    last_line_no = F.sum("size").over(
        Window.partitionBy(delivery_key).orderBy(split_keys)
    )
    offsets_df = split_stats_df.select(
        *split_keys,
        delivery_key.alias("delivery"),
        file_name.alias("file_name"),
        (last_line_no - col("last")).alias("shift"),
    )
    line_id = struct("file_name", "delivery", "line_no").alias("line_id")
    return (
        lines_df.join(materialize(offsets_df), split_keys)
        .withColumn("line_no", col("position") + col("shift"))
        .select(line_id, "file_name", "line_no", *map(column, passthrough_cols))
    )


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )
