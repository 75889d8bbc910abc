"""Helpers for reading and streaming Parquet, creating small DataFrames, and querying temp views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from propensity.runtime import get_shuffle_partitions
from propensity.sources.storage import StoragePath

FILES_PER_BATCH_SETTING = "spark.propensity.filesPerBatch"
FOREVER = "100000d"


def file_stream_reader(
    spark: SparkSession, schema: StructType | str
) -> DataStreamReader:
    """Return a file stream reader. Micro-batches default to one file per shuffle partition."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, None) or get_shuffle_partitions(
        spark
    )
    # With the default maxFileAge, Spark skips late files that are a week older than the newest one.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, maxFileAge=FOREVER
    )


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if StoragePath(spark, path).is_file():
        # The file source requires a directory or glob, so convert a single file's path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return file_stream_reader(spark, schema).parquet(path)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to bypass the Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def read_parquet_folders(
    spark: SparkSession, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    """Read zero or more Parquet folders into one DataFrame."""
    paths = list(folders)
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_dataframe(spark, schema)
    )


def register_temp_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temp view for ``df`` and return the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view named after its keyword, then run the statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
