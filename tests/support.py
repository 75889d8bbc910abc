"""Helpers shared by the tests."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.driver.memory": "6g",
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    # The tests run thousands of tiny jobs, so compilation overhead dominates the runtime.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": 5000,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def create_local_session(temp_dir: Path) -> SparkSession:
    builder = SparkSession.builder.master("local[*]").config(map=SESSION_SETTINGS)
    spark = builder.config(
        "spark.sql.warehouse.dir", str(temp_dir / "warehouse")
    ).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_duckdb(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        return pa.table(connection.sql(query))


def write_csv_files(data_dir: str, folder: Path) -> str:
    """Reconstruct the CSV files from the `export_lines` table and write them to `folder`."""
    query = "SELECT file_name, list(line_text ORDER BY line_no) FROM export_lines GROUP BY 1"
    folder.mkdir(exist_ok=True)
    for name, lines in collect_sorted_rows(run_duckdb(data_dir, query)):
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def read_batches(spark: SparkSession, folder: Path) -> DataFrame:
    """Read all committed micro-batches of a streaming output table."""
    return spark.read.parquet(
        *(str(marker.parent) for marker in folder.glob("*/*/_COMMITTED"))
    )


def largest_file_share(folder: Path) -> float:
    """Return the fraction of rows under `folder` in the largest file, to measure write skew."""
    row_counts = [pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")]
    return max(row_counts) / sum(row_counts)


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the input records read by all tasks of an action, including streaming tasks."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, context.dagScheduler().numTotalJobs())
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by an action."""
    context = spark.sparkContext
    group_id = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(group_id))


def to_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pandas()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted by value for a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    result = actual.toArrow()
    assert result.column_names == expected.column_names
    assert list(map(_type_name, result.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert result.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(result), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), (got, wanted)


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0,)
    return (1, round(value, 9) if isinstance(value, float) else value)


def _type_name(arrow_type: pa.DataType) -> str:
    return (
        f"list<{arrow_type.value_type}>"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
