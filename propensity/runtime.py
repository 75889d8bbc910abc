"""Shared scratch storage and concurrent job submission.

Intermediate results are written to ``spark.checkpoint.dir``, never to executor-local disk, so
they can be re-read instead of recomputed after an executor is lost.
"""

from __future__ import annotations

import io
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from propensity.sources.storage import StoragePath

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 16
# A grid search runs many short, similar query plans. These settings let them share the codegen
# cache and avoid inspecting the Python call stack for every column expression.
SESSION_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONTEXTS_WITH_LIBRARY = WeakSet()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set unless in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="propensity-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage and gives the planner the table's actual size. A join then
    broadcasts the table only if it is below ``spark.sql.autoBroadcastJoinThreshold``, and
    otherwise shuffles, with adaptive query execution splitting any skewed partition.
    """
    spark = rows.sparkSession
    scratch_dir = new_checkpoint_path(spark, "scratch")
    rows.write.parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, preserving its partitioning."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per application, so it need not be installed."""
    sc = spark.sparkContext
    if sc in _CONTEXTS_WITH_LIBRARY:
        return
    zip_buffer = io.BytesIO()
    entries = [(__package__, files(__package__))]
    with ZipFile(zip_buffer, "w") as archive:
        for name, entry in entries:
            if entry.is_dir():
                entries += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    archive_path = StoragePath(spark, f"{new_checkpoint_path(spark, 'library')}.zip")
    archive_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(archive_path.qualified())
    _CONTEXTS_WITH_LIBRARY.add(sc)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    An iterative fit leaves most of the cluster idle between iterations, so overlapping fits
    improves utilization. The actions inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
