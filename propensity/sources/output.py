"""Versioned job output with atomic commits.

Each result is stored as numbered versions, such as ``scores/v000001``. A version is committed
once its marker file exists, and readers use the latest committed version. A rerun therefore
replaces a table instead of duplicating its rows, an interrupted write leaves the previous version
current, and a job can read a table while writing its next version. Nothing is overwritten or
deleted. Only one job may write to an output directory at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from propensity.runtime import run_concurrently, new_checkpoint_path
from propensity.sources.storage import StoragePath

MARKER_FILE = "_COMMITTED"
SCHEMA_FILE = "_schema.json"


class OutputFolder:
    """Named, versioned tables and models stored under one base path."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, resume: bool = False
    ):
        """Use ``path``, defaulting to a new directory under ``spark.checkpoint.dir``.

        If ``resume`` is set, tables committed by a previous run are reused instead of rewritten.
        """
        self.spark = spark
        self.path = (path or new_checkpoint_path(spark, "output")).rstrip("/")
        self.resume = resume

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}", self.resume)

    def has(self, name: str) -> bool:
        return self._newest(name) is not None

    def names(self) -> list[str]:
        """Return the names of all results that have a committed version."""
        return sorted(
            filter(self.has, StoragePath(self.spark, self.path).child_names())
        )

    def is_finished(self, name: str) -> bool:
        """Return whether ``resume`` is set and the result has a committed version to reuse."""
        return self.resume and self.has(name)

    def location(self, name: str) -> str:
        """Return the directory of the latest committed version."""
        latest_dir = self._newest(name)
        if latest_dir is None:
            raise FileNotFoundError(f"{self.path} holds no complete version of {name}")
        return latest_dir.location

    def save(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new version directory, then commit that version."""
        version_dir = self._version(name, max(self._numbers(name), default=0) + 1)
        write_fn(version_dir.location)
        (version_dir / MARKER_FILE).create_empty()
        return version_dir.location

    def read(self, name: str) -> DataFrame:
        version_dir = self.location(name)
        schema = StoragePath(self.spark, f"{version_dir}/{SCHEMA_FILE}").read_json()
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(version_dir)

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as a new version of a Parquet table and return the written table."""
        if self.is_finished(name):
            return self.read(name)
        if df.isLocal():
            # Write small, driver-local reports to a single file to preserve row order.
            df = df.coalesce(1)

        def write_table(version_dir: str) -> None:
            df.write.parquet(version_dir, partitionBy=list(partition_by))
            StoragePath(self.spark, f"{version_dir}/{SCHEMA_FILE}").write_json(
                df.schema.jsonValue()
            )

        return self.spark.read.schema(df.schema).parquet(self.save(name, write_table))

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish independent tables concurrently."""
        publish_tasks = [partial(self.publish, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, publish_tasks)))

    def _numbers(self, name: str) -> list[int]:
        children = StoragePath(self.spark, f"{self.path}/{name}").child_names()
        return [int(child[1:]) for child in children if re.fullmatch(r"v[0-9]+", child)]

    def _version(self, name: str, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}/v{version:06d}")

    def _newest(self, name: str) -> StoragePath | None:
        for version in sorted(self._numbers(name), reverse=True):
            version_dir = self._version(name, version)
            if (version_dir / MARKER_FILE).exists():
                return version_dir
        return None
