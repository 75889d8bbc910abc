"""Lightweight file operations on the session's configured file system."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_json(self) -> Any:
        with closing(self._files.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def create_folder(self) -> None:
        """Create a directory, failing if it already exists and is not empty."""
        if self.child_names():
            raise FileExistsError(f"{self.location} is not empty")
        self._files.mkdirs(self._path)

    def create_empty(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._files.create(self._path, False).close()
