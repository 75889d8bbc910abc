"""Binary file I/O on shared storage for Spark tasks.

Locations are Hadoop paths with a scheme that PyArrow can open: ``file``, ``hdfs``, ``s3a``, ``gs``
or ``abfs``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from propensity.sources.storage import StoragePath


def new_folder(spark: SparkSession, location: str) -> str:
    """Create an empty folder and return its fully qualified path for use in tasks."""
    folder = StoragePath(spark, location)
    folder.create_folder()
    return folder.qualified()


def open_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Data goes to a hidden temporary file that is renamed on completion, so a lost executor leaves
    at most that temporary file, and a task retry overwrites the previous attempt's output.
    """
    filesystem, path = _resolve(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.S
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
