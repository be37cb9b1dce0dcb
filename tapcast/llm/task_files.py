"""Direct file I/O from tasks, for formats that have no Spark data source.

Locations are fully qualified Hadoop paths on a filesystem that Arrow also supports: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from tapcast.sources import files


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output directory and return its qualified path. Raise `FileExistsError` if it is not empty."""
    if files.list_entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def is_mounted(location: str) -> bool:
    return location.startswith(("file:", "/"))


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so a failed or retried task never publishes a partial file."""
    fs, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as sink:
        yield sink
    fs.move(temp_path, path)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading. Files on a mounted filesystem are memory-mapped for zero-copy reads."""
    fs, path = _resolve_filesystem(location)
    return pa.memory_map(path) if is_mounted(location) else fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if is_mounted(location):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
