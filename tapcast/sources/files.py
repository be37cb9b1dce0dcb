"""File operations via the Hadoop FileSystem API, for any location Spark can read: hdfs://, s3a:// or local."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    name: str
    modified_ms: int


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    fs, path = resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = resolve_path(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, table: str) -> bool:
    """Check whether the folder has the `_SUCCESS` marker of a committed Spark write."""
    return exists(spark, f"{table}/_SUCCESS")


def require_disjoint_paths(spark: SparkSession, *locations: str) -> None:
    """Raise if any locations are equal or nested, since overwriting one would destroy the other."""
    folders = [
        qualify_path(spark, location).rstrip("/") + "/" for location in locations
    ]
    for outer, inner in permutations(folders, 2):
        if inner.startswith(outer):
            raise ValueError(f"the locations {outer} and {inner} overlap")


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return a folder's non-hidden entries sorted by name, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    entries = (
        FileEntry(status.getPath().getName(), status.getModificationTime())
        for status in fs.listStatus(path)
    )
    return sorted(
        (entry for entry in entries if not entry.name.startswith(("_", "."))),
        key=lambda entry: entry.name,
    )


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = resolve_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, failing if the target already exists."""
    fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def retire(spark: SparkSession, location: str, folder: str) -> None:
    """Move obsolete data into `folder`, where it is retained until its owner deletes it."""
    make_folder(spark, folder)
    target = f"{folder}/{location.rpartition('/')[2]}"
    move(
        spark,
        location,
        f"{target}-{uuid.uuid4().hex}" if exists(spark, target) else target,
    )
