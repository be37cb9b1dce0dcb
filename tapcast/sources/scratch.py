"""Working space in the shared folder named by `spark.checkpoint.dir`.

Intermediate results are written there as tables. Unlike cached blocks they outlive the executors
that computed them, and every later reader sees the same rows.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapcast.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_pending_cleanup: ContextVar[list[str]] = ContextVar("intermediate tables")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch folder."""
    return f"{_get_scratch_root(spark).rstrip('/')}/tapcast/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession, prefix: str) -> str:
    """Return a `new_scratch_path`, registered for cleanup by the enclosing `tidy_afterwards` block, if any."""
    path = new_scratch_path(spark, prefix)
    _pending_cleanup.get([]).append(path)
    return path


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Compute `rows` once, write the result to scratch space and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = new_intermediate_path(spark, "step")
    rows.write.parquet(path, partitionBy=partition_by, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def tidy_afterwards(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate folders created within the block."""
    cleanup_paths: list[str] = []
    token = _pending_cleanup.set(cleanup_paths)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for location in cleanup_paths:
            fs, path = files.resolve_path(spark, location)
            fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapcast-"))
    return sc.getCheckpointDir()
