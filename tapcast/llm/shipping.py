"""Distribute this package to executors so that tasks can import it without a local installation."""

from __future__ import annotations

import io
import zipfile
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tapcast.sources import files
from tapcast.sources.scratch import new_scratch_path

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the sources to the shared scratch directory and register them with `addPyFile`, once per SparkContext."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("tapcast"), "tapcast")
    location = files.qualify_path(spark, new_scratch_path(spark, "code") + ".zip")
    fs, path = files.resolve_path(spark, location)
    sink = fs.create(path)
    sink.write(zip_buffer.getvalue())
    sink.close()
    spark.sparkContext.addPyFile(path.toUri().toString())
    _shipped_contexts.add(spark.sparkContext)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
