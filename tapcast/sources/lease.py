"""A lease in shared storage that prevents concurrent runs of a job."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tapcast.sources import files


class LeaseHeldError(RuntimeError):
    """Another run holds the lease."""


@contextmanager
def exclusive_run(
    spark: SparkSession, folder: str, expiry_seconds: float = 300.0
) -> Iterator[None]:
    """Hold the lease in `folder` for the duration of the block, or raise `LeaseHeldError`.

    Each run writes its own marker file before checking for others, so two runs can never both
    acquire the lease. A heartbeat thread renews the marker. A killed run's marker is ignored
    once it is older than `expiry_seconds`, as measured by the storage system's clock.
    """
    marker_name = f"run-{uuid.uuid4().hex}"
    fs, marker_path = files.resolve_path(spark, f"{folder}/{marker_name}")
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(expiry_seconds / 5):
            fs.create(marker_path, True).close()

    fs.create(marker_path, False).close()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        heartbeats = {
            entry.name: entry.modified_ms for entry in files.list_entries(spark, folder)
        }
        now_ms = heartbeats.pop(marker_name)
        if any(
            now_ms - heartbeat_ms < expiry_seconds * 1000
            for heartbeat_ms in heartbeats.values()
        ):
            raise LeaseHeldError(f"another run holds the lease in {folder}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        fs.delete(marker_path, False)
