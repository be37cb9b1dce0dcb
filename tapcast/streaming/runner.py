"""Shared helpers for starting streaming queries.

Without an `interval`, a query processes all available data and stops, so a scheduler can rerun it.
With an `interval`, such as "1 second", it runs on a processing-time trigger until stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapcast.sources.incremental import format_batch_name
from tapcast.sources.scratch import tidy_afterwards


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call `handler` for each micro-batch. After a failure, it is called again with the same rows and batch ID."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with tidy_afterwards(batch.sparkSession):
            handler(batch, batch_id)

    return (
        _build_writer(stream, checkpoint, interval)
        .foreachBatch(handle_with_cleanup)
        .start()
    )


def get_batch_output_name(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch output name that is stable across restarts and unique per checkpoint."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{format_batch_name(batch_id)}-{query_id}"


def append_to_table(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each row to a Parquet table exactly once, using the commit log of Spark's file sink."""
    return _build_writer(stream, checkpoint, interval).format("parquet").start(path)


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until a running query has processed all data that arrived before this call."""
    # The first call can return early if a check for new data began before the latest data arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def _build_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )
