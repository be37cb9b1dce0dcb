"""Streaming ingestion of new CSV files, valid messages and malformed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapcast.operators.messages import decode, get_malformed_messages, get_valid_clicks
from tapcast.schema import CLICK_COLUMNS
from tapcast.sources.click_files import stream_click_files
from tapcast.sources.text_files import extract_file_name
from tapcast.streaming.runner import append_to_table


def start_staging(
    spark: SparkSession,
    csv_dir: str,
    staged_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append clicks from each new file in `csv_dir` to the staging table exactly once, with the source file name."""
    clicks = stream_click_files(spark, csv_dir)
    staged = clicks.select(
        extract_file_name(spark, clicks["file_path"], csv_dir).alias("file_name"),
        *CLICK_COLUMNS,
    )
    return append_to_table(staged, staged_path, checkpoint, interval)


def start_decoding(
    messages: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Decode messages and append the valid ones to a table of typed clicks."""
    return append_to_table(
        get_valid_clicks(decode(messages)), path, checkpoint, interval
    )


def start_quarantine(
    messages: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append malformed messages to a quarantine table, with their raw payload and failure reason."""
    return append_to_table(
        get_malformed_messages(decode(messages)), path, checkpoint, interval
    )
