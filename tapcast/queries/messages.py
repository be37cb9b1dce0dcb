"""Ingestion and monitoring of the input topic. The streaming jobs are backfilled from the topic archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapcast.operators.messages import decode
from tapcast.plans.traffic_reports import compute_discard_losses
from tapcast.queries import shared_sql as sql
from tapcast.schema import MESSAGE_ID_SCHEMA, STREAMED_CLICK_SCHEMA
from tapcast.sources.archive import backfill
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.tables import load, load_stream
from tapcast.streaming import ingest, monitors
from tapcast.streaming.scoring import POLL_KEYS, QUARANTINE_SCHEMA


def backfill_polls(
    spark: SparkSession, tables: str, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Backfill a streaming job from the full input topic, restarting it partway through. Polls are never split."""
    backfill(load(spark, tables, "click_messages"), POLL_KEYS, start_job)


def _backfill_to_table(
    spark: SparkSession, tables: str, start: Callable[..., StreamingQuery], schema: str
) -> DataFrame:
    base_dir = new_scratch_path(spark, "landing")
    backfill_polls(
        spark,
        tables,
        lambda messages_df: start(
            messages_df, f"{base_dir}/table", f"{base_dir}/checkpoint"
        ),
    )
    return spark.read.schema(schema).parquet(f"{base_dir}/table")


def decode_click_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Decode the topic's raw payloads into a table of typed clicks, skipping malformed messages."""
    return _backfill_to_table(
        spark,
        tables,
        ingest.start_decoding,
        f"{MESSAGE_ID_SCHEMA}, {STREAMED_CLICK_SCHEMA}",
    )


DECODE_CLICK_MESSAGES_SQL = (
    f"SELECT * EXCLUDE (poll_id, sent_at) FROM {sql.VALID_MESSAGES}"
)


def quarantine_click_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine each malformed message with its payload and failure reason so that it can be fixed and resent."""
    return _backfill_to_table(spark, tables, ingest.start_quarantine, QUARANTINE_SCHEMA)


QUARANTINE_CLICK_MESSAGES_SQL = f"""
SELECT topic_partition, topic_offset, poll_id, reason, payload FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def poll_discard_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Count the valid clicks left unscored if every poll containing a malformed message is discarded."""
    return compute_discard_losses(decode(load(spark, tables, "click_messages")))


POLL_DISCARD_LOSS_SQL = f"""
WITH judged AS (SELECT *, count(reason) OVER (PARTITION BY poll_id) > 0 AS discarded FROM {sql.DECODED_MESSAGES})
SELECT poll_id, count(*) AS messages, count(reason) AS bad_messages, discarded,
       count(*) FILTER (discarded AND reason IS NULL) AS lost_messages,
       count(DISTINCT click_id) FILTER (
           reason IS NULL AND click_id NOT IN (SELECT click_id FROM judged WHERE NOT discarded)) AS unanswered_clicks
FROM judged GROUP BY poll_id, discarded
"""


def stream_running_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running totals of the six per-IP count features instead of resetting them after each poll."""
    running_counts = monitors.RunningCounts(
        spark, new_scratch_path(spark, "running-counts")
    )
    backfill_polls(spark, tables, running_counts.start)
    return running_counts.read()


STREAM_RUNNING_COUNTS_SQL = f"SELECT * FROM {sql.count_by_key(sql.VALID_MESSAGES)}"


def stream_ip_hour_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate clicks per IP in hourly tumbling windows. Clicks arriving over 12 hours late go to a side table."""
    hourly_windows = monitors.HourlyWindows(
        spark, new_scratch_path(spark, "hourly-windows")
    )
    backfill_polls(spark, tables, hourly_windows.start)
    return hourly_windows.read()


STREAM_IP_HOUR_WINDOWS_SQL = f"""
SELECT ip, date_trunc('hour', click_time) AS window_start, count(*) AS click_count,
       count(DISTINCT channel) AS channels, count(DISTINCT app) AS apps
FROM {sql.VALID_MESSAGES} WHERE sent_at <= window_start + INTERVAL 13 HOURS GROUP BY ALL
"""


def stream_load_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the scoring service's load per minute, for capacity planning and detecting producer lag."""
    monitor = monitors.ServiceLoadMonitor(
        spark, new_scratch_path(spark, "service-load")
    )
    monitor.start(load_stream(spark, tables, "click_messages")).awaitTermination()
    return monitor.read()


STREAM_LOAD_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', sent_at) AS minute_start, topic_partition, count(*) AS messages,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes, count(reason) AS bad_messages,
       max(floor((epoch_us(sent_at) - epoch_us(click_time)) / 1000)::BIGINT) FILTER (reason IS NULL) AS max_delay_ms
FROM {sql.DECODED_MESSAGES} GROUP BY ALL
"""


def stream_heavy_hitter_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Find the IPs that account for at least 0.5% of the stream, using a fixed number of counters."""
    monitor = monitors.HeavyHitterMonitor(spark, new_scratch_path(spark, "flood-watch"))
    backfill_polls(spark, tables, monitor.start)
    return monitor.read()
