"""Running aggregates over the entire click stream.

Each monitor stores its tables and checkpoint under one directory. `start` consumes a stream of raw
messages, and `read` returns the current metrics. Messages may arrive out of order and none are dropped by
a watermark, so the metrics do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast.functions.clock import HOUR_SECONDS, utc_hour_start
from tapcast.functions.columns import zero_if_null
from tapcast.operators.features import count_tables, summed_counts, with_time_parts
from tapcast.operators.messages import decode, get_valid_clicks
from tapcast.operators.sketches import MisraGriesSketch
from tapcast.schema import COUNT_TABLE_SCHEMA, MESSAGE_ID_SCHEMA, STREAMED_CLICK_SCHEMA
from tapcast.sources.incremental import UpsertTable, PartedTable, format_batch_name
from tapcast.sources.scratch import cached
from tapcast.streaming.runner import for_each_batch


class RunningCounts:
    """Maintains the six cumulative per-IP counts, using the count table schema."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(
            spark, f"{path}/table", COUNT_TABLE_SCHEMA, summed_counts
        )

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            with_time_parts(get_valid_clicks(decode(messages))),
            self._handle,
            self._checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _handle(self, clicks: DataFrame, batch_id: int) -> None:
        self.table.upsert(count_tables(clicks), batch_id)


class HourlyWindows:
    """Counts clicks, distinct channels and distinct apps per IP in hourly tumbling windows of click time.

    A click sent more than `grace_hours` after its window ends goes to the `late` table instead. Counts
    are stored per channel and app, which keeps the distinct counts exact without collecting sets.
    """

    _KEY = ("ip", "window_start", "channel", "app")
    _LATE_SCHEMA = f"{MESSAGE_ID_SCHEMA}, sent_at timestamp, {STREAMED_CLICK_SCHEMA}"

    def __init__(self, spark: SparkSession, path: str, grace_hours: int = 12):
        schema = (
            "ip int, window_start timestamp, channel int, app int, click_count bigint"
        )
        self._checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(spark, f"{path}/table", schema, self._summed)
        self._allowed_micros = (1 + grace_hours) * HOUR_SECONDS * 1_000_000
        self.late = PartedTable(spark, f"{path}/late", self._LATE_SCHEMA)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        clicks = get_valid_clicks(decode(messages)).withColumn(
            "window_start", utc_hour_start("click_time")
        )
        return for_each_batch(clicks, self._handle, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy("ip", "window_start")
            .agg(
                F.sum("click_count").alias("click_count"),
                F.count_distinct("channel").alias("channels"),
                F.count_distinct("app").alias("apps"),
            )
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        is_late = (
            F.unix_micros("sent_at") - F.unix_micros("window_start")
            > self._allowed_micros
        )
        with cached(batch) as clicks:
            self.late.add(clicks.filter(is_late), format_batch_name(batch_id))
            self.table.upsert(
                clicks.filter(~is_late).withColumn("click_count", F.lit(1)), batch_id
            )

    @classmethod
    def _summed(cls, counts: DataFrame) -> DataFrame:
        return counts.groupBy(*cls._KEY).agg(F.sum("click_count").alias("click_count"))


class ServiceLoadMonitor:
    """Tracks message count, payload bytes, malformed messages and maximum delay per minute and topic partition.

    Each batch's metrics are merged into the table, so the query stays stateless however long it runs.
    """

    _KEY = ("minute_start", "topic_partition")
    _SUMS = ("messages", "payload_bytes", "bad_messages")

    def __init__(self, spark: SparkSession, path: str):
        metrics_ddl = ", ".join(
            f"{name} bigint" for name in (*self._SUMS, "max_delay_ms")
        )
        schema = f"minute_start timestamp, topic_partition int, {metrics_ddl}"
        self._checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(spark, f"{path}/table", schema, self._combined)

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        sent_micros = F.unix_micros("sent_at")
        delay_ms = F.when(
            F.col("reason").isNull(),
            F.unix_millis("sent_at") - F.unix_millis("click_time"),
        )
        metrics = decode(messages).select(
            F.timestamp_micros(sent_micros - F.pmod(sent_micros, 60_000_000)).alias(
                "minute_start"
            ),
            "topic_partition",
            F.lit(1).alias("messages"),
            zero_if_null(F.length("payload")).alias("payload_bytes"),
            F.col("reason").isNotNull().cast("int").alias("bad_messages"),
            delay_ms.alias("max_delay_ms"),
        )
        return for_each_batch(metrics, self.table.upsert, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    @classmethod
    def _combined(cls, metrics: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in cls._SUMS]
        return metrics.groupBy(*cls._KEY).agg(
            *sums, F.max("max_delay_ms").alias("max_delay_ms")
        )


class HeavyHitterMonitor:
    """Tracks IPs that send at least `share` of all messages, using a fixed-size Misra-Gries sketch."""

    def __init__(
        self, spark: SparkSession, path: str, share: float = 0.005, capacity: int = 2000
    ):
        if share * (capacity + 1) <= 1:
            raise ValueError(
                f"{capacity} counters cannot be sure to keep an address with a share of {share}"
            )
        self._checkpoint = f"{path}/checkpoint"
        self._summaries = PartedTable(
            spark, f"{path}/summaries", MisraGriesSketch.SCHEMA
        )
        self._sketch = MisraGriesSketch(capacity)
        self._share = share

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            get_valid_clicks(decode(messages)).select("ip"),
            self._handle,
            self._checkpoint,
            interval,
        )

    def read(self) -> DataFrame:
        return self._sketch.report(
            self._summaries.read(self._summaries.last()), self._share
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        previous_summary = self._summaries.read(
            [format_batch_name(batch_id - 1)] if batch_id else []
        )
        with cached(batch) as clicks:
            self._summaries.add(
                self._sketch.update(previous_summary, clicks),
                format_batch_name(batch_id),
            )
