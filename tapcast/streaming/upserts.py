"""Streaming upserts that keep the latest row per key despite duplicate and out-of-order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast.models.registry import Model
from tapcast.operators.messages import decode
from tapcast.operators.skew import counted_input
from tapcast.schema import MESSAGE_ID_SCHEMA, TABLE_SCHEMAS
from tapcast.sources.incremental import UpsertTable
from tapcast.sources.scratch import cached
from tapcast.streaming.runner import for_each_batch
from tapcast.streaming.scoring import in_polls, score_clicks


class MetricHistory:
    """Maintains the latest logged value per run, metric and step, breaking timestamp ties by the largest value."""

    def __init__(self, spark: SparkSession, path: str):
        self._checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(
            spark, f"{path}/table", TABLE_SCHEMAS["run_metrics"], self._latest
        )

    def start(self, metrics: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(metrics, self.table.upsert, self._checkpoint, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _latest(metrics: DataFrame) -> DataFrame:
        # Timestamp ties follow Spark's value ordering: null sorts below all numbers and NaN above.
        latest = F.max(F.struct("logged_at", "metric_value")).alias("last")
        return (
            metrics.groupBy("run_id", "metric", "step")
            .agg(latest)
            .select("run_id", "metric", "step", "last.*")
        )


class CurrentPredictions:
    """Maintains the prediction from the latest message and the delivery count for each click ID."""

    _SCHEMA = f"click_id bigint, sent_at timestamp, {MESSAGE_ID_SCHEMA}, prediction int, deliveries bigint"

    def __init__(self, spark: SparkSession, path: str, model: Model):
        self._checkpoint = f"{path}/checkpoint"
        self.table = UpsertTable(spark, f"{path}/table", self._SCHEMA, self._latest)
        self._model = model

    def start(self, messages: DataFrame, interval: str | None = None) -> StreamingQuery:
        return for_each_batch(
            decode(messages), self._handle, self._checkpoint, interval
        )

    def read(self) -> DataFrame:
        return self.table.read().select(
            "click_id", "sent_at", "prediction", "deliveries"
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as decoded, counted_input(row_count := decoded.count()):
            scored = score_clicks(in_polls(decoded, batch_id, row_count), self._model)
            self.table.upsert(scored.withColumn("deliveries", F.lit(1)), batch_id)

    @staticmethod
    def _latest(scored: DataFrame) -> DataFrame:
        latest = F.max(
            F.struct("sent_at", "topic_partition", "topic_offset", "prediction")
        ).alias("last")
        merged = scored.groupBy("click_id").agg(
            latest, F.sum("deliveries").alias("deliveries")
        )
        return merged.select("click_id", "last.*", "deliveries")
