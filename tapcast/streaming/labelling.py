"""Label served clicks by joining them with delayed download reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast.models.registry import Model
from tapcast.operators.features import with_features
from tapcast.operators.skew import repartition_by_keys
from tapcast.schema import DERIVED_SCHEMA, FEATURES, LABEL, STREAMED_CLICK_SCHEMA
from tapcast.sources.incremental import UpsertTable
from tapcast.sources.scratch import materialize
from tapcast.sources.tables import overwrite_table
from tapcast.sources.topics import Topic
from tapcast.streaming.runner import for_each_batch, get_batch_output_name
from tapcast.streaming.scoring import POLL_KEYS

SERVED_CLICK_SCHEMA = f"poll_id bigint, {STREAMED_CLICK_SCHEMA}"
DOWNLOAD_REPORT_SCHEMA = "click_id bigint, attributed_time timestamp"
_STORED_SCHEMA = f"{SERVED_CLICK_SCHEMA}, {DERIVED_SCHEMA}, prediction int, attributed_time timestamp"
LABELLED_SCHEMA = f"{_STORED_SCHEMA}, {LABEL} int"

_SERVED_COLUMNS = ("poll_id", "click_id", "ip", "click_time", *FEATURES, "prediction")
_REPORT_COLUMNS = ("click_id", "attributed_time")


class DelayedLabelJoiner:
    """Scores a click stream on arrival and joins it with a stream of delayed download reports.

    A report matches on `click_id` if its time is 0 to `attribution_window` after the click; the earliest is used.
    Either stream may lag the other indefinitely, which a watermark would not allow. Both sides are therefore
    persisted in tables, and each batch scans only the time range it can match.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        output: Topic,
        attribution_window: timedelta = timedelta(days=1),
    ):
        self._checkpoint = f"{path}/checkpoint"
        self._model = model
        self._output = output
        self._wait_micros = attribution_window // timedelta(microseconds=1)
        self._clicks = UpsertTable(
            spark, f"{path}/clicks", _STORED_SCHEMA, _get_earliest_downloads
        )
        self._reports = UpsertTable(
            spark,
            f"{path}/reports",
            f"{DOWNLOAD_REPORT_SCHEMA}, matched boolean",
            _deduplicate_reports,
        )

    def start(
        self, clicks: DataFrame, reports: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Consume SERVED_CLICK_SCHEMA and DOWNLOAD_REPORT_SCHEMA streams. A poll must not span micro-batches."""
        events = clicks.unionByName(
            reports.withColumn("matched", F.lit(False)), allowMissingColumns=True
        )
        return for_each_batch(events, self._handle, self._checkpoint, interval)

    def export(self, labelled_path: str, unmatched_path: str) -> None:
        """Write all clicks so far as a labelled table for retraining, and unmatched reports as a separate table."""
        label = F.col("attributed_time").isNotNull().cast("int")
        overwrite_table(self._clicks.read().withColumn(LABEL, label), labelled_path)
        overwrite_table(
            self._reports.read().filter("NOT matched").select(*_REPORT_COLUMNS),
            unmatched_path,
        )

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        features = with_features(batch.filter("matched IS NULL"), POLL_KEYS)
        scored = materialize(self._model.predict(features).select(*_SERVED_COLUMNS))
        self._output.publish(scored, get_batch_output_name(batch, batch_id))

        reports = batch.filter("NOT matched").select(*_REPORT_COLUMNS)
        max_delay = self._wait_micros
        stored_clicks = _filter_by_time_range(
            self._clicks.read(), "click_time", reports, "attributed_time", -max_delay, 0
        )
        stored_reports = _filter_by_time_range(
            self._reports.read(), "attributed_time", scored, "click_time", 0, max_delay
        )
        clicks = scored.unionByName(stored_clicks.select(*_SERVED_COLUMNS))
        downloads = reports.unionByName(
            stored_reports.select(*_REPORT_COLUMNS)
        ).distinct()
        row_count = scored.count() + self._clicks.stored_rows()
        matches = materialize(
            repartition_by_keys(clicks, ["click_id"], row_count)
            .join(repartition_by_keys(downloads, ["click_id"], row_count), "click_id")
            .filter(
                (
                    F.unix_micros("attributed_time") - F.unix_micros("click_time")
                ).between(0, max_delay)
            )
        )
        self._clicks.upsert(
            matches.unionByName(scored, allowMissingColumns=True), batch_id
        )
        matched_reports = matches.select(*_REPORT_COLUMNS, F.lit(True).alias("matched"))
        self._reports.upsert(
            matched_reports.unionByName(reports.withColumn("matched", F.lit(False))),
            batch_id,
        )


def _filter_by_time_range(
    df: DataFrame,
    time_col: str,
    batch: DataFrame,
    batch_time_col: str,
    min_offset: int,
    max_offset: int,
) -> DataFrame:
    """Filter `df` to the batch's time range, extended by the offsets in microseconds, using a pushdown predicate."""
    min_time, max_time = batch.agg(
        F.unix_micros(F.min(batch_time_col)), F.unix_micros(F.max(batch_time_col))
    ).first()
    if min_time is None:
        return df.filter(F.lit(False))
    return df.filter(
        f"{time_col} BETWEEN timestamp_micros({min_time + min_offset}) AND timestamp_micros({max_time + max_offset})"
    )


def _get_earliest_downloads(clicks: DataFrame) -> DataFrame:
    # Keys are nearly unique, so partial aggregation before the shuffle would only buffer entire input splits.
    repartitioned = repartition_by_keys(clicks, _SERVED_COLUMNS, clicks.count())
    return repartitioned.groupBy(*_SERVED_COLUMNS).agg(
        F.min("attributed_time").alias("attributed_time")
    )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_REPORT_COLUMNS).agg(F.bool_or("matched").alias("matched"))
