"""Variants of the scoring service, run over the archived input topic and replayed files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast import settings
from tapcast.functions.clock import utc_date
from tapcast.models.registry import ModelRegistry
from tapcast.plans.parallel import side_by_side
from tapcast.plans.retraining import first_release
from tapcast.queries import shared_sql as sql
from tapcast.queries.evaluation import load_current_model, load_stored_forest
from tapcast.queries.features import feature_count_tables
from tapcast.queries.messages import backfill_polls
from tapcast.queries.preparation import restore_input_files
from tapcast.schema import (
    DERIVED_SCHEMA,
    MESSAGE_ID_SCHEMA,
    MESSAGE_SCHEMA,
    STREAMED_CLICK_SCHEMA,
)
from tapcast.sources.archive import deliver_in_batches, restore_text_files
from tapcast.sources.daily_archive import DailyArchive
from tapcast.sources.incremental import PartedTable
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.stored_counts import CountFeatureStore
from tapcast.sources.tables import load, load_stream, create_local_dataframe
from tapcast.sources.topics import BYTES_PER_TRIGGER, FolderTopic
from tapcast.streaming import replay, scoring
from tapcast.streaming.runner import wait_until_idle
from tapcast.streaming.upserts import CurrentPredictions

_OUTPUT_ID_SCHEMA = f"{MESSAGE_ID_SCHEMA}, click_id bigint"
_OUTPUT_ID_COLUMNS = "topic_partition, topic_offset, click_id"
_PREDICTIONS_SQL = f"(SELECT *, (score > 0)::INT AS prediction FROM {sql.score_logistic(sql.POLL_FEATURES, sql.CURRENT_MODEL)})"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"
_TRIMMED_LINES_SQL = f"(SELECT *, regexp_replace(line_text, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g') AS message FROM replay_file_lines)"


def _run_scoring_service(
    spark: SparkSession,
    tables: str,
    answer: Callable[[DataFrame], DataFrame],
    schema: str,
    quarantine: PartedTable | None = None,
) -> DataFrame:
    """Run the scoring service over the full input topic and return its published output."""
    base_dir = new_scratch_path(spark, "service")
    output_topic = FolderTopic(f"{base_dir}/predictions", schema)

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        return scoring.start_service(
            messages_df, answer, output_topic, f"{base_dir}/checkpoint", quarantine
        )

    backfill_polls(spark, tables, start_query)
    return output_topic.read(spark)


def _create_quarantine_table(spark: SparkSession) -> PartedTable:
    return PartedTable(
        spark, new_scratch_path(spark, "quarantine"), scoring.QUARANTINE_SCHEMA
    )


def score_click_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Publish one traceable prediction per click and quarantine malformed messages, resuming after a restart."""
    score_batch = partial(scoring.score_clicks, model=load_current_model(spark, tables))
    return _run_scoring_service(
        spark,
        tables,
        score_batch,
        scoring.PREDICTION_SCHEMA,
        _create_quarantine_table(spark),
    )


SCORE_CLICK_STREAM_SQL = f"SELECT topic_partition, topic_offset, poll_id, click_id, prediction FROM {_PREDICTIONS_SQL}"


def release_and_serve(spark: SparkSession, tables: str) -> DataFrame:
    """Run the pipeline end to end: train on the CSV files, publish the model, and score the topic with it.

    The scorer loads its model only from the registry. Returns an empty DataFrame if no model could be fitted.
    """
    paths = restore_input_files(spark, tables)
    schema = f"{_OUTPUT_ID_SCHEMA}, probability double, prediction int"
    if not first_release(
        spark, paths, output_files=settings.output_files(spark)
    ).accepted:
        return create_local_dataframe(spark, [], schema)
    score_batch = partial(
        scoring.score_clicks, model=ModelRegistry(spark, paths.models).current()
    )
    return _run_scoring_service(
        spark, tables, score_batch, schema, _create_quarantine_table(spark)
    )


def compact_scoring_output(spark: SparkSession, tables: str) -> DataFrame:
    """Score the topic, compact the outputs into daily archives after each run, and reconcile the archived messages."""
    base_dir = new_scratch_path(spark, "compaction")
    output_topic = FolderTopic(
        f"{base_dir}/predictions", scoring.TIMED_PREDICTION_SCHEMA
    )
    quarantine = PartedTable(
        spark, f"{base_dir}/quarantine", scoring.TIMED_QUARANTINE_SCHEMA
    )
    archives = [
        DailyArchive(spark, f"{sink.path}-archive", sink.path, sink.schema)
        for sink in (output_topic, quarantine)
    ]
    score_batch = partial(scoring.score_clicks, model=load_current_model(spark, tables))

    def score_and_compact(messages_df: DataFrame) -> StreamingQuery:
        query = scoring.start_service(
            messages_df, score_batch, output_topic, f"{base_dir}/checkpoint", quarantine
        )
        query.awaitTermination()
        list(side_by_side(spark, DailyArchive.compact, archives))
        return query

    backfill_polls(spark, tables, score_and_compact)
    return scoring.reconcile_messages(*[archive.read() for archive in archives])


COMPACT_SCORING_OUTPUT_SQL = f"""
SELECT make_timestamp(epoch_us(m.sent_at))::DATE AS sent_date, topic_partition, count(prediction) AS scored,
       count(*) FILTER (prediction = 1) AS predicted_downloads, count(*) - scored AS quarantined,
       coalesce(sum(octet_length(m.payload)) FILTER (prediction IS NULL), 0)::BIGINT AS quarantined_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset
FROM click_messages AS m LEFT JOIN {_PREDICTIONS_SQL} USING (topic_partition, topic_offset) GROUP BY 1, 2
"""


def publish_poll_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Publish one message per poll with one prediction per line, for consumers that expect this format.

    Polls containing a malformed message produce no output.
    """
    score_batch = partial(
        scoring.score_whole_polls, model=load_current_model(spark, tables)
    )
    published_df = _run_scoring_service(
        spark, tables, score_batch, scoring.POLL_MESSAGE_SCHEMA
    )
    return published_df.select(
        "poll_id", "click_count", F.col("payload").cast("string").alias("message")
    )


PUBLISH_POLL_PREDICTIONS_SQL = f"""
SELECT poll_id, count(*) AS click_count,
       string_agg(prediction, chr(10) ORDER BY topic_partition, topic_offset) AS message
FROM {_PREDICTIONS_SQL} WHERE poll_id NOT IN (SELECT poll_id FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL) GROUP BY poll_id
"""


def poll_features(spark: SparkSession, tables: str) -> DataFrame:
    """Log the exact features used at serving time, with counts computed within each poll."""
    base_dir = new_scratch_path(spark, "feature-log")
    schema = f"{MESSAGE_ID_SCHEMA}, poll_id bigint, {STREAMED_CLICK_SCHEMA}, {DERIVED_SCHEMA}"
    feature_log = FolderTopic(f"{base_dir}/features", schema)
    messages_df = load_stream(spark, tables, "click_messages")
    scoring.start_service(
        messages_df, scoring.polled_features, feature_log, f"{base_dir}/checkpoint"
    ).awaitTermination()
    return feature_log.read(spark)


POLL_FEATURES_SQL = f"""
SELECT topic_partition, topic_offset, poll_id, click_id, ip, app, device, os, channel, click_time, day_of_week, hour,
       {sql.COUNT_LIST}
FROM {sql.POLL_FEATURES}
"""


def score_stream_with_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Score the stream with the stored random forest, returning probabilities and predictions."""
    score_batch = partial(scoring.score_clicks, model=load_stored_forest(spark, tables))
    return _run_scoring_service(
        spark,
        tables,
        score_batch,
        f"{_OUTPUT_ID_SCHEMA}, probability double, prediction int",
    )


SCORE_STREAM_WITH_FOREST_SQL = f"SELECT {_OUTPUT_ID_COLUMNS}, probability, prediction FROM {sql.score_forest(sql.POLL_FEATURES)}"


def score_stream_with_rollout(spark: SparkSession, tables: str) -> DataFrame:
    """Score across model releases by reloading the model table for every micro-batch. No poll mixes model versions."""

    def score_batch(decoded_df: DataFrame) -> DataFrame:
        return scoring.score_by_release(
            decoded_df, load(spark, tables, "logistic_models")
        )

    return _run_scoring_service(
        spark,
        tables,
        score_batch,
        f"{_OUTPUT_ID_SCHEMA}, model_version bigint, prediction int",
    )


SCORE_STREAM_WITH_ROLLOUT_SQL = f"""
WITH polls AS (SELECT poll_id, max(sent_at) AS poll_time FROM click_messages GROUP BY poll_id),
releases AS (
    SELECT poll_id, (SELECT max(model_version) FROM logistic_models WHERE published_at <= poll_time) AS model_version
    FROM polls)
SELECT {_OUTPUT_ID_COLUMNS}, model_version, ({sql.margin()} > 0)::INT AS prediction
FROM {sql.POLL_FEATURES} JOIN releases USING (poll_id) LEFT JOIN logistic_models USING (model_version)
"""


def score_stream_with_log_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Score with count features precomputed from the click log so that their scale matches the training data."""
    feature_store = CountFeatureStore.write(
        feature_count_tables(spark, tables), new_scratch_path(spark, "served-counts")
    )
    score_batch = partial(
        scoring.score_with_stored_counts,
        counts=feature_store,
        model=load_current_model(spark, tables),
    )
    return _run_scoring_service(
        spark,
        tables,
        score_batch,
        f"{_OUTPUT_ID_SCHEMA}, known_ip boolean, margin double, prediction int",
    )


_LOG_COUNT_LOOKUP_SQL = f"""(
    WITH log AS {sql.with_time_features(sql.CLICKS)}
    SELECT *, (SELECT count(*) FROM log WHERE ip = m.ip) AS ip_count,
        (SELECT count(*) FROM log WHERE ip = m.ip AND hour = m.hour AND day_of_week = m.day_of_week) AS ip_day_hour,
        (SELECT count(*) FROM log WHERE ip = m.ip AND hour = m.hour AND channel = m.channel) AS ip_hour_channel,
        (SELECT count(channel) FROM log WHERE ip = m.ip AND hour = m.hour AND os = m.os) AS ip_hour_os,
        (SELECT count(channel) FROM log WHERE ip = m.ip AND hour = m.hour AND app = m.app) AS ip_hour_app,
        (SELECT count(channel) FROM log WHERE ip = m.ip AND hour = m.hour AND device = m.device) AS ip_hour_device
    FROM {sql.with_time_features(sql.VALID_MESSAGES)} AS m)"""
SCORE_STREAM_WITH_LOG_COUNTS_SQL = f"""
SELECT {_OUTPUT_ID_COLUMNS}, ip_count > 0 AS known_ip, score AS margin, (score > 0)::INT AS prediction
FROM {sql.score_logistic(_LOG_COUNT_LOOKUP_SQL, sql.CURRENT_MODEL)}
"""


def upsert_click_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the latest prediction for each click ID, since producers may send duplicate clicks."""
    prediction_table = CurrentPredictions(
        spark,
        new_scratch_path(spark, "current-predictions"),
        load_current_model(spark, tables),
    )
    backfill_polls(spark, tables, prediction_table.start)
    return prediction_table.read()


UPSERT_CLICK_PREDICTIONS_SQL = f"""
SELECT click_id, sent_at, prediction, count(*) OVER (PARTITION BY click_id) AS deliveries FROM {_PREDICTIONS_SQL}
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY sent_at DESC, topic_partition DESC, topic_offset DESC) = 1
"""


def score_live_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Run the service on a one-second trigger, feed it the topic's daily partitions, and stop it once it is idle.

    Archived poll IDs are not used. `poll_id` identifies the service's own polls of up to 30,000 messages.
    """
    base_dir = new_scratch_path(spark, "live")
    messages_df = load(spark, tables, "click_messages").withColumn(
        "sent_on", utc_date("sent_at")
    )
    messages_df.write.partitionBy("sent_on").parquet(f"{base_dir}/waiting")
    input_topic = FolderTopic(
        f"{base_dir}/input", MESSAGE_SCHEMA, bytes_per_trigger=BYTES_PER_TRIGGER
    )
    output_topic = FolderTopic(f"{base_dir}/predictions", scoring.PREDICTION_SCHEMA)
    query = scoring.start_service(
        input_topic.read_stream(spark),
        partial(scoring.score_clicks, model=load_current_model(spark, tables)),
        output_topic,
        f"{base_dir}/checkpoint",
        PartedTable(spark, f"{base_dir}/quarantine", scoring.QUARANTINE_SCHEMA),
        scoring.POLL_INTERVAL,
    )
    try:
        for _ in deliver_in_batches(spark, f"{base_dir}/waiting", input_topic.path):
            wait_until_idle(query)
    finally:
        query.stop()
    return output_topic.read(spark)


def _prepare_replay(
    spark: SparkSession, tables: str, schema: str = replay.REPLAYED_SCHEMA
) -> tuple[str, FolderTopic]:
    base_dir = new_scratch_path(spark, "replay")
    restore_text_files(load(spark, tables, "replay_file_lines"), f"{base_dir}/files")
    return f"{base_dir}/files", FolderTopic(f"{base_dir}/input", schema)


def replay_click_files(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the pending click files to the input topic, one message per line, and return the published messages."""
    input_dir, input_topic = _prepare_replay(spark, tables)
    replay.replay_files(spark, input_dir, input_topic)
    message_col = F.col("payload").cast("string").alias("message")
    size_col = F.length("payload").alias("size_bytes")
    return input_topic.read(spark).select(
        "file_name", "line_no", "chunk_no", message_col, size_col
    )


REPLAY_CLICK_FILES_SQL = f"""
SELECT file_name, line_no, (line_no - 1) // 50000 AS chunk_no, message, strlen(message)::INT AS size_bytes
FROM {_TRIMMED_LINES_SQL}
"""


def resume_click_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Stop a replay after its first chunk, resume it to completion, and summarize each published chunk."""
    input_dir, input_topic = _prepare_replay(spark, tables, replay.RESUMED_SCHEMA)
    progress_path = new_scratch_path(spark, "replay-progress")
    for stop_after_chunks in (1, None):
        replay.ResumableReplay(spark, progress_path, input_topic).run(
            input_dir, stop_after_chunks
        )
    return replay.summarize_chunks(input_topic.read(spark))


RESUME_CLICK_REPLAY_SQL = f"""
SELECT file_name, (line_no - 1) // 50000 AS chunk_no, min(line_no) AS first_line, max(line_no) AS last_line,
       count(*) AS messages, sum(strlen(message))::BIGINT AS payload_bytes,
       least(row_number() OVER (ORDER BY chunk_no, file_name), 2)::INT AS attempt
FROM {_TRIMMED_LINES_SQL} GROUP BY file_name, chunk_no
"""


def replay_and_score(spark: SparkSession, tables: str) -> DataFrame:
    """Replay unlabelled files through the input topic and return predictions. Every line is scored or quarantined."""
    input_dir, input_topic = _prepare_replay(spark, tables)
    base_dir = new_scratch_path(spark, "replay-scoring")
    output_topic = FolderTopic(
        f"{base_dir}/predictions", replay.REPLAY_PREDICTION_SCHEMA
    )
    quarantine = PartedTable(
        spark, f"{base_dir}/quarantine", replay.REPLAY_QUARANTINE_SCHEMA
    )
    model = load_current_model(spark, tables)
    replay.replay_through_scorer(
        spark,
        input_dir,
        input_topic,
        model,
        output_topic,
        quarantine,
        f"{base_dir}/checkpoint",
    )
    return output_topic.read(spark)


_REPLAYED_MESSAGES_SQL = f"(SELECT *, (line_no - 1) // 30000 AS batch_no, encode(message) AS payload FROM {_TRIMMED_LINES_SQL})"
_VALID_REPLAYED_MESSAGES_SQL = f"(SELECT * FROM {sql.decode_messages(_REPLAYED_MESSAGES_SQL)} WHERE reason IS NULL)"
REPLAY_AND_SCORE_SQL = f"""
SELECT file_name, line_no, batch_no, click_id, (score > 0)::INT AS prediction
FROM {sql.score_logistic(sql.with_features(_VALID_REPLAYED_MESSAGES_SQL, "file_name", "batch_no"), sql.CURRENT_MODEL)}
"""
