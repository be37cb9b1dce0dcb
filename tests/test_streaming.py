"""Tests for streaming failures, restarts and live execution. Query results are compared with SQL elsewhere."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tapcast.queries import history, messages, serving
from tapcast.queries.evaluation import load_current_model
from tapcast.schema import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tapcast.sources.incremental import PartedTable
from tapcast.sources.tables import load, create_local_dataframe
from tapcast.sources.topics import FolderTopic
from tapcast.streaming import ingest, monitors, replay, scoring, upserts
from tapcast.streaming.runner import wait_until_idle
from tests import made_up
from tests.support import (
    assert_same_rows,
    assert_same_table,
    delete_last_commit,
    collect_sorted_rows,
    run_duckdb_query,
    stop,
)


def run_with_replayed_batch(df, split_expr, start_query, base_dir):
    """Publish the rows in two batches, deleting the first batch's commit so that it is replayed on restart."""
    spark = df.sparkSession
    topic = FolderTopic(f"{base_dir}/topic", df.schema.toDDL())
    topic.publish(df.filter(f"{split_expr} % 2 = 0"), "first half")
    start_query(topic.read_stream(spark)).awaitTermination()
    delete_last_commit(base_dir / "checkpoint")
    topic.publish(df.filter(f"{split_expr} % 2 = 1"), "second half")
    restarted_query = start_query(topic.read_stream(spark))
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [0, 1]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (monitors.RunningCounts, messages.STREAM_RUNNING_COUNTS_SQL),
        (monitors.HourlyWindows, messages.STREAM_IP_HOUR_WINDOWS_SQL),
        (monitors.ServiceLoadMonitor, messages.STREAM_LOAD_PER_MINUTE_SQL),
    ],
    ids=["counts", "windows", "load"],
)
def test_monitors_count_replayed_batch_once(
    spark, odd_tables, tmp_path, job, statement
):
    monitor = job(spark, str(tmp_path))
    run_with_replayed_batch(
        load(spark, odd_tables, "click_messages"),
        "topic_offset",
        monitor.start,
        tmp_path,
    )
    assert_same_table(monitor.read(), run_duckdb_query(odd_tables, statement))


def test_heavy_hitter_monitor_counts_replayed_batch_once(spark, odd_tables, tmp_path):
    monitor = monitors.HeavyHitterMonitor(spark, str(tmp_path), share=0.25, capacity=10)
    run_with_replayed_batch(
        load(spark, odd_tables, "click_messages"),
        "topic_offset",
        monitor.start,
        tmp_path,
    )
    total_clicks = run_duckdb_query(
        odd_tables, messages.DECODE_CLICK_MESSAGES_SQL
    ).num_rows
    assert_same_rows(monitor.read().drop("estimate"), [(made_up.HOT_IP, total_clicks)])


def test_prediction_upsert_is_idempotent_on_batch_replay(spark, odd_tables, tmp_path):
    table = upserts.CurrentPredictions(
        spark, str(tmp_path), load_current_model(spark, odd_tables)
    )
    run_with_replayed_batch(
        load(spark, odd_tables, "click_messages"), "poll_id", table.start, tmp_path
    )
    assert_same_table(
        table.read(), run_duckdb_query(odd_tables, serving.UPSERT_CLICK_PREDICTIONS_SQL)
    )


def test_metric_upsert_is_idempotent_on_batch_replay(spark, odd_tables, tmp_path):
    table = upserts.MetricHistory(spark, str(tmp_path))
    run_with_replayed_batch(
        load(spark, odd_tables, "run_metrics"),
        "(second(logged_at) + 1)",
        table.start,
        tmp_path,
    )
    assert_same_table(
        table.read(), run_duckdb_query(odd_tables, history.MERGE_RUN_METRICS_SQL)
    )


def test_decoding_writes_replayed_batch_once(spark, odd_tables, tmp_path):
    start_query = partial(
        ingest.start_decoding,
        path=f"{tmp_path}/clicks",
        checkpoint=f"{tmp_path}/checkpoint",
    )
    run_with_replayed_batch(
        load(spark, odd_tables, "click_messages"), "topic_offset", start_query, tmp_path
    )
    decoded_df = spark.read.parquet(f"{tmp_path}/clicks").drop("poll_id", "sent_at")
    assert_same_table(
        decoded_df, run_duckdb_query(odd_tables, messages.DECODE_CLICK_MESSAGES_SQL)
    )


def test_service_writes_exactly_once_across_failures(spark, odd_tables, tmp_path):
    source = FolderTopic(f"{tmp_path}/input", TABLE_SCHEMAS["click_messages"])
    output = FolderTopic(f"{tmp_path}/output", scoring.PREDICTION_SCHEMA)
    quarantine = PartedTable(spark, f"{tmp_path}/quarantine", scoring.QUARANTINE_SCHEMA)
    score = partial(scoring.score_clicks, model=load_current_model(spark, odd_tables))

    def run_service(score_fn):
        stream = source.read_stream(spark)
        scoring.start_service(
            stream, score_fn, output, f"{tmp_path}/checkpoint", quarantine
        ).awaitTermination()

    source.publish(load(spark, odd_tables, "click_messages"), "all")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_service(stop)
    run_service(score)
    delete_last_commit(tmp_path / "checkpoint")
    run_service(score)
    assert_same_table(
        output.read(spark), run_duckdb_query(odd_tables, serving.SCORE_CLICK_STREAM_SQL)
    )
    assert_same_table(
        quarantine.read(),
        run_duckdb_query(odd_tables, messages.QUARANTINE_CLICK_MESSAGES_SQL),
    )


def test_two_services_can_publish_to_one_topic(spark, tmp_path):
    output = FolderTopic(f"{tmp_path}/output", "topic_offset bigint")
    for offset in (1, 2):
        source = FolderTopic(f"{tmp_path}/input-{offset}", MESSAGE_SCHEMA)
        source.publish(
            create_local_dataframe(
                spark, [(0, offset, made_up.START_TIME, b"")], MESSAGE_SCHEMA
            ),
            "only",
        )
        stream = source.read_stream(spark)
        checkpoint = f"{tmp_path}/checkpoint-{offset}"
        scoring.start_service(
            stream, lambda df: df, output, checkpoint
        ).awaitTermination()
    assert_same_rows(output.read(spark), [(1,), (2,)])


def test_running_service_splits_batches_into_polls_with_independent_counts(
    spark, tmp_path
):
    def make_messages_df(offsets):
        payload = b"1,7,1,1,1,1,2024-03-05 10:00:00"
        rows = [
            (
                offset % 2,
                offset,
                made_up.START_TIME + timedelta(seconds=offset),
                payload,
            )
            for offset in offsets
        ]
        return create_local_dataframe(spark, rows, MESSAGE_SCHEMA)

    source = FolderTopic(f"{tmp_path}/input", MESSAGE_SCHEMA)
    output = FolderTopic(
        f"{tmp_path}/output", "topic_offset bigint, poll_id bigint, ip_count bigint"
    )
    service = scoring.start_service(
        source.read_stream(spark),
        scoring.polled_features,
        output,
        f"{tmp_path}/checkpoint",
        interval="100 milliseconds",
        polls=partial(scoring.in_polls, poll_messages=4),
    )
    try:
        for offsets in (range(3), range(3, 13)):
            source.publish(make_messages_df(offsets), f"from {offsets.start}")
            wait_until_idle(service)
        assert service.isActive
    finally:
        service.stop()
    offsets, poll_ids, ip_counts = zip(*collect_sorted_rows(output.read(spark)))
    assert offsets == tuple(range(13)) and ip_counts == (3,) * 3 + (4,) * 8 + (2,) * 2
    assert list(poll_ids) == sorted(poll_ids) and list(Counter(poll_ids).values()) == [
        3,
        4,
        4,
        2,
    ]


def test_live_scoring_matches_batch_scoring_of_same_polls(spark, odd_tables, tmp_path):
    live_df = serving.score_live_topic(spark, odd_tables)
    poll_id_by_offset = {row.topic_offset: row.poll_id for row in live_df.collect()}
    reassigned_messages = [
        (poll_id_by_offset.get(offset, -1), partition, offset, *rest)
        for _, partition, offset, *rest in made_up.make_messages()
    ]
    tables = made_up.write_tables(
        tmp_path,
        {
            "click_messages": reassigned_messages,
            "logistic_models": made_up.logistic_models(),
        },
    )
    assert len(set(poll_id_by_offset.values())) > 1
    assert_same_table(live_df, run_duckdb_query(tables, serving.SCORE_CLICK_STREAM_SQL))


def test_click_is_late_just_after_grace_period(spark, tmp_path):
    deadline = datetime(2024, 3, 5, 23)
    payload = b"1,7,1,1,1,1,2024-03-05 10:59:59"
    rows = [
        (0, 1, deadline, payload),
        (0, 2, deadline + timedelta(milliseconds=1), payload),
    ]
    source = FolderTopic(f"{tmp_path}/input", MESSAGE_SCHEMA)
    windows = monitors.HourlyWindows(spark, str(tmp_path))
    source.publish(create_local_dataframe(spark, rows, MESSAGE_SCHEMA), "both")
    windows.start(source.read_stream(spark)).awaitTermination()
    assert_same_rows(windows.read(), [(7, datetime(2024, 3, 5, 10), 1, 1, 1)])
    assert_same_rows(windows.late.read().select("topic_offset"), [(2,)])


def test_replay_publishes_final_partial_chunk(spark, tmp_path):
    (tmp_path / "clicks.csv").write_bytes(b"header\r\n\n a b \nlast")
    topic = FolderTopic(f"{tmp_path}/topic", replay.REPLAYED_SCHEMA)
    replay.replay_files(spark, f"{tmp_path}/clicks.csv", topic, chunk_lines=3)
    expected = [(1, 0, b"header"), (2, 0, b""), (3, 0, b"a b"), (4, 1, b"last")]
    assert_same_rows(
        topic.read(spark).select("line_no", "chunk_no", "payload"), expected
    )
