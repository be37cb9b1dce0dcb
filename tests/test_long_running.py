"""Tests for long-running services: bounded batches, model updates, resumable replays, compaction and delayed labels.

All messages are synthetic, and the malformed ones are intentional.
"""

from __future__ import annotations

from datetime import timedelta

import pytest

from tapcast.models.forest import load_forest
from tapcast.models.registry import ModelRegistry
from tapcast.models.training import TrainingData
from tapcast.operators.features import join_counts, count_tables, with_time_parts
from tapcast.queries import serving
from tapcast.schema import FEATURED_SCHEMA, MESSAGE_SCHEMA, TABLE_SCHEMAS
from tapcast.sources import files
from tapcast.sources.daily_archive import DailyArchive
from tapcast.sources.incremental import PartedTable
from tapcast.sources.scratch import materialize
from tapcast.sources.stored_counts import CountFeatureStore
from tapcast.sources.tables import load_clicks, read_table, create_local_dataframe
from tapcast.sources.topics import FolderTopic
from tapcast.streaming import labelling, replay, scoring
from tapcast.streaming.runner import wait_until_idle
from tests import made_up
from tests.made_up import (
    START_TIME,
    timestamp_at,
    model_to_row,
    make_ip_count_threshold_model,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    assert_same_table,
    delete_last_commit,
    get_physical_plan,
    session_settings,
    stop,
)

CSV_LINE = "1,7,1,1,1,1,2024-03-05 10:00:00"


def test_backlog_drains_in_bounded_batches_without_splitting_polls(spark, tmp_path):
    schema = TABLE_SCHEMAS["click_messages"]
    with pytest.raises(ValueError, match="split named polls"):
        FolderTopic(f"{tmp_path}/input", schema, bytes_per_trigger=1).read_stream(spark)
    source = FolderTopic(
        f"{tmp_path}/input",
        schema,
        ["poll_id"],
        bytes_per_trigger=1,
        retire_to=f"{tmp_path}/done",
    )
    rows = [
        (offset % 5, 0, offset, START_TIME, CSV_LINE.encode()) for offset in range(20)
    ]
    output = FolderTopic(f"{tmp_path}/output", "topic_offset bigint, ip_count bigint")
    quarantine = PartedTable(spark, f"{tmp_path}/quarantine", scoring.QUARANTINE_SCHEMA)
    sync_cleanup_conf = {"spark.sql.streaming.fileSource.cleaner.numThreads": 0}
    with session_settings(
        spark,
        sync_cleanup_conf | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        source.publish(
            create_local_dataframe(spark, rows, schema).repartition(4), "backlog"
        )
        stream = source.read_stream(spark)
        service = scoring.start_service(
            stream,
            scoring.polled_features,
            output,
            f"{tmp_path}/checkpoint",
            quarantine,
        )
        service.awaitTermination()
    assert len(service.recentProgress) > 2
    assert_same_rows(output.read(spark), [(offset, 4) for offset in range(20)])
    assert quarantine.names() == []
    assert (
        0
        < FolderTopic(f"{tmp_path}/done", schema).read(spark).count()
        == 20 - source.read(spark).count()
    )


def test_running_scorer_switches_to_newly_published_forest(spark, tmp_path):
    registry = ModelRegistry(spark, f"{tmp_path}/models")
    source = FolderTopic(f"{tmp_path}/input", MESSAGE_SCHEMA)
    output = FolderTopic(f"{tmp_path}/output", "topic_offset bigint, prediction int")
    forest = load_forest(
        create_local_dataframe(
            spark, [(0, [(None, None, None, None, 0.9)])], TABLE_SCHEMAS["forest_trees"]
        )
    )
    service = scoring.start_service(
        source.read_stream(spark),
        lambda decoded_df: scoring.score_clicks(decoded_df, registry.current()),
        output,
        f"{tmp_path}/checkpoint",
        interval="100 milliseconds",
    )
    try:
        for offset, model in enumerate([make_ip_count_threshold_model(9), forest]):
            registry.publish(model, f"run{offset}")
            source.publish(
                create_local_dataframe(
                    spark, [(0, offset, START_TIME, CSV_LINE.encode())], MESSAGE_SCHEMA
                ),
                str(offset),
            )
            wait_until_idle(service)
    finally:
        service.stop()
    assert_same_rows(output.read(spark), [(0, 0), (1, 1)])


def test_rollout_supports_more_than_1000_model_versions(spark, tmp_path):
    models = [
        model_to_row(
            make_ip_count_threshold_model(n % 2), n, START_TIME + timedelta(hours=n)
        )
        for n in range(1, 1002)
    ]
    polls = [
        (hour, 0, hour, START_TIME + timedelta(hours=hour), CSV_LINE.encode())
        for hour in (0, 1, 500, 1000, 1001, 5000)
    ]
    tables = made_up.write_tables(
        tmp_path, {"logistic_models": models, "click_messages": polls}
    )
    assert_same_rows(
        serving.score_stream_with_rollout(spark, tables).select(
            "topic_offset", "model_version", "prediction"
        ),
        [
            (0, None, None),
            (1, 1, 0),
            (500, 500, 1),
            (1000, 1000, 1),
            (1001, 1001, 0),
            (5000, 1001, 0),
        ],
    )


def test_feature_store_reads_only_matching_ips_for_small_batch(
    spark, odd_tables, tmp_path
):
    clicks_df = with_time_parts(load_clicks(spark, odd_tables))
    counts_df = CountFeatureStore.write(
        count_tables(clicks_df), str(tmp_path)
    ).covering(clicks_df.filter("ip IN (3, 7)"))
    assert {row.ip for row in counts_df.collect()} == {3, 7}
    assert "PartitionFilters: [bucket" in get_physical_plan(
        counts_df
    ) and "PushedFilters: [In(ip" in get_physical_plan(counts_df)


def test_feature_store_attaches_counts_with_two_joins(
    spark, odd_tables, tmp_path, any_route
):
    clicks_df = with_time_parts(load_clicks(spark, odd_tables))
    counts_df = materialize(count_tables(clicks_df.filter("ip != 7 AND NOT app <=> 3")))
    enriched_df = CountFeatureStore.write(counts_df, str(tmp_path)).attach(clicks_df)
    assert get_physical_plan(enriched_df).count("Join ") == 2
    assert_same_table(enriched_df, join_counts(clicks_df, counts_df))


def test_replay_splits_input_at_default_chunk_and_batch_sizes(spark, tmp_path):
    lines = [("long.csv", line_no, CSV_LINE) for line_no in range(1, 50_002)]
    tables = {
        "replay_file_lines": lines,
        "logistic_models": [model_to_row(make_ip_count_threshold_model(29_999))],
    }
    tables = made_up.write_tables(tmp_path, tables)
    assert_same_rows(
        serving.replay_click_files(spark, tables).groupBy("chunk_no").count(),
        [(0, 50_000), (1, 1)],
    )
    prediction_counts_df = (
        serving.replay_and_score(spark, tables)
        .groupBy("batch_no", "prediction")
        .count()
    )
    assert_same_rows(prediction_counts_df, [(0, 1, 30_000), (1, 0, 20_001)])


def test_interrupted_replay_resumes_from_unsent_chunks(spark, tmp_path, monkeypatch):
    def write_input_file(folder, text):
        (tmp_path / "files" / folder).mkdir(parents=True)
        (tmp_path / "files" / folder / "test.csv").write_text(text)

    topic = FolderTopic(f"{tmp_path}/topic", replay.RESUMED_SCHEMA)
    path = f"{tmp_path}/files"
    producer = replay.ResumableReplay(
        spark, f"{tmp_path}/progress", topic, chunk_lines=2
    )
    write_input_file("x", "a\n b \n\ncc\né")
    producer.run(path, stop_after_chunks=1)

    # The second run fails after publishing a chunk but before recording its progress. A new file then arrives.
    original_publish = FolderTopic.publish
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            FolderTopic, "publish", lambda *args: stop(original_publish(*args))
        )
        producer.run(path)
    write_input_file("y", "z")
    producer.run(path)
    monkeypatch.setattr(FolderTopic, "publish", stop)
    producer.run(path)
    assert_same_rows(
        replay.summarize_chunks(topic.read(spark)),
        [
            ("x/test.csv", 0, 1, 2, 2, 2, 1),
            ("x/test.csv", 1, 3, 4, 2, 2, 2),
            ("x/test.csv", 2, 5, 5, 1, 2, 3),
            ("y/test.csv", 0, 1, 1, 1, 1, 3),
        ],
    )
    assert producer.delivered.read().count() == 4


def test_compaction_is_crash_safe_idempotent_and_skips_unchanged_partitions(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/batches", "value int, sent_at timestamp")
    archive = DailyArchive(spark, f"{tmp_path}/archive", topic.path, topic.schema)

    def publish_batch(name, *days):
        topic.publish(
            create_local_dataframe(
                spark,
                [(day, day and START_TIME + timedelta(days=day)) for day in days],
                topic.schema,
            ),
            name,
        )

    publish_batch("a", 1, 2, None)
    publish_batch("b", 1, 2)
    archive.compact()
    initial_files = set(archive.read().inputFiles())
    publish_batch("c", 2, 3, None)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "retire", stop)
        archive.compact()
    assert archive.read().count() == 8
    publish_batch("b", 1, 2)
    archive.compact()
    archive.compact()
    assert_same_rows(
        archive.read().groupBy("value").count(), [(1, 2), (2, 3), (3, 1), (None, 2)]
    )
    assert topic.read(spark).isEmpty()
    assert len(list((tmp_path / "archive" / "days").rglob("*.parquet"))) == 4
    assert len(initial_files & set(archive.read().inputFiles())) == 1


@pytest.mark.parametrize("reports_first", [False, True])
def test_labels_are_independent_of_stream_arrival_order(spark, tmp_path, reports_first):
    clicks_topic = FolderTopic(f"{tmp_path}/served", labelling.SERVED_CLICK_SCHEMA)
    reports_topic = FolderTopic(
        f"{tmp_path}/downloads", labelling.DOWNLOAD_REPORT_SCHEMA
    )
    output = FolderTopic(f"{tmp_path}/output", "click_id bigint, prediction int")
    joiner = labelling.DelayedLabelJoiner(
        spark,
        str(tmp_path),
        make_ip_count_threshold_model(2),
        output,
        timedelta(seconds=60),
    )
    report_rows = [
        (1, timestamp_at(0)),
        (2, timestamp_at(60)),
        (3, timestamp_at(61)),
        (4, timestamp_at(-1)),
        (9, timestamp_at(5)),
        (1, timestamp_at(30)),
    ]
    batches = [
        (clicks_topic, [(n // 3, n, 7, 1, 1, 1, 1, START_TIME) for n in range(1, 6)]),
        (reports_topic, report_rows),
    ]
    for topic, rows in reversed(batches) if reports_first else batches:
        topic.publish(create_local_dataframe(spark, rows, topic.schema), "all")
        joiner.start(
            clicks_topic.read_stream(spark), reports_topic.read_stream(spark)
        ).awaitTermination()
        assert output.read(spark).count() == clicks_topic.read(spark).count()
        delete_last_commit(tmp_path / "checkpoint")

    joiner.export(f"{tmp_path}/labelled", f"{tmp_path}/unmatched")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/labelled").select(
            "click_id", "prediction", "is_attributed", "attributed_time"
        ),
        [
            (1, 0, 1, timestamp_at(0)),
            (2, 0, 1, timestamp_at(60)),
            (3, 1, 0, None),
            (4, 1, 0, None),
            (5, 1, 0, None),
        ],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/unmatched"), report_rows[2:5])
    assert (
        TrainingData.of(
            read_table(spark, f"{tmp_path}/labelled", FEATURED_SCHEMA), "served"
        ).size
        == 5
    )
