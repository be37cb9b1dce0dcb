from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapcast.schema import MESSAGE_SCHEMA
from tapcast.sources.archive import restore_click_files, restore_text_files
from tapcast.sources.click_files import read_click_files
from tapcast.sources.incremental import UpsertTable, PartedTable, format_batch_name
from tapcast.sources.scratch import materialize, tidy_afterwards
from tapcast.sources.tables import (
    load,
    load_stream,
    overwrite_table,
    create_local_dataframe,
)
from tapcast.sources.text_files import read_lines
from tapcast.sources.topics import FolderTopic, KafkaTopic
from tapcast.streaming.replay import REPLAYED_SCHEMA
from tapcast.streaming.runner import append_to_table
from tapcast.streaming.scoring import PREDICTION_SCHEMA
from tests import made_up
from tests.support import assert_same_rows, assert_same_table, session_settings


def create_int_df(spark, *values):
    return create_local_dataframe(spark, [(value,) for value in values], "value int")


def test_checkpoints_use_shared_dir_and_cleanup_is_scoped_to_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    retained_df = materialize(create_int_df(spark, 1))
    initial_checkpoints = set(checkpoint_dir.glob("*/*"))
    with tidy_afterwards(spark):
        materialize(create_int_df(spark, 2))
        assert len(set(checkpoint_dir.glob("*/*")) - initial_checkpoints) == 1
    assert set(checkpoint_dir.glob("*/*")) == initial_checkpoints
    assert_same_rows(retained_df, [(1,)])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines_by_file = {
        "long one+.txt": [f"line {index}\r" * (index % 4) for index in range(2000)],
        "short.txt": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    expected = [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 3000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        lines_df = read_lines(spark, str(tmp_path))
    # With the settings restored, Spark would compute different input splits, as it does after losing executors.
    assert_same_rows(lines_df, expected)


@pytest.mark.parametrize("pattern", ["", "/", "/*/test.csv"])
def test_same_file_name_in_different_directories_does_not_collide(
    spark, tmp_path, pattern
):
    for folder in ("x", "y"):
        (tmp_path / "a root" / folder).mkdir(parents=True)
        (tmp_path / "a root" / folder / "test.csv").write_text(f"{folder}1\n{folder}2")
    expected = [
        (f"{folder}/test.csv", line_no, f"{folder}{line_no}")
        for folder in "xy"
        for line_no in (1, 2)
    ]
    assert_same_rows(read_lines(spark, f"{tmp_path}/a root{pattern}"), expected)


def test_text_files_restored_in_chunks_round_trip(spark, odd_tables, tmp_path):
    lines_df = load(spark, odd_tables, "replay_file_lines")
    restore_text_files(lines_df, f"{tmp_path}/files", piece_lines=25)
    assert_same_table(read_lines(spark, f"{tmp_path}/files"), lines_df)


def test_restored_clicks_are_independent_of_chunk_size(spark, odd_tables, tmp_path):
    def restore_and_read(chunk_size):
        restore_click_files(
            load(spark, odd_tables, "click_file_lines"),
            f"{tmp_path}/{chunk_size}",
            (),
            chunk_size,
        )
        return read_click_files(spark, f"{tmp_path}/{chunk_size}").drop("file_path")

    assert_same_table(restore_and_read(101), restore_and_read(10_000))


def test_multi_file_table_can_be_streamed_in_place(spark, odd_tables, tmp_path):
    messages_df = load(spark, odd_tables, "click_messages")
    overwrite_table(messages_df, f"{tmp_path}/click_messages.parquet", output_files=3)
    stream = load_stream(spark, str(tmp_path), "click_messages")
    append_to_table(
        stream, f"{tmp_path}/copy", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_same_table(spark.read.parquet(f"{tmp_path}/copy"), messages_df)


def test_multipart_table_ignores_duplicate_and_uncommitted_parts(spark, tmp_path):
    table = PartedTable(spark, str(tmp_path), "value int")
    assert table.read().isEmpty()
    for name, value in [("a", 1), ("a", 2), ("b", 3)]:
        table.add(create_int_df(spark, value), name)
    (tmp_path / "b" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1,)])
    table.add(create_int_df(spark, 4), "b")
    assert_same_rows(table.read(), [(1,), (4,)])


def test_upserts_are_compacted_and_idempotent(spark, tmp_path):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("seen").alias("seen"))

    table = UpsertTable(spark, str(tmp_path), "id bigint, seen bigint", sum_by_id)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 3, 1, 4, 5, 6):
        table.upsert(spark.range(batch_id).withColumn("seen", F.lit(1)), batch_id)
    assert_same_rows(table.read(), [(key, 6 - key) for key in range(6)])
    assert table.superseded() == [
        f"{tmp_path}/{format_batch_name(batch_id)}" for batch_id in (0, 1, 2, 4)
    ]
    table.retire_superseded()
    table.upsert(spark.range(9).withColumn("seen", F.lit(1)), 4)
    assert table.superseded() == []
    assert_same_rows(table.read(), [(key, 6 - key) for key in range(6)])


def test_folder_topic_publish_is_atomic_and_idempotent(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), "value int")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        topic.publish(
            spark.range(0, 4, numPartitions=4).selectExpr("6 / id AS value"), "batch"
        )
    assert topic.read(spark).isEmpty()
    topic.publish(create_int_df(spark, 1, 2), "batch")
    topic.publish(create_int_df(spark, 3), "batch")
    assert_same_rows(topic.read(spark), [(1,), (2,)])


def to_kafka_source_records(records_df):
    """Convert Kafka sink records to the format returned by the Kafka source."""
    metadata_exprs = [
        "2 AS partition",
        "41L AS offset",
        "TIMESTAMP '2024-02-27 00:00:00Z' AS timestamp",
    ]
    return records_df.selectExpr(
        "binary(key) AS key", "binary(value) AS value", *metadata_exprs
    )


def test_kafka_record_value_is_raw_line(spark):
    replay_topic = KafkaTopic("input", REPLAYED_SCHEMA)
    row = ("clicks.csv", 7, 0, 2, 41, made_up.START_TIME, b"1,2,\xff")
    records_df = to_kafka_source_records(
        replay_topic.to_records(create_local_dataframe(spark, [row], REPLAYED_SCHEMA))
    )
    assert_same_rows(replay_topic.from_records(records_df), [row])
    assert_same_rows(
        KafkaTopic("input", MESSAGE_SCHEMA).from_records(records_df), [row[3:]]
    )


def test_kafka_predictions_are_json(spark):
    topic = KafkaTopic("predictions", PREDICTION_SCHEMA)
    predictions_df = create_local_dataframe(
        spark, [(2, 41, 0, 99, 1)], PREDICTION_SCHEMA
    )
    records_df = topic.to_records(predictions_df)
    assert json.loads(records_df.first().value) == predictions_df.first().asDict()
    assert_same_table(topic.from_records(records_df), predictions_df)


def test_kafka_topic_repr_omits_connection_settings():
    # Dummy password, not a real credential.
    assert "made-up" not in repr(
        KafkaTopic("input", MESSAGE_SCHEMA, {"kafka.ssl.key.password": "made-up"})
    )
