"""Replay files of unlabelled clicks to the input topic, for load tests and backfill scoring."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.functions.parsing import strip_whitespace
from tapcast.models.registry import Model
from tapcast.schema import MESSAGE_SCHEMA
from tapcast.sources import files
from tapcast.sources.history import stable_id
from tapcast.sources.incremental import PartedTable, format_batch_name
from tapcast.sources.scratch import materialize
from tapcast.sources.text_files import read_lines
from tapcast.sources.topics import Topic
from tapcast.streaming.scoring import MESSAGES_PER_POLL, score_clicks, start_service

CHUNK_LINES = 50_000

_CHUNK_KEYS = ["file_name", "chunk_no"]
_CHUNK_SCHEMA = "file_name string, chunk_no bigint, attempt int"
_LINE_ID_SCHEMA = "file_name string, line_no bigint"
REPLAYED_SCHEMA = f"{_LINE_ID_SCHEMA}, chunk_no bigint, {MESSAGE_SCHEMA}"
RESUMED_SCHEMA = f"{REPLAYED_SCHEMA}, attempt int"
REPLAY_PREDICTION_SCHEMA = (
    f"{_LINE_ID_SCHEMA}, batch_no bigint, click_id bigint, prediction int"
)
REPLAY_QUARANTINE_SCHEMA = f"{_LINE_ID_SCHEMA}, reason string, payload binary"


def replay_files(
    spark: SparkSession,
    path: str,
    topic: Topic,
    chunk_lines: int = CHUNK_LINES,
    name: str | None = None,
) -> None:
    """Publish each line of the text files as one message, trimmed but not validated.

    Each chunk of `chunk_lines` consecutive lines is sent in order by one task; chunks are sent in parallel.
    A `FolderTopic` deduplicates replays by `name`.
    """
    topic.publish(
        _partition_by_chunk(_read_messages(spark, path, chunk_lines)),
        name or f"replay-{uuid.uuid4().hex}",
    )


class ResumableReplay:
    """Publishes files in chunks and checkpoints progress to a directory, so it can resume from any point.

    Each batch holds the next chunk of every file and is logged before and after publishing. An interrupted
    batch is retried under the same name, which is idempotent for a `FolderTopic`.
    """

    def __init__(
        self,
        spark: SparkSession,
        progress: str,
        topic: Topic,
        chunk_lines: int = CHUNK_LINES,
    ):
        self._spark = spark
        self._topic = topic
        self._chunk_lines = chunk_lines
        self._name = f"replay-{stable_id(files.qualify_path(spark, progress))}"
        self._begun = PartedTable(
            spark, f"{progress}/begun", f"{_CHUNK_SCHEMA}, chunk_lines bigint"
        )
        self.delivered = PartedTable(spark, f"{progress}/delivered", _CHUNK_SCHEMA)

    def run(self, path: str, stop_after_chunks: int | None = None) -> None:
        """Publish pending chunks of the files under `path`, tagging messages with this run's 1-based `attempt`."""
        started = self._begun.read()
        last_attempt, chunk_lines = started.agg(
            F.max("attempt"), F.max("chunk_lines")
        ).first()
        if chunk_lines not in (None, self._chunk_lines):
            raise ValueError(
                f"this replay was begun with chunks of {chunk_lines} lines"
            )
        attempt = F.lit((last_attempt or 0) + 1)
        unsent = _read_messages(self._spark, path, self._chunk_lines).join(
            self.delivered.read(), _CHUNK_KEYS, "anti"
        )
        unsent = materialize(unsent, partition_by="chunk_no").withColumn(
            "attempt", attempt
        )

        for batch in self._begun.last():
            if not self.delivered.has(batch):
                self._send(unsent, batch)
        pending_chunks = (
            unsent.select(*_CHUNK_KEYS, "attempt")
            .distinct()
            .join(started, _CHUNK_KEYS, "anti")
        )
        if stop_after_chunks is not None:
            pending_chunks = pending_chunks.orderBy("chunk_no", "file_name").limit(
                stop_after_chunks
            )
        pending_chunks = materialize(
            pending_chunks.withColumn("chunk_lines", F.lit(self._chunk_lines))
        )
        chunk_numbers = sorted(
            chunk_no
            for (chunk_no,) in pending_chunks.select("chunk_no").distinct().collect()
        )
        for batch, chunk_no in enumerate(chunk_numbers, self._begun.batches()):
            self._begun.add(
                pending_chunks.filter(F.col("chunk_no") == chunk_no),
                format_batch_name(batch),
            )
            self._send(unsent, format_batch_name(batch))

    def _send(self, unsent: DataFrame, batch_name: str) -> None:
        chunks = self._begun.read([batch_name])
        messages = unsent.filter(F.col("chunk_no") == chunks.first().chunk_no).join(
            chunks, _CHUNK_KEYS, "semi"
        )
        self._topic.publish(_partition_by_chunk(messages), f"{self._name}-{batch_name}")
        self.delivered.add(chunks, batch_name)


def summarize_chunks(messages: DataFrame) -> DataFrame:
    """Compute per-chunk statistics for the messages published by a `ResumableReplay`."""
    return messages.groupBy(*_CHUNK_KEYS).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.count("*").alias("messages"),
        F.sum(F.length("payload")).alias("payload_bytes"),
        F.max("attempt").alias("attempt"),
    )


def replay_through_scorer(
    spark: SparkSession,
    path: str,
    topic: Topic,
    model: Model,
    predictions: Topic,
    quarantine: PartedTable,
    checkpoint: str,
    batch_lines: int = MESSAGES_PER_POLL,
) -> None:
    """Replay files to a dedicated topic, score them with count features over `batch_lines` consecutive lines,
    and verify that every line was scored or quarantined. The topic must deliver all lines in one micro-batch.
    """

    def with_batch_number(decoded: DataFrame, *_: int) -> DataFrame:
        return decoded.withColumn(
            "batch_no", F.expr(f"(line_no - 1) div {batch_lines}")
        )

    replay_files(spark, path, topic, name="replay")
    score_fn = partial(score_clicks, model=model, scope=["file_name", "batch_no"])
    query = start_service(
        topic.read_stream(spark),
        score_fn,
        predictions,
        checkpoint,
        quarantine,
        polls=with_batch_number,
    )
    query.awaitTermination()

    sent = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).count()
    scored = predictions.read(spark).count()
    quarantined = quarantine.read().count()
    if scored + quarantined != sent:
        raise RuntimeError(
            f"{sent} lines were replayed, but {scored} were scored and {quarantined} quarantined"
        )


def _read_messages(spark: SparkSession, path: str, chunk_lines: int) -> DataFrame:
    return read_lines(spark, path).select(
        "file_name",
        "line_no",
        F.expr(f"(line_no - 1) div {chunk_lines}").alias("chunk_no"),
        strip_whitespace(F.col("line_text")).cast("binary").alias("payload"),
    )


def _partition_by_chunk(messages: DataFrame) -> DataFrame:
    # Kafka assigns partitions, offsets and timestamps. A folder topic uses the file, line and current time instead.
    metadata = {
        "topic_partition": F.hash("file_name"),
        "topic_offset": F.col("line_no"),
        "sent_at": F.now(),
    }
    return (
        messages.repartition(*_CHUNK_KEYS)
        .sortWithinPartitions("file_name", "line_no")
        .withColumns(metadata)
    )
