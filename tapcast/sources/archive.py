"""Restore archived deliveries to input files and topics for backfills.

An archive table holds one row per file line or topic message. Restoring it lets the production
jobs process historical data exactly as they process new data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapcast import settings
from tapcast.sources import files
from tapcast.sources.click_files import HEADER
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.topics import FolderTopic

_FEWEST_PIECE_LINES = 50_000
_MOST_PIECE_LINES = 5_000_000
_BYTE_ORDER_MARK = "\ufeff"


def restore_text_files(
    lines: DataFrame, folder: str, piece_lines: int | None = None
) -> None:
    """Write (file_name, line_no, line_text) rows as text files. Large files are written in parallel chunks."""
    piece_lines = piece_lines or _choose_lines_per_chunk(lines)
    # The text reader strips a file's leading BOM, so prepend an extra one if a chunk's first line starts with a BOM.
    text = F.col("line_text")
    needs_extra_bom = ((F.col("line_no") - 1) % piece_lines == 0) & text.startswith(
        _BYTE_ORDER_MARK
    )
    escaped_text = F.when(
        needs_extra_bom, F.concat(F.lit(_BYTE_ORDER_MARK), text)
    ).otherwise(text)
    _write_chunks(lines, escaped_text, folder, (), piece_lines)


def restore_click_files(
    lines: DataFrame,
    folder: str,
    partition_columns: Sequence[str] = (),
    piece_lines: int | None = None,
) -> None:
    """Restore CSV click files like `restore_text_files`, partitioned by `partition_columns`.

    The CSV reader skips the first line of every file, so a header is prepended to each chunk after the first.
    """
    piece_lines = piece_lines or _choose_lines_per_chunk(lines)
    text = F.col("line_text")
    line_no = F.col("line_no")
    needs_header = (line_no > 1) & ((line_no - 1) % piece_lines == 0)
    text_with_header = F.when(
        needs_header, F.concat(F.lit(HEADER + "\n"), text)
    ).otherwise(text)
    _write_chunks(lines, text_with_header, folder, partition_columns, piece_lines)


def deliver_in_batches(
    spark: SparkSession, source: str, target: str, num_batches: int = 2
) -> Iterator[None]:
    """Move the subfolders of a restored archive to `target` in name order, in batches of roughly equal size.

    Yields after each batch, or once if there is nothing to move.
    """
    files.make_folder(spark, target)
    names = [entry.name for entry in files.list_entries(spark, source)]
    batch_size = math.ceil(len(names) / num_batches) or 1
    for start in range(0, len(names) or 1, batch_size):
        for name in names[start : start + batch_size]:
            files.move(spark, f"{source}/{name}", f"{target}/{name}")
        yield


def backfill(
    archive: DataFrame,
    batch_keys: Sequence[str],
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Run a streaming job over all rows of an archived topic.

    Rows are delivered to a folder topic in batches; rows with the same `batch_keys` values share
    a batch. As under a scheduler, the job processes one batch, stops, and restarts from its
    checkpoint for the next.
    """
    spark = archive.sparkSession
    folder = new_scratch_path(spark, "backfill")
    batch_index = F.pmod(F.xxhash64(*batch_keys), num_batches)
    archive.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        f"{folder}/waiting"
    )
    topic = FolderTopic(f"{folder}/topic", archive.schema.toDDL())
    for _ in deliver_in_batches(spark, f"{folder}/waiting", topic.path, num_batches):
        start_job(topic.read_stream(spark)).awaitTermination()


def _choose_lines_per_chunk(lines: DataFrame) -> int:
    """Choose a chunk size that gives each task several chunks, clamped to avoid very small or very large files."""
    target_lines = lines.count() // (
        4 * settings.get_shuffle_partitions(lines.sparkSession)
    )
    return min(max(target_lines, _FEWEST_PIECE_LINES), _MOST_PIECE_LINES)


def _write_chunks(
    lines: DataFrame,
    text: Column,
    folder: str,
    partition_columns: Sequence[str],
    piece_lines: int,
) -> None:
    chunk_keys = [*partition_columns, "file_name", "piece"]
    (
        lines.withColumn(
            "piece",
            F.lpad(F.expr(f"(line_no - 1) div {piece_lines}").cast("string"), 12, "0"),
        )
        .repartition(*chunk_keys)
        .sortWithinPartitions(*chunk_keys, "line_no")
        .select(*chunk_keys, text.alias("value"))
        .write.partitionBy(*chunk_keys)
        .text(folder)
    )
