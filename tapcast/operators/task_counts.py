"""The six count features for large click logs, computed by hash aggregation within partitions keyed by IP."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tapcast.schema import COUNT_FEATURES, COUNT_COLUMNS

_RUN_BYTES = 32 << 20
_BATCH_ROWS = 10_000


def with_counts(rows: DataFrame, scope: Sequence[str], tasks: int) -> DataFrame:
    """Add the six count features. Clicks are hashed by `scope` and IP into `tasks` partitions, each held in memory."""
    features = [
        (feature.name, (*scope, *feature.keys), feature.needs_channel)
        for feature in COUNT_FEATURES
    ]

    def add_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (
            payloads := [
                payload.as_buffer() for batch in batches for payload in batch["parcel"]
            ]
        ):
            return
        clicks = pa.concat_tables(map(_deserialize_table, payloads)).combine_chunks()
        groups_by_prefix = {
            (): (np.zeros(len(clicks), np.int64), np.zeros(len(clicks), bool))
        }
        has_channel = clicks["channel"].is_valid().to_numpy()
        for name, keys, needs_channel in features:
            for length, key in enumerate(keys, 1):
                if keys[:length] not in groups_by_prefix:
                    groups_by_prefix[keys[:length]] = _refine_groups(
                        *groups_by_prefix[keys[: length - 1]], clicks[key]
                    )
            group_ids, has_null = groups_by_prefix[keys]
            group_sizes = np.bincount(
                group_ids[has_channel] if needs_channel else group_ids,
                minlength=len(group_ids),
            )
            clicks = clicks.append_column(
                name, pa.array(group_sizes.take(group_ids), mask=has_null)
            )
        yield from clicks.to_batches(_BATCH_ROWS)

    output_schema = StructType(
        [*rows.schema, *[StructField(name, LongType()) for name in COUNT_COLUMNS]]
    )
    return _shuffle_compressed(rows, [*scope, "ip"], tasks).mapInArrow(
        add_partition_counts, output_schema
    )


def _shuffle_compressed(rows: DataFrame, keys: Sequence[str], tasks: int) -> DataFrame:
    """Shuffle by `keys` as (task, parcel) rows, with one compressed payload per target partition and input chunk.

    A map task that writes to more than 200 partitions buffers all of its output. As individual rows, the clicks
    of one input split would take gigabytes in that buffer.
    """

    def serialize_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            partition_ids = chunk["_task"].to_numpy().astype(np.min_scalar_type(tasks))
            sorted_chunk = chunk.drop_columns("_task").take(
                np.argsort(partition_ids, kind="stable")
            )
            sizes = np.bincount(partition_ids)
            non_empty_ids, offsets = np.flatnonzero(sizes), sizes.cumsum() - sizes
            payloads = [
                _serialize_table(sorted_chunk.slice(offsets[i], sizes[i]))
                for i in non_empty_ids
            ]
            yield pa.record_batch(
                {
                    "task": non_empty_ids.astype(np.int32),
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    with_partition_id = rows.withColumn("_task", F.pmod(F.hash(*keys), tasks))
    return with_partition_id.mapInArrow(
        serialize_by_partition, "task int, parcel binary"
    ).repartitionById(tasks, "task")


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of about `_RUN_BYTES` bytes."""
    chunk, chunk_bytes = [], 0
    for batch in filter(len, batches):
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _RUN_BYTES:
            yield pa.Table.from_batches(chunk)
            chunk, chunk_bytes = [], 0
    if chunk:
        yield pa.Table.from_batches(chunk)


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as compressed, pa.ipc.new_stream(
        compressed, rows.schema
    ) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _deserialize_table(parcel: pa.Buffer) -> pa.Table:
    with pa.CompressedInputStream(parcel, "zstd") as stream:
        return pa.ipc.open_stream(stream).read_all()


def _refine_groups(
    group_ids: np.ndarray, has_null: np.ndarray, key: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Add a key column to the grouping. Return each row's new group ID and whether any of its keys so far is null."""
    encoded = key.combine_chunks().dictionary_encode(null_encoding="encode")
    composite_ids = (
        group_ids.astype(np.int64) * len(encoded.dictionary)
        + encoded.indices.to_numpy()
    )
    return (
        pa.array(composite_ids).dictionary_encode().indices.to_numpy(),
        has_null | key.is_null().to_numpy(),
    )
