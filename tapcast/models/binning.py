"""Feature binning and row deduplication for random forest training."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tapcast.models.training import TrainingData
from tapcast.schema import FEATURES, LABEL

# One bin index per feature, followed by the label.
_ROW_WIDTH = len(FEATURES) + 1
_RANGES_PER_BIN = 64
# Sized so that a block fits in the CPU cache.
_BLOCK_ROWS = 49_152
_BYTES_PER_TASK = 128 << 20
_CHUNK_ROWS = 1 << 19
# Up to this many thresholds, a linear scan is faster than a binary search.
_LINEAR_SEARCH_THRESHOLD = 64


def compute_split_points(train: TrainingData, max_bins: int) -> list[np.ndarray]:
    """Return fewer than `max_bins` ascending thresholds per feature, giving approximately equal-frequency bins."""
    values = train.rows.select(
        F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    )
    value_counts = values.groupBy("feature", "value").agg(F.count("*").alias("rows"))
    window = Window.partitionBy("feature")
    max_ranges = max_bins * _RANGES_PER_BIN
    cumulative_rows = F.sum("rows").over(window.orderBy("value"))
    # For high-cardinality features, merge adjacent values into ranges before collecting to the driver.
    range_id = F.when(
        F.count("*").over(window) <= max_ranges, cumulative_rows
    ).otherwise(F.ceil(cumulative_rows / train.size * max_ranges))
    ranges = (
        value_counts.withColumn("place", range_id)
        .groupBy("feature", "place")
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("rows").alias("rows"),
        )
    )
    sorted_ranges = sorted(ranges.collect())
    return [
        _compute_thresholds(
            [row for row in sorted_ranges if row.feature == index], max_bins
        )
        for index in range(len(FEATURES))
    ]


def build_binned_blocks(
    train: TrainingData, thresholds: Sequence[np.ndarray]
) -> DataFrame:
    """Pack the distinct binned rows and their counts into (block, rows, bins, copies). Decode with `unpack_blocks`.

    A row's block and its position in it depend only on the data, not on input order or partitioning.
    Rows are shuffled as packed payloads, one per block and input chunk, because Spark's shuffle overhead is per row.
    """
    bin_type = np.min_scalar_type(max(map(len, thresholds)))
    row_type = pa.binary(_ROW_WIDTH * bin_type.itemsize)
    record_type = np.dtype([("bins", f"V{row_type.byte_width}"), ("copies", np.uint32)])
    num_cores = train.rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(train.size / _BLOCK_ROWS)

    def to_binary_keys(bins: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            row_type, len(bins), [None, pa.py_buffer(bins.tobytes())]
        )

    def build_shuffle_payloads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bins in _iter_binned_chunks(batches, thresholds, bin_type):
            distinct_keys, counts = to_binary_keys(bins).value_counts().flatten()
            records = np.empty(len(distinct_keys), record_type)
            records["bins"] = keys = np.frombuffer(
                distinct_keys.buffers()[1], record_type["bins"], len(distinct_keys)
            )
            records["copies"] = counts.to_numpy()
            block_ids = (_hashes(keys) % num_blocks).astype(
                np.min_scalar_type(num_blocks)
            )
            order = np.argsort(block_ids, kind="stable")
            unique_ids, starts = np.unique(block_ids.take(order), return_index=True)
            payloads = [
                part.tobytes() for part in np.split(records.take(order), starts[1:])
            ]
            yield pa.record_batch(
                {
                    "block": unique_ids.astype(np.int32),
                    "parcel": pa.array(payloads, pa.binary()),
                }
            )

    def pack_block(payloads: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(payloads["parcel"].to_numpy()), record_type)
        rows = pa.table(
            {
                "bins": to_binary_keys(records["bins"]).cast(pa.binary()),
                "copies": records["copies"].astype(int),
            }
        )
        merged = (
            rows.group_by("bins", use_threads=False)
            .aggregate([("copies", "sum")])
            .sort_by("bins")
        )
        bins = (
            merged["bins"]
            .combine_chunks()
            .buffers()[2][: merged.num_rows * row_type.byte_width]
            .to_pybytes()
        )
        counts = merged["copies_sum"].to_numpy()
        counts = counts.astype(np.min_scalar_type(counts.max())).tobytes()
        return pa.table(
            {
                "block": payloads["block"][:1],
                "rows": [merged.num_rows],
                "bins": [bins],
                "copies": [counts],
            }
        )

    # A tree-growing task holds all of its rows in memory, plus one bit per row for each threshold.
    row_bytes = row_type.byte_width + len(FEATURES) * max(map(len, thresholds)) / 8
    num_partitions = min(
        num_blocks,
        num_cores * math.ceil(train.size * row_bytes / (num_cores * _BYTES_PER_TASK)),
    )
    # A single array column transfers to Python faster than thirteen separate columns.
    return (
        train.rows.select(F.array(*FEATURES, LABEL).alias("values"))
        .mapInArrow(build_shuffle_payloads, "block int, parcel binary")
        .repartitionById(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(pack_block, "block int, rows long, bins binary, copies binary")
    )


def unpack_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's id, its columns (bin indices per feature, then the label) and each row's occurrence count."""
    for block_id, num_rows, bins, counts in zip(*batch.columns):
        columns = (
            uints_from_buffer(bins.as_buffer(), num_rows.as_py() * _ROW_WIDTH)
            .reshape(-1, _ROW_WIDTH)
            .T.copy()
        )
        yield block_id.as_py(), columns, uints_from_buffer(
            counts.as_buffer(), num_rows.as_py()
        )


def uints_from_buffer(data: pa.Buffer, count: int) -> np.ndarray:
    """Read a buffer as `count` unsigned integers, inferring their width from the buffer size."""
    return (
        np.frombuffer(data, f"u{len(data) // count}")
        if count
        else np.zeros(0, np.uint8)
    )


def _iter_binned_chunks(
    batches: Iterator[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    bin_type: np.dtype,
) -> Iterator[np.ndarray]:
    """Yield the bin indices and label of every row, in chunks of about `_CHUNK_ROWS` rows."""
    buffer = []
    for batch in filter(len, batches):
        values = batch["values"].flatten().to_numpy().reshape(-1, _ROW_WIDTH)
        bins = np.empty(values.shape, bin_type)
        for index, feature_thresholds in enumerate(thresholds):
            bins[:, index] = _assign_bins(
                values[:, index].astype(float), feature_thresholds
            )
        bins[:, -1] = values[:, -1]
        buffer.append(bins)
        if sum(map(len, buffer)) >= _CHUNK_ROWS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _assign_bins(values: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of ascending `thresholds` it exceeds."""
    if len(thresholds) > _LINEAR_SEARCH_THRESHOLD:
        return np.searchsorted(thresholds, values)
    return len(thresholds) - (values <= thresholds[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    )


def _hashes(keys: np.ndarray) -> np.ndarray:
    """Compute Murmur3 hashes of fixed-length byte strings, matching Spark SQL's `hash` function."""
    data = keys.view(np.int8).reshape(len(keys), -1)
    aligned_length = keys.itemsize // 4 * 4
    state = np.full(len(keys), 42, np.uint32)
    for part in (
        *data[:, :aligned_length].copy().view("<i4").T,
        *data[:, aligned_length:].T,
    ):
        word = part.astype(np.uint32) * 0xCC9E2D51
        state ^= (word << 15 | word >> 17) * 0x1B873593
        state = (state << 13 | state >> 19) * 5 + 0xE6546B64
    state ^= keys.itemsize
    state = (state ^ state >> 16) * 0x85EBCA6B
    state = (state ^ state >> 13) * 0xC2B2AE35
    return (state ^ state >> 16).view(np.int32)


def _compute_thresholds(ranges: Sequence[Row], bins: int) -> np.ndarray:
    """Choose thresholds greedily, keeping each bin as close as possible to an equal share of the remaining rows."""
    thresholds = []
    remaining_rows = sum(row.rows for row in ranges)
    bin_rows = 0
    for index, (row, next_row) in enumerate(pairwise(ranges)):
        bin_rows += row.rows
        if bins > 1 and (
            len(ranges) - index <= bins
            or bin_rows + next_row.rows / 2 >= remaining_rows / bins
        ):
            thresholds.append((row.high + next_row.low) / 2)
            remaining_rows = remaining_rows - bin_rows
            bin_rows = 0
            bins = bins - 1
    return np.array(thresholds, float)
