"""Exact substring deduplication: remove every passage that also occurs in an earlier document.

A suffix array of the whole corpus would not fit on one machine, so identical windows are co-located in small shards:

1. A window's anchor is its minimizer: the smallest hash of any substring of half its length. Identical
   windows have the same anchor, and adjacent windows usually do too. Only anchors are shuffled.
2. An anchor shared by several documents is assigned a home bucket: the text block where it first occurs.
   Adjacent windows with the same home bucket form a candidate passage. No other text can be a duplicate.
3. A hot (very frequent) anchor would skew its home bucket. Its windows go through both steps again with
   the full window hash as their anchor, which lets each batch combine them before the shuffle.
4. Exact copies of a passage are deduplicated, keeping the first. The rest are indexed by home bucket, and
   interval expansion on the Burrows-Wheeler transform finds the identical windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast.llm.arrays import (
    split_batches,
    get_bytes_and_offsets,
    mix64,
    frequent_value_mask,
    lengths_to_offsets,
    chunk_slices,
    find_runs,
)
from tapcast.llm.burrows_wheeler import find_duplicate_windows
from tapcast.llm.frames import (
    select_text_bytes,
    sort_partitions,
    materialize,
    materialize_with_cleanup,
    estimate_num_partitions,
    text_digest,
    total_text_bytes,
)
from tapcast.llm.parcels import RecordLayout, Records
from tapcast.llm.words import uint64_windows
from tapcast.operators.skew import look_up

# A segment is `windows` consecutive windows from `start`. `key` is their anchor or, once _SETTLED, their home bucket.
_SEGMENTS = RecordLayout(
    key=np.uint64, doc=np.int64, start=np.int32, windows=np.int32, state=np.uint8
)
_OPEN, _CROWDED, _SETTLED = np.arange(3, dtype=np.uint8)
_NO_BUCKET = np.uint64(0)

_BUCKET_BYTES = 512
_SHARD_BYTES = 128 << 10
_HASH_CHUNK_SIZE = 16 << 10
_SEGMENTS_PER_TASK = 800_000


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 50, crowd: int = 64
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: `doc_id`, `n_bytes`, `spans` (the maximal removed ranges, as byte offsets
    `start` and `stop`) and `kept` (the remaining UTF-8 bytes; a span boundary may split a character).
    Duplicates are detected on the original input, and matches never cross document boundaries.

    Nothing is removed from null, empty or short texts. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. `crowd` is the frequency threshold for
    hot anchors; it only affects the execution plan, never the result.
    """
    if min_length < 1 or crowd < 1:
        raise ValueError("min_length and crowd must be positive")
    texts = select_text_bytes(docs, text_digest().alias("digest"))
    texts_with_id = texts.filter("doc_id IS NOT NULL")

    def build_passages(
        fragments: DataFrame, anchor_length: int, hot_threshold: int
    ) -> DataFrame:
        return materialize_with_cleanup(
            docs.sparkSession,
            lambda: _extract_passages(
                texts_with_id,
                _find_candidate_passages(
                    fragments, min_length, anchor_length, hot_threshold
                ),
            ),
        )

    full_texts = texts_with_id.select("doc_id", F.lit(0).alias("start"), "text")
    passages = build_passages(full_texts, max((min_length - 1) // 2, 1), crowd)
    needs_second_pass = ~F.col("is_copy") & (F.col("home") == int(_NO_BUCKET))
    refined = build_passages(
        passages.filter(needs_second_pass).select(*full_texts.columns), min_length, 1
    )
    passages = passages.filter(~needs_second_pass).union(refined)

    stop = (F.col("start") + F.octet_length("text")).alias("stop")
    copies = passages.filter("is_copy").select("doc_id", "digest", "start", stop)
    spans = materialize(
        _merge_spans(
            copies.union(
                _find_duplicate_spans(passages.filter("NOT is_copy"), min_length)
            )
        )
    )
    return texts.join(spans, ["doc_id", "digest"], "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(_text_outside_spans())
        .alias("kept"),
    )


@dataclass(frozen=True)
class _AnchorMapper:
    """Executor-side `mapInArrow` functions for steps 1 and 2 of the module docstring."""

    window: int
    anchor: int
    crowd: int
    buckets: int

    def propose(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into segments and partition them by anchor."""
        for batch in split_batches(batches, (self.window - self.anchor + 2) << 17):
            pending, assigned = self._thin_out(self._stretches(batch))
            yield _SEGMENTS.deal(pending, pending.key % self.buckets)
            yield assigned

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign home buckets to anchors shared by several documents, and partition their segments by document."""
        received = yield from _SEGMENTS.gather_shedding(batches, self._thin_out)
        yield self._to_documents(received[received.state == _SETTLED])
        segments, first_doc, home_buckets = _assign_buckets(
            received[received.state != _SETTLED]
        )
        starts, sizes = find_runs(segments.key)
        is_candidate = (
            np.repeat(np.maximum.reduceat(segments.doc, starts), sizes) > first_doc
        )
        if self.anchor < self.window:
            is_hot = np.repeat(
                (sizes > self.crowd)
                | (np.maximum.reduceat(segments.state, starts) == _CROWDED),
                sizes,
            )
            home_buckets[is_hot] = _NO_BUCKET
            is_candidate |= is_hot
        yield self._to_documents(segments.replace(key=home_buckets)[is_candidate])

    def assemble(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = _merge_segments(_SEGMENTS.gather(batches))
        lengths = (merged.windows + self.window - 1).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": merged.doc,
                "home": merged.key.view(np.int64),
                "start": merged.start,
                "length": lengths,
            }
        )

    def _thin_out(self, segments: Records) -> tuple[Records, pa.RecordBatch]:
        """Resolve hot anchors locally to reduce skew, and return (pending segments, batch of assigned segments).

        The pending segments are those from each hot anchor's first document, plus those of all other anchors.
        """
        assigned = segments[segments.state == _SETTLED]
        unassigned = segments[segments.state != _SETTLED]
        is_hot = frequent_value_mask(unassigned.key, self.crowd)
        hot, first_doc, home_buckets = _assign_buckets(unassigned[is_hot])
        pending = unassigned[~is_hot].followed_by(
            hot[hot.doc == first_doc].replace(state=_CROWDED)
        )
        newly_assigned = hot.replace(
            key=home_buckets if self.anchor == self.window else _NO_BUCKET,
            state=_SETTLED,
        )
        return pending, self._to_documents(
            _merge_segments(newly_assigned).followed_by(assigned)
        )

    def _to_documents(self, segments: Records) -> pa.RecordBatch:
        return _SEGMENTS.deal(segments, mix64(segments.doc) % self.buckets)

    def _stretches(self, batch: pa.RecordBatch) -> Records:
        data, offsets = get_bytes_and_offsets(batch["text"])
        anchors = np.zeros(len(data), np.uint64)
        for chunk_start in range(0, len(data) - self.window + 1, _HASH_CHUNK_SIZE):
            chunk_anchors = self._anchors(
                data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + self.window - 1]
            )
            anchors[chunk_start : chunk_start + len(chunk_anchors)] = chunk_anchors
        # Each text gets an even region id for positions where a full window starts, and an odd one for the rest.
        lengths = np.diff(offsets)
        n_windows = np.maximum(lengths - self.window + 1, 0)
        region_ids = np.repeat(
            np.arange(2 * len(lengths), dtype=np.int32),
            np.column_stack([n_windows, lengths - n_windows]).ravel(),
        )
        starts, sizes = find_runs(anchors, region_ids)
        in_bounds = region_ids[starts] % 2 == 0
        starts, row_indices = starts[in_bounds], region_ids[starts[in_bounds]] // 2
        return Records(
            key=anchors[starts],
            doc=batch["doc_id"].to_numpy()[row_indices],
            start=starts + (batch["start"].to_numpy() - offsets[:-1])[row_indices],
            windows=sizes[in_bounds],
        ).replace(state=_OPEN)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's anchor. Both the hashes and the sliding minima are computed by doubling the width."""
        width = min(self.anchor, 8)
        hashes = uint64_windows(data)[: len(data) - width + 1] << 8 * (8 - width)
        while step := min(width, self.anchor - width):
            hashes = mix64(hashes[:-step]) + hashes[step:]
            width = width + step
        hashes = mix64(hashes)
        while step := min(width - self.anchor + 1, self.window - width):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        return hashes


def _assign_buckets(segments: Records) -> tuple[Records, np.ndarray, np.ndarray]:
    """Return the segments sorted by anchor, with the first document and home bucket of each segment's anchor."""
    segments = segments[np.argsort(segments.key)]
    starts, sizes = find_runs(segments.key)
    min_doc_ids = np.minimum.reduceat(segments.doc, starts)
    first_doc = np.repeat(min_doc_ids, sizes)
    positions = np.where(
        segments.doc == first_doc, segments.start, np.iinfo(np.int32).max
    )
    blocks = (np.minimum.reduceat(positions, starts) // _BUCKET_BYTES).astype(np.uint64)
    return segments, first_doc, np.repeat(mix64(mix64(min_doc_ids) + blocks) | 1, sizes)


def _merge_segments(segments: Records) -> Records:
    """Merge adjacent or overlapping segments that share a document and home bucket."""
    segments = segments[np.lexsort((segments.start, segments.key, segments.doc))]
    group_starts, sizes = find_runs(segments.doc, segments.key)
    starts = (np.repeat(group_starts, sizes) << 32) + segments.start
    max_stops = np.maximum.accumulate(starts + segments.windows)
    run_starts, sizes = find_runs(np.cumsum(starts > np.roll(max_stops, 1)))
    return segments[run_starts].replace(
        windows=max_stops[run_starts + sizes - 1] - starts[run_starts]
    )


def _find_candidate_passages(
    texts: DataFrame, window_length: int, anchor_length: int, hot_threshold: int
) -> DataFrame:
    """Map (doc_id, start, text) rows to the (doc_id, home, start, length) of passages that may be duplicates."""
    num_partitions = estimate_num_partitions(
        texts,
        2 * total_text_bytes(texts) // (window_length - anchor_length + 2),
        _SEGMENTS_PER_TASK,
    )
    mapper = _AnchorMapper(window_length, anchor_length, hot_threshold, num_partitions)
    segments = sort_partitions(texts).mapInArrow(mapper.propose, _SEGMENTS.schema)
    assigned = _SEGMENTS.regroup(segments, num_partitions).mapInArrow(
        mapper.settle, _SEGMENTS.schema
    )
    schema = "doc_id long, home long, start int, length int"
    return materialize(
        _SEGMENTS.regroup(assigned, num_partitions).mapInArrow(mapper.assemble, schema)
    )


def _extract_passages(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Extract each passage's `text`, and set `is_copy` if an earlier document has it in the same home bucket."""
    spans_by_doc = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("home", "start", "length")).alias("places")
    )
    slices = F.transform(
        "places",
        lambda span: span.withField(
            "text", F.substring("text", span["start"] + 1, span["length"])
        ),
    )
    # Use a left join: an inner join might broadcast the texts, whose files are tiny if most are duplicates.
    extracted = texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id", "digest", F.inline(slices)
    )
    passages = materialize(
        extracted.withColumn("content", F.unhex(F.sha2("text", 224)))
    )
    first_seen = passages.groupBy("home", "content").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    joined = look_up(
        passages,
        first_seen.filter("copies > 1").drop("copies"),
        ["home", "content"],
        row_weight=5,
    )
    return joined.select(
        "doc_id", "digest", "home", "start", "text", is_copy.alias("is_copy")
    )


def _find_duplicate_spans(passages: DataFrame, min_length: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            text, offsets = get_bytes_and_offsets(shard["text"])
            positions = find_duplicate_windows(
                text, offsets, shard["doc_id"].to_numpy(), min_length
            )
            row_indices = np.searchsorted(offsets, positions, "right") - 1
            run_starts, sizes = find_runs(
                positions - np.arange(len(positions)), row_indices
            )
            starts = (
                positions[run_starts]
                + (shard["start"].to_numpy() - offsets[:-1])[row_indices[run_starts]]
            )
            keys = {
                name: shard[name].take(row_indices[run_starts])
                for name in ("doc_id", "digest")
            }
            yield pa.record_batch(
                {
                    **keys,
                    "start": np.int32(starts),
                    "stop": np.int32(starts + sizes + min_length - 1),
                }
            )

    num_partitions = estimate_num_partitions(
        passages, total_text_bytes(passages), 8 << 20
    )
    partitioned = passages.repartition(num_partitions, "home").sortWithinPartitions(
        "home"
    )
    return partitioned.mapInArrow(
        search_partition, "doc_id long, digest long, start int, stop int"
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by home bucket into shards sized for the CPU cache, without splitting a bucket."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        bounds = lengths_to_offsets(find_runs(batch["home"].to_numpy())[1])
        sizes = np.diff(get_bytes_and_offsets(batch["text"])[1][bounds])
        shards = [
            batch[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in chunk_slices(sizes, _SHARD_BYTES)
        ]
        yield from shards[:-1]
        carryover = shards[-1:]
    yield from carryover


def _merge_spans(spans: DataFrame) -> DataFrame:
    key_cols = ["doc_id", "digest"]
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_stop)
        .withColumn("span", F.count_if("opens").over(window_spec))
        .groupBy(*key_cols, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def _text_outside_spans() -> Column:
    starts = F.array_prepend("spans.stop", 0)
    stops = F.array_append("spans.start", F.octet_length("text"))
    # Spark can only join array elements that are strings; casting between string and binary preserves the bytes.
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring("text", start + 1, stop - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
