"""Detect benchmark contamination in training documents with size-partitioned MinHash (based on Zhu et al., 2016).

MinHash estimates similarity, but a short item has low similarity to a long document that contains it.
Items are therefore partitioned by size, and each partition is matched against overlapping windows of
twice its maximum item size. Within a window, containment gives a lower bound on Jaccard similarity,
which determines the number of hash functions. Each candidate is verified by computing its exact
containment in the full document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapcast.llm.arrays import (
    split_batches,
    get_bytes_and_offsets,
    search_sorted,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from tapcast.llm.frames import (
    select_text_bytes,
    materialize,
    text_digest,
    text_or_empty,
    total_text_bytes,
    join_findings,
)
from tapcast.llm.words import (
    WITHOUT_PUNCTUATION,
    distinct_per_text,
    hash_shingles,
    split_words,
)

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
_LEAK_SCHEMA = "doc_id long, digest long, item_id long, containment double"
_CANDIDATE_BATCH_SIZE = 1_000_000


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for matching documents against benchmark items.

    A document matches if it contains at least `percent` percent of an item's shingles, each `words`
    words long. Partial matches count because half an item is still leakage, and earlier cleaning may
    have removed lines from a full copy. If the shingles occur in a single passage, the false negative
    probability is at most `miss_chance`.
    """

    words: int = 5
    percent: int = 50
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_chance < 1
        ):
            raise ValueError(f"{self} is out of range")

    def shingles_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-text offsets, ignoring case and punctuation in any script."""
        casefolded = pa.array(
            [text.decode(errors="replace").casefold() for text in texts.to_pylist()],
            pa.string(),
        )
        normalized = pc.replace_substring_regex(
            casefolded, _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        return hash_shingles(
            split_words(*get_bytes_and_offsets(normalized), WITHOUT_PUNCTUATION),
            self.words,
            keep_short=False,
        )

    def hash_functions(self, item_size: int, window_size: int) -> int:
        overlap = item_size * self.percent / 100
        return math.ceil(
            math.log(self.miss_chance)
            / math.log1p(-overlap / (window_size + item_size - overlap))
        )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the matched `item_ids` and their maximum `containment` for each input row.

    `items` has `item_id` and `text` columns. Items are processed in blocks of about `block_bytes` to
    bound the broadcast size. The documents are scanned once per block and are not shuffled.

    Texts and items shorter than one shingle, including null or empty ones, never match. Items with
    a null id are ignored. Duplicate rows and documents with a null id are processed like any other row.
    """
    leaks_df = _find_leaks(docs, items, containment, block_bytes)
    findings_df = leaks_df.groupBy("doc_id", "digest").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_findings(docs, findings_df, "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings = ContainmentSettings(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all input columns."""
    return join_findings(
        docs, _find_leaks(docs, items, containment, block_bytes), "anti"
    ).select("row.*")


def _find_leaks(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentSettings,
    block_bytes: int,
) -> DataFrame:
    texts_df = select_text_bytes(docs, text_digest().alias("digest"))
    items = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    items = items.filter("item_id IS NOT NULL")
    num_blocks = total_text_bytes(items) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block = (
            items.filter(F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id)
            .distinct()
            .toArrow()
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _ItemIndex(block, containment)
        )

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield from broadcast_index.value.search(batch)

        leaks_df = materialize(texts_df.mapInArrow(search_batches, _LEAK_SCHEMA))
        broadcast_index.unpersist()
        return leaks_df

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


class _ItemIndex:
    def __init__(self, items: pa.Table, containment: ContainmentSettings) -> None:
        self._containment = containment
        self._ids = items["item_id"].to_numpy()
        self._shingles, self._bounds = distinct_per_text(
            *containment.shingles_of(items["text"])
        )
        self._sizes = np.diff(self._bounds)
        strides = np.array(
            [
                1 << (size - 1).bit_length() if size else 0
                for size in self._sizes.tolist()
            ],
            np.int64,
        )
        self._partitions = []
        for stride in np.unique(strides[strides > 0]).tolist():
            item_indices = np.flatnonzero(strides == stride)
            num_permutations = containment.hash_functions(
                self._sizes[item_indices].min(), 2 * stride
            )
            self._partitions.append(
                _MinHashPartition(
                    stride,
                    num_permutations,
                    item_indices,
                    *self._shingles_of(item_indices),
                )
            )

    def search(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashes, offsets = self._containment.shingles_of(batch["text"])
        for partition in self._partitions:
            for doc_indices, item_indices in partition.candidates(hashes, offsets):
                overlaps = np.empty(len(item_indices), np.int64)
                for start, count in zip(*find_runs(doc_indices)):
                    doc_shingles = np.sort(
                        hashes[
                            offsets[doc_indices[start]] : offsets[
                                doc_indices[start] + 1
                            ]
                        ]
                    )
                    item_shingles, item_offsets = self._shingles_of(
                        item_indices[start : start + count]
                    )
                    overlaps[start : start + count] = segment_sums(
                        search_sorted(doc_shingles, item_shingles)[1], item_offsets
                    )
                is_match = (
                    100 * overlaps
                    >= self._containment.percent * self._sizes[item_indices]
                )
                key_columns = {
                    name: batch[name].take(doc_indices[is_match])
                    for name in ("doc_id", "digest")
                }
                scores = overlaps[is_match] / self._sizes[item_indices[is_match]]
                yield pa.record_batch(
                    {
                        **key_columns,
                        "item_id": self._ids[item_indices[is_match]],
                        "containment": scores,
                    }
                )

    def _shingles_of(self, item_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._shingles[
            concat_ranges(self._bounds[item_indices], self._sizes[item_indices])
        ], lengths_to_offsets(self._sizes[item_indices])


class _MinHashPartition:
    """MinHash LSH index for items with at most `stride` shingles, using one MinHash value per band."""

    def __init__(
        self,
        stride: int,
        num_permutations: int,
        item_indices: np.ndarray,
        hashes: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        self._stride = stride
        self._multipliers = mix64(np.arange(num_permutations)).astype(np.uint32) | 1
        hashes32 = hashes.astype(np.uint32)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes32 * multiplier, offsets[:-1])
                for multiplier in self._multipliers
            ]
        )
        bands = ((np.arange(num_permutations)[:, None] << 32) + minhashes).ravel()
        order = np.argsort(bands)
        self._bands = bands[order]
        self._items = np.tile(item_indices.astype(np.int32), num_permutations)[order]
        # Nearly all windows have no match, so prefilter with a lookup table to avoid a binary search.
        self._may_match = np.zeros(1 << max(len(bands).bit_length() + 2, 18), bool)
        self._may_match[minhashes % len(self._may_match)] = True

    def candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (doc_indices, item_indices) where a window overlapping the document shares a band with the item."""
        windows, bands = self._matches(hashes)
        first_doc, last_doc = (
            np.searchsorted(offsets, np.minimum(position, len(hashes) - 1), "right") - 1
            for position in (windows * self._stride, (windows + 2) * self._stride - 1)
        )
        doc_indices, bands = np.unique(
            [
                concat_ranges(first_doc, last_doc - first_doc + 1),
                np.repeat(bands, last_doc - first_doc + 1),
            ],
            axis=1,
        )
        starts = np.searchsorted(self._bands, bands)
        counts = np.searchsorted(self._bands, bands, "right") - starts
        for chunk in chunk_slices(counts, _CANDIDATE_BATCH_SIZE):
            item_indices = self._items[concat_ranges(starts[chunk], counts[chunk])]
            pairs = np.unique(
                (np.repeat(doc_indices[chunk], counts[chunk]) << 32) + item_indices
            )
            yield pairs >> 32, pairs & 0xFFFFFFFF

    def _matches(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows that share a band with an item, indexed by their first stride, and the matching bands."""
        strided_hashes = np.resize(
            hashes.astype(np.uint32),
            (-(-len(hashes) // self._stride) + 1, self._stride),
        ).T.copy()
        permuted = np.empty_like(strided_hashes)
        windows = []
        bands = []
        for band_index, multiplier in enumerate(self._multipliers):
            minhashes = np.multiply(strided_hashes, multiplier, out=permuted).min(
                axis=0
            )
            minhashes = np.minimum(minhashes[:-1], minhashes[1:])
            windows.append(
                np.flatnonzero(
                    self._may_match.take(minhashes & len(self._may_match) - 1)
                )
            )
            bands.append(minhashes[windows[-1]].astype(np.int64) + (band_index << 32))
        windows = np.concatenate(windows)
        bands = np.concatenate(bands)
        is_match = search_sorted(self._bands, bands)[1]
        return windows[is_match], bands[is_match]
