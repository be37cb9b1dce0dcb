"""Sorted arrays of hashes and their counts, stored in Arrow files that workers memory-map and search in place.

Counts are highly repetitive, so they are dictionary-encoded: each entry holds an index into the distinct count rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapcast.llm.arrays import mix64, lengths_to_offsets, approx_argsort
from tapcast.llm.task_files import create, open_file

# Smaller arrays fit in the CPU cache, where binary search is just as fast.
_INTERPOLATION_THRESHOLD = 1 << 15
_GUESSES, _LAST_STEPS = 3, (8, 4, 2, 1)


def write_shard(
    folder: str,
    table: str,
    shard: int,
    keys: np.ndarray,
    counts: np.ndarray,
    key_bits: int = 64,
) -> None:
    """Write ascending 64-bit keys, truncated to their top 40, 48 or 64 bits, with one row of counts per key."""
    encoded = pa.array(
        reduce(lambda acc, column: mix64(acc).view(np.int64) + column, counts.T)
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    unique_counts = np.empty((len(encoded.dictionary), counts.shape[1]), np.int64)
    unique_counts[codes] = counts
    high, low = _split_keys(keys, np.dtype(f"uint{key_bits - 32}"))
    dictionary = pa.FixedSizeListArray.from_arrays(
        unique_counts.ravel(), counts.shape[1]
    )
    batch = pa.record_batch(
        {
            "high": high,
            "low": low,
            "counts": pa.DictionaryArray.from_arrays(codes, dictionary),
        }
    )
    with create(_path(folder, table, shard)) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)


class MemoryMappedTable:
    """A sharded lookup table in a mounted folder. Workers on the same host share the mapped pages."""

    def __init__(self, folder: str, table: str, width: int) -> None:
        self._folder = folder
        self._table = table
        self._width = width
        self._shards: dict[int, list[np.ndarray]] = {}

    def look_up(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's row of counts and its position within its shard. Both are zero for missing keys."""
        order, counts, positions = self.search(shards, keys)
        inverse_order = np.empty(len(order), np.intp)
        inverse_order[order] = np.arange(len(order))
        return counts.take(inverse_order, axis=0), positions.take(inverse_order)

    def search(
        self, shards: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the order in which the keys were searched, followed by the `look_up` results in that order."""
        keys_per_shard = np.bincount(shards.view(np.int64), minlength=1)
        shard_bits = len(keys_per_shard).bit_length()
        order = approx_argsort(shards << 64 - shard_bits | keys >> shard_bits)
        keys = keys.take(order)
        counts = np.zeros((len(keys), self._width), np.int64)
        positions = np.zeros(len(keys), np.int64)
        for shard, (start, stop) in enumerate(
            pairwise(lengths_to_offsets(keys_per_shard).tolist())
        ):
            if start < stop and len(self._open(shard)[0]):
                high, low, codes, unique_counts = self._open(shard)
                idx, found = _lookup_keys(
                    high, low, *_split_keys(keys[start:stop], low.dtype)
                )
                unique_counts.take(
                    codes.take(idx), axis=0, out=counts[start:stop], mode="clip"
                )
                positions[start:stop] = idx
                missing = start + (~found).nonzero()[0]
                counts[missing] = positions[missing] = 0
        return order, counts, positions

    def _open(self, shard: int) -> list[np.ndarray]:
        if shard not in self._shards:
            with open_file(_path(self._folder, self._table, shard)) as source:
                high, low, counts = pa.ipc.open_file(source).get_batch(0).columns
            unique_counts = counts.dictionary.values.to_numpy().reshape(-1, self._width)
            self._shards[shard] = [
                high.to_numpy(),
                low.to_numpy(),
                counts.indices.to_numpy(),
                unique_counts,
            ]
        return self._shards[shard]


def _lookup_keys(
    high: np.ndarray, low: np.ndarray, query_high: np.ndarray, query_low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an index into the shard for each query key, and a mask of the keys that were found."""
    idx = np.minimum(_interpolation_search(high, query_high), len(high) - 1)
    high_matches = high.take(idx) == query_high
    found = high_matches & (low.take(idx) == query_low)
    # A few keys collide on their high bits, so probe the following entries linearly.
    pending = np.flatnonzero(high_matches ^ found)
    while len(pending := pending[idx[pending] + 1 < len(high)]):
        idx[pending] += 1
        high_matches = high[idx[pending]] == query_high[pending]
        found[pending] = high_matches & (low[idx[pending]] == query_low[pending])
        pending = pending[high_matches ^ found[pending]]
    return idx, found


def _interpolation_search(hashes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """`np.searchsorted` for 32-bit hashes. They are evenly spread, so a value nearly tells its place.

    That touches two or three cache lines instead of a dozen. Where it misses, a binary search decides.
    """
    if len(hashes) < _INTERPOLATION_THRESHOLD:
        return np.searchsorted(hashes, queries)
    idx = queries.astype(np.int64) * len(hashes) >> 32
    spacing = (1 << 32) // len(hashes)
    for _ in range(_GUESSES):
        idx += (queries - hashes.take(idx, mode="clip")).view(np.int32) // spacing
    idx -= _LAST_STEPS[0]
    for step in _LAST_STEPS:
        idx += (hashes[step:].take(idx, mode="clip") < queries) * step
    missed = np.flatnonzero(
        (hashes.take(idx, mode="clip") >= queries)
        | (hashes.take(idx + 1, mode="clip") < queries)
    )
    idx += 1
    idx[missed] = np.searchsorted(hashes, queries[missed])
    return idx


def _path(folder: str, table: str, shard: int) -> str:
    return f"{folder}/{table}-{shard:08}.arrow"


def _split_keys(keys: np.ndarray, low_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32).astype(np.uint32), (keys >> 32 - 8 * low_dtype.itemsize).astype(
        low_dtype
    )
