"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

BATCH_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges from each start, of each length, joined into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches over which all columns keep their value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between consecutive bounds. Unsigned 64-bit sums wrap around."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[bounds])


def approx_argsort(hashes: np.ndarray) -> np.ndarray:
    """An order by all but the last bits of 64-bit hashes. Sorting numbers that end in their place beats `argsort`."""
    place_bits = len(hashes).bit_length()
    packed = hashes.astype(
        np.uint64, copy=False
    ) >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    return packed.view(np.int64) & (1 << place_bits) - 1


def fast_mod(hashes: np.ndarray, divisor: int) -> np.ndarray:
    """`hashes % divisor`. NumPy divides by one number several times faster than it takes the remainder."""
    return hashes - hashes // divisor * divisor


def approx_unique(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold all different 64-bit hashes, few of them twice, and for each hash which of these equals it.

    Hashes meet in a slot by their first bits. Those that differ from their slot's holder stand for themselves.
    """
    bits = max(len(hashes).bit_length(), 1)
    own = np.arange(len(hashes))
    slots = (hashes >> 64 - bits).view(np.int64)
    holders = np.empty(1 << bits, np.min_scalar_type(len(hashes)))
    holders[slots] = own
    equals = holders.take(slots).astype(np.intp)
    ousted = np.flatnonzero(hashes.take(equals) != hashes)
    equals[ousted] = ousted
    kept = np.flatnonzero(equals == own)
    own[kept] = np.arange(len(kept))
    return kept, own.take(equals)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each different key, in ascending order: one place where it occurs, and the sum of its values."""
    order = approx_argsort(keys)
    ordered = keys.take(order)
    if np.any(ordered[1:] < ordered[:-1]):
        exact = np.argsort(ordered, kind="stable")
        order = order.take(exact)
        ordered = ordered.take(exact)
    starts, _ = find_runs(ordered)
    return order[starts], np.add.reduceat(
        values.take(order, axis=0), starts, dtype=np.int64
    )


def search_sorted(
    ordered: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The place of each wanted value in a sorted array, and whether it is there."""
    if not len(ordered):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return places, ordered[places] == wanted


def frequent_value_mask(values: np.ndarray, times: int) -> np.ndarray:
    """Mark the values that occur more than `times` times."""
    ordered = np.sort(values)
    frequent = ordered[times:][ordered[times:] == ordered[:-times]]
    return search_sorted(frequent[find_runs(frequent)[0]], values)[1]


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions, none of which exceeds `limit` by more than its last item."""
    for start, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about `limit` bytes of `text`, which bounds a task's working memory. Texts stay whole."""
    for batch in batches:
        for portion in chunk_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[portion]


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values of a column, and the offsets that separate them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive offsets, each as one binary value."""
    row_bytes = values.itemsize * math.prod(values.shape[1:])
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive offsets, each as one list."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
