"""Vectorised tokenisation and 64-bit hashing of words and word shingles for batches of texts."""

from __future__ import annotations

import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tapcast.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(separators: str, lower: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(string.whitespace, lower=False)
LOWER_CASE = _build_translation_table(string.whitespace, lower=True)
WITHOUT_PUNCTUATION = _build_translation_table(
    string.whitespace + string.punctuation, lower=True
)


class Words(NamedTuple):
    """The hash and starting byte offset of each word. Text n spans the words `bounds[n]:bounds[n + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def split_words(
    data: np.ndarray, offsets: np.ndarray, translation_table: bytes = LOWER_CASE
) -> Words:
    """Tokenise the texts delimited by `offsets` in `data` and hash each word."""
    normalised = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_separator = np.concatenate([[True], normalised == 0x20, [True]])
    is_start = is_separator[:-1] > is_separator[1:]
    is_end = is_separator[:-1] < is_separator[1:]
    unseparated_offsets = offsets[~is_separator[offsets] & ~is_separator[offsets + 1]]
    is_start[unseparated_offsets] = is_end[unseparated_offsets] = True
    starts = np.flatnonzero(is_start)
    hashes = hash_ranges(normalised, starts, np.flatnonzero(is_end) - starts)
    return Words(hashes, np.searchsorted(starts, offsets), starts)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each byte offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_shingles(
    words: Words, width: int, keep_short: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's `width`-word shingles, in order, and the per-text bounds.

    With `keep_short`, a text with at least one word but fewer than `width` produces a single shingle.
    """
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, keep_short & (word_counts > 0))
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    hashes = padded[: len(padded) - width + 1].copy()
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + len(hashes)]
    return mix64(
        hashes[
            concat_ranges(
                lengths_to_offsets(word_counts + width - 1)[:-1], shingle_counts
            )
        ]
    ), lengths_to_offsets(shingle_counts)


def distinct_per_text(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashes in ascending order, and the new bounds. Sorts `hashes` in place."""
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    run_starts, _ = find_runs(hashes, np.repeat(bounds[:-1], np.diff(bounds)))
    return hashes[run_starts], np.searchsorted(run_starts, bounds)


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range given by `starts` and `lengths`. Ranges must be non-empty."""
    windows = uint64_windows(data)

    def hash_chunks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_indices] - 1) // 8
    chunk_offsets = 8 * concat_ranges(1, extra_chunks)
    chunk_hashes = hash_chunks(
        np.repeat(starts[long_indices], extra_chunks) + chunk_offsets,
        np.repeat(lengths[long_indices], extra_chunks) - chunk_offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        chunk_hashes, lengths_to_offsets(extra_chunks)[:-1]
    )
    return hashes
