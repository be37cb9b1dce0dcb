"""Duplicate substring detection using interval expansion on the Burrows-Wheeler transform (BWT).

Beller, Gog, Ohlebusch and Schnattinger (2013) compute the longest common prefix (LCP) of adjacent
suffixes breadth first: extending the intervals of all strings of length n backwards by one byte
finds exactly the adjacent suffixes with an LCP of n. Stopping at the minimum match length leaves
those with at least that LCP unmarked, so a long repeat costs no more than a short one.
"""

from __future__ import annotations

import numpy as np

from tapcast.llm.arrays import concat_ranges, find_runs
from tapcast.llm.words import uint64_windows


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a circular suffix array, sorted on at least the first `depth` bytes by generalised prefix doubling."""
    keys = uint64_windows(np.resize(text, len(text) + 7))[: len(text)].byteswap()
    prefix_length = 8
    rank_bits = len(text).bit_length()
    while True:
        order = np.argsort(keys)
        if prefix_length >= depth:
            return order
        run_starts, run_lengths = find_runs(keys[order])
        ranks = np.empty(len(text), np.uint64)
        ranks[order] = np.repeat(run_starts, run_lengths)
        keys = ranks
        ranks_per_key = min(64 // rank_bits, -(-depth // prefix_length))
        for i in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        prefix_length *= ranks_per_key


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each sorted suffix's LCP with its predecessor, capped at `max_lcp` bytes, from the BWT alone."""
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    run_starts, run_lengths = find_runs(bwt[order])
    # For each row: its LF mapping (backward extension), and the previous and next rows with the same byte.
    lf_mapping, prev_row, next_row = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size)
    prev_row[order], next_row[order] = np.roll(order, 1), np.roll(order, -1)
    prev_row[order[run_starts]], next_row[order[run_starts + run_lengths - 1]] = (
        -1,
        size,
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[0] = 0
    lows, highs = np.array([0]), np.array([size])
    for length in range(max_lcp):
        widths = highs - lows
        rows = concat_ranges(lows, widths)
        # The first and last occurrence of a byte in an interval bound the extended interval. Intervals never overlap.
        new_lows = np.sort(lf_mapping[rows[prev_row[rows] < np.repeat(lows, widths)]])
        new_highs = (
            np.sort(lf_mapping[rows[next_row[rows] >= np.repeat(highs, widths)]]) + 1
        )
        is_unmarked = lcp[new_highs] == max_lcp
        lows = new_lows[is_unmarked]
        highs = new_highs[is_unmarked]
        lcp[highs] = length
    return lcp[:size]


def find_duplicate_windows(
    text: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions of `length`-byte windows that also occur in a passage with a smaller owner id.

    `text` contains the concatenated passages, delimited by `offsets`. Windows do not cross passage boundaries.
    """
    suffix_array = build_suffix_array(text, length)
    interval_ids = np.cumsum(compute_lcp_array(text[suffix_array - 1], length) < length)
    passage_indices = np.repeat(np.arange(len(owner_ids)), np.diff(offsets))[
        suffix_array
    ]
    in_bounds = suffix_array + length <= offsets[passage_indices + 1]
    run_starts, run_lengths = find_runs(interval_ids[in_bounds])
    window_owners = owner_ids[passage_indices[in_bounds]]
    return np.sort(
        suffix_array[in_bounds][
            window_owners
            > np.repeat(np.minimum.reduceat(window_owners, run_starts), run_lengths)
        ]
    )
