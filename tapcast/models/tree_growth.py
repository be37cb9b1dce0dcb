"""Level-wise training of all trees in a random forest, with one Spark aggregation per level.

Each task builds label histograms per node, feature and bin for its partition. The histograms are shuffled
by tree and node range, then summed. Shallow levels have few nodes, so their histograms are kept on the
driver for histogram subtraction: only the smaller sibling is computed, and the other is derived from the
parent. At deeper levels, only each node's best split is collected. Both strategies produce the same trees.
Bootstrap weights are regenerated at every level rather than stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapcast.models.binning import unpack_blocks, uints_from_buffer
from tapcast.schema import FEATURES

_NUM_CANDIDATE_FEATURES = math.ceil(math.sqrt(len(FEATURES)))
_KEPT_CELLS = 5_000_000
_NODES_PER_GROUP = 1024
# Up to this depth, routing rows with per-node bitmasks is faster than traversing the tree for each row.
_MASKED_DEPTH = 7
# Maximum number of cells for a two-feature joint histogram to fit in the CPU cache.
_JOINT_CELLS = 1 << 17
_POISSON_TABLE_COPIES = 32
_NUM_QUANTILES = 1 << 16
_RANDOM_POOL_SIZE = 1 << 21


class _Frontier(NamedTuple):
    """Tree state sent to tasks: its splits, the nodes that need histograms, and their candidate features (None for all)."""

    depth: int
    features: np.ndarray
    cuts: np.ndarray
    lefts: np.ndarray
    counted: np.ndarray
    candidates: np.ndarray | None


class Tree:
    """A decision tree stored as arrays of nodes in level order.

    A row goes to the right child (`lefts` + 1) if its bin for `features` exceeds the threshold in `cuts`.
    A leaf is its own left child, with a threshold that no bin exceeds. `sizes` holds the cumulative node
    count at each depth, and `gains` the total decrease in Gini impurity per feature.
    """

    def __init__(self, tree_id: int, bins: int, base_rate: float, seed: int):
        self._no_cut = np.array([bins - 1], np.min_scalar_type(bins - 1))
        self._random = _random(seed, 0, tree_id)
        self.features, self.cuts, self.lefts = (
            np.zeros(1, np.uint8),
            self._no_cut.copy(),
            np.zeros(1, np.int32),
        )
        self.shares = np.array([base_rate])
        self.sizes = [1]
        self.gains = np.zeros(len(FEATURES))
        self._smaller = np.zeros(1, np.int32)
        self._parent_histograms = None
        self._open(np.zeros(1, np.int32))

    def frontier(self, subtracting: bool) -> _Frontier:
        targets = (
            (self._smaller, None)
            if subtracting
            else (self.open_nodes, self._candidates)
        )
        return _Frontier(
            len(self.sizes) - 1, self.features, self.cuts, self.lefts, *targets
        )

    def split_by_histograms(self, histograms: np.ndarray) -> None:
        """Add a level from the all-feature histograms of the root, or of the smaller node in each new sibling pair."""
        if self._parent_histograms is not None:
            level_histograms = (self._parent_histograms - histograms).repeat(2, axis=0)
            level_histograms[self._smaller - self.sizes[-2]] = histograms
            histograms = level_histograms[self.open_nodes - self.sizes[-2]]
        candidate_histograms = histograms[
            np.arange(len(histograms))[:, None], self._candidates
        ]
        self._parent_histograms = histograms[
            self.split(_find_best_splits(candidate_histograms))
        ]

    def split(self, best_splits: np.ndarray) -> np.ndarray:
        """Add a level from the open nodes' `_find_best_splits` output. Return the indices of those with positive gain."""
        split_counts = best_splits[:, 2:].reshape(-1, 2, 2)
        if len(self.sizes) == 1 and split_counts.any():
            self.shares[0] = split_counts[..., 1].sum() / split_counts.sum()
        gains = _gini_gain(split_counts[:, 0].T, split_counts[:, 1].T)
        split_indices = np.flatnonzero(gains)
        parents = self.open_nodes[split_indices]
        label_counts = split_counts[split_indices].reshape(-1, 2)
        children = self.sizes[-1] + np.arange(len(label_counts), dtype=np.int32)
        weights = label_counts.sum(axis=1)
        self.features = np.concatenate(
            [self.features, np.zeros(len(children), np.uint8)]
        )
        self.cuts = np.concatenate([self.cuts, self._no_cut.repeat(len(children))])
        self.lefts = np.concatenate([self.lefts, children])
        self.shares = np.concatenate([self.shares, label_counts[:, 1] / weights])
        self.features[parents] = self._candidates[
            split_indices, best_splits[split_indices, 0]
        ]
        self.cuts[parents], self.lefts[parents] = (
            best_splits[split_indices, 1],
            children[::2],
        )
        self.gains += np.bincount(
            self.features[parents], gains[split_indices], len(FEATURES)
        )
        self.sizes.append(len(self.lefts))
        self._smaller = children[::2] + (weights[1::2] < weights[::2])
        self._open(children[label_counts.all(axis=1)])
        return split_indices

    def _open(self, nodes: np.ndarray) -> None:
        all_features = np.tile(
            np.arange(len(FEATURES), dtype=np.uint8), (len(nodes), 1)
        )
        self.open_nodes, self._candidates = (
            nodes,
            self._random.permuted(all_features, axis=1)[
                :, :_NUM_CANDIDATE_FEATURES
            ].copy(),
        )


def grow_level(
    blocks: DataFrame, trees: Sequence[Tree], depth: int, bins: int, seed: int
) -> None:
    """Split the open nodes at `depth` in all trees, in one pass over the output of `build_binned_blocks`."""
    subtracting = len(trees) * 2**depth * len(FEATURES) * 2 * bins <= _KEPT_CELLS
    frontiers = {
        tree_id: tree.frontier(subtracting)
        for tree_id, tree in enumerate(trees)
        if len(tree.open_nodes)
    }
    if not frontiers:
        return
    for tree_id, result in _aggregate_histograms(
        blocks, frontiers, bins, seed, subtracting
    ):
        if subtracting:
            trees[tree_id].split_by_histograms(
                result.reshape(-1, len(FEATURES), 2, bins)
            )
        else:
            trees[tree_id].split(result.reshape(-1, 6))


def _aggregate_histograms(
    blocks: DataFrame,
    frontiers: Mapping[int, _Frontier],
    bins: int,
    seed: int,
    return_histograms: bool,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's merged node histograms if `return_histograms` is set, otherwise only their best splits."""
    sc = blocks.sparkSession.sparkContext
    broadcast_frontiers = sc.broadcast(
        {tree_id: tuple(frontier) for tree_id, frontier in frontiers.items()}
    )

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bootstrap = _Bootstrap(seed, 1 + max(broadcast_frontiers.value))
        local_blocks = [
            _BinnedBlock(*block, bins, bootstrap)
            for batch in batches
            for block in unpack_blocks(batch)
        ]
        for tree_id, frontier in broadcast_frontiers.value.items():
            histograms = _build_histograms(
                local_blocks, _Frontier(*frontier), bins, tree_id
            )
            starts = range(0, len(histograms), _NODES_PER_GROUP)
            bitmaps, counts = zip(
                *[
                    _encode_sparse(histograms[start : start + _NODES_PER_GROUP])
                    for start in starts
                ]
            )
            yield pa.record_batch(
                {
                    "tree": [tree_id] * len(starts),
                    "start": starts,
                    "filled": bitmaps,
                    "counts": counts,
                }
            )

    def merge_histograms(partials: pa.Table) -> pa.Table:
        merged = np.zeros(8 * len(partials["filled"][0].as_buffer()), np.int64)
        for bitmap, counts in zip(partials["filled"], partials["counts"]):
            cells = np.flatnonzero(
                np.unpackbits(np.frombuffer(bitmap.as_buffer(), np.uint8)).view(bool)
            )
            np.add.at(
                merged,
                cells,
                uints_from_buffer(counts.as_buffer(), len(cells)).astype(np.int64),
            )
        result = (
            merged
            if return_histograms
            else _find_best_splits(merged.reshape(-1, _NUM_CANDIDATE_FEATURES, 2, bins))
        )
        return pa.table(
            {
                "tree": partials["tree"][:1],
                "start": partials["start"][:1],
                "found": [result.tobytes()],
            }
        )

    num_groups = sum(
        math.ceil(len(frontier.counted) / _NODES_PER_GROUP)
        for frontier in frontiers.values()
    )
    partials_df = blocks.mapInArrow(
        build_partial_histograms, "tree long, start long, filled binary, counts binary"
    )
    # Histograms are small but CPU-intensive, so set the partition count explicitly instead of relying on AQE.
    num_partitions = min(
        num_groups, sc.defaultParallelism * math.ceil(num_groups / (4 * len(frontiers)))
    )
    grouped = partials_df.repartition(num_partitions, "tree", "start").groupBy(
        "tree", "start"
    )
    try:
        rows = sorted(
            grouped.applyInArrow(
                merge_histograms, "tree long, start long, found binary"
            ).collect()
        )
    finally:
        broadcast_frontiers.destroy()
    for tree_id in frontiers:
        yield tree_id, np.frombuffer(
            b"".join(
                result for row_tree_id, _, result in rows if row_tree_id == tree_id
            ),
            np.int64,
        )


class _Bootstrap:
    """Sampling state shared by a task's blocks: a pool of random quantiles and a Poisson inverse CDF lookup table."""

    def __init__(self, seed: int, trees: int):
        self.seed, self.trees = seed, trees
        self.pool = _random(seed, 1, 0).integers(
            _NUM_QUANTILES, size=_RANDOM_POOL_SIZE, dtype=np.uint16
        )
        values = np.arange(256, dtype=np.uint8)
        pmfs = [
            math.exp(-mean) * np.cumprod([1, *(mean / values[1:])])
            for mean in range(1, _POISSON_TABLE_COPIES + 1)
        ]
        cdf_bounds = np.rint(np.cumsum(pmfs, axis=1) * _NUM_QUANTILES).astype(np.intp)
        self.table = np.concatenate(
            [values.repeat(widths) for widths in np.diff(cdf_bounds, prepend=0)]
        )
        self.first_drawn = cdf_bounds[:, 0].astype(np.uint16)


class _BinnedBlock:
    """A block of binned rows, prepared for tree traversal and bootstrap sampling."""

    def __init__(
        self,
        block_id: int,
        columns: np.ndarray,
        copies: np.ndarray,
        bins: int,
        bootstrap: _Bootstrap,
    ):
        self.columns = columns
        self.size = len(copies)
        self._bins = bins
        self._bootstrap = bootstrap
        thresholds = np.arange(bins, dtype=columns.dtype)[:, None]
        self._above = np.stack(
            [np.packbits(column > thresholds, axis=1) for column in columns[:-1]]
        )
        rng = _random(bootstrap.seed, 2, block_id)
        self._frequent = np.flatnonzero(copies > _POISSON_TABLE_COPIES)
        self._frequent_weights = rng.poisson(
            copies[self._frequent], (bootstrap.trees, len(self._frequent))
        )
        # Each tree XORs two random slices of the pool to get its quantiles, which is much cheaper than generating new ones.
        self._offsets = rng.spawn(1)[0].integers(
            _RANDOM_POOL_SIZE // 2 - self.size, size=(bootstrap.trees, 2)
        )
        self._table_starts = (
            np.minimum(copies, _POISSON_TABLE_COPIES).astype(np.int32) - 1
        ) * _NUM_QUANTILES
        self._first_drawn = bootstrap.first_drawn.take(
            self._table_starts // _NUM_QUANTILES
        )

    @cached_property
    def joint_cells(self) -> np.ndarray:
        """Each row's flattened (label, bin, bin) histogram index for every pair of adjacent features."""
        columns = self.columns.astype(np.min_scalar_type(2 * self._bins**2))
        return (columns[-1] * self._bins + columns[:-1:2]) * self._bins + columns[1::2]

    def paths(
        self, splits: Sequence[tuple[np.ndarray, np.ndarray]], path_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's bit-encoded path (root split in the lowest bit) and whether `path_mask` selects it.

        `splits` holds the features and thresholds for each level of a perfect binary tree, ordered by path.
        """
        paths = np.zeros(self.size, np.uint8)
        masks = np.empty((len(path_mask), self._above.shape[-1]), np.uint8)
        masks[0] = 255
        for depth, split in enumerate(splits):
            left = masks[: 1 << depth]
            right = masks[1 << depth : 2 << depth]
            left ^= np.bitwise_and(left, self._above[split], out=right)
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=self.size) * (
                1 << depth
            )
        return paths, np.unpackbits(
            np.bitwise_or.reduce(masks[path_mask]), count=self.size
        ).view(bool)

    def weights(self, tree: int) -> np.ndarray:
        """Return each row's bootstrap weight for `tree`: Poisson with mean 1 per copy of the row."""
        weights = self._bootstrap.table.take(
            self._table_starts + self._quantiles(tree)
        ).astype(np.int64)
        weights[self._frequent] = self._frequent_weights[tree]
        return weights

    def sample(self, rows: np.ndarray, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the in-bag subset of `rows` (a boolean mask or sorted indices) for `tree`, with its bootstrap weights."""
        quantiles = self._quantiles(tree)
        in_bag = quantiles >= self._first_drawn
        rows = (
            np.flatnonzero(rows & in_bag) if rows.dtype == bool else rows[in_bag[rows]]
        )
        table_indices = self._table_starts.take(rows) + quantiles.take(rows)
        weights = self._bootstrap.table.take(table_indices).astype(np.int64)
        if len(self._frequent) and len(rows):
            positions = np.searchsorted(rows, self._frequent)
            is_present = rows.take(positions, mode="clip") == self._frequent
            weights[positions[is_present]] = self._frequent_weights[tree, is_present]
        return rows, weights

    def _quantiles(self, tree: int) -> np.ndarray:
        halves = self._bootstrap.pool.reshape(2, -1)
        first, second = (
            half[start : start + self.size]
            for half, start in zip(halves, self._offsets[tree])
        )
        return first ^ second


def _build_histograms(
    blocks: Sequence[_BinnedBlock], frontier: _Frontier, bins: int, tree: int
) -> np.ndarray:
    """Sum row weights by feature (or candidate feature), label and bin for each node in `frontier.counted`."""
    num_nodes = len(frontier.counted)
    samples = _iter_bootstrap_samples(blocks, frontier, tree)
    if frontier.candidates is None and (num_nodes + 1) * 2 * bins**2 <= _JOINT_CELLS:
        if frontier.depth == 0:
            # Most rows are in-bag at the root, so adding zero weights is cheaper than filtering out the rest.
            samples = ((block, None, block.weights(tree), 0) for block in blocks)
        return _build_histograms_pairwise(samples, num_nodes, bins)
    num_features = (
        len(FEATURES) if frontier.candidates is None else _NUM_CANDIDATE_FEATURES
    )
    candidates = (
        None
        if frontier.candidates is None
        else np.pad(frontier.candidates, ((0, 1), (0, 0))).T.copy()
    )
    histograms = np.zeros((num_nodes + 1) * num_features * 2 * bins, np.int64)
    for block, rows, weights, node_slots in samples:
        cell_offsets = (
            node_slots * (num_features * 2) + block.columns[-1].take(rows)
        ) * bins
        for index in range(num_features):
            if candidates is None:
                bin_indices = block.columns[index].take(rows)
            else:
                bin_indices = block.columns.take(
                    candidates[index].take(node_slots) * np.intp(block.size) + rows
                )
            np.add.at(
                histograms[index * 2 * bins :], cell_offsets + bin_indices, weights
            )
    return histograms.reshape(num_nodes + 1, -1)[:num_nodes]


def _build_histograms_pairwise(
    samples: Iterator[tuple], size: int, bins: int
) -> np.ndarray:
    """Build all feature histograms as marginals of pairwise joint histograms, halving the additions per row."""
    joint = np.zeros((math.ceil(len(FEATURES) / 2), size + 1, 2, bins, bins), np.int64)
    for block, rows, weights, node_slots in samples:
        cell_offsets = node_slots * (2 * bins**2)
        for histogram, cells in zip(joint, block.joint_cells):
            np.add.at(
                histogram.reshape(-1),
                cells if rows is None else cell_offsets + cells.take(rows),
                weights,
            )
    marginals = np.stack([joint.sum(axis=4), joint.sum(axis=3)], axis=1).reshape(
        -1, size + 1, 2 * bins
    )
    return marginals[: len(FEATURES), :size].swapaxes(0, 1).reshape(size, -1)


def _iter_bootstrap_samples(
    blocks: Sequence[_BinnedBlock], frontier: _Frontier, tree: int
) -> Iterator[tuple]:
    """Yield each block with its in-bag rows for `tree`, their weights, and their nodes' positions in `frontier.counted`.

    Rows that reach any other node are dropped or assigned to a trailing dummy slot.
    """
    features = frontier.features.astype(np.intp)
    lefts = frontier.lefts.astype(np.intp)
    is_split = lefts != np.arange(len(lefts))
    splits = []
    path_nodes = np.zeros(1, np.intp)
    for _ in range(min(frontier.depth, _MASKED_DEPTH)):
        splits.append((features[path_nodes], frontier.cuts[path_nodes]))
        path_nodes = np.concatenate(
            [lefts[path_nodes], lefts[path_nodes] + is_split[path_nodes]]
        )
    path_mask = is_split[path_nodes] | np.isin(path_nodes, frontier.counted)
    node_slots = np.full(len(lefts), len(frontier.counted))
    node_slots[frontier.counted] = np.arange(len(frontier.counted))
    for block in blocks:
        (paths, row_mask), stride = block.paths(splits, path_mask), np.intp(block.size)
        rows, weights = block.sample(row_mask, tree)
        nodes = path_nodes.take(paths.take(rows))
        for _ in range(len(splits), frontier.depth):
            goes_right = block.columns.take(
                features.take(nodes) * stride + rows
            ) > frontier.cuts.take(nodes)
            nodes = lefts.take(nodes) + goes_right
        yield block, rows, weights, node_slots.take(nodes)


def _find_best_splits(histograms: np.ndarray) -> np.ndarray:
    """Return each node's best candidate index and threshold, then the label 0 and 1 weights of its left and right child."""
    left = np.moveaxis(histograms, 2, 0).cumsum(axis=-1)
    right = left[..., -1:] - left
    gains = _gini_gain(left, right)
    candidate, threshold = np.unravel_index(
        gains.reshape(len(gains), -1).argmax(axis=1), gains.shape[1:]
    )
    best_index = np.s_[:, np.arange(len(gains)), candidate, threshold]
    return np.column_stack(
        [candidate, threshold, *left[best_index], *right[best_index]]
    ).astype(np.int64)


def _gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return half the decrease in weighted Gini impurity: exactly 0 if the class ratios match or a child is empty."""
    left = np.asarray(left, float)
    right = np.asarray(right, float)
    left_size = left[0] + left[1]
    right_size = right[0] + right[1]
    imbalance = left[1] * right[0] - right[1] * left[0]
    return imbalance**2 / np.maximum(
        left_size * right_size * (left_size + right_size), 1
    )


def _encode_sparse(histograms: np.ndarray) -> tuple[bytes, bytes]:
    """Encode histograms as a bitmap of the nonzero cells and the counts in those cells."""
    is_nonzero = histograms.ravel() > 0
    counts = histograms.take(np.flatnonzero(is_nonzero))
    return (
        np.packbits(is_nonzero).tobytes(),
        counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes(),
    )


def _random(seed: int, stream_id: int, index: int) -> np.random.Generator:
    return np.random.default_rng([stream_id, index, seed % 2**64])
