"""Random forests: grown from histograms, stored as one row of nodes per tree, scored in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tapcast.functions.columns import all_not_null, zero_if_null
from tapcast.models import binning, tree_growth
from tapcast.models.training import TrainingData
from tapcast.models.tree_growth import Tree
from tapcast.schema import FEATURES
from tapcast.sources.scratch import cached

# Pickle these modules by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(binning)
cloudpickle.register_pickle_by_value(tree_growth)

# Enough for 100 full trees of depth 16.
_MAX_NODES = 100 * 2**17
# Spark embeds local tables in task messages, which have a size limit.
_LOCAL_TABLE_BYTES = 4 << 20


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Each feature has fewer than `max_bins` candidate split points."""

    trees: int = 100
    max_depth: int = 6
    max_bins: int = 32
    seed: int = 29


@dataclass(frozen=True)
class ForestModel:
    """A fitted random forest. `trees` uses the storage schema; `importances` are only available right after fitting."""

    spark: SparkSession
    trees: pa.Table
    importances: Mapping[str, float] = field(default_factory=dict)

    def score(self) -> Column:
        """Return the mean download rate of the leaves a click reaches, or null if any feature is null."""
        return F.when(all_not_null(FEATURES), self._walk(*FEATURES)["0"])

    def predict(self, features_df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns."""
        scored = features_df.withColumn("probability", self.score())
        return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))

    def to_table(self, spark: SparkSession, version: int = 1) -> DataFrame:
        if self.trees.nbytes <= _LOCAL_TABLE_BYTES:
            return spark.createDataFrame(self.trees)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            sink, self.trees.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(self.trees, max_chunksize=1)
        broadcast_trees = spark.sparkContext.broadcast(sink.getvalue().to_pybytes())

        def read_tree_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                yield from pa.ipc.open_stream(broadcast_trees.value)

        return spark.range(1, numPartitions=1).mapInArrow(
            read_tree_batches, from_arrow_schema(self.trees.schema)
        )

    @property
    def depth(self) -> int:
        """The maximum leaf depth, with the root at depth 0."""
        return (
            max(
                len(_nodes_by_depth(_children(nodes.values)))
                for nodes in self.trees["nodes"]
            )
            - 1
        )

    @property
    def leaves(self) -> int:
        return pc.struct_field(
            pc.list_flatten(self.trees["nodes"]), "feature"
        ).null_count

    @cached_property
    def _walk(self):
        return _make_scoring_udf([self])


def nested_scores(forests: Mapping[int, ForestModel]) -> dict[int, Column]:
    """Return the `score` of each forest from one `fit_forests` call, using a single traversal of the deepest."""
    scores = _make_scoring_udf([forests[depth] for depth in sorted(forests)])(*FEATURES)
    return {
        depth: F.when(all_not_null(FEATURES), scores[str(index)])
        for index, depth in enumerate(sorted(forests))
    }


def load_forest(
    trees: DataFrame, importances: Mapping[str, float] | None = None
) -> ForestModel:
    """Load a forest from a (tree_id, nodes) table, after checking that it is small enough to broadcast."""
    _validate_node_count(trees.agg(zero_if_null(F.sum(F.size("nodes")))).first()[0])
    table = trees.select("tree_id", "nodes").toArrow().sort_by("tree_id")
    split_features = (
        pc.struct_field(pc.list_flatten(table["nodes"]), "feature")
        .drop_null()
        .unique()
        .to_pylist()
    )
    if unknown := set(split_features) - set(FEATURES):
        raise ValueError(
            f"the forest splits on {sorted(unknown)}, which are not among the twelve features"
        )
    return ForestModel(trees.sparkSession, table, importances or {})


def fit_forest(
    train: TrainingData, settings: ForestSettings = ForestSettings()
) -> ForestModel | None:
    """Fit a single forest to `settings.max_depth`. Returns None unless both classes are present."""
    return fit_forests(train, [settings.max_depth], settings).get(settings.max_depth)


def fit_forests(
    train: TrainingData, depths: Sequence[int], settings: ForestSettings
) -> dict[int, ForestModel]:
    """Fit a forest per depth, growing each tree on a bootstrap sample with Gini splits over sqrt(n) of n features.

    A split does not depend on the levels below it, so a single fit to the maximum depth yields every forest.
    Sampling depends only on the seed and the data, not on row order, partitioning or task retries.
    Returns an empty dict unless both classes are present.
    """
    if not train.has_both_labels:
        return {}
    if settings.trees < 1 or settings.max_bins < 2 or min(depths) < 0:
        raise ValueError(
            "a forest needs at least one tree, two bins, and depths that are not negative"
        )
    thresholds = binning.compute_split_points(train, settings.max_bins)
    num_bins = 1 + max(map(len, thresholds))
    trees = [
        Tree(tree_id, num_bins, train.base_rate, settings.seed)
        for tree_id in range(settings.trees)
    ]
    with cached(binning.build_binned_blocks(train, thresholds)) as blocks:
        for depth in range(max(depths)):
            tree_growth.grow_level(blocks, trees, depth, num_bins, settings.seed)
            _validate_node_count(sum(tree.sizes[-1] for tree in trees))
    importances = dict(
        zip(
            FEATURES,
            _normalise_gains(
                sum(_normalise_gains(tree.gains) for tree in trees)
            ).tolist(),
        )
    )
    spark = train.rows.sparkSession
    return {
        depth: ForestModel(
            spark,
            _prune_to_depth(trees, thresholds, depth),
            importances if depth == max(depths) else {},
        )
        for depth in depths
    }


def _make_scoring_udf(forests: Sequence[ForestModel]) -> Callable[..., Column]:
    """Build a vectorised scoring UDF, since a forest is too large to compile well as nested CASE expressions.

    Each forest must be a depth-pruned version of the next. The UDF returns a struct with one probability per forest.
    """
    trees = zip(
        *[
            [_tree_arrays(nodes.values) for nodes in forest.trees["nodes"]]
            for forest in forests
        ]
    )
    broadcast_trees = forests[0].spark.sparkContext.broadcast(list(trees))
    names = [str(index) for index in range(len(forests))]

    @F.arrow_udf(StructType([StructField(name, DoubleType()) for name in names]))
    def forest_probability(*columns: pa.Array) -> pa.Array:
        num_rows = len(columns[0])
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in columns],
            1,
            dtype=float,
        ).ravel()
        row_starts = np.arange(num_rows) * len(columns)
        totals = np.zeros((len(names), num_rows))
        for pruned_trees in broadcast_trees.value:
            _, features, thresholds, children = pruned_trees[-1]
            nodes, current_depth = np.zeros(1, np.intp), 0
            for total, (depth, _, probabilities, _) in zip(totals, pruned_trees):
                for _ in range(current_depth, depth):
                    goes_right = values.take(
                        row_starts + features.take(nodes)
                    ) > thresholds.take(nodes)
                    nodes = children.take(nodes + nodes + goes_right).astype(np.intp)
                total += probabilities.take(nodes)
                current_depth = depth
        return pa.StructArray.from_arrays(
            list(totals / len(broadcast_trees.value)), names
        )

    return forest_probability


def _validate_node_count(nodes: int) -> None:
    if not 0 < nodes <= _MAX_NODES:
        raise ValueError(
            f"a forest needs between 1 and {_MAX_NODES} nodes, not {nodes}"
        )


def _normalise_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1)


def _prune_to_depth(
    trees: Sequence[Tree], thresholds: Sequence[np.ndarray], depth: int
) -> pa.Table:
    """Return a (tree_id, nodes) table with each tree pruned to `depth`. Only leaves store `positive_share`."""
    flat_thresholds = np.concatenate([*thresholds, [0.0]])
    feature_offsets = np.cumsum([0, *map(len, thresholds)])

    def prune(tree: Tree) -> pa.ListArray:
        num_nodes = tree.sizes[: depth + 1][-1]
        features = tree.features[:num_nodes]
        left_children = tree.lefts[:num_nodes]
        is_leaf = (left_children == np.arange(num_nodes)) | (left_children >= num_nodes)
        fields = {
            "feature": pa.array(FEATURES).take(pa.array(features, mask=is_leaf)),
            "threshold": pa.array(
                flat_thresholds.take(
                    feature_offsets[features] + tree.cuts[:num_nodes], mode="clip"
                ),
                mask=is_leaf,
            ),
            "left_node": pa.array(left_children, mask=is_leaf),
            "right_node": pa.array(left_children + 1, mask=is_leaf),
            "positive_share": pa.array(tree.shares[:num_nodes], mask=~is_leaf),
        }
        return pa.ListArray.from_arrays(
            [0, num_nodes],
            pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        )

    return pa.table(
        {
            "tree_id": np.arange(len(trees)),
            "nodes": pa.chunked_array([prune(tree) for tree in trees]),
        }
    )


def _children(nodes: pa.StructArray) -> np.ndarray:
    """Return the left and right child indices of each node. Leaves point to themselves."""
    is_split = nodes.field("feature").is_valid()
    node_ids = pa.array(np.arange(len(nodes)))
    return np.column_stack(
        [
            pc.if_else(is_split, nodes.field(side), node_ids)
            for side in ("left_node", "right_node")
        ]
    )


def _nodes_by_depth(children: np.ndarray) -> list[np.ndarray]:
    """Return a tree's node indices grouped by depth."""
    levels = [np.zeros(1, np.intp)]
    while len(parents := levels[-1][children[levels[-1], 0] != levels[-1]]):
        levels.append(children[parents].ravel())
    return levels


def _tree_arrays(nodes: pa.StructArray) -> tuple:
    """Convert a tree to (depth, feature indices, node values, children).

    A node's value is its threshold for a split, or its positive-class probability for a leaf.
    """
    children = _children(nodes)
    feature = nodes.field("feature")
    feature_indices = (
        pc.index_in(feature, pa.array(FEATURES))
        .fill_null(0)
        .to_numpy()
        .astype(np.uint8)
    )
    node_values = pc.if_else(
        feature.is_valid(), nodes.field("threshold"), nodes.field("positive_share")
    )
    return (
        len(_nodes_by_depth(children)) - 1,
        feature_indices,
        node_values.fill_null(0).to_numpy(),
        children.ravel().astype(np.int32),
    )
