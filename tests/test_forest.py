from __future__ import annotations

from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest

from tapcast.models import binning, forest, tree_growth
from tapcast.models.forest import ForestSettings, fit_forest, fit_forests, nested_scores
from tapcast.models.registry import load_model, save_model
from tapcast.models.training import TrainingData
from tapcast.schema import FEATURED_SCHEMA, FEATURES, LABEL
from tapcast.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.support import assert_same_table, get_physical_plan

FEATURE_ROWS = brute_force.filter_usable(
    brute_force.compute_features(made_up.make_clicks())
)
DEEP_FOREST_SETTINGS = ForestSettings(trees=3, max_depth=10)


@pytest.fixture(scope="module")
def train(spark):
    return TrainingData.of(
        create_local_dataframe(
            spark, [tuple(row.values()) for row in FEATURE_ROWS], FEATURED_SCHEMA
        ).coalesce(2),
        "train",
    )


@pytest.fixture(scope="module")
def deep_forest(train):
    return fit_forest(train, DEEP_FOREST_SETTINGS)


def compute_weighted_gini_impurity(weights, labels):
    return 2 * (weights @ labels) * (weights @ (1 - labels)) / max(weights.sum(), 1)


def test_forest_is_independent_of_row_order_and_partitioning(train, deep_forest):
    assert (
        fit_forest(
            TrainingData.of(train.rows.repartition(5, "hour"), "train"),
            DEEP_FOREST_SETTINGS,
        ).trees
        == deep_forest.trees
    )


def test_split_thresholds_minimize_impurity_and_leaves_store_positive_rate(
    train, deep_forest
):
    thresholds = binning.compute_split_points(train, DEEP_FOREST_SETTINGS.max_bins)
    ((block_id, columns, row_counts),) = binning.unpack_blocks(
        binning.build_binned_blocks(train, thresholds).toArrow().to_batches()[0]
    )
    assert row_counts.sum() == len(FEATURE_ROWS)
    block = tree_growth._BinnedBlock(
        block_id,
        columns,
        row_counts,
        DEEP_FOREST_SETTINGS.max_bins,
        tree_growth._Bootstrap(DEEP_FOREST_SETTINGS.seed, DEEP_FOREST_SETTINGS.trees),
    )

    def check_subtree(nodes, node_index, row_indices, weights):
        node = nodes[node_index]
        labels = columns[-1, row_indices].astype(int)
        if node["feature"] is None:
            assert node["positive_share"] == pytest.approx(
                weights @ labels / weights.sum()
            )
            return
        feature_index = FEATURES.index(node["feature"])
        left_masks = {
            threshold: columns[feature_index, row_indices] <= bin_index
            for bin_index, threshold in enumerate(thresholds[feature_index])
        }
        split_impurities = {
            threshold: sum(
                compute_weighted_gini_impurity(weights * mask, labels)
                for mask in (left_mask, ~left_mask)
            )
            for threshold, left_mask in left_masks.items()
        }
        assert split_impurities[node["threshold"]] == pytest.approx(
            min(split_impurities.values())
        )
        assert split_impurities[node["threshold"]] < compute_weighted_gini_impurity(
            weights, labels
        )
        left_mask = left_masks[node["threshold"]]
        check_subtree(
            nodes, node["left_node"], row_indices[left_mask], weights[left_mask]
        )
        check_subtree(
            nodes, node["right_node"], row_indices[~left_mask], weights[~left_mask]
        )

    for tree_index, nodes in enumerate(deep_forest.trees["nodes"].to_pylist()):
        check_subtree(nodes, 0, *block.sample(np.arange(block.size), tree_index))


def test_bootstrap_samples_each_duplicate_once_on_average():
    row_counts = np.tile([1, 7, 5000], 10_000)
    block = tree_growth._BinnedBlock(
        0,
        np.zeros((13, len(row_counts)), np.uint8),
        row_counts,
        2,
        tree_growth._Bootstrap(29, 2),
    )
    weights = np.array(
        [
            np.bincount(
                *block.sample(np.arange(len(row_counts)), tree_index), len(row_counts)
            )
            for tree_index in range(2)
        ]
    )
    for mean in (1, 7, 5000):
        group_weights = weights[:, row_counts == mean]
        assert (group_weights.mean(), group_weights.var()) == pytest.approx(
            (mean, mean), rel=0.05
        )
        assert abs(np.corrcoef(group_weights)[0, 1]) < 0.05


def test_split_points_cover_rare_values_of_skewed_feature(spark):
    column_exprs = {"app": "if(id < 9990, 0, id - 9989)", "os": "id", LABEL: "id % 2"}
    df = spark.range(10_000).selectExpr(
        *[f"{column_exprs.get(name, 1)} AS {name}" for name in (*FEATURES, LABEL)]
    )
    thresholds = dict(
        zip(FEATURES, binning.compute_split_points(TrainingData.of(df, "train"), 16))
    )
    assert thresholds["app"].tolist() == [value + 0.5 for value in range(10)]
    assert thresholds["os"] == pytest.approx(np.arange(1, 16) * 625, abs=20)
    assert not len(thresholds["hour"])


def test_large_forest_is_saved_without_being_serialized_into_a_task(
    spark, deep_forest, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "_LOCAL_TABLE_BYTES", 0)
    assert not deep_forest.to_table(spark).isLocal()
    save_model(spark, deep_forest, str(tmp_path))
    assert (
        load_model(spark, str(tmp_path)).trees.to_pylist()
        == deep_forest.trees.to_pylist()
    )


def test_direct_histograms_and_sibling_subtraction_produce_same_trees(
    train, deep_forest, monkeypatch
):
    monkeypatch.setattr(tree_growth, "_KEPT_CELLS", 0)
    monkeypatch.setattr(tree_growth, "_NODES_PER_GROUP", 7)
    assert fit_forest(train, DEEP_FOREST_SETTINGS).trees == deep_forest.trees


@pytest.mark.parametrize("bins", [2, 11, 32, 128])
def test_paired_feature_histograms_match_per_feature_histograms(bins, monkeypatch):
    rng = np.random.default_rng(bins)
    columns = np.vstack(
        [rng.integers(bins, size=(len(FEATURES), 500)), rng.integers(2, size=500)]
    )
    row_counts = rng.integers(1, 50, 500)
    block = tree_growth._BinnedBlock(
        0, columns.astype(np.uint8), row_counts, bins, tree_growth._Bootstrap(29, 1)
    )
    root = tree_growth.Tree(0, bins, 0.5, 29).frontier(subtracting=True)
    monkeypatch.setattr(np, "add", Mock(wraps=np.add))
    paired_histograms = tree_growth._build_histograms([block], root, bins, 0)
    assert np.add.at.call_count == len(FEATURES) / 2
    monkeypatch.setattr(tree_growth, "_JOINT_CELLS", 0)
    assert np.array_equal(
        paired_histograms, tree_growth._build_histograms([block], root, bins, 0)
    )


def test_scores_all_forest_depths_in_single_traversal(train):
    forests = fit_forests(train, [0, 2, 5], DEEP_FOREST_SETTINGS)
    scores_df = train.rows.select(
        *[score.alias(str(depth)) for depth, score in nested_scores(forests).items()]
    )
    assert get_physical_plan(scores_df).count("forest_probability") == 1
    assert_same_table(
        scores_df,
        train.rows.select(
            *[model.score().alias(str(depth)) for depth, model in forests.items()]
        ),
    )


def test_binned_rows_are_shuffled_in_batches_and_deduplicated_across_batches(
    train, monkeypatch
):
    monkeypatch.setattr(binning, "_BLOCK_ROWS", len(FEATURE_ROWS) // 3 + 1)
    thresholds = binning.compute_split_points(train, 32)
    repartition_calls = []
    original_repartition = type(train.rows).repartitionById
    monkeypatch.setattr(
        type(train.rows),
        "repartitionById",
        lambda *args: repartition_calls.append(args) or original_repartition(*args),
    )
    duplicated_train = TrainingData(
        train.rows.union(train.rows), 2 * train.size, 2 * train.downloads, 0
    )
    batches = (
        binning.build_binned_blocks(duplicated_train, thresholds).toArrow().to_batches()
    )
    blocks = [block for batch in batches for block in binning.unpack_blocks(batch)]
    actual = [
        (tuple(row), count)
        for _, columns, row_counts in blocks
        for row, count in zip(columns.T, row_counts)
    ]
    binned_rows = [
        (*map(np.searchsorted, thresholds, map(row.get, FEATURES)), row[LABEL])
        for row in FEATURE_ROWS
    ]
    assert sorted(actual) == sorted(Counter(2 * binned_rows).items())
    assert repartition_calls[0][0].count() <= len(blocks) * 4 < len(FEATURE_ROWS) / 10


@pytest.mark.parametrize("width", [13, 26])
def test_block_assignment_hash_matches_spark_sql_hash(spark, width):
    keys = np.frombuffer(np.random.default_rng(width).bytes(50 * width), f"V{width}")
    hashed_df = create_local_dataframe(
        spark, [(key.tobytes(),) for key in keys], "key binary"
    ).selectExpr("hash(key)")
    assert binning._hashes(keys).tolist() == [row[0] for row in hashed_df.collect()]


@pytest.mark.parametrize("size", [0, 31, 300])
def test_value_equal_to_threshold_is_assigned_to_lower_bin(size):
    values = np.arange(-2.0, 700)
    thresholds = 2.0 * np.arange(size)
    assert binning._assign_bins(values, thresholds).tolist() == [
        sum(value > thresholds) for value in values
    ]
