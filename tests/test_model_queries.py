"""Test the model-fitting and resampling queries against brute-force implementations on synthetic tables."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from tapcast.queries import evaluation, preparation, serving
from tests import brute_force, made_up
from tests.support import collect_sorted_rows, run_duckdb_query

CLICKS = made_up.make_clicks()
TRAIN, TEST = brute_force.split_train_test(CLICKS)
LABELS = brute_force.get_labels(TEST)
OPTIMAL_AUC = brute_force.optimal_auc(TRAIN, TEST)
# The synthetic labels follow a logistic model, so allow the forest a lower AUC than logistic regression.
MIN_FOREST_AUC = OPTIMAL_AUC - 0.08


@pytest.fixture(scope="module")
def staged(odd_tables):
    return collect_sorted_rows(
        run_duckdb_query(odd_tables, preparation.STAGE_CLICK_FILES_SQL)
    )


def compute_stored_model_auc_and_error(model):
    margins = brute_force.compute_margins(TEST, model)
    return brute_force.pairwise_auc(LABELS, margins), brute_force.delong_standard_error(
        LABELS, margins
    )


def assert_beats_the_champion(run):
    assert (run.best_run_id, run.best_mean, run.p_value, run.accepted) == (
        "champion",
        0.6,
        0.0,
        True,
    )


def test_approx_roc_auc(spark, odd_tables):
    rows = brute_force.filter_usable(brute_force.compute_features(CLICKS))
    labels = brute_force.get_labels(rows)
    actual = collect_sorted_rows(evaluation.approx_roc_auc(spark, odd_tables))
    for row, model in zip(actual, made_up.logistic_models(), strict=True):
        exact_auc = brute_force.pairwise_auc(
            labels, brute_force.compute_margins(rows, model)
        )
        assert row == (
            model[0],
            labels.sum(),
            len(rows) - labels.sum(),
            pytest.approx(exact_auc, abs=0.001),
        )


def test_bootstrap_roc_auc(spark, odd_tables):
    replicates, sizes, positives, aucs, means = zip(
        *collect_sorted_rows(evaluation.bootstrap_roc_auc(spark, odd_tables))
    )
    exact_auc, std_error = compute_stored_model_auc_and_error(
        made_up.logistic_models()[-1]
    )
    assert (
        replicates == tuple(range(100))
        and set(sizes) == {len(TEST)}
        and len(set(positives)) > 5
    )
    assert means == pytest.approx([statistics.mean(aucs)] * 100)
    assert means[0] == pytest.approx(exact_auc, abs=std_error / 2)
    assert statistics.stdev(aucs) == pytest.approx(std_error, rel=0.25)


def test_roc_auc_intervals(spark, odd_tables):
    actual = collect_sorted_rows(evaluation.roc_auc_intervals(spark, odd_tables))
    for (version, auc, *bounds), model in zip(
        actual, made_up.logistic_models(), strict=True
    ):
        exact_auc, std_error = compute_stored_model_auc_and_error(model)
        assert (version, auc) == (model[0], pytest.approx(exact_auc))
        assert bounds == pytest.approx(
            [exact_auc - 1.96 * std_error, exact_auc + 1.96 * std_error],
            abs=0.6 * std_error,
        )


def test_compare_stored_models(spark, odd_tables):
    def predict_tree(nodes, row, node_index=0):
        feature, threshold, left, right, probability = nodes[node_index]
        return (
            probability
            if feature is None
            else predict_tree(nodes, row, left if row[feature] <= threshold else right)
        )

    probabilities = [
        statistics.fmean(
            predict_tree(nodes, row) for _, nodes in made_up.forest_trees()
        )
        for row in TEST
    ]
    forest, logistic = sorted(
        evaluation.compare_stored_models(spark, odd_tables).collect()
    )
    assert forest.roc_auc == pytest.approx(
        brute_force.pairwise_auc(LABELS, probabilities)
    )
    assert logistic.roc_auc == pytest.approx(
        compute_stored_model_auc_and_error(made_up.logistic_models()[-1])[0]
    )
    assert forest.test_rows == len(TEST) and forest.p_value == logistic.p_value
    assert (
        forest.chosen
        == (forest.roc_auc_mean > logistic.roc_auc_mean and forest.p_value < 0.05)
        != logistic.chosen
    )


def test_release_and_serve(spark, odd_tables, staged):
    feature_rows = sorted(
        run_duckdb_query(odd_tables, serving.POLL_FEATURES_SQL).to_pylist(),
        key=lambda row: row["topic_offset"],
    )
    margins = brute_force.build_design_matrix(feature_rows) @ brute_force.fit_irls(
        brute_force.split_train_test(staged)[0]
    )
    predictions = (
        serving.release_and_serve(spark, odd_tables).orderBy("topic_offset").collect()
    )
    assert [row.click_id for row in predictions] == [
        row["click_id"] for row in feature_rows
    ]
    assert [row.probability for row in predictions] == pytest.approx(
        1 / (1 + np.exp(-margins)), abs=1e-4
    )
