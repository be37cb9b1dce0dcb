from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from tapcast.operators.roc import approx_roc_auc, roc_auc, roc_curve
from tapcast.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import collect_sorted_rows

SCHEMA = "is_attributed int, score double"


def get_single_model_scores():
    return {"model": F.col("score")}


def make_labelled_scores(count=900, scale=1.0):
    """Generate (label, score) pairs with about a third of the scores tied at one value."""
    rng = random.Random(0)
    labels = [int(rng.random() < 0.2) for _ in range(count)]
    return [
        (label, scale * (0.5 if rng.random() < 0.33 else round(rng.gauss(label, 1), 2)))
        for label in labels
    ]


SCORE_GROUPS = {
    "usual": make_labelled_scores(),
    "wide": make_labelled_scores(scale=1e200),
    "crowded": make_labelled_scores(scale=1e-9),
    "all tied": [(0, 0.0), (1, -0.0), (1, 0.0)],
    "no downloads": [(0, 1.0), (0, 2.0)],
    "only downloads": [(1, 1.0)],
}


def numbered_roc_auc(scored, groups):
    return roc_auc(scored, groups, F.hash(*groups))


@pytest.mark.parametrize(
    ("measure", "error"),
    [(roc_auc, 1e-12), (numbered_roc_auc, 1e-12), (approx_roc_auc, 0.001)],
)
def test_roc_auc_matches_pairwise_auc(spark, large_scale_route, measure, error):
    rows = [(name, *row) for name, group in SCORE_GROUPS.items() for row in group]
    actual = collect_sorted_rows(
        measure(create_local_dataframe(spark, rows, f"name string, {SCHEMA}"), ["name"])
    )
    assert [name for name, *_ in actual] == sorted(SCORE_GROUPS)
    for name, positives, negatives, auc in actual:
        labels, scores = zip(*SCORE_GROUPS[name])
        assert (positives, negatives) == (labels.count(1), labels.count(0))
        assert auc == pytest.approx(brute_force.pairwise_auc(labels, scores), abs=error)


def test_probability_equal_to_threshold_is_predicted_negative(spark):
    rows = [(1, 1.0), (1, 0.5), (0, 0.5), (0, 0.26), (0, 0.0)]
    curve_df = roc_curve(
        create_local_dataframe(spark, rows, "is_attributed int, probability double"),
        steps=4,
    )
    assert collect_sorted_rows(curve_df) == [
        (1, 2, 2, 1.0, 2 / 3, 0.5),
        (2, 1, 0, 0.5, 0.0, 1.0),
        (3, 1, 0, 0.5, 0.0, 1.0),
    ]
