"""Check the most complex queries against hand-computed results. All input is synthetic, and some is malformed."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tapcast.operators.splits import get_earliest_clicks
from tapcast.queries import features, history, messages, serving
from tests import made_up
from tests.made_up import timestamp_at, model_to_row, make_ip_count_threshold_model
from tests.support import assert_same_rows, collect_sorted_rows

# Run ID -> (logged mean, bootstrap values). Runs a to f belong to experiment 1 and start in this order.
RUNS = {
    "a": (0.5, [0.4, 0.6]),
    "b": (None, []),
    "c": (0.5, [0.5] * 100),
    "d": (0.7, [0.69, 0.71]),
    "e": (math.nan, [math.nan, None, 0.3]),
    "f": (0.71, [0.70, 0.72]),
}
# (poll_id, second, click_id, ip); a message without an IP is malformed.
MESSAGES = [
    (1, 1, 10, 7),
    (2, 2, 11, 7),
    (2, 10, 12, 7),
    (3, 11, 10, 7),
    (3, 12, 13, 7),
    (3, 12, 13, 8),
    (3, 20, 14, None),
    (4, 30, 15, None),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    metric_rows = [
        (run_id, "roc_auc", *indexed_value, timestamp_at(0))
        for run_id, (_, values) in RUNS.items()
        for indexed_value in enumerate(values)
    ]
    rows_by_table = {
        "experiments": [(1, "used", timestamp_at(0)), (2, "unused", timestamp_at(0))],
        "training_runs": [
            (run_id, 1, timestamp_at(ord(run_id)), None, "FAILED", mean)
            for run_id, (mean, _) in RUNS.items()
        ],
        "run_metrics": [
            *metric_rows,
            *[
                ("a", "ROC_AUC", 0, value, timestamp_at(second))
                for value, second in [(0.9, 1), (None, 2)]
            ],
            *[
                ("a", "ROC_AUC", 1, value, timestamp_at(second))
                for value, second in [(0.9, 0), (None, 1), (0.2, 1), (0.1, 1)]
            ],
        ],
        "click_messages": [
            (
                poll_id,
                0,
                offset,
                timestamp_at(second),
                f"{click_id},{ip},1,1,1,1,2024-03-05 10:00:00".encode(),
            )
            for offset, (poll_id, second, click_id, ip) in enumerate(MESSAGES)
        ],
        "logistic_models": [
            model_to_row(make_ip_count_threshold_model(5), 1, timestamp_at(10)),
            model_to_row(make_ip_count_threshold_model(1), 2, timestamp_at(15)),
        ],
        "ad_clicks": [
            (
                ip,
                app,
                1,
                1,
                1,
                datetime(2024, 3, 5, 10) + timedelta(seconds=index),
                None,
                0,
            )
            for index, (ip, app) in enumerate([(1, 1), (2, 3), (2, 5), (2, 5)])
        ],
    }
    return made_up.write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_gate_decisions(spark, tables):
    # With two degrees of freedom, p = 1 - t / sqrt(2 + t^2). t^2 is 400/101 for d against a, and 1/2 for f.
    assert_same_rows(
        history.gate_decisions(spark, tables)
        .withColumn("p_value", F.round("p_value", 4))
        .drop("experiment_id"),
        [
            ("a", None, None, None, "first", True),
            ("b", "a", 0.5, None, "unfinished", False),
            ("c", "a", 0.5, None, "not_higher", False),
            ("d", "a", 0.5, 0.1849, "not_significant", False),
            ("e", "d", 0.7, None, "not_higher", False),
            ("f", "d", 0.7, 0.5528, "not_significant", False),
        ],
    )


def test_deployed_runs(spark, tables):
    expected = [(1, 1, "a", 0.5, 0.71, True), (2, 0, None, None, None, False)]
    assert_same_rows(history.deployed_run_per_experiment(spark, tables), expected)


def test_history_audit(spark, tables):
    assert_same_rows(
        history.run_history_audit(spark, tables),
        [
            ("a", 2, 2, 98, True, False),
            ("b", 0, 0, 100, None, False),
            ("c", 100, 100, 0, True, True),
            ("d", 2, 2, 98, True, False),
            ("e", 3, 1, 99, None, False),
            ("f", 2, 2, 98, True, False),
        ],
    )


def test_merged_metrics(spark, tables):
    merged_df = (
        history.merge_run_metrics(spark, tables).filter("run_id = 'a'").drop("run_id")
    )
    updated_rows = [
        ("ROC_AUC", 0, None, timestamp_at(2)),
        ("ROC_AUC", 1, 0.2, timestamp_at(1)),
    ]
    assert_same_rows(
        merged_df,
        [
            ("roc_auc", 0, 0.4, timestamp_at(0)),
            ("roc_auc", 1, 0.6, timestamp_at(0)),
            *updated_rows,
        ],
    )


def test_poll_discard_loss(spark, tables):
    expected = [
        (1, 1, 0, False, 0, 0),
        (2, 2, 0, False, 0, 0),
        (3, 4, 1, True, 3, 1),
        (4, 1, 1, True, 0, 0),
    ]
    assert_same_rows(messages.poll_discard_loss(spark, tables), expected)


def test_malformed_message_can_advance_poll_to_next_model_version(spark, tables):
    scored_df = serving.score_stream_with_rollout(spark, tables).select(
        "topic_offset", "model_version", "prediction"
    )
    assert_same_rows(
        scored_df,
        [(0, None, None), (1, 1, 0), (2, 1, 0), (3, 2, 1), (4, 2, 1), (5, 2, 0)],
    )


def test_prediction_upsert_uses_latest_message_per_click(spark, tables):
    expected = [
        (10, timestamp_at(11), 1, 2),
        (11, timestamp_at(2), 1, 1),
        (12, timestamp_at(10), 1, 1),
        (13, timestamp_at(12), 0, 2),
    ]
    assert_same_rows(serving.upsert_click_predictions(spark, tables), expected)


def test_train_serve_drift(spark, tables):
    # The two training rows have IP counts of 1 and 3. Of the six valid messages, two have a count of 1 and four have 2.
    drift = {
        feature: stats
        for feature, *stats in collect_sorted_rows(
            features.train_serve_drift(spark, tables)
        )
    }
    assert drift["ip_count"] == pytest.approx([2, 10 / 6, 1 / 6])
    assert drift["app"] == pytest.approx([2, 1, 0.5]) and drift[
        "hour"
    ] == pytest.approx([10, 10, 0])


def test_earliest_clicks_are_limited_to_default_sample_size(spark):
    constant_columns = [
        f"1 AS {name}" for name in ("app", "device", "os", "channel", "is_attributed")
    ]
    clicks_df = spark.range(700_005).selectExpr(
        "int(id) AS ip", *constant_columns, "timestamp_seconds(id div 9) AS click_time"
    )
    assert get_earliest_clicks(clicks_df).agg(F.count("*"), F.max("ip")).first() == (
        700_000,
        699_999,
    )
