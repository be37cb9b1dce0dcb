"""Tests for the count shuffle. A map task may buffer all its shuffle output, so bytes per click must stay low."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from tapcast import settings
from tapcast.operators import task_counts
from tapcast.operators.features import with_features, with_time_parts
from tapcast.queries import evaluation, features, splits
from tapcast.schema import STAGED_SCHEMA
from tapcast.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.support import assert_same_rows, assert_same_table, session_settings

# Shuffling a click as an individual row takes at least 80 bytes.
BYTES_PER_CLICK = 25
QUERIES = [
    splits.model_matrix,
    evaluation.score_clicks_forest,
    evaluation.score_clicks_logistic,
    evaluation.daily_model_quality,
    evaluation.roc_curve,
    features.train_serve_drift,
    evaluation.approx_roc_auc,
]


def small_task_settings(spark):
    return session_settings(
        spark, {settings.HOT_KEY_ROWS: 100, settings.TASK_ROWS: 600}
    )


def measure_shuffle_bytes_per_row(df: DataFrame) -> float:
    """Return the in-memory size of the plan's single shuffle, in bytes per output row."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        node = df.select("*")._jdf.queryExecution().executedPlan()
        row_count = node.execute().count()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("dataSize").value() / row_count


@pytest.fixture
def counted(monkeypatch):
    """Capture the DataFrame returned by each call to `with_counts`."""
    results = []
    original_with_counts = task_counts.with_counts
    monkeypatch.setattr(
        task_counts,
        "with_counts",
        lambda *args: results.append(original_with_counts(*args)) or results[-1],
    )
    return results


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write input tables with enough clicks to amortize the header overhead of each shuffled batch."""
    clicks = [(*click[:6], None, click[6]) for click in made_up.make_clicks(6000)]
    return made_up.write_tables(
        tmp_path_factory.mktemp("log"), {**made_up.make_tables(), "ad_clicks": clicks}
    )


@pytest.mark.parametrize("query", QUERIES)
def test_shuffle_bytes_per_click_stay_below_limit(spark, tables, counted, query):
    expected = query(spark, tables).toArrow()
    with small_task_settings(spark):
        assert_same_table(query(spark, tables), expected)
    assert 0 < measure_shuffle_bytes_per_row(counted[-1]) < BYTES_PER_CLICK


def test_counts_aggregate_across_batches_and_map_tasks(spark, monkeypatch):
    monkeypatch.setattr(task_counts, "_RUN_BYTES", 4000)
    clicks_by_feed = {
        "first": made_up.make_clicks(900, seed=1),
        "größe": made_up.make_clicks(600, seed=2),
    }
    rows = [
        (feed, *click) for feed, clicks in clicks_by_feed.items() for click in clicks
    ]
    expected = [
        (feed, *row.values())
        for feed, clicks in clicks_by_feed.items()
        for row in brute_force.compute_features(clicks)
    ]
    clicks_df = create_local_dataframe(
        spark, rows, f"feed string, {STAGED_SCHEMA}"
    ).repartition(3)
    with small_task_settings(spark), session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 37}
    ):
        assert_same_rows(with_features(clicks_df, ["feed"]), expected)


@pytest.mark.parametrize(("size", "tasks"), [(0, 2), (300, 260)])
def test_empty_partitions_produce_no_rows(spark, size, tasks):
    rows = made_up.make_clicks()[:size]
    clicks_df = with_time_parts(create_local_dataframe(spark, rows, STAGED_SCHEMA))
    expected = [tuple(row.values()) for row in brute_force.compute_features(rows)]
    assert_same_rows(task_counts.with_counts(clicks_df, [], tasks), expected)
