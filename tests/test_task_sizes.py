"""Task count must scale with the input while task size stays bounded, regardless of the shuffle partition setting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.models.training import TrainingData
from tapcast.operators import roc
from tapcast.operators.features import (
    count_tables,
    with_features,
    with_past_features,
    with_time_parts,
)
from tapcast.operators.ordering import with_row_number
from tapcast.operators.skew import HotKeys
from tapcast.schema import FEATURES, LABEL
from tapcast.sources.tables import load_clicks
from tapcast.streaming import labelling
from tests.support import (
    assert_same_table,
    get_max_partition_rows,
    get_physical_plan,
    session_settings,
)

CLICKS, TASK_ROWS = 12_000, 500


@pytest.fixture
def clicks(spark):
    cardinalities = {
        "ip": 3001,
        "app": 7,
        "device": 2,
        "os": 5,
        "channel": 11,
        "is_attributed": 2,
    }
    columns = [
        f"int(pmod(hash(id, '{name}'), {cardinality})) AS {name}"
        for name, cardinality in cardinalities.items()
    ]
    return spark.range(CLICKS, numPartitions=2).selectExpr(
        *columns, "timestamp_seconds(id * 20) AS click_time"
    )


def small_task_settings(spark):
    return session_settings(
        spark, {settings.HOT_KEY_ROWS: 100, settings.TASK_ROWS: TASK_ROWS}
    )


@pytest.mark.parametrize("add_features", [with_features, with_past_features])
def test_feature_counts_have_bounded_partition_size(spark, clicks, add_features):
    expected = add_features(clicks).toArrow()
    with small_task_settings(spark):
        features_df = add_features(clicks)
        assert get_max_partition_rows(features_df) < 2 * TASK_ROWS
        assert_same_table(features_df, expected)


@pytest.mark.parametrize(
    ("scope", "only"), [([], None), (["day"], None), ([], "is_attributed = 1")]
)
def test_feature_counts_avoid_sort_on_large_input(spark, odd_tables, scope, only):
    clicks_df = load_clicks(spark, odd_tables).withColumn(
        "day", F.to_date("click_time")
    )
    row_filter = None if only is None else F.expr(only)
    expected = with_features(clicks_df, scope, only=row_filter).toArrow()
    with session_settings(spark, {settings.HOT_KEY_ROWS: 100, settings.TASK_ROWS: 200}):
        features_df = with_features(clicks_df, scope, only=row_filter)
        assert "Sort" not in get_physical_plan(features_df)
        assert_same_table(features_df, expected)


def test_all_keys_exceeding_task_size_are_hot(spark, clicks):
    with small_task_settings(spark):
        hot_keys = HotKeys.of(clicks.withColumn("key", F.col("ip") % 10), ["key"])
    assert (len(hot_keys.spreads), hot_keys.other_rows) == (10, 0)


def test_row_numbering_has_bounded_partition_size(spark, clicks):
    with small_task_settings(spark):
        numbered_df = with_row_number(clicks, ["click_time"])
    assert len(numbered_df.inputFiles()) >= CLICKS / TASK_ROWS
    assert (
        numbered_df.filter("row_num = unix_seconds(click_time) div 20 + 1").count()
        == CLICKS
    )


def test_served_click_deduplication_has_bounded_partition_size(spark):
    other_columns = [
        F.expr(f"id div 2 % 5 AS {name}")
        for name in labelling._SERVED_COLUMNS
        if name != "click_id"
    ]
    duplicated_df = spark.range(CLICKS).select(
        F.expr("id div 2 AS click_id"),
        *other_columns,
        F.col("id").alias("attributed_time"),
    )
    with small_task_settings(spark):
        deduplicated_df = labelling._get_earliest_downloads(duplicated_df)
        assert get_max_partition_rows(deduplicated_df) < TASK_ROWS
        assert (
            deduplicated_df.count()
            == deduplicated_df.filter("attributed_time = 2 * click_id").count()
            == CLICKS / 2
        )


def test_score_sorting_has_bounded_partition_size(spark, monkeypatch):
    scored_df = spark.range(8 * CLICKS).selectExpr(
        "0 AS part", "id / 1 AS score", "int(id % 100 = 0) AS is_attributed"
    )
    expected = roc.roc_auc(scored_df, ["part"]).toArrow()
    captured_dfs = []
    original_in_slices = roc.in_slices
    monkeypatch.setattr(
        roc,
        "in_slices",
        lambda *args: captured_dfs.append(original_in_slices(*args))
        or captured_dfs[-1],
    )
    with small_task_settings(spark):
        assert_same_table(roc.roc_auc(scored_df, ["part"]), expected)
        assert get_max_partition_rows(captured_dfs[0]) < 8 * TASK_ROWS


def test_count_tables_have_bounded_partition_size(spark, clicks):
    clicks_df = with_time_parts(
        clicks.withColumn(
            "ip", F.expr("CASE WHEN ip < 600 THEN 0 WHEN ip > 610 THEN ip END")
        )
    )
    expected = count_tables(clicks_df, downloads=F.col("is_attributed") == 1).toArrow()
    with small_task_settings(spark):
        counts_df = count_tables(clicks_df, downloads=F.col("is_attributed") == 1)
        assert get_max_partition_rows(counts_df) < 2 * 6 * TASK_ROWS
        assert_same_table(counts_df, expected)


@pytest.fixture
def examples(spark):
    """Return training data in which a quarter of the rows have identical features and therefore the same score."""
    columns = [
        f"if(id % 4 = 0, 1, pmod(hash(id, '{name}'), 50)) AS {name}"
        for name in FEATURES
    ]
    return TrainingData.of(
        spark.range(CLICKS, numPartitions=2).selectExpr(
            *columns, f"int(id % 3 = 0) AS {LABEL}"
        ),
        "all",
    )


def test_daily_count_join_without_broadcast_has_bounded_partition_size(spark, clicks):
    skewed_df = clicks.withColumns(
        {
            "ip": F.col("ip") % 2,
            "day": F.to_date("click_time"),
            "device": F.col("ip") % 40,
        }
    )
    expected = with_features(skewed_df, ["day"]).toArrow()
    no_broadcast_conf = {
        settings.BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with small_task_settings(spark), session_settings(spark, no_broadcast_conf):
        features_df = with_features(skewed_df, ["day"])
        assert get_max_partition_rows(features_df) < 2 * TASK_ROWS
        assert_same_table(features_df, expected)
