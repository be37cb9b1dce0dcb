from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.operators.features import with_features, with_past_features
from tapcast.operators.skew import HotKeys, look_up
from tapcast.schema import COUNT_COLUMNS, STAGED_SCHEMA
from tapcast.sources.tables import load_clicks, create_local_dataframe
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    get_max_partition_rows,
    get_physical_plan,
    session_settings,
)


def test_counts_cover_all_clicks(spark, odd_tables, any_route):
    expected = [
        tuple(row.values())
        for row in brute_force.compute_features(made_up.make_clicks())
    ]
    assert_same_rows(with_features(load_clicks(spark, odd_tables)), expected)


def test_counts_include_clicks_filtered_from_output(spark, odd_tables, any_route):
    expected = [
        tuple(row.values())
        for row in brute_force.compute_features(made_up.make_clicks())
        if row["is_attributed"] == 1
    ]
    assert_same_rows(
        with_features(load_clicks(spark, odd_tables), only=F.col("is_attributed") == 1),
        expected,
    )


def test_counts_are_grouped_by_scope_columns(spark, any_route):
    clicks_by_poll = {
        1: made_up.make_clicks(400, seed=1),
        2: made_up.make_clicks(30, seed=2),
    }
    rows = [
        (poll_id, *click)
        for poll_id, clicks in clicks_by_poll.items()
        for click in clicks
    ]
    expected = [
        (poll_id, *row.values())
        for poll_id, clicks in clicks_by_poll.items()
        for row in brute_force.compute_features(clicks)
    ]
    assert_same_rows(
        with_features(
            create_local_dataframe(spark, rows, f"poll int, {STAGED_SCHEMA}"), ["poll"]
        ),
        expected,
    )


def test_past_counts_are_point_in_time_correct(spark, any_route):
    clicks = made_up.make_clicks(200)
    null_time_rows = brute_force.compute_features(
        [click for click in clicks if click[5] is None]
    )
    expected = [row | dict.fromkeys(COUNT_COLUMNS) for row in null_time_rows]
    for click_time in {click[5] for click in clicks} - {None}:
        as_of_rows = brute_force.compute_features(
            [
                click
                for click in clicks
                if click[5] is not None and click[5] <= click_time
            ]
        )
        expected += [row for row in as_of_rows if row["click_time"] == click_time]
    actual = with_past_features(create_local_dataframe(spark, clicks, STAGED_SCHEMA))
    assert_same_rows(actual, [tuple(row.values()) for row in expected])


def test_count_features_use_single_shuffle(spark, odd_tables):
    plan = get_physical_plan(with_features(load_clicks(spark, odd_tables)))
    assert plan.count("Exchange") == 1
    assert "attributed_time" not in plan


def test_hot_ip_is_distributed_across_partitions(spark):
    clicks_df = create_local_dataframe(
        spark, made_up.make_clicks(), STAGED_SCHEMA
    ).repartition(8)
    hot_row_count = clicks_df.filter(F.col("ip") == made_up.HOT_IP).count()
    with session_settings(
        spark,
        {
            settings.HOT_KEY_ROWS: 10,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        assert get_max_partition_rows(with_features(clicks_df)) < hot_row_count / 2


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    return spark.range(0, 6000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


def test_only_keys_above_skew_threshold_are_hot(skewed, large_scale_route):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert_same_rows(
        skewed.filter(hot_keys.holds()).select("key", hot_keys.spread()).distinct(),
        [(0, 3), (None, 3)],
    )
    assert not HotKeys.of(skewed.filter("key > 0"), ["key"])


def test_large_lookup_join_salts_hot_keys(spark, skewed, large_scale_route):
    joined_df = look_up(
        skewed, spark.range(3000).selectExpr("id AS key", "id + 1 AS value"), ["key"]
    )
    keys = [row.key for row in skewed.collect()]
    assert_same_rows(
        joined_df, [(key, key + 1 if key in range(3000) else None) for key in keys]
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert get_max_partition_rows(joined_df) < 2000


def test_salted_join_returns_all_matching_rows(spark, skewed, large_scale_route):
    right_df = spark.range(6).selectExpr("id div 2 AS key", "id AS value")
    joined_df = HotKeys.of(skewed, ["key"]).join(skewed, right_df)
    assert_same_rows(joined_df, [(0, 0), (0, 1)] * 2000 + [(1, 2), (1, 3)])
    assert get_max_partition_rows(joined_df) < 4000
