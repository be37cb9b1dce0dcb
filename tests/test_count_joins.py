"""Tests that counts for hot IPs use join keys of at most 8 bytes when the categorical codes are small enough."""

from __future__ import annotations

import pytest

from tapcast import settings
from tapcast.operators import features
from tapcast.queries.evaluation import (
    approx_roc_auc,
    daily_model_quality,
    roc_curve,
    score_clicks_forest,
    score_clicks_logistic,
)
from tapcast.queries.features import train_serve_drift
from tapcast.queries.splits import model_matrix
from tapcast.schema import STAGED_SCHEMA
from tapcast.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.support import assert_same_rows, assert_same_table, session_settings

TYPE_SIZE_BYTES = {"tinyint": 1, "smallint": 2, "int": 4}
QUERIES = [
    model_matrix,
    score_clicks_forest,
    score_clicks_logistic,
    daily_model_quality,
    roc_curve,
    train_serve_drift,
    approx_roc_auc,
]


@pytest.fixture
def key_bytes(monkeypatch):
    """Record the width in bytes of the most recent join key for each count column."""
    key_widths = {}
    original_look_up = features.look_up

    def look_up_spy(df, lookup_df, join_keys, *args, **kwargs):
        key_widths[lookup_df.columns[-1]] = sum(
            TYPE_SIZE_BYTES[dtype] for _, dtype in lookup_df.select(*join_keys).dtypes
        )
        return original_look_up(df, lookup_df, join_keys, *args, **kwargs)

    monkeypatch.setattr(features, "look_up", look_up_spy)
    return key_widths


@pytest.fixture(scope="module")
def short_code_tables(tmp_path_factory):
    tables = made_up.make_tables()
    clicks = [
        click
        for click in tables["ad_clicks"]
        if all(abs(code or 0) < 2**15 for code in click[1:5])
    ]
    return made_up.write_tables(
        tmp_path_factory.mktemp("short-codes"), {**tables, "ad_clicks": clicks}
    )


def make_clicks_for_apps(*apps):
    click_time = next(click[5] for click in made_up.make_clicks() if click[5])
    return [(1, app, -1, 2**15 - 1, -(2**15), click_time, 0) for app in apps]


@pytest.mark.parametrize("query", QUERIES)
def test_hot_ip_counts_use_narrow_join_keys(spark, short_code_tables, key_bytes, query):
    expected = query(spark, short_code_tables).toArrow()
    with session_settings(spark, {settings.HOT_KEY_ROWS: 100, settings.TASK_ROWS: 200}):
        assert_same_table(query(spark, short_code_tables), expected)
    assert len(key_bytes) == 6
    assert max(key_bytes.values()) <= 8


def test_count_with_large_codes_keeps_wide_join_key(spark, key_bytes):
    rows = make_clicks_for_apps(5, 5, 5 + 2**16, 2**31 - 1, None)
    clicks_df = features.with_time_parts(
        create_local_dataframe(spark, rows, STAGED_SCHEMA)
    )
    joined_df = features.join_counts(clicks_df, features.count_tables(clicks_df))
    assert_same_rows(
        joined_df, [tuple(row.values()) for row in brute_force.compute_features(rows)]
    )
    assert [name for name, width in key_bytes.items() if width > 8] == ["ip_hour_app"]


def test_large_code_does_not_collide_with_narrowed_join_key(spark):
    clicks_df = features.with_time_parts(
        create_local_dataframe(spark, make_clicks_for_apps(5, 5 + 2**16), STAGED_SCHEMA)
    )
    joined_df = features.join_counts(
        clicks_df, features.count_tables(clicks_df.filter("app = 5"))
    )
    assert_same_rows(
        joined_df.select("app", "ip_hour_app"), [(5, 1), (5 + 2**16, None)]
    )
