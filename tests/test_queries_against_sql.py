"""Check that each query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import pytest

from tapcast.queries import (
    evaluation,
    features,
    history,
    messages,
    preparation,
    serving,
    splits,
    traffic,
)
from tests.support import assert_same_table, run_duckdb_query

SQL_QUERY_CASES = [
    pytest.param(
        getattr(module, name.removesuffix("_SQL").lower()),
        statement,
        id=name.removesuffix("_SQL").lower(),
    )
    for module in (
        preparation,
        features,
        splits,
        traffic,
        evaluation,
        history,
        messages,
        serving,
    )
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
]


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_matches_duckdb_on_sample_tables(spark, sample_tables, query, statement):
    assert_same_table(
        query(spark, sample_tables), run_duckdb_query(sample_tables, statement)
    )


@pytest.mark.parametrize(("query", "statement"), SQL_QUERY_CASES)
def test_matches_duckdb_on_edge_cases(spark, odd_tables, query, statement):
    expected = run_duckdb_query(odd_tables, statement)
    assert expected.num_rows > 0
    assert_same_table(query(spark, odd_tables), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (traffic.busiest_ips_per_day, traffic.BUSIEST_IPS_PER_DAY_SQL),
        (traffic.app_channel_download_rates, traffic.APP_CHANNEL_DOWNLOAD_RATES_SQL),
        (history.best_run_metric_history, history.BEST_RUN_METRIC_HISTORY_SQL),
        (history.run_t_tests, history.RUN_T_TESTS_SQL),
        (history.gate_decisions, history.GATE_DECISIONS_SQL),
        (messages.poll_discard_loss, messages.POLL_DISCARD_LOSS_SQL),
        (serving.score_stream_with_rollout, serving.SCORE_STREAM_WITH_ROLLOUT_SQL),
        (
            serving.score_stream_with_log_counts,
            serving.SCORE_STREAM_WITH_LOG_COUNTS_SQL,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_duckdb_when_joins_are_too_large_to_broadcast(
    spark, odd_tables, large_scale_route, query, statement
):
    assert_same_table(query(spark, odd_tables), run_duckdb_query(odd_tables, statement))
