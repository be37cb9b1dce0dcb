"""Tests that results are unchanged when Spark retries tasks after losing an executor's shuffle output."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tapcast.llm import queries
from tests.support import assert_same_table

SHUFFLE_QUERIES = (
    queries.arrow_token_files,
    queries.repeated_passages,
    queries.warc_transactions,
    queries.kneser_ney_scores,
    queries.jaccard_components,
    queries.boilerplate_lines,
    queries.benchmark_contamination,
    queries.host_quality_rules,
)


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister the map output written so far, once per new shuffle. Yield a set that collects the affected shuffle ids."""
    statuses = (
        spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    )

    def get_shuffle_ids() -> set[int]:
        return set(map(int, statuses.keySet().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    lost_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - existing_ids - lost_ids:
                status = statuses.get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnHost(
                        spark.conf.get("spark.driver.host")
                    )
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield lost_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("query", SHUFFLE_QUERIES)
def test_result_is_unchanged_when_shuffle_output_is_lost(spark, sample_tables, query):
    expected = query(spark, sample_tables).toArrow()
    with losing_shuffles(spark) as lost_ids:
        actual = query(spark, sample_tables).toArrow()
    assert lost_ids and expected.num_rows
    assert_same_table(actual, expected)
