from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import Column, SparkSession

from tapcast import settings
from tapcast.operators.skew import HotKeys
from tests.support import session_settings


@pytest.fixture
def salted_keys(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[set[str]]:
    """Lower the hot-key threshold to 1/16 of the rows and record which join key columns are salted."""
    salted_columns = set()
    original_spread = HotKeys.spread

    def spy_spread(hot_keys: HotKeys) -> Column:
        salted_columns.update(hot_keys.keys)
        return original_spread(hot_keys)

    monkeypatch.setattr(HotKeys, "spread", spy_spread)
    overrides = {
        settings.HOT_KEY_ROWS: 10,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 16,
    }
    with session_settings(spark, overrides):
        yield salted_columns
