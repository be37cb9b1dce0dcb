from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tapcast import settings
from tests import made_up
from tests.support import session_settings

# Thresholds low enough for a few hundred rows to trigger the execution paths meant for very large inputs.
EXECUTION_PATH_CONFIGS = {
    "plain": {},
    "hot keys": {settings.HOT_KEY_ROWS: 10},
    "hot keys, no broadcast": {
        settings.HOT_KEY_ROWS: 10,
        settings.BROADCAST_ROWS: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    },
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session tuned for many small jobs. Its time zone is far from UTC, as results must not depend on it."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), made_up.make_tables())


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write tables with stored models but no clicks, messages or runs."""
    models = {
        "logistic_models": made_up.logistic_models(),
        "forest_trees": made_up.forest_trees(),
    }
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), models)


@pytest.fixture(params=EXECUTION_PATH_CONFIGS)
def any_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, EXECUTION_PATH_CONFIGS[request.param]):
        yield


@pytest.fixture
def large_scale_route(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, EXECUTION_PATH_CONFIGS["hot keys, no broadcast"]):
        yield
