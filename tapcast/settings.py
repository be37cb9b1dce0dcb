"""Size thresholds read from the session config. They tune physical plans and never affect results."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

HOT_KEY_ROWS = "spark.tapcast.hotKeyRows"
TASK_ROWS = "spark.tapcast.taskRows"
BROADCAST_ROWS = "spark.tapcast.broadcastRows"
OUTPUT_FILES = "spark.tapcast.outputFiles"
DEFAULT_OUTPUT_FILES = 12


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is never split, because a single task is faster."""
    return int(spark.conf.get(HOT_KEY_ROWS, "100000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target clicks per sort or aggregation task. Task count grows with the input; task size does not."""
    return int(spark.conf.get(TASK_ROWS, "500000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup table. Larger tables use a shuffle join."""
    return int(spark.conf.get(BROADCAST_ROWS, "500000"))


def output_files(spark: SparkSession) -> int:
    """Return the file count for staged, train and test tables. 0 means one file per task, without a shuffle."""
    return int(spark.conf.get(OUTPUT_FILES, str(DEFAULT_OUTPUT_FILES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_shuffle_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, reduced towards the core count for small inputs."""
    return min(
        get_shuffle_partitions(spark),
        max(
            spark.sparkContext.defaultParallelism,
            row_count // get_hot_key_threshold(spark),
        ),
    )


def compute_required_partitions(spark: SparkSession, row_count: float) -> int:
    """Return enough partitions to stay within `get_rows_per_task`.

    Counts above one are rounded up to a multiple of the core count, so that every wave of tasks uses all cores.
    """
    num_cores = spark.sparkContext.defaultParallelism
    min_partitions = row_count / get_rows_per_task(spark)
    return (
        1 if min_partitions <= 1 else num_cores * math.ceil(min_partitions / num_cores)
    )
