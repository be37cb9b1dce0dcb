"""Text file readers that track each line's file name and line number.

A logical file is either a plain file or, if it was too large for one writer, a `file_name=<name>`
partition directory whose part files are ordered by path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapcast.functions.columns import zero_if_null
from tapcast.operators.skew import broadcast_if_small
from tapcast.sources import files
from tapcast.sources.scratch import materialize

_FILE_NAME_PARTITION_PREFIX = "/file_name="
# Spark's partition directory name for an empty value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def extract_file_name(spark: SparkSession, path: Column, root: str) -> Column:
    """Return the `file_name` partition value of a `_metadata.file_path`, or a plain file's path relative to `root`."""
    static_prefix = re.sub(r"[^/]*[*?\[{].*", "", files.qualify_path(spark, root))
    root_depth = files.resolve_path(spark, static_prefix)[1].depth()
    relative_path = F.regexp_replace(
        path, rf"\A[^:]+:(?://[^/]*)?/(?:[^/]+/){{0,{root_depth}}}", ""
    )
    partition_value = F.substring_index(
        F.substring_index(path, _FILE_NAME_PARTITION_PREFIX, -1), "/", 1
    )
    return (
        F.when(~path.contains(_FILE_NAME_PARTITION_PREFIX), _unescape(relative_path))
        .when(partition_value == _HIVE_DEFAULT_PARTITION, "")
        .otherwise(_unescape(_unescape(partition_value)))
    )


def drop_header_lines(text_df: DataFrame) -> DataFrame:
    """Drop the first line of each file in a single pass and return (file_path, line_text). Supports streaming.

    Spark does not expose line numbers, but a task reads the lines of each file split in order, so the header
    is the first line of a split that starts at byte 0. Only one hash per line is sent to Python.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_id = None
        for batch in batches:
            split_ids = batch.to_numpy()
            yield pa.array(
                np.append(split_ids[0] != previous_id, split_ids[1:] != split_ids[:-1])
            )
            previous_id = split_ids[-1]

    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    is_first = differs_from_previous.asNondeterministic()(
        F.xxhash64(file_path, block_start)
    )
    flagged = text_df.select(
        file_path,
        block_start,
        F.col("value").alias("line_text"),
        is_first.alias("opens_share"),
    )
    return flagged.filter("NOT opens_share OR file_block_start > 0").select(
        "file_path", "line_text"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines under `path` as (file_name, line_no, line_text), numbered from 1 within each file.

    Large files are read in parallel, and each split's line numbers are offset by the preceding splits' line counts.
    Only LF is treated as a line separator.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # Split sizes depend on the cores currently available, so a second read could produce different split boundaries.
    row_id = F.monotonically_increasing_id().alias("seen")
    lines = materialize(
        text_df.select(
            "value", "_metadata.file_path", "_metadata.file_block_start", row_id
        )
    )
    split_keys = ["file_path", "file_block_start"]
    preceding = (
        Window.partitionBy("file_name")
        .orderBy(*split_keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("seen").alias("first_seen"))
        .withColumn("file_name", extract_file_name(spark, F.col("file_path"), path))
        .select(
            *split_keys,
            "file_name",
            (
                zero_if_null(F.sum("lines").over(preceding)) + 1 - F.col("first_seen")
            ).alias("shift"),
        )
    )
    return lines.join(broadcast_if_small(split_offsets), split_keys).select(
        "file_name",
        (F.col("seen") + F.col("shift")).alias("line_no"),
        F.col("value").alias("line_text"),
    )


def _unescape(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
