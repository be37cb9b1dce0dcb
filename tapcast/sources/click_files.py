"""Readers for labelled click files: CSV with a header line and eight fields mapped by position.

The first line is always skipped, as are lines containing only spaces and tabs. All remaining lines
are clicks. Extra fields are dropped. Missing or malformed fields become null, and the rest of the
line is kept. Spark's built-in CSV reader skips additional lines and rejects very wide ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.functions.columns import all_not_null, evaluate_once
from tapcast.functions.parsing import parse_cell
from tapcast.schema import CLICK_COLUMNS
from tapcast.sources.text_files import drop_header_lines

CSV_COLUMN_TYPES = {
    "ip": "int",
    "app": "int",
    "device": "int",
    "os": "int",
    "channel": "int",
    "click_time": "timestamp",
    "attributed_time": "timestamp",
    "is_attributed": "int",
}
HEADER = ",".join(CSV_COLUMN_TYPES)
BYTES_PER_TRIGGER = 64 << 30

_DELIVERY_PARTITION_PREFIX = "/delivered_on="
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def read_click_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read clicks from all CSV files under `paths`, including each row's source `file_path`."""
    return _clicks(spark.read.text(paths, recursiveFileLookup=True))


def stream_click_files(
    spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream new files under `folder`, parsed as in `read_click_files`. A backlog spans several micro-batches."""
    # Pick up every unprocessed file, regardless of its modification time.
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=bytes_per_trigger
    )
    return _clicks(reader.text(folder, recursiveFileLookup=True))


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """(path, delivered_on) of the files in the subfolders `delivered_on=<date>`. No file is opened."""
    paths = spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )
    return paths.filter(F.col("path").contains(_DELIVERY_PARTITION_PREFIX)).select(
        "path", _extract_delivery_date("path")
    )


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read clicks from exactly the given `list_deliveries` paths, adding `delivered_on`."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return read_click_files(spark, escaped_paths).select(
        _extract_delivery_date("file_path"), *CLICK_COLUMNS
    )


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add parsing diagnostics for each `line_text`: `blank`, `cells` (the field count) and `complete`."""
    tokenized_df = lines.withColumn("_cells", _split_fields(limit=-1))
    return tokenized_df.select("*", evaluate_once(*_parse_fields())).select(
        *lines.columns,
        _is_blank().alias("blank"),
        F.size("_cells").alias("cells"),
        all_not_null(CLICK_COLUMNS).alias("complete"),
    )


def _clicks(raw_df: DataFrame) -> DataFrame:
    lines = drop_header_lines(raw_df).filter(~_is_blank())
    tokenized_df = lines.withColumn(
        "_cells", _split_fields(limit=len(CSV_COLUMN_TYPES) + 1)
    )
    return tokenized_df.select("file_path", evaluate_once(*_parse_fields()))


def _is_blank() -> Column:
    return F.col("line_text").rlike(r"\A[ \t]*+\z")


def _split_fields(limit: int) -> Column:
    """Split a line into fields, preserving quotes. `limit` caps the field count only for lines without quotes."""
    text = F.col("line_text")
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(text.contains('"'), quoted_fields).otherwise(
        F.split(text, ",", limit)
    )


def _parse_fields() -> list[Column]:
    def unquote_field(name: str) -> str:
        field = f"get(_cells, {list(CSV_COLUMN_TYPES).index(name)})"
        return f"""if({field} LIKE '"%"', substr({field}, 2, length({field}) - 2), {field})"""

    return [
        parse_cell(unquote_field(name), CSV_COLUMN_TYPES[name]).alias(name)
        for name in CLICK_COLUMNS
    ]


def _extract_delivery_date(path: str) -> Column:
    return (
        F.substring_index(
            F.substring_index(path, _DELIVERY_PARTITION_PREFIX, -1), "/", 1
        )
        .cast("date")
        .alias("delivered_on")
    )
