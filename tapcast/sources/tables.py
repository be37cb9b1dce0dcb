"""Parquet I/O for named input tables, job output tables, and small result tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapcast.schema import CLICK_COLUMNS, TABLE_SCHEMAS
from tapcast.sources import files

_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named input table with its predefined schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def load_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a named input table as a stream, without copying its files."""
    # The file source requires a directory or a glob; the braces form a glob that also matches a single file.
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        table_path(folder, f"{{{name}}}")
    )


def load_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the click log, excluding the download time, which is not known at click time."""
    return load(spark, folder, "ad_clicks").select(*CLICK_COLUMNS)


def overwrite_table(
    df: DataFrame,
    path: str,
    output_files: int | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the table at `path`. If `output_files` is None or 0, write without repartitioning."""
    if output_files:
        df = df.repartition(output_files)
    df.write.mode("overwrite").options(**_OVERWRITE_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's output table or one `column=value` partition of it, raising if the write is incomplete."""
    parent, _, name = path.rstrip("/").rpartition("/")
    if "=" in name and files.is_complete(spark, parent):
        if not files.exists(spark, path):
            return create_local_dataframe(spark, [], schema)
    elif not files.is_complete(spark, path):
        raise FileNotFoundError(f"no completely written table at {path}")
    return spark.read.schema(schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as fitted coefficients, without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
