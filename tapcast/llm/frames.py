"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.llm.shipping import ship_package
from tapcast.sources.scratch import new_intermediate_path, tidy_afterwards

WORKER_MEMORY_MB = "spark.tapcast.workerMemoryMb"
_DEFAULT_MEMORY_MB = 256
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALLEST_TASK_BYTES = 1 << 20
_ROW_GROUP_BYTES = 128 << 20


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_digest() -> Column:
    """Hash the text so that findings join back to the correct row when a `doc_id` is duplicated."""
    return F.xxhash64(text_or_empty())


def select_text_bytes(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Prepare documents for Python workers as (doc_id, text, *extra_cols), with text as non-null UTF-8 bytes."""
    ship_package(docs.sparkSession)
    return ensure_parallelism(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            text_or_empty().cast("binary").alias("text"),
            *extra_cols,
        )
    )


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Return (doc_id, digest, row), nesting the input columns in `row` to avoid collisions with internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_digest().alias("digest"),
        F.struct("*").alias("row"),
    )


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join `wrap_rows(docs)` with `findings` on `doc_id` (null-safe) and `digest`."""
    renamed = findings.withColumnsRenamed(
        {"doc_id": "found_in", "digest": "found_digest"}
    )
    return wrap_rows(docs).join(
        renamed, F.expr("doc_id <=> found_in AND digest = found_digest"), how
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that has too few files and row groups to use all cores. Larger inputs are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(num_cores, size_bytes // _SMALLEST_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if size_bytes < num_cores * _ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < num_tasks
        else df
    )


def sort_partitions(df: DataFrame) -> DataFrame:
    """Sort within partitions so that a retried task produces the same batches."""
    return df.sortWithinPartitions(*df.columns)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate non-null `doc_id`s, keeping a row with the max text. Text is only shuffled if duplicates exist."""
    duplicate_ids = (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    wrapped = docs.select(
        "doc_id", text_or_empty().alias("text"), F.struct("*").alias("row")
    )
    deduped = (
        wrapped.join(duplicate_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(F.max_by("row", "text").alias("row"))
    )
    return (
        wrapped.join(duplicate_ids, "doc_id", "anti")
        .select("row.*")
        .union(deduped.select("row.*"))
    )


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, total_size: int, size_per_task: int) -> int:
    """Return the session's shuffle partition count, raised until each partition fits in Python worker memory.

    `size_per_task` is how much of `total_size` one task can hold with the default worker memory.
    """
    spark = df.sparkSession
    memory_mb = int(spark.conf.get(WORKER_MEMORY_MB, str(_DEFAULT_MEMORY_MB)))
    return max(
        settings.get_shuffle_partitions(spark),
        -(-total_size * _DEFAULT_MEMORY_MB // (size_per_task * memory_mb)),
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, deleting its upstream shuffle files immediately.

    The copy survives executor loss. By default, shuffle files remain until the next garbage collection,
    so their disk usage would accumulate across pipeline steps.
    """
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` (see `materialize`) and delete the intermediate tables it wrote."""
    path = new_intermediate_path(spark, "step")
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with tidy_afterwards(spark):
        df = build_df()
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return spark.read.schema(df.schema).parquet(path)
