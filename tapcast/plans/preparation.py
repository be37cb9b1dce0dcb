"""Idempotent jobs that build the train and test tables from delivered CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast.operators.features import is_usable, with_features
from tapcast.operators.splits import (
    GAP_FRACTION,
    TEST_FRACTION,
    TRAIN_FRACTION,
    SplitSize,
    get_earliest_clicks,
    with_dataset,
)
from tapcast.schema import CLICK_COLUMNS, FEATURES, LABEL, STAGED_SCHEMA
from tapcast.settings import DEFAULT_OUTPUT_FILES
from tapcast.sources import files
from tapcast.sources.click_files import (
    CSV_COLUMN_TYPES,
    HEADER,
    inspect_lines,
    read_click_files,
)
from tapcast.sources.scratch import materialize
from tapcast.sources.tables import read_table, overwrite_table

log = logging.getLogger(__name__)


def stage_clicks(
    spark: SparkSession,
    csv_path: str,
    staged_path: str,
    output_files: int | None = DEFAULT_OUTPUT_FILES,
) -> DataFrame:
    """Parse the CSV files once into a Parquet staging table with the seven required columns, and read it back."""
    files.require_disjoint_paths(spark, csv_path, staged_path)
    overwrite_table(
        read_click_files(spark, csv_path).select(*CLICK_COLUMNS),
        staged_path,
        output_files,
    )
    return read_table(spark, staged_path, STAGED_SCHEMA)


def prepare_initial(
    spark: SparkSession,
    csv_path: str,
    staged_path: str,
    train_path: str,
    test_path: str,
    train: SplitSize = TRAIN_FRACTION,
    gap: SplitSize = GAP_FRACTION,
    test: SplitSize = TEST_FRACTION,
    output_files: int | None = DEFAULT_OUTPUT_FILES,
) -> None:
    """Stage the files and write the initial train and test tables, with counts computed over the full input."""
    files.require_disjoint_paths(spark, csv_path, staged_path, train_path, test_path)
    staged = stage_clicks(spark, csv_path, staged_path, output_files)
    train_df, test_df = materialize_train_test(staged, train, gap, test)
    overwrite_table(train_df, train_path, output_files)
    overwrite_table(test_df, test_path, output_files)


def prepare_daily(
    spark: SparkSession,
    csv_path: str,
    staged_path: str,
    train_path: str,
    previous: SplitSize = TRAIN_FRACTION,
    added: SplitSize = GAP_FRACTION,
    output_files: int | None = DEFAULT_OUTPUT_FILES,
) -> None:
    """Stage the files and rebuild the train table from the earliest clicks, with counts over those clicks only."""
    files.require_disjoint_paths(spark, csv_path, staged_path, train_path)
    staged = stage_clicks(spark, csv_path, staged_path, output_files)
    overwrite_table(
        with_features(get_earliest_clicks(staged, previous, added)),
        train_path,
        output_files,
    )


def build_split_with_features(
    clicks: DataFrame,
    train: SplitSize = TRAIN_FRACTION,
    gap: SplitSize = GAP_FRACTION,
    test: SplitSize = TEST_FRACTION,
) -> DataFrame:
    """Return the train and test clicks with a `dataset` column and count features computed over all clicks."""
    split = with_dataset(clicks, train, gap, test)
    return with_features(split, key_source=clicks).filter(
        F.col("dataset").isin("train", "test")
    )


def materialize_train_test(
    clicks: DataFrame,
    train: SplitSize = TRAIN_FRACTION,
    gap: SplitSize = GAP_FRACTION,
    test: SplitSize = TEST_FRACTION,
) -> tuple[DataFrame, DataFrame]:
    """Materialize the result of `build_split_with_features` once and return the train and test sets."""
    split = materialize(
        build_split_with_features(clicks, train, gap, test), partition_by="dataset"
    )
    return tuple(
        split.filter(F.col("dataset") == name).drop("dataset")
        for name in ("train", "test")
    )


def get_usable_rows(clicks: DataFrame, dataset: str | None = None) -> DataFrame:
    """Return the usable clicks of the log, or of its 'train' or 'test' set, with features computed over the full log."""
    if dataset is None:
        return with_features(clicks).filter(is_usable())
    return with_features(
        with_dataset(clicks),
        key_source=clicks,
        only=(F.col("dataset") == dataset) & is_usable(),
    )


def build_feature_matrix(clicks: DataFrame) -> DataFrame:
    """Return the features and label of the train and test sets, logging the incomplete row count dropped from each."""
    split = with_dataset(clicks)
    is_train_or_test = F.col("dataset").isin("train", "test")
    for dataset, dropped_count in (
        split.filter(is_train_or_test)
        .groupBy("dataset")
        .agg(F.count_if(~is_usable()))
        .collect()
    ):
        log.info("%s: %d rows dropped as incomplete", dataset, dropped_count)
    return (
        with_features(split, key_source=clicks)
        .filter(is_train_or_test & is_usable())
        .select("dataset", *FEATURES, LABEL)
    )


def validate_click_files(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Count each file's blank, short, long and complete lines, and quarantine the incomplete ones.

    `lines` has the columns file_name, line_no and line_text. Each line is parsed once, and the raw text
    is retained only for quarantined lines.
    """
    is_header = F.col("line_no") == 1
    is_data = ~is_header & ~F.col("blank")
    inspected_lines = materialize(
        inspect_lines(lines.select("file_name", "line_no", "line_text"))
        .withColumn("header_ok", is_header & (F.col("line_text") == HEADER))
        .withColumn(
            "line_text", F.when(is_data & ~F.col("complete"), F.col("line_text"))
        )
    )
    incomplete_lines = inspected_lines.filter(F.col("line_text").isNotNull()).select(
        "file_name", "line_no", "cells", "line_text"
    )
    overwrite_table(incomplete_lines, quarantine_path)
    return inspected_lines.groupBy("file_name").agg(
        F.bool_or("header_ok").alias("header_ok"),
        F.count_if(~is_header & F.col("blank")).alias("blank_lines"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (F.col("cells") < len(CSV_COLUMN_TYPES))).alias(
            "short_lines"
        ),
        F.count_if(is_data & (F.col("cells") > len(CSV_COLUMN_TYPES))).alias(
            "long_lines"
        ),
        F.count_if(is_data & F.col("complete")).alias("complete_rows"),
    )
