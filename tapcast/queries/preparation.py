"""Staging delivered click files and preparing training and test tables from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.plans import preparation
from tapcast.plans.growing_train_set import IncrementalTrainSet
from tapcast.plans.retraining import Locations
from tapcast.queries import shared_sql as sql
from tapcast.schema import FEATURED_SCHEMA, STAGED_SCHEMA
from tapcast.sources.archive import deliver_in_batches, restore_click_files
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.tables import load, read_table
from tapcast.streaming.ingest import start_staging

_PARSED_LINES_SQL = f"""(
    SELECT *, {sql.parse_integer("cells[1]")} AS ip, {sql.parse_integer("cells[2]")} AS app, {sql.parse_integer("cells[3]")} AS device,
           {sql.parse_integer("cells[4]")} AS os, {sql.parse_integer("cells[5]")} AS channel,
           {sql.parse_timestamp("cells[6]")} AS click_time, {sql.parse_integer("cells[8]")} AS is_attributed
    FROM (SELECT *, line_no > 1 AND NOT regexp_full_match(line_text, '[ \\t]*') AS is_data,
                 [regexp_replace(cell, '^"(.*)"$', '\\1')
                  FOR cell IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS cells
          FROM click_file_lines))"""
_STAGED_CLICKS_SQL = (
    f"(SELECT {sql.CLICK_COLUMN_LIST} FROM {_PARSED_LINES_SQL} WHERE is_data)"
)


def restore_input_files(spark: SparkSession, tables: str) -> Locations:
    """Restore the archived click CSV files, partitioned by delivery date, and return new job locations for them."""
    base_dir = new_scratch_path(spark, "preparation")
    restore_click_files(
        load(spark, tables, "click_file_lines"), f"{base_dir}/csv", ["delivered_on"]
    )
    return Locations.under(base_dir, f"{base_dir}/csv")


def stage_click_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stage the CSV files as a Parquet table so that downstream jobs do not have to parse them again."""
    paths = restore_input_files(spark, tables)
    return preparation.stage_clicks(
        spark, paths.csv, paths.staged, settings.output_files(spark)
    )


STAGE_CLICK_FILES_SQL = f"SELECT * FROM {_STAGED_CLICKS_SQL}"


def prepare_initial_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Write the initial training and test tables, separated by a time gap, and return their union."""
    paths = restore_input_files(spark, tables)
    num_output_files = settings.output_files(spark)
    preparation.prepare_initial(
        spark,
        paths.csv,
        paths.staged,
        paths.train,
        paths.test,
        output_files=num_output_files,
    )
    train_df, test_df = (
        read_table(spark, path, FEATURED_SCHEMA).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, path in (("train", paths.train), ("test", paths.test))
    )
    return train_df.unionByName(test_df)


PREPARE_INITIAL_DATASETS_SQL = f"SELECT * FROM {sql.split(sql.with_features(_STAGED_CLICKS_SQL))} WHERE dataset <> 'gap'"


def prepare_daily_train_set(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the training table from the initial train and gap splits, computing counts over those clicks only."""
    paths = restore_input_files(spark, tables)
    preparation.prepare_daily(
        spark,
        paths.csv,
        paths.staged,
        paths.train,
        output_files=settings.output_files(spark),
    )
    return read_table(spark, paths.train, FEATURED_SCHEMA)


_DAILY_SAMPLE_SQL = f"(SELECT {sql.CLICK_COLUMN_LIST} FROM {sql.split(_STAGED_CLICKS_SQL)} WHERE dataset <> 'test')"
PREPARE_DAILY_TRAIN_SET_SQL = f"SELECT * FROM {sql.with_features(_DAILY_SAMPLE_SQL)}"


def click_file_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Report data quality per file and quarantine lines with values that staging would silently convert to null."""
    return preparation.validate_click_files(
        load(spark, tables, "click_file_lines"),
        new_scratch_path(spark, "incomplete-lines"),
    )


CLICK_FILE_QUALITY_SQL = f"""
SELECT file_name,
       bool_or(line_no = 1 AND line_text = 'ip,app,device,os,channel,click_time,attributed_time,is_attributed')
           AS header_ok,
       count(*) FILTER (line_no > 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(cells) < 8) AS short_lines,
       count(*) FILTER (is_data AND len(cells) > 8) AS long_lines,
       count(click_time) FILTER (is_data AND list_count([ip, app, device, os, channel, is_attributed]) = 6)
           AS complete_rows
FROM {_PARSED_LINES_SQL} GROUP BY file_name
"""


def stream_stage_new_files(spark: SparkSession, tables: str) -> DataFrame:
    """Stage new files incrementally. The job stops between deliveries and processes each file exactly once."""
    paths = restore_input_files(spark, tables)
    base_dir = new_scratch_path(spark, "watched")
    for _ in deliver_in_batches(spark, paths.csv, f"{base_dir}/inbox"):
        start_staging(
            spark, f"{base_dir}/inbox", paths.staged, f"{base_dir}/checkpoint"
        ).awaitTermination()
    return spark.read.schema(f"file_name string, {STAGED_SCHEMA}").parquet(paths.staged)


STREAM_STAGE_NEW_FILES_SQL = (
    f"SELECT file_name, {sql.CLICK_COLUMN_LIST} FROM {_PARSED_LINES_SQL} WHERE is_data"
)


def extend_train_set(spark: SparkSession, tables: str) -> DataFrame:
    """Extend the training table in two incremental loads, reading only new files and keeping all counts up to date."""
    paths = restore_input_files(spark, tables)
    input_dir = new_scratch_path(spark, "inbox")
    train_set = IncrementalTrainSet(spark, paths.train)
    for _ in deliver_in_batches(spark, paths.csv, input_dir):
        train_set.extend(input_dir)
    return train_set.read()


_DELIVERED_CLICKS_SQL = f"(SELECT delivered_on, {sql.CLICK_COLUMN_LIST} FROM {_PARSED_LINES_SQL} WHERE is_data)"
EXTEND_TRAIN_SET_SQL = f"SELECT * FROM {sql.with_features(_DELIVERED_CLICKS_SQL)}"
