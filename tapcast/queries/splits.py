"""Queries that order the click log by time and derive samples and train/test splits from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.operators.ordering import with_row_number
from tapcast.operators.splits import get_earliest_clicks, with_dataset
from tapcast.plans.feature_reports import profile_split
from tapcast.plans.preparation import build_feature_matrix
from tapcast.queries import shared_sql as sql
from tapcast.schema import CLICK_SORT_COLUMNS
from tapcast.sources.tables import load_clicks


def click_time_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each click a global row number, ordered by click time with nulls first."""
    return with_row_number(load_clicks(spark, tables), CLICK_SORT_COLUMNS)


CLICK_TIME_RANK_SQL = f"SELECT * FROM {sql.numbered(sql.CLICKS)}"


def earliest_clicks(spark: SparkSession, tables: str) -> DataFrame:
    """Return the fixed-size daily sample: the first 500,000 clicks plus the next 200,000."""
    return get_earliest_clicks(load_clicks(spark, tables))


EARLIEST_CLICKS_SQL = f"SELECT {sql.CLICK_COLUMN_LIST} FROM {sql.numbered(sql.CLICKS)} WHERE row_num <= 700000"


def time_split_with_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each click to train, gap or test, so that the test period starts well after the training period."""
    return with_dataset(load_clicks(spark, tables))


TIME_SPLIT_WITH_GAP_SQL = f"SELECT * FROM {sql.split(sql.CLICKS)}"


def model_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the twelve numeric features and the label for all complete train and test rows."""
    return build_feature_matrix(load_clicks(spark, tables))


MODEL_MATRIX_SQL = f"SELECT dataset, {sql.FEATURE_LIST}, is_attributed FROM {sql.USABLE_SPLIT} WHERE dataset <> 'gap'"


def split_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each split before training, including how many of its IPs appear in the training set."""
    return profile_split(with_dataset(load_clicks(spark, tables)))


SPLIT_PROFILE_SQL = f"""
WITH marked AS (SELECT *, {sql.USABLE_PREDICATE} AS usable FROM {sql.split(sql.CLICKS_WITH_FEATURES)})
SELECT dataset, count(*) AS click_count, min(click_time) AS first_click, max(click_time) AS last_click,
       count(*) FILTER (usable) AS usable_rows, count(*) FILTER (usable AND is_attributed = 1) AS downloads,
       count(DISTINCT ip) AS ips,
       count(DISTINCT ip) FILTER (ip IN (SELECT ip FROM marked WHERE dataset = 'train')) AS ips_in_train
FROM marked GROUP BY dataset
"""
