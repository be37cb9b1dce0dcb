"""Feature engineering and feature reports for the click log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.operators.features import (
    count_tables,
    with_features,
    with_past_features,
    with_time_parts,
)
from tapcast.operators.splits import with_dataset
from tapcast.plans import feature_reports
from tapcast.plans.preparation import get_usable_rows
from tapcast.queries import shared_sql as sql
from tapcast.schema import COUNT_FEATURES, COUNT_TABLE_SCHEMA, COUNT_COLUMNS, FEATURES
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.tables import load, load_clicks, read_table, overwrite_table
from tapcast.streaming.scoring import compute_archived_features


def click_features(spark: SparkSession, tables: str) -> DataFrame:
    """Return each click with its weekday, hour and six per-IP count features computed over the full log."""
    return with_features(load_clicks(spark, tables))


CLICK_FEATURES_SQL = f"SELECT * FROM {sql.CLICKS_WITH_FEATURES}"


def feature_count_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Materialize the six count features by key so that training and scoring can look up the same values."""
    path = new_scratch_path(spark, "count-tables")
    overwrite_table(count_tables(with_time_parts(load_clicks(spark, tables))), path)
    return read_table(spark, path, COUNT_TABLE_SCHEMA)


FEATURE_COUNT_TABLES_SQL = f"SELECT * FROM {sql.count_by_key(sql.CLICKS)}"


def past_only_features(spark: SparkSession, tables: str) -> DataFrame:
    """Compute point-in-time features for each click, with no leakage from later clicks."""
    return with_past_features(load_clicks(spark, tables))


_PAST_COUNT_EXPRS = ", ".join(
    f"CASE WHEN {' AND '.join(f'{key} IS NOT NULL' for key in (*feature.keys, 'click_time'))} "
    f"THEN count({'channel' if feature.needs_channel else '*'}) "
    f"OVER (PARTITION BY {', '.join(feature.keys)} ORDER BY click_time NULLS LAST) END AS {feature.name}"
    for feature in COUNT_FEATURES
)
PAST_ONLY_FEATURES_SQL = (
    f"SELECT *, {_PAST_COUNT_EXPRS} FROM {sql.with_time_features(sql.CLICKS)}"
)


def count_scope_shift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare count features from the daily job (sample only) and the initial job (full log) for the same clicks."""
    return feature_reports.compare_count_scopes(
        with_dataset(load_clicks(spark, tables))
    )


_COUNTS_BY_SCOPE_SQL = " UNION ALL ".join(
    f"SELECT '{feature.name}' AS feature, dataset, count({count_arg}) OVER same_key AS whole, "
    f"count({count_arg}) FILTER (dataset <> 'test') OVER same_key AS part FROM marked "
    f"WHERE {' AND '.join(f'{key} IS NOT NULL' for key in feature.keys)} "
    f"WINDOW same_key AS (PARTITION BY {', '.join(feature.keys)})"
    for feature in COUNT_FEATURES
    for count_arg in ["channel" if feature.needs_channel else "*"]
)
COUNT_SCOPE_SHIFT_SQL = f"""
WITH marked AS {sql.with_time_features(sql.split(sql.CLICKS))}
SELECT feature, count(whole) AS compared, count(*) FILTER (whole <> part) AS changed,
       avg(whole) AS whole_mean, avg(part) AS sample_mean, max(whole - part) AS max_gap
FROM (SELECT unnest({list(COUNT_COLUMNS)}) AS feature)
LEFT JOIN (SELECT * FROM ({_COUNTS_BY_SCOPE_SQL}) WHERE dataset <> 'test') USING (feature)
GROUP BY feature
"""


def train_serve_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure each feature's distribution drift between the training set and the serving stream."""
    serving_df = compute_archived_features(load(spark, tables, "click_messages"))
    return feature_reports.compute_feature_drift(
        get_usable_rows(load_clicks(spark, tables), "train"), serving_df
    )


TRAIN_SERVE_DRIFT_SQL = f"""
WITH sides AS (
    SELECT true AS in_train, {sql.FEATURE_LIST} FROM {sql.USABLE_SPLIT} WHERE dataset = 'train'
    UNION ALL SELECT false, {sql.FEATURE_LIST} FROM {sql.POLL_FEATURES}),
bins AS (
    SELECT feature, CASE WHEN feature LIKE 'ip%' THEN length(bin(amount)) ELSE amount END AS place,
           count(*) FILTER (in_train) AS train_rows, sum(amount) FILTER (in_train) AS train_sum,
           count(*) FILTER (NOT in_train) AS stream_rows, sum(amount) FILTER (NOT in_train) AS stream_sum
    FROM (UNPIVOT sides ON {sql.FEATURE_LIST} INTO NAME feature VALUE amount) GROUP BY ALL)
SELECT feature, sum(train_sum) / sum(train_rows) AS train_mean, sum(stream_sum) / sum(stream_rows) AS stream_mean,
       sum(gap) / 2 AS distance
FROM (SELECT *, abs(train_rows / nullif(sum(train_rows) OVER (PARTITION BY feature), 0)
                    - stream_rows / nullif(sum(stream_rows) OVER (PARTITION BY feature), 0)) AS gap FROM bins)
RIGHT JOIN (SELECT unnest({list(FEATURES)}) AS feature) USING (feature)
GROUP BY feature
"""


def download_rate_by_count(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the download rate per power-of-two bucket of each count feature."""
    return feature_reports.compute_download_rates_by_bucket(load_clicks(spark, tables))


DOWNLOAD_RATE_BY_COUNT_SQL = f"""
SELECT feature, 1::BIGINT << (length(bin(amount)) - 1) AS bucket, count(*) AS click_count,
       sum(is_attributed)::BIGINT AS downloads, avg(is_attributed) AS download_rate
FROM (UNPIVOT {sql.USABLE_CLICKS} ON {sql.COUNT_LIST} INTO NAME feature VALUE amount) GROUP BY ALL
"""


def approx_feature_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the quartiles, p90 and p99 of each count feature to show how heavy-tailed it is."""
    return feature_reports.compute_count_percentiles(load_clicks(spark, tables))


APPROX_FEATURE_QUANTILES_SQL = f"""
WITH placed AS (
    SELECT feature, amount, row_number() OVER (PARTITION BY feature ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY feature) AS places
    FROM (UNPIVOT {sql.CLICKS_WITH_FEATURES} ON {sql.COUNT_LIST} INTO NAME feature VALUE amount))
SELECT feature, pct, count(amount) AS value_count, min(amount) FILTER (100 * place >= pct * places) AS estimate
FROM (SELECT unnest([25, 50, 75, 90, 99]) AS pct),
     (SELECT unnest({list(COUNT_COLUMNS)}) AS feature) LEFT JOIN placed USING (feature)
GROUP BY feature, pct
"""
