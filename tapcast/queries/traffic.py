"""Queries on click volume and conversions by IP, time, app and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapcast.functions.clock import utc_date
from tapcast.operators.sketches import CountMinSketch, estimate_distinct_ips
from tapcast.plans import traffic_reports
from tapcast.queries import shared_sql as sql
from tapcast.sources.scratch import new_scratch_path
from tapcast.sources.tables import load, load_clicks, read_table, overwrite_table

_OUTCOME_COUNT_EXPRS = """count(*) AS click_count, count(*) FILTER (is_attributed IN (0, 1)) AS labelled,
    count(*) FILTER (is_attributed = 1) AS downloads, downloads / nullif(labelled, 0) AS download_rate"""


def clicks_by_weekday_and_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate clicks and download rate by weekday and hour, with both Spark and pandas weekday numbering."""
    return traffic_reports.aggregate_by_weekday_and_hour(load_clicks(spark, tables))


CLICKS_BY_WEEKDAY_AND_HOUR_SQL = f"""
SELECT day_of_week, hour, (isodow(click_time) - 1)::INT AS weekday_from_monday, {_OUTCOME_COUNT_EXPRS}
FROM {sql.with_time_features(sql.CLICKS)} WHERE click_time IS NOT NULL GROUP BY 1, 2, 3
"""


def busiest_ips_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Return each day's top 100 IPs by click count. Many clicks with few downloads suggest click flooding."""
    return traffic_reports.get_top_ips_per_day(load_clicks(spark, tables))


BUSIEST_IPS_PER_DAY_SQL = f"""
WITH dated AS (
    SELECT *, click_time::DATE AS click_date, count(*) OVER (PARTITION BY click_time::DATE, ip, hour) AS in_hour
    FROM {sql.with_time_features(sql.CLICKS)} WHERE ip IS NOT NULL AND click_time IS NOT NULL)
SELECT click_date, (row_number() OVER (PARTITION BY click_date ORDER BY count(*) DESC, ip))::INT AS ip_rank, ip,
       count(*) AS click_count, count(*) FILTER (is_attributed = 1) AS downloads,
       count(DISTINCT channel) AS channels, first(hour ORDER BY in_hour DESC, hour) AS peak_hour
FROM dated GROUP BY click_date, ip QUALIFY ip_rank <= 100
"""


def app_channel_download_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the download rate and median download delay by app and channel, as a baseline for models."""
    return traffic_reports.compute_conversion_rates(load(spark, tables, "ad_clicks"))


APP_CHANNEL_DOWNLOAD_RATES_SQL = f"""
SELECT app, channel, {_OUTCOME_COUNT_EXPRS}, median(delay) FILTER (is_attributed = 1 AND delay >= 0) AS median_delay_s
FROM (SELECT *, (epoch_us(attributed_time) - epoch_us(click_time)) / 1e6 AS delay FROM ad_clicks)
WHERE app IS NOT NULL AND channel IS NOT NULL GROUP BY app, channel
"""


def approx_ip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate clicks per IP with a fixed-size Count-Min sketch that fits in a scorer's memory.

    One sketch is stored per day. These are merged and stored again, and the estimates come from the merged sketch.
    """
    clicks = load_clicks(spark, tables).withColumn("click_date", utc_date("click_time"))
    sketch = CountMinSketch()
    folder = new_scratch_path(spark, "address-sketches")
    overwrite_table(sketch.summarize(clicks, ["click_date"]), f"{folder}/daily")
    overwrite_table(
        sketch.merge(read_table(spark, f"{folder}/daily", CountMinSketch.SCHEMA)),
        f"{folder}/merged",
    )
    merged_df = read_table(spark, f"{folder}/merged", CountMinSketch.SCHEMA)
    return sketch.estimate(merged_df, clicks.select("ip").dropna().distinct())


def approx_distinct_ips(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct IPs per channel."""
    return estimate_distinct_ips(load_clicks(spark, tables))
