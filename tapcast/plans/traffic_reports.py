"""Traffic reports: click volume by time, top IPs, conversion rates and message loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast.functions.clock import utc_date, utc_hour, to_pandas_weekday
from tapcast.functions.columns import all_not_null
from tapcast.operators.features import with_time_parts
from tapcast.operators.ordering import running_sum, with_running_aggregates
from tapcast.operators.skew import look_up
from tapcast.schema import LABEL
from tapcast.sources.scratch import materialize


def aggregate_by_weekday_and_hour(clicks: DataFrame) -> DataFrame:
    """Compute clicks, downloads and download rate for each hour of the week."""
    return (
        with_time_parts(clicks.where(F.col("click_time").isNotNull()))
        .groupBy(
            "day_of_week",
            "hour",
            to_pandas_weekday(F.col("day_of_week")).alias("weekday_from_monday"),
        )
        .agg(*_outcome_counts())
        .withColumn("download_rate", F.try_divide("downloads", "labelled"))
    )


def get_top_ips_per_day(clicks: DataFrame, top_n: int = 100) -> DataFrame:
    """Return each day's `top_n` IPs by click count, with their downloads, distinct channel count and peak hour.

    Spark applies the rank limit within each task before the shuffle, so no task processes a whole day.
    The more expensive metrics are computed for the top IPs only.
    """
    ip_day_keys = ["click_date", "ip"]
    dated_clicks = clicks.where(all_not_null(["ip", "click_time"])).withColumn(
        "click_date", utc_date("click_time")
    )
    totals = dated_clicks.groupBy(*ip_day_keys).agg(*_outcome_counts()).drop("labelled")
    rank = F.row_number().over(
        Window.partitionBy("click_date").orderBy(F.desc("click_count"), "ip")
    )
    top_ips = totals.withColumn("ip_rank", rank).where(F.col("ip_rank") <= top_n)

    group_keys = ["click_date", "ip_rank", "ip", "click_count", "downloads"]
    peak_hour_sort_key = F.when(
        F.col("hour").isNotNull(), F.struct(-F.col("count"), "hour")
    )
    return (
        look_up(dated_clicks, top_ips, ip_day_keys)
        .where(F.col("ip_rank").isNotNull())
        .withColumn("hour", utc_hour("click_time"))
        .groupingSets(
            [[*group_keys, "hour"], [*group_keys, "channel"]],
            *group_keys,
            "hour",
            "channel",
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("channel").alias("channels"),
            F.min(peak_hour_sort_key)["hour"].alias("peak_hour"),
        )
    )


def compute_conversion_rates(clicks: DataFrame) -> DataFrame:
    """Compute the download rate and exact median click-to-download delay in seconds, per app and channel.

    The log is scanned once to build a histogram of the delays.
    """
    group_keys = ["app", "channel"]
    metric_columns = ["click_count", "labelled", "downloads"]
    elapsed_micros = F.unix_micros("attributed_time") - F.unix_micros("click_time")
    delay = F.when((F.col(LABEL) == 1) & (elapsed_micros >= 0), elapsed_micros).alias(
        "delay"
    )
    histogram = materialize(
        clicks.where(all_not_null(group_keys))
        .groupBy(*group_keys, delay)
        .agg(*_outcome_counts())
    )
    delay_counts = histogram.where(F.col("delay").isNotNull()).select(
        *group_keys, "delay", "downloads"
    )

    # The median is the mean of the one or two distinct delays whose cumulative count range includes the midpoint.
    cumulative_counts = with_running_aggregates(
        delay_counts, group_keys, ["delay"], shorter=running_sum(F.col("downloads"))
    )
    with_totals = look_up(
        cumulative_counts,
        delay_counts.groupBy(*group_keys).agg(F.sum("downloads").alias("delays")),
        group_keys,
    )
    median_rows = with_totals.where(
        "delays BETWEEN 2 * shorter AND 2 * (shorter + downloads)"
    )
    medians = median_rows.groupBy(*group_keys).agg(
        (F.avg("delay") / 1e6).alias("median_delay_s")
    )
    totals = histogram.groupBy(*group_keys).agg(
        *[F.sum(name).alias(name) for name in metric_columns]
    )
    return totals.withColumn(
        "download_rate", F.try_divide("downloads", "labelled")
    ).join(medians, group_keys, "left")


def compute_discard_losses(decoded: DataFrame) -> DataFrame:
    """Count, per poll, the valid messages lost if any invalid one discards it, and the clicks no other poll answers."""
    valid_click_id = F.when(F.col("reason").isNull(), F.col("click_id")).alias(
        "click_id"
    )
    message_counts = materialize(
        decoded.groupBy("poll_id", valid_click_id).agg(F.count("*").alias("copies"))
    )
    invalid_count = F.sum(
        F.when(F.col("click_id").isNull(), F.col("copies")).otherwise(0)
    )
    poll_totals = message_counts.groupBy("poll_id").agg(
        F.sum("copies").alias("messages"), invalid_count.alias("bad_messages")
    )
    with_discard_flag = look_up(message_counts, poll_totals, ["poll_id"]).withColumn(
        "discarded", F.col("bad_messages") > 0
    )
    answered_clicks = (
        with_discard_flag.where(~F.col("discarded"))
        .select("click_id", F.lit(True).alias("answered"))
        .distinct()
    )
    lost_count = F.when(
        F.col("discarded"), F.col("messages") - F.col("bad_messages")
    ).otherwise(0)
    return (
        look_up(
            with_discard_flag, answered_clicks, ["click_id"], key_source=message_counts
        )
        .groupBy(
            "poll_id",
            "messages",
            "bad_messages",
            "discarded",
            lost_count.alias("lost_messages"),
        )
        .agg(
            F.count_if(
                F.col("click_id").isNotNull() & F.col("answered").isNull()
            ).alias("unanswered_clicks")
        )
    )


def _outcome_counts() -> list[Column]:
    return [
        F.count("*").alias("click_count"),
        F.count_if(F.col(LABEL).isin(0, 1)).alias("labelled"),
        F.count_if(F.col(LABEL) == 1).alias("downloads"),
    ]
