"""Reports on feature distributions, drift and sensitivity to the aggregation scope."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast.functions.columns import zero_if_null, power_of_two_floor
from tapcast.operators.features import count_tables, is_usable, with_time_parts
from tapcast.schema import COUNT_FEATURES, COUNT_COLUMNS, FEATURES, LABEL
from tapcast.sources.scratch import materialize
from tapcast.sources.tables import create_local_dataframe

PERCENTILES = (25, 50, 75, 90, 99)


def profile_split(split: DataFrame) -> DataFrame:
    """Summarize each `dataset`: row count, time range, usable rows, downloads, distinct IPs and IP overlap with train."""
    per_ip = split.groupBy("ip", "dataset").agg(
        F.count("*").alias("click_count"),
        F.min("click_time").alias("first_click"),
        F.max("click_time").alias("last_click"),
        F.count_if(is_usable()).alias("usable_rows"),
        F.count_if(is_usable() & (F.col(LABEL) == 1)).alias("downloads"),
    )
    in_train = F.bool_or(F.col("dataset") == "train").over(Window.partitionBy("ip"))
    return (
        per_ip.withColumn("in_train", in_train)
        .groupBy("dataset")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.min("first_click").alias("first_click"),
            F.max("last_click").alias("last_click"),
            F.sum("usable_rows").alias("usable_rows"),
            F.sum("downloads").alias("downloads"),
            F.count("ip").alias("ips"),
            F.count_if(F.col("ip").isNotNull() & F.col("in_train")).alias(
                "ips_in_train"
            ),
        )
    )


def compare_count_scopes(split: DataFrame) -> DataFrame:
    """Compare the count features of train and gap clicks computed over the full log and over those clicks alone.

    All clicks with the same key share both values, so the comparison is per key, weighted by click count.
    """
    in_sample = F.col("dataset").isin("train", "gap")
    key_counts = count_tables(
        with_time_parts(split),
        rows=in_sample,
        with_channel=in_sample & F.col("channel").isNotNull(),
    )
    needs_channel = F.col("feature").isin(
        [feature.name for feature in COUNT_FEATURES if feature.needs_channel]
    )
    weight = F.col("rows")
    full_count = F.col("click_count")
    sample_count = F.when(needs_channel, F.col("with_channel")).otherwise(weight)
    comparison = (
        key_counts.filter(weight > 0)
        .groupBy("feature")
        .agg(
            F.sum(weight).alias("compared"),
            F.sum(F.when(full_count != sample_count, weight)).alias("changed"),
            (F.sum(full_count.cast("double") * weight) / F.sum(weight)).alias(
                "whole_mean"
            ),
            (F.sum(sample_count.cast("double") * weight) / F.sum(weight)).alias(
                "sample_mean"
            ),
            F.max(full_count - sample_count).alias("max_gap"),
        )
    )
    return _include_all_features(comparison, COUNT_COLUMNS).fillna(
        0, ["compared", "changed"]
    )


def compute_feature_drift(train: DataFrame, served: DataFrame) -> DataFrame:
    """Compute each feature's training and serving means, and the total variation distance between the distributions.

    Categorical and time features are compared by value, count features in power-of-two bins.
    """
    value_counts = materialize(
        _count_feature_values(train, "train").unionByName(
            _count_feature_values(served, "stream")
        )
    )
    value = F.col("value")
    binned = value_counts.withColumn(
        "bin",
        F.when(
            F.col("feature").isin(*COUNT_COLUMNS), power_of_two_floor(value)
        ).otherwise(value),
    )
    # Safe to broadcast: 12 features in two datasets give at most 24 rows.
    totals = F.broadcast(
        value_counts.groupBy("feature", "side").agg(F.sum("clicks").alias("size"))
    )

    def sum_for_side(side: str, column: Column) -> Column:
        return F.sum(F.when(F.col("side") == side, column))

    per_bin = (
        binned.join(totals, ["feature", "side"])
        .withColumn("share", F.col("clicks") / F.col("size"))
        .groupBy("feature", "bin")
        .agg(
            *[
                sum_for_side(side, value * F.col("share")).alias(f"{side}_mean")
                for side in ("train", "stream")
            ],
            F.abs(
                zero_if_null(sum_for_side("train", F.col("share")))
                - zero_if_null(sum_for_side("stream", F.col("share")))
            ).alias("gap"),
        )
    )
    has_both_sides = (F.count("train_mean") > 0) & (F.count("stream_mean") > 0)
    report = per_bin.groupBy("feature").agg(
        F.sum("train_mean").alias("train_mean"),
        F.sum("stream_mean").alias("stream_mean"),
        F.when(has_both_sides, F.least(F.sum("gap") / 2, F.lit(1.0))).alias("distance"),
    )
    return _include_all_features(report, FEATURES)


def compute_download_rates_by_bucket(clicks: DataFrame) -> DataFrame:
    """Compute the download rate of usable clicks per count feature and power-of-two `bucket` of its value.

    All clicks with the same key share a count, so bucketing the keys avoids joining counts back to the clicks.
    """
    key_counts = count_tables(
        with_time_parts(clicks),
        usable=is_usable(),
        downloads=is_usable() & (F.col(LABEL) == 1),
    )
    return (
        key_counts.filter(F.col("usable") > 0)
        .groupBy("feature", power_of_two_floor(F.col("click_count")).alias("bucket"))
        .agg(
            F.sum("usable").alias("click_count"), F.sum("downloads").alias("downloads")
        )
        .withColumn("download_rate", F.col("downloads") / F.col("click_count"))
    )


def compute_count_percentiles(
    clicks: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of each count feature over the clicks where it is not null.

    For n clicks, the distinct count values sum to at most n, so there are at most about sqrt(2n) of
    them. Their histogram is as small as a quantile sketch, but has no rank error.
    """
    feature_window = Window.partitionBy("feature")
    histogram = (
        count_tables(with_time_parts(clicks), rows=F.lit(True))
        .groupBy("feature", F.col("click_count").alias("value"))
        .agg(F.sum("rows").alias("clicks"))
        .withColumns(
            {
                "reached": F.sum("clicks").over(feature_window.orderBy("value")),
                "all": F.sum("clicks").over(feature_window),
            }
        )
    )
    percentile_exprs = [
        F.min(F.when(F.col("reached") * 100 >= F.col("all") * pct, F.col("value")))
        for pct in percentiles
    ]
    per_feature = histogram.groupBy("feature").agg(
        F.sum("clicks").alias("values"), F.array(*percentile_exprs).alias("marks")
    )
    return (
        _include_all_features(per_feature, COUNT_COLUMNS)
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "feature",
            "pct",
            zero_if_null("values").alias("value_count"),
            F.get("marks", "place").alias("estimate"),
        )
    )


def _count_feature_values(df: DataFrame, side: str) -> DataFrame:
    """Count the rows for each value of each model feature, returning (feature, value, clicks, side)."""
    values = df.select(F.posexplode(F.array(*FEATURES)).alias("feature", "value"))
    value_counts = values.groupBy("feature", "value").agg(F.count("*").alias("clicks"))
    return value_counts.withColumns(
        {"feature": F.lit(list(FEATURES))[F.col("feature")], "side": F.lit(side)}
    )


def _include_all_features(report: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_names = create_local_dataframe(
        report.sparkSession, [(name,) for name in features], "feature string"
    )
    return feature_names.join(report, "feature", "left")
