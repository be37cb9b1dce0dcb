"""Model features for each click: day of week, hour and six per-IP click counts.

Every count's grouping key includes the IP, so one shuffle by IP serves all six. Small inputs use window
functions; inputs too large for one task use hash-based counting, which needs no sort buffers. Hot IPs with
too many rows for one task are pre-aggregated into count tables and joined back. All strategies produce
the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.functions.clock import utc_day_of_week, utc_hour
from tapcast.functions.columns import all_not_null
from tapcast.operators import task_counts
from tapcast.operators.ordering import running_sum, with_running_aggregates
from tapcast.operators.skew import HotKeys, repartition_by_keys, look_up
from tapcast.schema import (
    CLICK_COLUMNS,
    COUNT_FEATURES,
    COUNT_COLUMNS,
    LABEL,
    CountFeature,
)
from tapcast.sources.scratch import materialize

# Pickle the module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(task_counts)

COUNT_KEY = ("feature", "ip", "hour", "code")
# Placeholder for hour and code in the count table of the feature keyed by IP alone.
_UNUSED_KEY_PART = -1


def with_features(
    clicks: DataFrame,
    scope: Sequence[str] = (),
    key_source: DataFrame | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add day of week, hour and the six counts, computed within each group of the `scope` columns.

    A count is null if any of its keys is null. Hot IPs are detected from `key_source` if given, which should
    hold the same clicks and be cheaper to scan. With `only`, all clicks are counted but just those matching
    the predicate are returned, which saves work if it is selective.
    """
    clicks = with_time_parts(clicks)
    hot_keys = HotKeys.of(clicks if key_source is None else key_source, [*scope, "ip"])
    if not hot_keys:
        return _with_grouped_counts(clicks, hot_keys.other_rows, scope, only=only)
    hot_clicks = clicks.filter(hot_keys.holds())
    tables = materialize(_aggregated_counts(hot_clicks, scope))
    joined = join_counts(
        hot_clicks if only is None else hot_clicks.filter(only),
        tables,
        scope,
        hot_keys.hot_rows,
    )
    return _with_grouped_counts(
        clicks.filter(~hot_keys.holds()), hot_keys.other_rows, scope, only=only
    ).unionByName(joined)


def with_past_features(clicks: DataFrame) -> DataFrame:
    """Point-in-time version of `with_features`: each count covers clicks up to and including the row's timestamp.

    Clicks with a null timestamp get null counts and are excluded from all other counts.
    """
    clicks = with_time_parts(clicks)
    hot_keys = HotKeys.of(clicks, ["ip"])
    if not hot_keys:
        return _with_grouped_counts(clicks, hot_keys.other_rows, past_only=True)
    hot_clicks = clicks.filter(hot_keys.holds())
    counts_by_time = _aggregated_counts(hot_clicks, ["click_time"])
    running_counts = with_running_aggregates(
        counts_by_time,
        COUNT_KEY,
        ["click_time"],
        earlier=running_sum(F.col("click_count")),
    )
    cumulative_counts = running_counts.withColumn(
        "click_count", F.col("click_count") + F.col("earlier")
    ).drop("earlier")
    joined = join_counts(
        hot_clicks, materialize(cumulative_counts), ["click_time"], hot_keys.hot_rows
    )
    return _with_grouped_counts(
        clicks.filter(~hot_keys.holds()), hot_keys.other_rows, past_only=True
    ).unionByName(joined)


def with_time_parts(clicks: DataFrame) -> DataFrame:
    return clicks.withColumns(
        {"day_of_week": utc_day_of_week("click_time"), "hour": utc_hour("click_time")}
    )


def is_usable() -> Column:
    """True for clicks usable in training: all twelve features are non-null and the label is 0 or 1."""
    return all_not_null(CLICK_COLUMNS) & F.col(LABEL).isin(0, 1)


def count_tables(
    clicks: DataFrame, scope: Sequence[str] = (), **count_conditions: Column
) -> DataFrame:
    """Build one lookup table for the six counts, with a row per feature and fully non-null key.

    `clicks` must have the columns added by `with_time_parts`. Each keyword argument adds a column that
    counts the key's rows matching the given condition.
    """
    hot_keys = HotKeys.of(clicks, [*scope, "ip"])
    if hot_keys.other_rows <= settings.get_rows_per_task(clicks.sparkSession):
        return _aggregated_counts(clicks, scope, **count_conditions)
    # Non-hot IPs have more keys than clicks, so shuffle the raw clicks instead of partial aggregates.
    # Sorting clusters similar count rows together, which improves compression.
    non_hot_clicks = repartition_by_keys(
        clicks.filter(~hot_keys.holds()), hot_keys.keys, hot_keys.other_rows
    ).sortWithinPartitions(*hot_keys.keys, "hour")
    tables = _aggregated_counts(non_hot_clicks, scope, **count_conditions)
    return (
        tables.unionByName(
            _aggregated_counts(
                clicks.filter(hot_keys.holds()), scope, **count_conditions
            )
        )
        if hot_keys
        else tables
    )


def summed_counts(tables: DataFrame) -> DataFrame:
    """Merge the rows of several `count_tables` outputs by summing the counts per key."""
    return tables.groupBy(*COUNT_KEY).agg(F.sum("click_count").alias("click_count"))


def join_counts(
    clicks: DataFrame, tables: DataFrame, scope: Sequence[str] = (), size: float = 0
) -> DataFrame:
    """Join the six counts from materialized `count_tables`; unmatched keys get null.

    For tables too large to broadcast, the join's partition count is based on `size`, the approximate click count.
    """
    fits_smallint = F.col("code").try_cast("smallint").isNotNull()
    feature_stats = (
        tables.groupBy("feature").agg(F.count("*"), F.every(fits_smallint)).collect()
    )
    row_counts = {name: count for name, count, _ in feature_stats}
    smallint_features = {name for name, _, fits in feature_stats if fits}
    joined = clicks
    for feature in COUNT_FEATURES:
        join_keys = [*scope, *feature.keys]
        stored_keys = [*scope, "ip", "hour", "code"][: len(join_keys)]
        lookup = tables.filter(F.col("feature") == feature.name).select(
            *stored_keys, "click_count"
        )
        lookup = lookup.toDF(*join_keys, feature.name)
        key_source = clicks
        if feature.code and feature.name in smallint_features and not scope:
            # A broadcast table with keys wider than eight bytes allocates a page of up to 64 MB, regardless of row count.
            narrow_keys = {
                "_hour": F.col("hour").try_cast("tinyint"),
                "_code": F.col(feature.code).try_cast("smallint"),
            }
            join_keys = ["ip", *narrow_keys]
            joined = joined.withColumns(narrow_keys)
            key_source = clicks.withColumns(narrow_keys)
            lookup = lookup.withColumns(narrow_keys).select(*join_keys, feature.name)
        joined = look_up(
            joined,
            lookup,
            join_keys,
            row_counts.get(feature.name, 0),
            key_source,
            size=size,
        )
    return joined.select(*clicks.columns, *COUNT_COLUMNS)


def _aggregated_counts(
    clicks: DataFrame, scope: Sequence[str], **count_conditions: Column
) -> DataFrame:
    return (
        clicks.filter(all_not_null([*scope, "ip"]))
        .withColumns(count_conditions)
        .select(*scope, "ip", *count_conditions, _explode_count_keys())
        .filter(all_not_null(["hour", "code"]))
        .groupBy(*scope, *COUNT_KEY)
        .agg(
            F.count_if("counted").alias("click_count"),
            *[F.count_if(name).alias(name) for name in count_conditions],
        )
        .withColumn("feature", F.lit(list(COUNT_COLUMNS))[F.col("feature")])
    )


def _explode_count_keys() -> Column:
    """Return a generator expression that explodes a click into its six count keys, excluding the IP.

    Each row has `feature` (the feature's index), `hour`, `code` (the third key column) and a `counted` flag.
    """

    def build_key_sql(index: int, feature: CountFeature) -> str:
        hour, code = (
            ("hour", feature.code)
            if feature.code
            else (_UNUSED_KEY_PART, _UNUSED_KEY_PART)
        )
        counted = "channel IS NOT NULL" if feature.needs_channel else "true"
        return f"struct({index} AS feature, {hour} AS hour, {code} AS code, {counted} AS counted)"

    return F.expr(
        f"inline(array({', '.join(build_key_sql(*entry) for entry in enumerate(COUNT_FEATURES))}))"
    )


def _with_grouped_counts(
    clicks: DataFrame,
    size: float,
    scope: Sequence[str] = (),
    past_only: bool = False,
    only: Column | None = None,
) -> DataFrame:
    def count_over_window(feature: CountFeature) -> Column:
        keys = [*scope, *feature.keys]
        window = f"PARTITION BY {', '.join(keys)}"
        count_arg = "*"
        required_cols = keys
        if past_only:
            window = f"{window} ORDER BY click_time"
            count_arg = "click_time"
            required_cols = [*keys, "click_time"]
        total = F.expr(
            f"count({'channel' if feature.needs_channel else count_arg}) OVER ({window})"
        )
        return F.when(all_not_null(required_cols), total)

    # Put the per-IP window last so that it reuses the previous window's sort.
    counts = {
        feature.name: count_over_window(feature) for feature in reversed(COUNT_FEATURES)
    }
    if size > settings.get_rows_per_task(clicks.sparkSession) and not past_only:
        clicks_with_counts = task_counts.with_counts(
            clicks,
            scope,
            settings.compute_required_partitions(clicks.sparkSession, size),
        )
        return clicks_with_counts if only is None else clicks_with_counts.filter(only)
    partitioned = repartition_by_keys(clicks, [*scope, "ip"], size)
    if only is None:
        return partitioned.withColumns(counts).select(*clicks.columns, *COUNT_COLUMNS)
    # An (ip, hour) group with no click matching `only` affects just `ip_count`, so drop it before the other five sorts.
    hour_has_match = F.bool_or(only).over(Window.partitionBy(*scope, "ip", "hour"))
    pruned = partitioned.withColumns(
        {"_needed": hour_has_match, "ip_count": counts.pop("ip_count")}
    ).filter("_needed")
    return (
        pruned.withColumns(counts).filter(only).select(*clicks.columns, *COUNT_COLUMNS)
    )
