"""Count feature storage that lets a scorer look up a few IPs without a full table scan."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.operators.skew import HotKeys
from tapcast.schema import COUNT_FEATURES, COUNT_COLUMNS
from tapcast.sources.tables import read_table, overwrite_table

_SCHEMA = "ip int, hour int, counts map<bigint, bigint>, bucket int"
_NUM_BUCKETS = 32
# Number of count rows that use as much memory as one click does when sorted for feature computation.
_COUNTS_PER_CLICK = 4
# Above this many IPs, a pushed-down filter would match nearly every row group anyway.
_MAX_PUSHDOWN_IPS = 2000


@dataclass(frozen=True)
class CountFeatureStore:
    """Count features partitioned by IP hash bucket and sorted by IP within each bucket.

    Each row holds all counts for one IP and hour, so a single join retrieves five of a click's six
    count features. The total count per IP is stored in a separate row with a negative hour.
    """

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, counts_df: DataFrame, path: str) -> CountFeatureStore:
        rows_per_task = _COUNTS_PER_CLICK * settings.get_rows_per_task(
            counts_df.sparkSession
        )
        # Use a multiple of the bucket count so that each task writes to a single bucket.
        num_partitions = _NUM_BUCKETS * max(
            1, math.ceil(counts_df.count() / (_NUM_BUCKETS * rows_per_task))
        )
        feature_index = (
            F.array_position(F.lit(list(COUNT_COLUMNS)), F.col("feature")) - 1
        )
        aggregated_df = (
            counts_df.select(
                "ip",
                "hour",
                _encode_feature_key(feature_index, F.col("code")).alias("entry"),
                "click_count",
            )
            .repartition(num_partitions, "ip")
            .groupBy("ip", "hour")
            .agg(
                F.map_from_arrays(
                    F.collect_list("entry"), F.collect_list("click_count")
                ).alias("counts")
            )
            .withColumn("bucket", _ip_bucket())
        )
        overwrite_table(
            aggregated_df.sortWithinPartitions("bucket", "ip"),
            path,
            partition_by=["bucket"],
        )
        return cls(counts_df.sparkSession, path)

    def attach(self, clicks: DataFrame) -> DataFrame:
        """Join the six count features onto a batch of clicks with time features. Missing keys yield null."""
        counts_df, (ip_feature, *hourly_features) = (
            self.covering(clicks),
            COUNT_FEATURES,
        )
        ip_counts_df = counts_df.filter("hour < 0").select(
            "ip", F.map_values("counts")[0].alias(ip_feature.name)
        )
        joined_df = clicks
        for lookup_df, join_keys in (
            (ip_counts_df, ["ip"]),
            (counts_df.filter("hour >= 0"), ["ip", "hour"]),
        ):
            # Use the smaller click batch as the hash join's build side to avoid sorting the stored counts.
            joined_df = HotKeys.of(clicks, join_keys).look_up(
                joined_df.hint("shuffle_hash"), lookup_df
            )
        map_keys = {
            feature.name: _encode_feature_key(
                F.lit(COUNT_COLUMNS.index(feature.name)), F.col(feature.code)
            )
            for feature in hourly_features
        }
        count_exprs = {
            name: F.try_element_at("counts", map_key)
            for name, map_key in map_keys.items()
        }
        return joined_df.withColumns(count_exprs).select(
            *clicks.columns, *COUNT_COLUMNS
        )

    def covering(self, clicks: DataFrame) -> DataFrame:
        """Read a superset of the counts for the IPs in `clicks`, using predicate pushdown if there are few IPs."""
        ip_bucket_rows = (
            clicks.select("ip", _ip_bucket())
            .dropna()
            .distinct()
            .limit(_MAX_PUSHDOWN_IPS + 1)
            .collect()
        )
        if len(ip_bucket_rows) > _MAX_PUSHDOWN_IPS:
            return self._rows.drop("bucket")
        ips, buckets = (
            ", ".join({str(row[index]) for row in ip_bucket_rows}) or "NULL"
            for index in range(2)
        )
        return self._rows.filter(f"bucket IN ({buckets}) AND ip IN ({ips})").drop(
            "bucket"
        )

    @cached_property
    def _rows(self) -> DataFrame:
        return read_table(self.spark, self.path, _SCHEMA)


def _ip_bucket() -> Column:
    return F.pmod(F.hash("ip"), _NUM_BUCKETS)


def _encode_feature_key(feature_index: Column, code: Column) -> Column:
    """Encode a feature index and a category code as a single integer map key."""
    return code.cast("bigint") * len(COUNT_COLUMNS) + feature_index
