"""Bounded-size sketches for estimating IP frequency, cardinality and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast.functions.clock import utc_date
from tapcast.functions.columns import all_not_null, zero_if_null


@dataclass(frozen=True)
class CountMinSketch:
    """A count-min sketch of clicks per IP, stored as a table with schema `SCHEMA`.

    It never underestimates. It overestimates by more than e / width of all clicks with a
    probability of at most exp(-depth) (Cormode and Muthukrishnan, 2005): by default 0.001% and 0.7%.
    """

    width: int = 272_000
    depth: int = 5

    SCHEMA = "cell bigint, clicks bigint"

    def summarize(self, clicks: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Build one sketch per group, each with at most width x depth rows."""
        cell = F.explode(F.array(*map(self._cell, range(self.depth)))).alias("cell")
        cells = clicks.filter(F.col("ip").isNotNull()).select(*group_cols, cell)
        return cells.groupBy(*group_cols, "cell").agg(F.count("*").alias("clicks"))

    @staticmethod
    def merge(sketches: DataFrame) -> DataFrame:
        """Merge sketches by summing the counts in each cell."""
        return sketches.groupBy("cell").agg(F.sum("clicks").alias("clicks"))

    def estimate(self, sketch: DataFrame, ips: DataFrame) -> DataFrame:
        """Return (ip, estimate) for each row of `ips` from one merged, materialized sketch, without a shuffle."""
        estimates = ips.select("ip", F.lit(None).cast("bigint").alias("estimate"))
        for row in range(self.depth):
            # Safe to broadcast: a sketch row has at most `width` cells, regardless of input size.
            cells = F.broadcast(
                sketch.filter(
                    F.col("cell").between(row * self.width, (row + 1) * self.width - 1)
                )
            )
            joined = estimates.withColumn("cell", self._cell(row)).join(
                cells, "cell", "left"
            )
            estimates = joined.select(
                "ip", F.least("estimate", zero_if_null("clicks")).alias("estimate")
            )
        return estimates

    def _cell(self, row: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(row), "ip"), self.width) + row * self.width


def estimate_distinct_ips(clicks: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily and cumulative distinct IP counts per channel.

    A single scan builds a HyperLogLog sketch per channel and day, with 2^precision registers
    (0.8% standard error by default). The cumulative count comes from the union of these sketches.
    """
    daily_sketches = (
        clicks.filter(all_not_null(["channel", "click_time"]))
        .groupBy("channel", utc_date("click_time").alias("click_date"))
        .agg(
            F.count("*").alias("click_count"),
            F.hll_sketch_agg("ip", precision).alias("day"),
        )
    )
    cumulative_window = (
        Window.partitionBy("channel")
        .orderBy("click_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def estimate_cardinality(sketch_col: str) -> Column:
        # After a self-union the estimate depends only on the registers, so it is independent of row order.
        return F.hll_sketch_estimate(F.hll_union(sketch_col, sketch_col))

    return (
        daily_sketches.withColumn(
            "to_date", F.hll_union_agg("day").over(cumulative_window)
        )
        .withColumns(
            {
                "day_ips": estimate_cardinality("day"),
                "ips_to_date": estimate_cardinality("to_date"),
            }
        )
        .drop("day", "to_date")
    )


@dataclass(frozen=True)
class MisraGriesSketch:
    """A mergeable Misra-Gries summary (Agarwal et al., 2012), stored as a single row with schema `SCHEMA`.

    It has at most `capacity` counters. Each underestimates by at most `undercount`, which never exceeds
    total_messages / (capacity + 1), regardless of input order or batching.
    """

    capacity: int = 2000

    SCHEMA = "total_messages bigint, undercount bigint, counters array<struct<clicks: bigint, ip: int>>"

    def update(self, summary: DataFrame, clicks: DataFrame) -> DataFrame:
        """Merge a batch of clicks into `summary`, which is empty for the first batch."""
        counters = summary.select(F.inline("counters")).unionByName(
            clicks.select(F.lit(1).alias("clicks"), "ip")
        )
        top_counters = (
            counters.groupBy("ip")
            .agg(F.sum("clicks").alias("clicks"))
            .orderBy(F.desc("clicks"), "ip")
            .limit(self.capacity + 1)
            .select(F.struct("clicks", "ip").alias("counter"))
        )
        totals = summary.drop("counters").unionByName(
            clicks.agg(
                F.count("*").alias("total_messages"), F.lit(0).alias("undercount")
            )
        )
        merged = totals.unionByName(top_counters, allowMissingColumns=True).agg(
            F.sum("total_messages").alias("total_messages"),
            F.sum("undercount").alias("undercount"),
            F.sort_array(F.collect_list("counter"), asc=False).alias("counters"),
        )
        decrement = zero_if_null(F.get("counters", self.capacity)["clicks"])
        decremented = F.transform(
            "counters",
            lambda counter: counter.withField("clicks", counter["clicks"] - decrement),
        )
        return merged.select(
            "total_messages",
            (F.col("undercount") + decrement).alias("undercount"),
            F.filter(decremented, lambda counter: counter["clicks"] > 0).alias(
                "counters"
            ),
        )

    @staticmethod
    def report(summary: DataFrame, share: float = 0.005) -> DataFrame:
        """Return every IP that may account for at least `share` of all messages, with its estimated count."""
        counters = summary.select("total_messages", "undercount", F.inline("counters"))
        is_candidate = (F.col("clicks") + F.col("undercount")) / F.col(
            "total_messages"
        ) >= share
        return counters.filter(is_candidate).select(
            "ip", F.col("clicks").alias("estimate"), "total_messages"
        )
