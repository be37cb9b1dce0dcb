"""ROC-AUC and ROC curves without a pairwise join or a single-partition sort.

ROC-AUC is the fraction of (positive, negative) pairs in which the positive (a download) scores higher, with
ties counting as half. A contiguous segment of the sorted scores is summarized by its `positives`, `negatives`
and `wins` (concordant pairs), and adjacent segments can be merged exactly. This module builds on that property.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.functions.columns import zero_if_null
from tapcast.operators.ordering import in_slices
from tapcast.operators.skew import broadcast_if_small
from tapcast.schema import LABEL
from tapcast.sources.scratch import materialize

_BINS_PER_UNIT = 4096
# Sorting this many scores uses as much memory as one click does in the count feature sorts.
_SCORES_PER_CLICK = 4


def label_counts() -> list[Column]:
    """Return the `positives` and `negatives` aggregate expressions."""
    return [
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.count_if(F.col(LABEL) == 0).alias("negatives"),
    ]


def merge_segments(
    segments: DataFrame, groups: Sequence[str], order_col: str
) -> DataFrame:
    """Merge each group's consecutive segments, ordered by `order_col`, into one.

    Each group is processed by a single task, so callers must bound its number of segments.
    """
    preceding_window = (
        Window.partitionBy(*groups)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_segment_wins = F.col("positives").cast("double") * zero_if_null(
        F.sum("negatives").over(preceding_window)
    )
    return (
        segments.withColumn("wins", F.col("wins") + cross_segment_wins)
        .groupBy(*groups)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in segments.columns
                if name not in (*groups, order_col)
            ]
        )
    )


def pair_fraction(name: str) -> Column:
    """Divide a column of a merged segment by its pair count; null unless both classes are present."""
    return F.try_divide(F.col(name), _pair_count())


def roc_auc(
    scored: DataFrame, groups: Sequence[str], group_number: Column | None = None
) -> DataFrame:
    """Compute the exact ROC-AUC of `score` and the positive and negative counts per group, in one sort.

    Each positive is emitted twice, sorting just before and just after the negatives with the same score.
    A tie then counts as one win and one loss, so wins can be derived from the ranks alone.
    `scored` is counted and then scanned twice, so materialize it first if it is expensive to compute.

    Passing `group_number` nearly halves the sort time. It must be unique per group and fit in 35 bits.
    """
    tie_breaker = F.expr(f"explode(if({LABEL} = 1, array(-1, 1), array(0))) AS side")
    exploded = scored.select(*groups, "score", tie_breaker)
    order_cols = [*groups, "score", "side"]
    if group_number is not None:
        exploded = exploded.withColumn("lead", _sort_prefix(group_number))
        order_cols = ["lead", "score", "side"]
    aggregates = [
        F.expr("count_if(side != 0) AS positives"),
        F.expr("count_if(side = 0) AS negatives"),
        F.expr(
            "sum(if(side != 0, _position, 0)) - count_if(side != 0) * min(_position) AS passed"
        ),
    ]
    spark = scored.sparkSession
    num_partitions = max(
        settings.get_shuffle_partitions(spark),
        settings.compute_required_partitions(spark, scored.count() / _SCORES_PER_CLICK),
    )
    segments = (
        in_slices(exploded, order_cols, num_partitions)
        .groupBy("_slice", *groups)
        .agg(*aggregates)
    )
    # Subtract positive-positive pairs from the rank sum, as they are not wins (Mann-Whitney U).
    wins = F.expr("double(passed - positives * (positives - 1) div 2)")
    merged = merge_segments(
        segments.withColumn("wins", wins).drop("passed"), groups, "_slice"
    )
    return _with_auc(merged, groups).withColumn("positives", F.expr("positives div 2"))


def approx_roc_auc(
    scored: DataFrame, groups: Sequence[str], tolerance: float = 0.001
) -> DataFrame:
    """Approximate ROC-AUC per group within `tolerance`, using a histogram instead of all distinct scores.

    Bins have equal width in asinh(score), so their number is bounded for any score range.
    Only pairs in the same bin can be misranked, which bounds the error. Groups whose error bound
    exceeds the tolerance fall back to the exact computation.
    """
    scaled_score = F.signum("score") * F.asinh(F.abs("score"))
    bins = scored.groupBy(
        *groups, F.floor(scaled_score * _BINS_PER_UNIT).alias("bin")
    ).agg(*label_counts(), (F.min("score") < F.max("score")).alias("mixed"))
    bins = bins.withColumns(
        {
            "wins": _pair_count() / 2,
            "doubt": F.when(F.col("mixed"), _pair_count() / 2).otherwise(0.0),
        }
    )
    merged = materialize(merge_segments(bins.drop("mixed"), groups, "bin"))
    exceeds_tolerance = zero_if_null(pair_fraction("doubt")) > tolerance
    estimates = _with_auc(merged.filter(~exceeds_tolerance), groups)
    fallback_groups = merged.filter(exceeds_tolerance).select(*groups)
    if fallback_groups.isEmpty():
        return estimates
    return estimates.unionByName(
        roc_auc(
            scored.join(broadcast_if_small(fallback_groups), list(groups), "semi"),
            groups,
        )
    )


def roc_curve(scored: DataFrame, steps: int = 1000) -> DataFrame:
    """Compute TPR, FPR and precision, predicting positive where `probability` exceeds `threshold` / `steps`.

    Returns one row per threshold from 1 to `steps` - 1, computed from a histogram with `steps` bins.
    """
    nearest_threshold = F.rint(F.col("probability") * steps).cast("int")
    highest_exceeded = F.when(
        F.col("probability") > nearest_threshold / steps, nearest_threshold
    ).otherwise(nearest_threshold - 1)
    thresholds = scored.sparkSession.range(1, steps, numPartitions=1).select(
        F.col("id").cast("int").alias("threshold")
    )
    histogram = (
        scored.select(highest_exceeded.alias("threshold"), LABEL)
        .unionByName(thresholds, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(*label_counts())
    )
    # Unpartitioned windows are safe here because there is only one row per bin.
    cumulative_window = Window.orderBy(F.desc("threshold"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("positives").over(cumulative_window)
    false_positives = F.sum("negatives").over(cumulative_window)
    return histogram.select(
        "threshold",
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, F.sum("positives").over(full_window)).alias(
            "true_positive_rate"
        ),
        F.try_divide(false_positives, F.sum("negatives").over(full_window)).alias(
            "false_positive_rate"
        ),
        F.try_divide(true_positives, true_positives + false_positives).alias(
            "flagged_precision"
        ),
    ).filter(F.col("threshold").between(1, steps - 1))


def _sort_prefix(group_number: Column) -> Column:
    """Pack the group and quantized score into one sort key. Spark compares full rows only when the first keys tie."""
    quantized_score = F.expr("floor(least(greatest(score, -127D), 127D) * 1048576)")
    return group_number.cast("bigint") * 2**28 + quantized_score


def _pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")


def _with_auc(merged: DataFrame, groups: Sequence[str]) -> DataFrame:
    return merged.select(
        *groups, "positives", "negatives", pair_fraction("wins").alias("roc_auc")
    )
