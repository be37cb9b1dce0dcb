"""Row numbers and running aggregates over ordered data too large for one task.

A plain window function sends a whole group, or the whole table, to one task. These operators instead split
the data into range partitions of similar size, process each independently, and combine per-partition totals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.functions.columns import zero_if_null
from tapcast.sources.scratch import materialize

# monotonically_increasing_id() keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged with `combine`."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda left, right: zero_if_null(left) + zero_if_null(right)
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def in_slices(
    rows: DataFrame, order: Sequence[str], slices: int | None = None
) -> DataFrame:
    """Sort with one shuffle, nulls first, and add each row's zero-based partition ID (`_slice`) and `_position` in it.

    Spark scans `rows` twice, first to sample the range boundaries, and resamples them for every action.
    """
    # Salt the range key with the input partition ID so that long runs of equal rows are also split across partitions.
    # Those partitions compress extremely well; an explicit partition count stops AQE from coalescing them again.
    return (
        rows.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            slices or settings.get_shuffle_partitions(rows.sparkSession),
            *order,
            "_origin",
        )
        .sortWithinPartitions(*order)
        .select(
            *rows.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id()
            .bitwiseAND(_POSITION_MASK)
            .alias("_position"),
        )
    )


def with_row_number(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Prepend a one-based `row_num` column in ascending order, nulls first. Ties get consecutive numbers."""
    spark, row_count = rows.sparkSession, rows.count()
    num_partitions = max(
        settings.choose_shuffle_partitions(spark, row_count),
        settings.compute_required_partitions(spark, row_count),
    )
    partitioned = materialize(in_slices(rows, order, num_partitions))
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    return partitioned.select(
        (_partition_offset(partition_sizes) + F.col("_position") + 1).alias("row_num"),
        *rows.columns,
    )


def with_start_offsets(
    rows: DataFrame, order: Sequence[str], length: Column, row_count: int = 0
) -> tuple[DataFrame, int]:
    """Add `start`, the sum of `length` over all preceding rows, with one shuffle. Also return the grand total.

    `order` must be unique, and `length` a non-null integer. Pass `row_count`, exact or an upper bound,
    so that larger inputs get more partitions instead of larger ones.
    """

    # A window function would shuffle the sorted partitions a second time.
    @F.arrow_udf("long")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            lengths = batch.to_numpy()
            yield pa.array(total + lengths.cumsum() - lengths)
            total += lengths.sum()

    position_cols = {
        "_slice": F.spark_partition_id(),
        "_within": exclusive_prefix_sum.asNondeterministic()(length.cast("long")),
    }
    num_partitions = settings.compute_required_partitions(rows.sparkSession, row_count)
    partitioned = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions > 1
        else rows.repartitionByRange(*order)
    )
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*order).withColumns(position_cols)
    )
    partition_totals = dict(sorted_df.groupBy("_slice").agg(F.sum(length)).collect())
    return sorted_df.select(
        *rows.columns,
        (_partition_offset(partition_totals) + F.col("_within")).alias("start"),
    ), sum(partition_totals.values())


def with_running_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows in the same group, one column per keyword argument.

    `group_cols` must be non-null and `order` must be unique within a group. A group's first row gets
    0 for a sum and null for a minimum or maximum.
    """
    value_cols = {f"_{name}": agg.value for name, agg in aggregates.items()}
    partitioned = materialize(
        rows.repartitionByRange(*group_cols, *order).withColumns(
            {**value_cols, "_slice": F.spark_partition_id()}
        )
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg.aggregate(F.col(f"_{name}")).over(window)
            for name, agg in aggregates.items()
        }

    partition_totals = partitioned.groupBy("_slice", *group_cols).agg(
        *[
            agg.aggregate(F.col(f"_{name}")).alias(f"_{name}")
            for name, agg in aggregates.items()
        ]
    )
    # Only a partition's first group can start in an earlier partition, so this has at most one row per partition.
    carryover = partition_totals.select(
        "_slice",
        *group_cols,
        F.row_number()
        .over(Window.partitionBy(*group_cols).orderBy("_slice"))
        .alias("_stretch"),
        *[
            column.alias(f"_carried_{name}")
            for name, column in aggregate_preceding(group_cols, ["_slice"]).items()
        ],
    ).filter(F.col("_stretch") > 1)
    local_aggregates = partitioned.withColumns(
        aggregate_preceding(["_slice", *group_cols], order)
    )
    return local_aggregates.join(
        F.broadcast(carryover), ["_slice", *group_cols], "left"
    ).select(
        *rows.columns,
        *[
            agg.combine(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ],
    )


def _partition_offset(partition_sizes: Mapping[int, int]) -> Column:
    """Return the total size of all partitions preceding the row's partition."""
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
