"""Chronological splits of the click log at exact row positions, without a global sort.

Click time histograms narrow each split boundary down to a short period. Rows outside these periods are
assigned by comparing timestamps, with no shuffle. Only the rows inside are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapcast import settings
from tapcast.operators.ordering import with_row_number
from tapcast.schema import CLICK_SORT_COLUMNS

# An absolute row count, or a fraction of all rows.
SplitSize = int | Fraction

# The train : gap : test ratio is 500,000 : 200,000 : 80,000.
TRAIN_FRACTION = Fraction(500_000, 780_000)
GAP_FRACTION = Fraction(200_000, 780_000)
TEST_FRACTION = Fraction(80_000, 780_000)

_HISTOGRAM_BINS = 2048


@dataclass(frozen=True)
class _Period:
    """A time range with `rows` clicks, from `first` to `last` (epoch microseconds; None for null click times)."""

    first: int | None
    last: int | None
    rows_before: int
    rows: int

    def has_position(self, position: int) -> bool:
        return self.rows_before < position <= self.rows_before + self.rows

    @property
    def inside(self) -> str:
        """SQL predicate for clicks within the period. It is never null and supports Parquet predicate pushdown."""
        if self.first is None:
            return "click_time IS NULL"
        bounds = f"timestamp_micros({self.first}) AND timestamp_micros({self.last})"
        return f"(click_time IS NOT NULL AND click_time BETWEEN {bounds})"

    @property
    def before(self) -> str:
        """SQL predicate for clicks before the period."""
        return (
            "false"
            if self.first is None
            else f"(click_time IS NULL OR click_time < timestamp_micros({self.first}))"
        )


def with_dataset(
    clicks: DataFrame,
    train: SplitSize = TRAIN_FRACTION,
    gap: SplitSize = GAP_FRACTION,
    test: SplitSize = TEST_FRACTION,
) -> DataFrame:
    """Prepend a `dataset` column: 'train', 'gap' and 'test' in time order, then null for any remaining clicks."""

    def assign_dataset(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
        return df.select(
            _case_when(predicates, ["'train'", "'gap'", "'test'"]).alias("dataset"),
            *clicks.columns,
        )

    initial_periods = _get_initial_periods(clicks)
    return _apply_boundaries(
        clicks,
        initial_periods,
        _split_boundaries(initial_periods, [train, gap, test]),
        assign_dataset,
    )


def get_earliest_clicks(
    clicks: DataFrame, previous: SplitSize = 500_000, added: SplitSize = 200_000
) -> DataFrame:
    """Return the earliest clicks, covering the `previous` sample and the `added` rows that follow it."""

    def filter_to_boundary(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
        return df.filter(predicates[0]).select(*clicks.columns)

    initial_periods = _get_initial_periods(clicks)
    return _apply_boundaries(
        clicks,
        initial_periods,
        _split_boundaries(initial_periods, [previous, added])[-1:],
        filter_to_boundary,
    )


def _get_initial_periods(clicks: DataFrame) -> list[_Period]:
    micros = F.unix_micros("click_time")
    total, non_null_count, first, last = clicks.agg(
        F.count("*"), F.count(micros), F.min(micros), F.max(micros)
    ).first()
    return [
        _Period(None, None, 0, total - non_null_count),
        _Period(first, last, total - non_null_count, non_null_count),
    ]


def _split_boundaries(
    initial_periods: Sequence[_Period], sizes: Sequence[SplitSize]
) -> list[int]:
    """Return the position of the last row of each consecutive split."""
    if any(not isinstance(size, SplitSize) or size < 0 for size in sizes):
        raise ValueError(
            f"sizes must be row counts or fractions, and not negative: {list(sizes)}"
        )
    total = sum(period.rows for period in initial_periods)
    lengths = (size * total if isinstance(size, Fraction) else size for size in sizes)
    return [min(total, math.floor(end)) for end in accumulate(lengths)]


def _apply_boundaries(
    clicks: DataFrame,
    initial_periods: Sequence[_Period],
    boundaries: Sequence[int],
    transform: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Apply `transform` to all clicks, passing one SQL predicate per boundary that matches the rows at or before it."""
    total = sum(period.rows for period in initial_periods)
    periods = _refine_periods(
        clicks,
        initial_periods,
        [boundary for boundary in boundaries if 0 < boundary < total],
    )
    time_predicates = [
        next(
            (period.before for period in periods if period.has_position(boundary)),
            str(boundary > 0),
        )
        for boundary in boundaries
    ]
    if not periods:
        return transform(clicks, time_predicates)
    in_boundary_period = F.expr(" OR ".join(period.inside for period in periods))
    ranked = transform(
        _with_global_row_number(clicks.filter(in_boundary_period), periods),
        [f"row_num <= {boundary}" for boundary in boundaries],
    )
    return transform(clicks.filter(~in_boundary_period), time_predicates).unionByName(
        ranked
    )


def _refine_periods(
    clicks: DataFrame, periods: Sequence[_Period], boundaries: Sequence[int]
) -> list[_Period]:
    """Recursively narrow the periods that contain a boundary until each is small or covers a single timestamp."""
    max_rows = settings.get_hot_key_threshold(clicks.sparkSession)
    refined = []
    for period in periods:
        if any(period.has_position(boundary) for boundary in boundaries):
            is_final = period.rows <= max_rows or period.first == period.last
            refined += (
                [period]
                if is_final
                else _refine_periods(clicks, _histogram(clicks, period), boundaries)
            )
    return refined


def _histogram(clicks: DataFrame, period: _Period) -> list[_Period]:
    bin_width = (period.last - period.first) // _HISTOGRAM_BINS + 1
    times = clicks.filter(period.inside).select(
        F.unix_micros("click_time").alias("time")
    )
    binned = times.groupBy(F.expr(f"(time - {period.first}L) div {bin_width}L"))
    bins = sorted(
        row[1:]
        for row in binned.agg(F.min("time"), F.max("time"), F.count("*")).collect()
    )
    offsets = accumulate((count for _, _, count in bins), initial=period.rows_before)
    return [
        _Period(first, last, offset, count)
        for (first, last, count), offset in zip(bins, offsets)
    ]


def _with_global_row_number(clicks: DataFrame, periods: Sequence[_Period]) -> DataFrame:
    """Add `row_num`, the position in the full log, to the clicks in `periods`."""
    predicates = [period.inside for period in periods]
    if all(
        period.rows <= settings.get_hot_key_threshold(clicks.sparkSession)
        for period in periods
    ):
        rows_before = _case_when(
            predicates, [f"{period.rows_before}L" for period in periods]
        )
        rank = F.row_number().over(
            Window.partitionBy("rows_before").orderBy(*CLICK_SORT_COLUMNS)
        )
        return clicks.withColumn("rows_before", rows_before).withColumn(
            "row_num", F.col("rows_before") + rank
        )
    rank_offsets = accumulate((period.rows for period in periods), initial=0)
    skipped_rows = _case_when(
        predicates,
        [
            f"{period.rows_before - offset}L"
            for period, offset in zip(periods, rank_offsets)
        ],
    )
    return with_row_number(clicks, CLICK_SORT_COLUMNS).withColumn(
        "row_num", F.col("row_num") + skipped_rows
    )


def _case_when(conditions: Iterable[str], values: Iterable[str]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {value}"
        for condition, value in zip(conditions, values, strict=True)
    )
    return F.expr(f"CASE {branches} END")
