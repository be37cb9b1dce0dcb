from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapcast.operators.ordering import (
    with_start_offsets,
    in_slices,
    running_max,
    running_sum,
    with_running_aggregates,
    with_row_number,
)
from tapcast.operators.splits import get_earliest_clicks, with_dataset
from tapcast.schema import CLICK_SORT_COLUMNS, STAGED_SCHEMA
from tapcast.settings import HOT_KEY_ROWS
from tapcast.sources.tables import load_clicks, create_local_dataframe
from tests import brute_force, made_up
from tests.support import (
    assert_same_rows,
    get_max_partition_rows,
    get_physical_plan,
    session_settings,
)

ORDERED_CLICKS = brute_force.sort_by_time(made_up.make_clicks())

CODE_STRATEGY = st.none() | st.integers(0, 1)
TIMESTAMP_STRATEGY = st.none() | st.sampled_from(
    [
        made_up.START_TIME + timedelta(microseconds=10**power)
        for power in range(0, 15, 2)
    ]
)
CLICKS_STRATEGY = st.lists(
    st.tuples(
        CODE_STRATEGY,
        CODE_STRATEGY,
        CODE_STRATEGY,
        CODE_STRATEGY,
        CODE_STRATEGY,
        TIMESTAMP_STRATEGY,
        CODE_STRATEGY,
    ),
    max_size=30,
)


def assign_splits(sorted_clicks, train_size, gap_size, test_size):
    split_names = (
        ["train"] * train_size
        + ["gap"] * gap_size
        + ["test"] * test_size
        + [None] * len(sorted_clicks)
    )
    return [(name, *click) for name, click in zip(split_names, sorted_clicks)]


def test_row_numbers_follow_time_order(spark, odd_tables, any_route):
    numbered_df = with_row_number(load_clicks(spark, odd_tables), CLICK_SORT_COLUMNS)
    assert_same_rows(
        numbered_df,
        [(row_number, *click) for row_number, click in enumerate(ORDERED_CLICKS, 1)],
    )


def test_skewed_sort_key_is_spread_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        F.lit(1).alias("value")
    )
    assert get_max_partition_rows(in_slices(duplicates_df, ["value"])) <= 1000


def test_running_aggregates_accumulate_across_slices(spark, large_scale_route):
    rows = [(min(step // 40, 2), step, step * 37 % 11) for step in range(300)]
    df = create_local_dataframe(spark, rows, "team int, step int, value int")
    value_col = F.col("value")
    preceding_values = [
        [other[2] for other in rows if other[0] == team and other[1] < step]
        for team, step, _ in rows
    ]
    assert_same_rows(
        with_running_aggregates(
            df,
            ["team"],
            ["step"],
            total=running_sum(value_col),
            peak=running_max(value_col),
        ),
        [
            (*row, sum(values), max(values, default=None))
            for row, values in zip(rows, preceding_values)
        ],
    )


def test_start_offsets_are_contiguous_across_slices_and_batches(
    spark, large_scale_route
):
    rows = [(step, step * 37 % 11) for step in range(300)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        offsets_df, total = with_start_offsets(
            create_local_dataframe(spark, rows[::-1], "step int, size int"),
            ["step"],
            F.col("size"),
        )
    assert_same_rows(
        offsets_df,
        [(step, size, sum(size for _, size in rows[:step])) for step, size in rows],
    )
    assert total == sum(size for _, size in rows)


def test_default_split_assigns_every_row(spark, odd_tables, any_route):
    train_size = 50 * len(ORDERED_CLICKS) // 78
    gap_end = 70 * len(ORDERED_CLICKS) // 78
    expected = assign_splits(
        ORDERED_CLICKS, train_size, gap_end - train_size, len(ORDERED_CLICKS) - gap_end
    )
    assert_same_rows(with_dataset(load_clicks(spark, odd_tables)), expected)


def test_split_boundaries_are_exact_with_null_timestamps_and_duplicates(
    spark, odd_tables, any_route
):
    duplicate_index = (
        ORDERED_CLICKS.index(max(ORDERED_CLICKS, key=ORDERED_CLICKS.count)) + 50
    )
    clicks_df = load_clicks(spark, odd_tables)
    sizes = (5, duplicate_index - 5, 400)
    assert_same_rows(
        with_dataset(clicks_df, *sizes), assign_splits(ORDERED_CLICKS, *sizes)
    )
    assert_same_rows(
        get_earliest_clicks(clicks_df, duplicate_index - 20, 20),
        ORDERED_CLICKS[:duplicate_index],
    )


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(clicks=CLICKS_STRATEGY, sizes=st.tuples(*[st.integers(0, 8)] * 3))
def test_splits_are_contiguous_ranges_of_sorted_clicks(spark, clicks, sizes):
    with session_settings(spark, {HOT_KEY_ROWS: 3}):
        split_df = with_dataset(
            create_local_dataframe(spark, clicks, STAGED_SCHEMA), *sizes
        )
        assert_same_rows(
            split_df, assign_splits(brute_force.sort_by_time(clicks), *sizes)
        )


def test_sampling_pushes_down_time_filter_and_avoids_global_sort(
    spark, odd_tables, large_scale_route
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_physical_plan(
            get_earliest_clicks(load_clicks(spark, odd_tables), Fraction(1, 4), 0)
        )
    assert "PushedFilters: [" in plan and "LessThan(click_time" in plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("size", [-1, 0.5])
def test_invalid_sizes_are_rejected(spark, odd_tables, size):
    with pytest.raises(ValueError, match="sizes must be"):
        get_earliest_clicks(load_clicks(spark, odd_tables), size)
