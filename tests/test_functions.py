"""Tests for column expressions. The malformed input values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tapcast.functions import clock, stats
from tapcast.functions.columns import power_of_two_floor
from tapcast.functions.parsing import parse_cell, strip_whitespace
from tapcast.sources.tables import create_local_dataframe
from tests.support import collect_sorted_rows


def evaluate_column(spark, values, data_type, column):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return dict(collect_sorted_rows(df.select("value", column.alias("result"))))


def create_metric_df(spark, values):
    return create_local_dataframe(
        spark, [(value,) for value in values], "metric_value double"
    )


def test_calendar_parts_are_in_utc(spark):
    sunday = datetime(2024, 1, 7, 23, 59, 59)
    monday = datetime(2024, 1, 8)
    pre_epoch = datetime(1969, 12, 31, 23, 30)
    day_of_week = clock.utc_day_of_week("time")
    parts_df = create_local_dataframe(
        spark, [(sunday,), (monday,), (pre_epoch,), (None,)], "time timestamp"
    ).select(
        clock.utc_hour_start("time"),
        clock.utc_hour("time"),
        day_of_week,
        clock.to_pandas_weekday(day_of_week),
    )
    assert collect_sorted_rows(parts_df) == [
        (None, None, None, None),
        (datetime(1969, 12, 31, 23), 23, 4, 2),
        (datetime(2024, 1, 7, 23), 23, 1, 6),
        (monday, 0, 2, 0),
    ]


def test_int_parsing_accepts_only_optional_sign_and_ascii_digits(spark):
    valid_cases = {"7": 7, "+7": 7, "-0": 0, "0" * 40 + "7": 7, "-2147483648": -(2**31)}
    invalid_cases = dict.fromkeys(
        [None, "", "-", " 7", "7\n", "7.0", "1e3", "0x1F", "7L", "٧", "2147483648"]
    )
    assert (
        evaluate_column(
            spark, valid_cases | invalid_cases, "string", parse_cell("value", "int")
        )
        == valid_cases | invalid_cases
    )


def test_timestamp_parsing_requires_valid_datetime_in_exact_format(spark):
    valid_cases = {
        text: datetime.fromisoformat(text)
        for text in ["2024-02-29 23:59:59", "1969-12-31 00:00:01"]
    }
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29 10:00:00",
            "2024-02-29 24:00:00",
            "2024-02-29",
            "2024-2-9 1:00:00",
            "2024-02-29 10:00:00Z",
            "now",
        ]
    )
    assert (
        evaluate_column(
            spark,
            valid_cases | invalid_cases,
            "string",
            parse_cell("value", "timestamp"),
        )
        == valid_cases | invalid_cases
    )


def test_strips_only_leading_and_trailing_whitespace(spark):
    texts = ["\t a \xa0b\u3000\r", " ", "", "\u200ba"]
    assert evaluate_column(
        spark, texts, "string", strip_whitespace(F.col("value"))
    ) == {text: text.strip() for text in texts}


def test_power_of_two_floor_is_exact_at_boundaries(spark):
    counts = [2**power + offset for power in range(1, 62) for offset in (-1, 0, 1)]
    expected = {count: 1 << (count.bit_length() - 1) for count in counts}
    assert (
        evaluate_column(spark, counts, "bigint", power_of_two_floor(F.col("value")))
        == expected
    )


def test_extreme_margins_do_not_overflow(spark):
    margins = [-1e9, 0.0, 1e9]
    assert evaluate_column(spark, margins, "double", stats.sigmoid(F.col("value"))) == {
        -1e9: 0.0,
        0.0: 0.5,
        1e9: 1.0,
    }
    losses = evaluate_column(
        spark, margins, "double", stats.log_loss(F.col("value"), F.lit(1))
    )
    assert losses == pytest.approx({-1e9: 1e9, 0.0: math.log(2), 1e9: 0.0})
