"""General-purpose column expression helpers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def evaluate_once(*columns: Column) -> Column:
    """Wrap expensive named columns in a generator so downstream filters do not re-evaluate them.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter,
    which would parse every line several times. A generator prevents this.
    """
    return F.inline(F.array(F.struct(*columns)))


def power_of_two_floor(count: Column) -> Column:
    """Round a positive count down to a power of two, using exact integer arithmetic."""
    nearest_power = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.rint(F.log2(count)).cast("int")
    )
    return F.when(nearest_power > count, F.shiftright(nearest_power, 1)).otherwise(
        nearest_power
    )
