"""Strict parsers for string columns. Values that do not exactly match the expected format become null.

Spark's built-in casts are too lenient for click feeds: they accept padded numbers, dates without a
time, and time zone suffixes. Each value is therefore validated with a regex before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# The characters with the Unicode property White_Space.
_WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def parse_cell(column_expr: str, data_type: str) -> Column:
    """Parse an `int` or `bigint` (optional sign, ASCII digits) or a `timestamp` (yyyy-MM-dd HH:mm:ss, UTC).

    `column_expr` is the name of a string column, or a SQL expression that evaluates to a string.
    """
    if data_type != "timestamp":
        return F.expr(
            f"CASE WHEN {column_expr} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({column_expr} AS {data_type}) END"
        )
    epoch_seconds = f"bigint(try_cast({column_expr} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return F.expr(
        f"CASE WHEN {column_expr} RLIKE r'{_TIMESTAMP_PATTERN}' THEN timestamp_seconds({epoch_seconds}) END"
    )


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITESPACE))
