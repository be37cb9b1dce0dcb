"""Calendar parts in UTC, worked out from the epoch so that the session's time zone plays no part."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def _periods_since_epoch(time: Column | str, seconds: int) -> Column:
    return F.floor(F.unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(_periods_since_epoch(time, DAY_SECONDS).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Hour of the day, 0 to 23."""
    return F.pmod(_periods_since_epoch(time, HOUR_SECONDS), 24).cast("int")


def utc_hour_start(time: Column | str) -> Column:
    """The instant at which the clock hour holding `time` begins."""
    return F.timestamp_seconds(_periods_since_epoch(time, HOUR_SECONDS) * HOUR_SECONDS)


def utc_day_of_week(time: Column | str) -> Column:
    """The weekday as the models know it: 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(utc_date(time))


def to_pandas_weekday(day_of_week: Column) -> Column:
    """Recode a 1 = Sunday weekday to 0 = Monday ... 6 = Sunday, the code that pandas uses."""
    return F.pmod(day_of_week - 2, 7)
