"""Date arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400
_FIRST_MONDAY = 4  # 5 January 1970, in days since the epoch


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def is_weekday(date: Column | str) -> Column:
    """Return whether the date falls on Monday through Friday."""
    return F.weekday(date) < 5


def weekday_number(date: Column | str) -> Column:
    """Return a sequential day index that skips weekends, so Monday directly follows Friday."""
    return F.floor((F.unix_date(date) - _FIRST_MONDAY) / 7) * 5 + F.weekday(date)
