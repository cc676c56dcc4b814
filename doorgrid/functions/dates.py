"""Calendar dates in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(time: str) -> Column:
    """The calendar date in UTC of a timestamp column."""
    days = F.floor(F.unix_micros(time) / 86_400_000_000).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_month(time: str) -> Column:
    """The first day of the UTC month of a timestamp column."""
    return F.trunc(utc_date(time), "month")
