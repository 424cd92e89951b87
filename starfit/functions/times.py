"""UTC date and time functions, computed from epoch seconds so they are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Timestamps from 2100 onward are treated as invalid, e.g. milliseconds passed as seconds.
MAX_VALID_EPOCH = int(datetime(2100, 1, 1, tzinfo=timezone.utc).timestamp()) - 1


def valid_epoch_or_null(epoch: Column) -> Column:
    """Return the epoch seconds if they fall in the years 1970 to 2099, otherwise null."""
    return F.when(epoch.between(0, MAX_VALID_EPOCH), epoch)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds between two timestamps, unaffected by clock changes such as DST."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int"))


def utc_year(epoch: Column) -> Column:
    """Return the UTC calendar year, or null if the epoch is out of range."""
    return F.year(utc_day(valid_epoch_or_null(epoch)))


def utc_week_start(epoch: Column) -> Column:
    """Return the Monday on or before the epoch's UTC date."""
    return F.trunc(utc_day(epoch), "week")


def nearest_month(epoch: Column) -> Column:
    """Round to the nearest month start, or return null if the epoch is out of range. The midpoint rounds up."""
    seconds = valid_epoch_or_null(epoch)
    month_start = F.trunc(utc_day(seconds), "month")
    half_month_seconds = F.dayofmonth(F.last_day(month_start)) * (SECONDS_PER_DAY // 2)
    elapsed_seconds = (
        seconds - F.unix_date(month_start).cast("bigint") * SECONDS_PER_DAY
    )
    return F.add_months(
        month_start, (elapsed_seconds >= half_month_seconds).cast("int")
    )
