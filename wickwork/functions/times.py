"""UTC calendar arithmetic on epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import as_column, floor_div, floor_to

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def epoch_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp, returning null outside the years 1 to 9999."""
    seconds = as_column(seconds)
    return F.timestamp_seconds(
        F.when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def period_start(ts: Column | str, size_s: Column | int) -> Column:
    """Return the start of the epoch-aligned period of ``size_s`` seconds that contains ``ts``."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(ts), size_s))


def has_closed(
    start_s: Column | str, size_s: Column | str, as_of_ts: Column | str
) -> Column:
    """Check whether the bar starting at epoch second ``start_s`` has closed by ``as_of_ts``."""
    return as_column(start_s) <= F.unix_seconds(as_of_ts) - as_column(size_s)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def last_second_before(ts: Column | str) -> Column:
    """Return the latest integer epoch second strictly before ``ts``."""
    return floor_div(F.unix_micros(ts) - 1, MICROS_PER_SECOND)


def millis_between(start_ts: Column | str, end_ts: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start_ts`` to ``end_ts``, rounded down."""
    return floor_div(F.unix_micros(end_ts) - F.unix_micros(start_ts), 1_000)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day."""
    return (F.pmod(F.unix_seconds(ts), F.lit(DAY)) / HOUR).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Return the UTC minute of the hour."""
    return (F.pmod(F.unix_seconds(ts), F.lit(HOUR)) / MINUTE).cast("int")
