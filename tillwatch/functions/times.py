"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_wall_time(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_instant(wall_time: Column) -> Column:
    """Convert a date or naive timestamp to a timezone-aware timestamp, interpreting it as UTC."""
    since_epoch = wall_time.cast("timestamp_ntz") - F.expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    )
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY))


def utc_month_end(timestamp: Column | str) -> Column:
    """Return the last day of the UTC month of `timestamp`, used as the month key in all reports."""
    return F.last_day(utc_date(timestamp))


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp at the start of `date` in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * SECONDS_PER_DAY)


def format_year_month(date: str) -> Column:
    """Format `date` as yyyy-MM."""
    return F.substring_index(F.col(date).cast("string"), "-", 2)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR
