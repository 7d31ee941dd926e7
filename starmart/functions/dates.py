"""Helpers for date keys, date parts and timestamps, independent of the session time zone and locale."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's `dayofweek` starts at 1 for Sunday.
SUNDAY, SATURDAY = 1, 7


def utc_now() -> datetime:
    """Return the current time in the format used for load times: naive UTC, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def date_literal(value: date | None) -> Column:
    """Return a date literal."""
    return F.lit(value and value.isoformat()).cast("date")


def time_literal(value: datetime | str) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(str(value)).cast("timestamp_ntz")


def format_timestamp(timestamp_col: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, for clients that cannot represent year 9999."""
    return F.substring_index(timestamp_col.cast("string"), ".", 1)


def month_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMM key."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return month_key(date_col) * 100 + F.dayofmonth(date_col)


def year_from_date_key(key: Column) -> Column:
    """Extract the year from a yyyyMMdd key."""
    return (key / 10000).cast("int")


def month_from_date_key(key: Column) -> Column:
    """Extract the yyyyMM month key from a yyyyMMdd key."""
    return (key / 100).cast("int")


def date_from_key(key: Column) -> Column:
    """Convert a yyyyMMdd key to a date."""
    return F.make_date(
        year_from_date_key(key), month_from_date_key(key) % 100, key % 100
    )


def week_of_year(date_col: Column | str) -> Column:
    """Return the week number (1 to 54), where week 1 contains 1 January and weeks start on Sunday.

    This differs from the ISO week returned by Spark's `weekofyear`.
    """
    days_since_first_sunday = (
        F.dayofyear(date_col) + F.dayofweek(F.trunc(date_col, "year")) - 2
    )
    return (days_since_first_sunday / 7).cast("int") + 1


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.dayofweek(date_col).isin(SATURDAY, SUNDAY)


def working_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the working days (Monday to Friday) from `start` (exclusive) to `end` (inclusive)."""
    return (_working_day_number(end) - _working_day_number(start)).cast("int")


def _working_day_number(date_col: Column | str) -> Column:
    weekday = F.weekday(date_col)
    whole_weeks = F.floor((F.unix_date(date_col) - weekday) / 7)
    return whole_weeks * 5 + F.least(weekday + 1, F.lit(5))
