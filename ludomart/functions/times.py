"""Date and time utilities that operate in UTC regardless of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def parse_instant(value: str | datetime) -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime. Values without an offset are treated as UTC."""
    try:
        parsed = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    except ValueError:
        raise ValueError(f"not an ISO date or time: {value!r}") from None
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def parse_day(value: str | date) -> date:
    return value if isinstance(value, date) else date.fromisoformat(value)


def month_label(day: date) -> str:
    """Format a date as a year-month string, e.g. '2025-03'."""
    return f"{day.year:04d}-{day.month:02d}"


def timestamp_literal(value: str | datetime) -> Column:
    """Create a timestamp literal from an ISO string or datetime."""
    return F.lit(parse_instant(value))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(timestamp: Column | str, width_micros: int) -> Column:
    """Return the index of the timestamp's bucket, counting intervals of ``width_micros`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), width_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def year_month(day: Column | str) -> Column:
    """Format a date column as a year-month string, e.g. '2025-03'."""
    return F.date_format(day, "yyyy-MM")


def utc_month(timestamp: Column | str) -> Column:
    """Format a timestamp column as a UTC year-month string, e.g. '2025-03'."""
    return year_month(utc_date(timestamp))


def month_key(day: Column | str) -> Column:
    """Return the integer year-month key for a date, e.g. 202503."""
    return F.year(day) * 100 + F.month(day)


def month_index(day: Column | str) -> Column:
    """Return a sequential month index, so that subtracting two gives the difference in calendar months."""
    return F.year(day) * 12 + F.month(day)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    """Add microseconds to a timestamp. Unlike adding days, this is unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Return elapsed minutes rounded half up, or null if ``end`` is null or the result overflows an int."""
    return floor_div(micros_between(start, end) + MINUTE // 2, MINUTE).try_cast("int")
