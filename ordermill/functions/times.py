"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# Components of the accepted ISO 8601 formats, plus the format of nearly all exported timestamps.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_UTC_OFFSET_PATTERN = r" ?(?:Z|[+-]\d\d(?::?\d\d)?)"
_STANDARD_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_time(column: str) -> Column:
    """Parse a string column as a timestamp; null unless it is a valid ISO 8601 date or datetime.

    A plain cast would also accept fragments such as ``2017`` or ``10:00``, and would interpret
    values without an offset in the session time zone. The standard format takes a fast path that
    skips time zone conversion, which would cost several times as much as the cast.
    """
    quoted_col = f"`{column}`"
    timestamp_ntz = f"try_cast({quoted_col} AS timestamp_ntz)"
    with_seconds = rf"regexp_replace(trim({quoted_col}), r'^.{{16}}(?!:)', '$0:00')"
    return expr(rf"""CASE
        WHEN {quoted_col} RLIKE r'^{_STANDARD_TIMESTAMP_PATTERN}\z'
            THEN timestamp_seconds(to_unix_timestamp({timestamp_ntz}))
        WHEN {quoted_col} RLIKE r'^ *{_DATE_PATTERN}(?:{_TIME_PATTERN})? *\z'
            THEN try_cast(string({timestamp_ntz}) || 'Z' AS timestamp_ltz)
        WHEN {quoted_col} RLIKE r'^ *{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN} *\z'
            THEN try_cast({with_seconds} AS timestamp_ltz)
        END""")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: str) -> Column:
    """Return the timestamp for midnight UTC at the start of a ``yyyy-MM-dd`` date."""
    return lit(f"{day} 00:00:00Z").cast("timestamp")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def period_start(day: Column, grain: str) -> Column:
    """Truncate a date to the start of its ``day``, ``month``, ``quarter`` or ``year``."""
    if grain not in ("day", "month", "quarter", "year"):
        raise ValueError(f"unknown grain {grain!r}")
    return day if grain == "day" else trunc(day, grain)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND
