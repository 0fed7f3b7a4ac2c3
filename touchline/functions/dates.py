"""Column functions for kick-off timestamp parsing, UTC truncation and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    lit,
    month,
    overlay,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_micros,
    translate,
    unix_micros,
    when,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?"
_OFFSET = r"Z|[+-]\d\d(?::?\d\d)?"
_END_OF_DAY = r"T24:00:00(?:\.0+)?(?=[Z+-])"
_ISO_8601 = rf"\A({_DATE})(?:[T ]({_TIME})({_OFFSET})?)?\z"
_ISO_8601_COMPLETE = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:{_OFFSET})\z"


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def to_utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_floor(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its UTC hour or day, as given by `interval_micros`."""
    return timestamp_micros(
        floor_div(unix_micros(timestamp), interval_micros) * interval_micros
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a YYYY-MM-DD date with an optional ISO 8601 time and offset, returning null for invalid input.

    The time defaults to midnight and the offset to UTC. A plain cast would use the session time zone instead,
    and would accept partial values such as '2024' or '19:30'. A space may replace the T, as RFC 3339 allows. 24:00 is
    parsed as the end of the day, and a leap second rolls over to the next second.
    """
    date, time, offset = (regexp_extract(text, _ISO_8601, group) for group in (1, 2, 3))
    padded_time = overlay(lit("00:00:00"), translate(time, ",", "."), 1)
    normalized = concat(
        date, lit("T"), padded_time, when(offset == "", "Z").otherwise(offset)
    )
    clamped = regexp_replace(
        regexp_replace(normalized, _END_OF_DAY, "T23:59:59"), ":59:60", ":59:59"
    )
    rollover = when(text.rlike(r"[T ]24|:59:60"), MICROS_PER_SECOND).otherwise(0)
    fallback = timestamp_micros(
        unix_micros(when(date != "", clamped).try_cast("timestamp")) + rollover
    )
    return coalesce(
        when(text.rlike(_ISO_8601_COMPLETE), text).try_cast("timestamp"), fallback
    )


def parse_local_date(text: Column, timestamp: Column) -> Column:
    """Extract the local date from an ISO 8601 string, ignoring its offset. Return null if `timestamp` is null."""
    return when(
        timestamp.isNotNull(), substring(text, 1, len("YYYY-MM-DD")).try_cast("date")
    )


def date_key(date: Column | str) -> Column:
    """Convert a date to an integer key in YYYYMMDD format."""
    return year(date).cast("bigint") * 10000 + month(date) * 100 + dayofmonth(date)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return the day, month, year and day of week (1 = Sunday, 7 = Saturday) as columns."""
    return {
        "day": dayofmonth(date),
        "month": month(date),
        "year": year(date),
        "day_of_week": dayofweek(date),
    }
