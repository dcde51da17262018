"""Date and time expressions. Timestamps are wall-clock times, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches an ISO-8601 date with an optional time (with or without colons) and an optional UTC offset.
# Capture groups: date, hour, separator, minute, second, fractional second.
_TZ_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"
_TIME_PATTERN = (
    rf"[T ](\d\d)(?:(:?)(\d\d)(?:\3(\d\d)(?:[.,](\d+))?)?)?{_TZ_OFFSET_PATTERN}?"
)
_ISO_TIMESTAMP_PATTERN = rf"\A((?!0000)\d{{4}}-\d\d-\d\d)(?:{_TIME_PATTERN})?\z"
# Fast path: the common format, with colons and seconds, can be cast directly once the offset is stripped.
_FULL_TIMESTAMP_PATTERN = (
    rf"\A((?!0000)\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?){_TZ_OFFSET_PATTERN}?\z"
)


def parse_wall_clock(text: Column | str) -> Column:
    """Parse an ISO-8601 string as ``timestamp_ntz``, ignoring any UTC offset. Return null for invalid input."""
    normalized = F.regexp_replace(
        text, rf"{_ISO_TIMESTAMP_PATTERN}|(?s:.+)", "$1 $2:$4:$5.$6"
    )
    # Default missing time components to zero.
    zero_filled = F.regexp_replace(normalized, r"[ :.](?!\d)", r"$0\0")
    full_timestamp = F.regexp_extract(text, _FULL_TIMESTAMP_PATTERN, 1)
    return F.coalesce(
        full_timestamp.try_cast("timestamp_ntz"), zero_filled.try_cast("timestamp_ntz")
    )


def date_key(date: Column | str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer, such as 20241230."""
    return F.year(date) * 10_000 + F.month(date) * 100 + F.dayofmonth(date)


def calendar_attributes(date: Column | str) -> dict[str, Column]:
    """Return the date parts and the English month and weekday names, keyed by column name."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "quarter": F.quarter(date),
        "month_name": F.date_format(date, "MMMM"),
        "day_of_week": F.date_format(date, "EEEE"),
    }


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def to_month_index(date: Column | str) -> Column:
    """Convert a date to a sequential calendar month index."""
    return F.year(date) * 12 + F.month(date) - 1


def to_day_index(timestamp: Column | str) -> Column:
    """Convert a date or timestamp to days since the Unix epoch."""
    return F.unix_date(F.to_date(timestamp))


def to_hour_index(timestamp: Column | str) -> Column:
    """Convert a timestamp to hours since the Unix epoch."""
    return to_day_index(timestamp) * 24 + F.hour(timestamp)


def to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to epoch microseconds, which avoids time zone conversion when passed through Python."""
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') DIV INTERVAL 1 MICROSECOND"
    )


def from_microseconds(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_microseconds``."""
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {micros_col} * INTERVAL 1 MICROSECOND")
