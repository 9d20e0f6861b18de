"""UTC timestamp and calendar expressions. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_valid_epoch_ms(ms: Column | str) -> Column:
    """Check whether epoch milliseconds fall within the years 1 to 9999."""
    return _to_column(ms).between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def from_epoch_ms(ms: Column | str) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``. Assumes the input is in range."""
    return F.timestamp_add(
        "MILLISECOND", _to_column(ms), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def instant(ms: Column | str) -> Column:
    """Convert epoch milliseconds to ``timestamp_ntz``, or null outside the years 1 to 9999."""
    return F.when(is_valid_epoch_ms(ms), from_epoch_ms(ms))


def floor_ms(ms: Column | str, width_ms: int) -> Column:
    """Round ``ms`` down to a multiple of ``width_ms``, including for pre-epoch values."""
    return _to_column(ms) - F.pmod(_to_column(ms), F.lit(width_ms))


def utc_day(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1 to 9999."""
    days = F.floor(_to_column(ms) / DAY_MS).cast("int")
    return F.when(is_valid_epoch_ms(ms), F.date_from_unix_date(days))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole hours since the epoch."""
    return F.unix_date(F.to_date(timestamp)).cast("bigint") * 24 + F.hour(timestamp)


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch.

    Computed from the timestamp's fields because the built-in difference functions convert through
    the session time zone, which shifts timestamps that fall in a daylight saving gap.
    """
    minutes = epoch_hour(timestamp) * 60 + F.minute(timestamp)
    micros = F.date_part(F.lit("SECOND"), _to_column(timestamp)) * 1_000_000
    return minutes * 60_000_000 + micros.cast("bigint")


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(F.to_date(timestamp), "month")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(timestamp) - 1


def calendar_fields(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension columns, using the ISO week but the calendar year."""
    return {
        "hour": F.hour(timestamp),
        "day": F.dayofmonth(timestamp),
        "week": F.weekofyear(timestamp),
        "month": F.month(timestamp),
        "year": F.year(timestamp),
        "weekday": weekday(timestamp),
    }
