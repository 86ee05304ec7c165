"""Timestamp parsing and calendar arithmetic on zone-less timestamps.

All values are ``timestamp_ntz``: no session time zone or daylight-saving
shift is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text layouts: "yyyy-MM-dd HH:mm:ss" or a bare "yyyy-MM-dd".
# \z (not $) so a trailing line break does not sneak through.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col: Column | str) -> Column:
    """Text to ``timestamp_ntz``; anything not a real calendar time is NULL.

    The layout is checked first, then ``try_cast`` rejects impossible values
    such as Feb 30 or ``0000-00-00 00:00:00`` without raising under ANSI mode.
    Values that are already timestamps pass through unchanged.
    """
    col = _c(col)
    text = col.cast("string")
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, floored (-1 hour gives -1)."""
    micros = elapsed_micros(start, end)
    # floor division on longs: exact for any range of timestamps
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def elapsed_hours(start: Column | str, end: Column | str) -> Column:
    """Hours from start to end as a double, fractions kept, sign kept."""
    return (elapsed_micros(start, end) / F.lit(float(MICROS_PER_HOUR))).cast("double")


def is_late(actual: Column | str, due: Column | str) -> Column:
    """True when actual is strictly after due; false when either is NULL."""
    return F.coalesce(_c(actual) > _c(due), F.lit(False))


def year_month(date: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp; NULL stays NULL."""
    return F.date_format(_c(date), "yyyy-MM")


def day_name(date: Column | str) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(_c(date), "EEEE")


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Year, month, day, year_month, day_name and quarter of a date."""
    d = _c(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "year_month": year_month(d),
        "day_name": day_name(d),
        "quarter": F.quarter(d),
    }


def months_between_calendar(start_month: Column, end_month: Column) -> Column:
    """Calendar months from one ``yyyy-MM`` to another (0 for the same month)."""
    s = F.to_date(F.concat(start_month, F.lit("-01")))
    e = F.to_date(F.concat(end_month, F.lit("-01")))
    return ((F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))).cast("int")
