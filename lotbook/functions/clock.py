"""Date and time helpers that are independent of the session and system time zones."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    expr,
    hour,
    lit,
    minute,
    sequence,
    timestamp_add,
    to_date,
    trunc,
    unix_micros,
    when,
)

_EPOCH = date(1970, 1, 1)


def first_of_year(day: date) -> date:
    """Return the first day of the year containing ``day``."""
    return date(day.year, 1, 1)


def first_of_quarter(day: date) -> date:
    """Return the first day of the quarter containing ``day``."""
    return date(day.year, day.month - (day.month - 1) % 3, 1)


def midnight(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day).cast("timestamp_ntz")


def is_on_or_before(time_col: str, end_date: date) -> Column:
    """Check whether ``time_col`` is on or before ``end_date``. Supports predicate pushdown."""
    return col(time_col) < midnight(end_date + timedelta(days=1))


def within(time_col: str, start_date: date, end_date: date) -> Column:
    """Check whether ``time_col`` is between two dates, inclusive."""
    return (col(time_col) >= midnight(start_date)) & is_on_or_before(time_col, end_date)


def period_start(time_col: Column | str, grain: str) -> Column:
    """Truncate ``time_col`` to the first day of its ``week``, ``month``, ``quarter`` or ``year``."""
    return trunc(to_date(time_col), grain)


def calendar_days(start: Column, end: Column) -> Column:
    """Return all dates from ``start`` through ``end``, or null if the range is empty."""
    return when(start <= end, sequence(start, end))


def calendar_months(start: Column, end: Column) -> Column:
    """Return month starts from ``start`` (a month start) through ``end``, or null if none."""
    return when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))


def to_utc_wall_time(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), midnight(_EPOCH))


def local_time(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to local time in ``time_zone``."""
    utc = timestamp_add("SECOND", epoch_seconds, midnight(_EPOCH))
    return convert_timezone(lit("UTC"), lit(time_zone), utc)


def epoch_to_day(epoch_seconds: Column, time_zone: str) -> Column:
    """Convert epoch seconds to midnight of the local date in ``time_zone``."""
    return to_date(local_time(epoch_seconds, time_zone)).cast("timestamp_ntz")


def to_hhmm(time_col: Column | str) -> Column:
    """Encode a time as an HHMM integer, e.g. 09:30 as 930."""
    return hour(time_col) * 100 + minute(time_col)


def to_legacy_hhhh(hhmm: Column) -> Column:
    """Convert HHMM to the security master's legacy encoding, e.g. 2230 to 2222."""
    return (hhmm / 100).cast("int") * 101


def is_in_session(hhmm: Column, start: Column, end: Column) -> Column:
    """Check whether an HHMM time is in ``[start, end)``, which may wrap past midnight."""
    return when(start <= end, (hhmm >= start) & (hhmm < end)).otherwise(
        (hhmm >= start) | (hhmm < end)
    )
