"""Date and time arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Values are never converted to timezone-aware timestamps, so results do not depend on the session
time zone or daylight saving time.
"""

import calendar
from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    hour,
    lit,
    make_dt_interval,
    make_ym_interval,
    trunc,
)

EPOCH = datetime(1970, 1, 1)
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of the given day."""
    return datetime.combine(day, time.min)


def shift_months(start: datetime, months: int) -> datetime:
    """Shift by calendar months, clamping to the last day of a shorter month."""
    year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month_index + 1)[1]
    return start.replace(year=year, month=month_index + 1, day=min(start.day, last_day))


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal; `F.lit` would apply the system time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"Expected a UTC time without zone, got {value}")
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def between(column: str | Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the inclusive range [start, end]."""
    return _to_column(column).between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))


def in_time_range(column: str | Column, start: datetime, end: datetime) -> Column:
    """Check whether a timestamp is in the half-open range [start, end)."""
    return (_to_column(column) >= timestamp_ntz_lit(start)) & (
        _to_column(column) < timestamp_ntz_lit(end)
    )


def in_year(column: str | Column, year: int) -> Column:
    """Check whether a timestamp is in `year`, using a range to allow predicate pushdown."""
    return in_time_range(column, datetime(year, 1, 1), datetime(year + 1, 1, 1))


def day_of(column: str | Column) -> Column:
    """Cast a timestamp to a date."""
    return _to_column(column).cast("date")


def week_start(column: str | Column) -> Column:
    """Return the Monday of a timestamp's week as a date."""
    return trunc(day_of(column), "week")


def month_start(column: str | Column) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return trunc(day_of(column), "month")


def hour_start(column: str | Column) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(column).cast("timestamp_ntz") + make_dt_interval(hours=hour(column))


def plus_months(column: str | Column, months: int) -> Column:
    """Add calendar months, preserving the time of day that `F.add_months` would drop."""
    return _to_column(column) + make_ym_interval(months=lit(months))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return _interval_diff("SECOND", start, end)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Return the fractional number of days from `start` to `end`."""
    return _interval_diff("MICROSECOND", start, end) / MICROS_PER_DAY


def epoch_micros(column: str | Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return _interval_diff("MICROSECOND", timestamp_ntz_lit(EPOCH), column)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return timestamp_ntz_lit(EPOCH) + expr("INTERVAL 1 SECOND") * seconds


def _interval_diff(unit: str, start: str | Column, end: str | Column) -> Column:
    return call_function(
        "div", _to_column(end) - _to_column(start), expr(f"INTERVAL 1 {unit}")
    )


def _to_column(column: str | Column) -> Column:
    return col(column) if isinstance(column, str) else column
