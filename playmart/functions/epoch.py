"""Date and time functions for epoch milliseconds.

All functions use integer and date arithmetic, so results are independent of the host and Spark
session time zones. Timestamps outside the date range return null instead of failing the job.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    from_utc_timestamp,
    left,
    length,
    lit,
    lpad,
    month,
    pmod,
    timestamp_micros,
    trunc,
    try_multiply,
    unix_millis,
    weekofyear,
    year,
)

from playmart.functions.values import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def midnight_ms(day: date) -> int:
    """Return midnight UTC on the given date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def floor_div(number: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for any 64-bit value."""
    number = as_column(number)
    return call_function("div", number, lit(divisor)) - (number % divisor < 0).cast(
        "int"
    )


def truncate_to_period(ms: ColumnOrName, unit_ms: int) -> Column:
    """Round a timestamp down to the start of its hour, day or other fixed-length period."""
    return floor_div(ms, unit_ms) * unit_ms


def truncate_to_second(ms: ColumnOrName) -> Column:
    """Truncate fractional seconds toward zero and return epoch milliseconds."""
    ms = as_column(ms)
    return ms - ms % SECOND_MS


def epoch_day(ms: ColumnOrName) -> Column:
    """Return the number of days since 1970-01-01."""
    return floor_div(ms, DAY_MS)


def day_to_date(day: ColumnOrName) -> Column:
    """Convert an `epoch_day` to a date."""
    return date_from_unix_date(as_column(day).try_cast("int"))


def utc_date(ms: ColumnOrName) -> Column:
    """Return the UTC date."""
    return day_to_date(epoch_day(ms))


def utc_year(ms: ColumnOrName) -> Column:
    """Return the UTC calendar year, which can differ from the ISO week year around New Year."""
    return year(utc_date(ms))


def utc_month(ms: ColumnOrName) -> Column:
    """Return the UTC month (1 to 12)."""
    return month(utc_date(ms))


def utc_weekday(ms: ColumnOrName) -> Column:
    """Return the UTC day of the week (1 = Sunday, 7 = Saturday)."""
    return dayofweek(utc_date(ms))


def utc_hour(ms: ColumnOrName) -> Column:
    """Return the UTC hour (0 to 23)."""
    return _clock_field(ms, HOUR_MS, DAY_MS)


def week_start(ms: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_date(ms), "week")


def month_text(ms: ColumnOrName) -> Column:
    """Format the UTC month as a string such as `2021-01`."""
    date_str = utc_date(ms).cast("string")
    return left(date_str, length(date_str) - len("-01"))


def format_timestamp(ms: ColumnOrName) -> Column:
    """The UTC time in the form `2021-01-01 00:00:00`."""
    hour, minute, second = (
        lpad(_clock_field(ms, unit, cycle).cast("string"), 2, "0")
        for unit, cycle in (
            (HOUR_MS, DAY_MS),
            (MINUTE_MS, HOUR_MS),
            (SECOND_MS, MINUTE_MS),
        )
    )
    date_str = utc_date(ms).cast("string")
    return concat(date_str, lit(" "), hour, lit(":"), minute, lit(":"), second)


def calendar_parts(ms: ColumnOrName) -> dict[str, Column]:
    """Return the time dimension's attribute columns, keyed by name and in schema order."""
    day = utc_date(ms)
    return {
        "timestamp": format_timestamp(ms),
        "hour": utc_hour(ms),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": dayofweek(day),
    }


def event_time(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a Spark timestamp, preserving millisecond precision."""
    return timestamp_micros(try_multiply(as_column(ms), lit(1_000)))


def to_local_ms(ms: ColumnOrName, zone: str) -> Column:
    """Shift a timestamp so that this module's UTC functions return local time in `zone`."""
    return unix_millis(from_utc_timestamp(event_time(ms), zone))


def _clock_field(ms: ColumnOrName, unit_ms: int, cycle_ms: int) -> Column:
    return (pmod(as_column(ms), lit(cycle_ms)) / unit_ms).cast("int")
