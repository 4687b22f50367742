"""Date and time arithmetic in exchange local time, independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.numbers import as_column

FRIDAY = 4
SECONDS_PER_DAY = 86_400
YEAR = timedelta(days=365)


def time_literal(moment: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``None`` becomes null, so comparisons with it are never true."""
    return F.lit(moment and moment.isoformat()).cast("timestamp_ntz")


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def day_number(timestamp: Column | str) -> Column:
    """Return the date of a timestamp as days since the Unix epoch."""
    return F.unix_date(date_of(timestamp))


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to midnight."""
    return date_of(timestamp).cast("timestamp_ntz")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to a multiple of ``interval`` from midnight. The interval must be whole seconds."""
    second_of_day = (as_column(timestamp) - start_of_day(timestamp)).cast("long")
    return start_of_day(timestamp) + F.lit(interval) * F.floor(
        second_of_day / interval.total_seconds()
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of full 24-hour days from ``start`` to a later ``end``."""
    return F.floor((as_column(end) - as_column(start)).cast("long") / SECONDS_PER_DAY)


def is_weekday(day: Column | str) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(day) <= FRIDAY


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a ``yyyyMM`` integer, e.g. 202506."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_hour(timestamp: Column | str) -> Column:
    """Return the hour as a ``yyyyMMddHH`` integer, e.g. 2025062409."""
    return (
        year_month(timestamp).cast("bigint") * 100 + F.day(timestamp)
    ) * 100 + F.hour(timestamp)


def trading_date_after(timestamp: Column | str, days: Column | int) -> Column:
    """Return the ``days``-th weekday strictly after ``timestamp``. Holidays are not taken into account."""
    weekday = F.weekday(timestamp)
    start_weekday = F.least(weekday, F.lit(FRIDAY))
    weekends = F.floor((start_weekday + days) / 5)
    return F.date_add(
        date_of(timestamp), (start_weekday - weekday + days + 2 * weekends).cast("int")
    )


def trading_time_after(timestamp: Column | str, days: Column | int) -> Column:
    """Like :func:`trading_date_after`, but preserve the time of day."""
    return start_of_day(trading_date_after(timestamp, days)) + (
        as_column(timestamp) - start_of_day(timestamp)
    )
