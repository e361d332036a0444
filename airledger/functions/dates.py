"""Calendar arithmetic that does not depend on the session's time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_format,
    date_from_unix_date,
    day,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

UNDATED_PERIOD = 0
# A minute in microseconds.
MICROS_PER_MINUTE = 60_000_000


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def time_slot(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, width_micros), width_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_slot(timestamp, timedelta(days=1)).cast("int"))


def month_index(date: Column | str) -> Column:
    """Return a month index that is consecutive across year boundaries."""
    return F.year(date) * 12 + F.month(date)


def period(year: Column | str, month: Column | str) -> Column:
    """Encode a year and month as the integer ``yyyymm``, or ``UNDATED_PERIOD`` if either is null."""
    year, month = (
        col(part) if isinstance(part, str) else part for part in (year, month)
    )
    return coalesce(year * 100 + month, lit(UNDATED_PERIOD))


def month_period(date: Column | str) -> Column:
    """Return the ``period`` containing ``date``."""
    return period(F.year(date), F.month(date))


def day_period(date: Column | str) -> Column:
    """Encode a date as the integer ``yyyymmdd``, preserving nulls."""
    return (F.year(date) * 100 + F.month(date)) * 100 + day(date)


def slot_to_period(slot: Column, width: timedelta) -> Column:
    """Return the ``period`` in which a ``time_slot`` begins."""
    return month_period(utc_day(timestamp_micros(slot * to_micros(width))))


def month_label(date: Column | str) -> Column:
    """Format ``date`` as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def periods_between(start: int, end: int) -> list[int]:
    """List the ``yyyymm`` periods from ``start`` to ``end``, inclusive."""
    years = range(start // 100, end // 100 + 1)
    months = (year * 100 + month for year in years for month in range(1, 13))
    return [month for month in months if start <= month <= end]


def add_minutes_as_micros(timestamp: Column | str, minutes: Column) -> Column:
    """Add whole minutes to a timestamp and return microseconds since the Unix epoch."""
    return unix_micros(timestamp) + minutes.cast("long") * MICROS_PER_MINUTE
