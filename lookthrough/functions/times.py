"""UTC date and time expressions, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(micros: Column, duration: int) -> Column:
    """Bucket epoch ``micros`` into periods of ``duration`` microseconds by exact floor division."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(duration)), F.lit(duration)
    )


def utc_date(timestamp: Column | str) -> Column:
    days = period_number(F.unix_micros(timestamp), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(day) * F.lit(MICROS_PER_DAY))
