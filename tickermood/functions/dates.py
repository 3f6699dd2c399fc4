"""Time-zone-safe date arithmetic.

Every result here is independent of ``spark.sql.session.timeZone``: dates are
derived from epoch counts, never from the session's wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_DAY = 86_400_000_000
SECONDS_PER_DAY = 86_400


def _floor_div(value: Column, divisor: int) -> Column:
    return ((value - F.pmod(value, F.lit(divisor))) / F.lit(divisor)).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def zone_date(ts: Column, tz: Column) -> Column:
    """Calendar date of an instant in the IANA zone ``tz`` (a column or literal)."""
    return utc_date(F.from_utc_timestamp(ts, tz))


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds as a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def midnight_epoch_seconds(day) -> int:
    """Epoch seconds of midnight UTC of a ``datetime.date``."""
    import datetime as _dt

    return int((_dt.datetime(day.year, day.month, day.day) - _dt.datetime(1970, 1, 1)).total_seconds())
