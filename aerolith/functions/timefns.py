"""Instants, UTC buckets and local calendar parts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Warsaw"


def instant(value) -> Column:
    """A timestamp literal; strings and naive datetimes are read as UTC."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.to_utc_timestamp(F.to_timestamp(F.lit(str(value))), "UTC")


def local_time(ts: Column | str, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz``, for calendar fields only (order and join in UTC).

    Calendar functions read it in the session zone, which jobs set to UTC.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.from_utc_timestamp(c, tz)


def hour_start(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("hour", c)


def weekday(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def reading_order() -> Column:
    """Order of readings by time, then ``seq``, as one number.

    An aggregate over a number can hash its groups; ordered by a struct it would sort the whole input first.
    """
    return F.unix_micros("measured_at").cast("decimal(17,0)") * F.lit(Decimal(10**19)) + F.col("seq")
