"""Time expressions: epoch milliseconds, calendar parts and date keys.

All are built-in Spark expressions, so they stay inside whole-stage code
generation. Calendar parts follow the session time zone, which
:func:`quarry.session.prepare` pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_ms(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(F.col(c) if isinstance(c, str) else c)


def from_epoch_ms_whole_seconds(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second (``ts div 1000``)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.floor(col / F.lit(1000)))


def weekday_sunday0(ts: Column) -> Column:
    """Day of week numbered 0 for Sunday through 6 for Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def date_parts(ts: Column) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Sunday=0)."""
    return {
        "hour": F.hour(ts).cast("int"),
        "day": F.dayofmonth(ts).cast("int"),
        "week": F.weekofyear(ts).cast("int"),
        "month": F.month(ts).cast("int"),
        "year": F.year(ts).cast("int"),
        "weekday": weekday_sunday0(ts),
    }


def date_key(c: Column) -> Column:
    """A date or timestamp as the integer ``yyyymmdd``."""
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def is_weekend(c: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(c).isin(1, 7)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / 1_000_000)).otherwise(
        F.ceil(micros / 1_000_000)
    ).cast("bigint")
