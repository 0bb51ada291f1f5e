"""Packed trade times.

A packed time is ``HHMMSS`` followed by nine fraction digits, stored as an
integer, so the hour's leading zero disappears: ``93000123456789`` is
09:30:00.123456789.  Decoding is plain integer arithmetic on the JVM; the
fraction is truncated to microseconds, Spark's timestamp precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NANOS_PER_SECOND_FIELD = 10**9
MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours(t: Column | str) -> Column:
    return F.floor(_c(t) / F.lit(10**13)).cast("bigint")


def minutes(t: Column | str) -> Column:
    return F.pmod(F.floor(_c(t) / F.lit(10**11)), F.lit(100)).cast("bigint")


def seconds(t: Column | str) -> Column:
    return F.pmod(F.floor(_c(t) / F.lit(10**9)), F.lit(100)).cast("bigint")


def micros_fraction(t: Column | str) -> Column:
    return F.floor(F.pmod(_c(t), F.lit(_NANOS_PER_SECOND_FIELD)) / F.lit(1000)).cast("bigint")


def is_valid(t: Column | str) -> Column:
    """True for a non-negative packed time with HH < 24, MM < 60, SS < 60.

    Null in, null out; callers that need a definite answer coalesce.
    """
    t = _c(t)
    return (t >= 0) & (hours(t) < 24) & (minutes(t) < 60) & (seconds(t) < 60)


def micros_of_day(t: Column | str) -> Column:
    """Microseconds since midnight, or null when the packed time is invalid."""
    t = _c(t)
    total = (
        (hours(t) * 3600 + minutes(t) * 60 + seconds(t)) * F.lit(1_000_000)
        + micros_fraction(t)
    )
    return F.when(is_valid(t), total)


def clock(t: Column | str) -> Column:
    """``HH:MM:SS.ffffff``, or null when the packed time is invalid."""
    t = _c(t)
    text = F.format_string(
        "%02d:%02d:%02d.%06d", hours(t), minutes(t), seconds(t), micros_fraction(t)
    )
    return F.when(is_valid(t), text)


def timestamp_on(trade_date: Column | str, t: Column | str) -> Column:
    """The UTC instant of packed time ``t`` on ``trade_date``; null when invalid.

    Built from epoch microseconds so that the session time zone plays no part.
    """
    day_micros = F.unix_date(_c(trade_date)).cast("bigint") * F.lit(MICROS_PER_DAY)
    return F.timestamp_micros(day_micros + micros_of_day(t))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_c(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))
