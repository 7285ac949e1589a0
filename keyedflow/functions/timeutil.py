"""Time arithmetic that does not depend on the session time zone.

Timestamps in the tables are instants; all calendar values the jobs report (days, hours,
minutes, formatted text) are taken in UTC.  Working from epoch microseconds keeps the result
the same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
NANOS_PER_MILLI = 1_000_000



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(value: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact for 64-bit values."""
    return F.call_function("div", _col(value), F.lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for 64-bit values."""
    v = _col(value)
    return trunc_div(v - F.pmod(v, F.lit(divisor)), divisor)


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def floor_timestamp(ts: Column | str, unit_micros: int) -> Column:
    """Start of the UTC-aligned interval of ``unit_micros`` holding the instant."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit_micros)))


def epoch_nanos(ts: Column | str) -> Column:
    """Instant as nanoseconds since 1970-01-01 UTC (a multiple of 1,000)."""
    return F.unix_micros(_col(ts)) * F.lit(1000)


def nanos_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds to a timestamp, dropping sub-microsecond digits toward -infinity."""
    return F.timestamp_micros(floor_div(ns, 1000))


def elapsed_ms(end_ns: Column | str, start_ns: Column | str) -> Column:
    """Milliseconds from ``start_ns`` to ``end_ns``, truncated toward zero; negatives kept."""
    return trunc_div(_col(end_ns) - _col(start_ns), NANOS_PER_MILLI)


def format_timestamp(ts: Column | str, pattern: str = "yyyy/MM/dd HH:mm:ss") -> Column:
    """Format an instant as UTC text; fields finer than the pattern are dropped, not rounded."""
    return F.date_format(utc_wall_clock(ts), pattern)
