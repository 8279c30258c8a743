"""Calendar arithmetic on date and zone-free timestamp columns.

Buckets below a day are computed with microsecond arithmetic on
``timestamp_ntz`` values, which never consults the session time zone.  Day,
week, month and year buckets use date arithmetic.  The default bucket origin
is 1900-01-01; weeks that start on Sunday use the Sunday 1900-01-07.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ORIGIN = "1900-01-01"
SUNDAY_ORIGIN = "1900-01-07"

_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_origin(origin: str = DEFAULT_ORIGIN) -> Column:
    return F.lit(origin).cast("timestamp_ntz")


def micros_since(ts: Column | str, origin: str = DEFAULT_ORIGIN) -> Column:
    """Microseconds from the origin to a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_origin(origin), _col(ts))


def floor_ntz(ts: Column | str, unit: str, n: int = 1, origin: str = DEFAULT_ORIGIN) -> Column:
    """Start of the fixed-width bucket (n units from ``origin``) holding a zone-free timestamp.

    Keeps the ``timestamp_ntz`` type and never shifts by the session zone.
    """
    unit = unit.lower()
    if unit not in _MICROS:
        raise ValueError(f"unknown fixed unit {unit!r}")
    if n <= 0:
        raise ValueError("bucket width must be positive")
    width = _MICROS[unit] * n
    x = _col(ts)
    return F.timestamp_add("MICROSECOND", -F.pmod(micros_since(x, origin), F.lit(width)), x)


def month_start(d: Column | str) -> Column:
    """First day of the month holding a date or timestamp, as a date."""
    return F.trunc(_col(d).cast("date"), "month")


def floor_month_ntz(ts: Column | str) -> Column:
    """Midnight of the first day of the month, as ``timestamp_ntz``."""
    return month_start(ts).cast("timestamp_ntz")


def date_bucket_months(d: Column | str, n: int, origin: str = DEFAULT_ORIGIN) -> Column:
    """Start of the n-month bucket (counted from ``origin``) holding a date."""
    if n <= 0:
        raise ValueError("bucket width must be positive")
    x = _col(d).cast("date")
    o = F.lit(origin).cast("date")
    m = (F.year(x) - F.year(o)) * 12 + F.month(x) - F.month(o)
    start = F.add_months(o, (m - F.pmod(m, F.lit(n))).cast("int"))
    return F.when(start > x, F.add_months(start, -n)).otherwise(start)


def date_bucket_days(d: Column | str, n: int, origin: str = DEFAULT_ORIGIN) -> Column:
    """Start of the n-day bucket counted from ``origin`` holding a date."""
    if n <= 0:
        raise ValueError("bucket width must be positive")
    x = _col(d).cast("date")
    return F.date_sub(x, F.pmod(F.datediff(x, F.lit(origin).cast("date")), F.lit(n)).cast("int"))


def sunday_week_start(d: Column | str) -> Column:
    """The Sunday on or before a date (weeks aligned to 1900-01-07)."""
    return date_bucket_days(d, 7, SUNDAY_ORIGIN)


def sunday_week_index(d: Column | str) -> Column:
    """Number of whole Sunday weeks from 1900-01-07, rounded down."""
    return F.floor(F.datediff(_col(d).cast("date"), F.lit(SUNDAY_ORIGIN).cast("date")) / 7).cast("long")


def sunday_weeks_between(a: Column | str, b: Column | str) -> Column:
    """Sunday week starts crossed going from date ``a`` to date ``b``."""
    return (sunday_week_index(b) - sunday_week_index(a)).cast("int")


def boundaries_crossed(unit: str, a: Column | str, b: Column | str) -> Column:
    """Unit boundaries crossed from ``a`` to ``b`` (00:59 to 01:01 is one hour)."""
    unit = unit.lower()
    width = _MICROS[unit]
    a_ntz = _col(a).cast("timestamp_ntz")
    b_ntz = _col(b).cast("timestamp_ntz")
    return (
        F.floor(micros_since(b_ntz) / F.lit(width)) - F.floor(micros_since(a_ntz) / F.lit(width))
    ).cast("long")


def add_units(ts: Column | str, unit: str, n: int) -> Column:
    """Add n units to a date or zone-free timestamp, keeping its type."""
    unit = unit.lower()
    x = _col(ts)
    if unit == "day":
        return F.date_add(x, n)
    if unit == "week":
        return F.date_add(x, 7 * n)
    if unit == "month":
        return F.add_months(x, n)
    return F.timestamp_add(unit.upper(), F.lit(n), x)


def compact_date(d: Column | str) -> Column:
    """Date as eight digits ``yyyyMMdd``."""
    return F.date_format(_col(d), "yyyyMMdd")


def utc_clock(instant: Column) -> Column:
    """Date and time that a clock in UTC shows at an instant, also where the local hour repeats."""
    seconds = (F.unix_micros(instant).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
