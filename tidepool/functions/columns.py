"""Column expressions: field access on split lines, IPv4 numbers, time differences.

Everything here compiles to JVM-side Catalyst expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four dotted groups of one to three decimal digits.
_IPV4_SHAPE = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def field(parts: Column, i: int) -> Column:
    """Element ``i`` (from 0) of an array, null when the array is shorter (ANSI-safe)."""
    return F.get(parts, i)


def ipv4_valid(ip: Column, radix: int = 256) -> Column:
    """True when ``ip`` is four dot-separated decimal octets, each below ``radix``."""
    ok = ip.rlike(_IPV4_SHAPE)
    for g in range(1, 5):
        ok = ok & (F.regexp_extract(ip, _IPV4_SHAPE, g).cast("int") < radix)
    return F.coalesce(ok, F.lit(False))


def ipv4_number(ip: Column, radix: int = 256) -> Column:
    """``a*radix^3 + b*radix^2 + c*radix + d`` for a valid address, else null."""
    total = F.lit(0).cast("long")
    for g in range(1, 5):
        octet = F.regexp_extract(ip, _IPV4_SHAPE, g).cast("long")
        total = total * F.lit(radix) + octet
    return F.when(ipv4_valid(ip, radix), total)


def micros_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in minutes, fractions kept."""
    return micros_between(later, earlier) / F.lit(60_000_000.0)


def strip_blanks(s: Column) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(s, r"^[ \t]+|[ \t]+\z", "")


def utc_day_start(day: _dt.date) -> Column:
    """Timestamp literal of a UTC midnight, for range filters that reach the Parquet scan."""
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))
