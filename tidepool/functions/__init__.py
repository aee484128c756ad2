"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from tidepool.functions.columns import (
    ipv4_number,
    ipv4_valid,
    micros_between,
    minutes_between,
    strip_blanks,
    utc_day_start,
    field,
)

__all__ = [
    "ipv4_number",
    "ipv4_valid",
    "micros_between",
    "minutes_between",
    "strip_blanks",
    "utc_day_start",
    "field",
]
