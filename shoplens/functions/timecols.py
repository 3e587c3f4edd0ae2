"""Durations and epoch-time column arithmetic.

Event times arrive as epoch integers (seconds, or milliseconds for the
marketing feed).  Windows are computed on those integers with ``pmod`` so
they stay inside whole-stage code generation and are epoch-aligned in UTC
regardless of the session time zone; only the final output is converted to
a ``TIMESTAMP``.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001,
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "m": 60, "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "d": 86400, "day": 86400, "days": 86400,
    "w": 604800, "week": 604800, "weeks": 604800,
}


def duration_seconds(value) -> float:
    """Return a duration in seconds from ``"5 minutes"``, ``"1 hour"``,
    a number of seconds, or a ``timedelta``."""
    if isinstance(value, _dt.timedelta):
        return value.total_seconds()
    if isinstance(value, (int, float)):
        return float(value)
    text = str(value).strip().lower()
    match = re.fullmatch(r"([+-]?\d+(?:\.\d+)?)\s*([a-z]+)", text)
    if not match or match.group(2) not in _UNITS:
        raise ValueError(f"cannot parse duration {value!r}")
    return float(match.group(1)) * _UNITS[match.group(2)]


def unit_factor(time_unit: str) -> int:
    """Ticks per second of an epoch column: 1 for ``"s"``, 1000 for ``"ms"``."""
    if time_unit == "s":
        return 1
    if time_unit == "ms":
        return 1000
    raise ValueError(f"time_unit must be 's' or 'ms', not {time_unit!r}")


def ticks(value, time_unit: str = "s") -> int:
    """A duration expressed as a whole number of ticks of ``time_unit``."""
    raw = duration_seconds(value) * unit_factor(time_unit)
    whole = int(round(raw))
    if abs(raw - whole) > 1e-9 or whole == 0 and raw != 0:
        raise ValueError(f"duration {value!r} is not a whole number of {time_unit}")
    return whole


def floor_to(col: Column | str, width: int) -> Column:
    """Largest multiple of ``width`` at or below ``col`` (epoch-aligned)."""
    c = F.col(col) if isinstance(col, str) else col
    return c - F.pmod(c, F.lit(width))


def to_timestamp_col(col: Column | str, time_unit: str = "s") -> Column:
    """Epoch integer (seconds or milliseconds) to a ``TIMESTAMP`` instant."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_seconds(c) if time_unit == "s" else F.timestamp_millis(c)


def epoch_day(col: Column | str, time_unit: str = "s") -> Column:
    """UTC calendar date of an epoch integer, independent of the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    per_day = 86400 * unit_factor(time_unit)
    return F.date_from_unix_date(((c - F.pmod(c, F.lit(per_day))) / per_day).cast("int"))


def utc_text(col: Column | str, time_unit: str = "s") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch integer in UTC, computed from
    the integer itself so the session time zone does not matter."""
    c = F.col(col) if isinstance(col, str) else col
    secs = c if time_unit == "s" else F.floor(c / 1000)
    sod = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(epoch_day(secs), "yyyy-MM-dd"),
        (sod / 3600).cast("int"),
        (F.pmod(sod, F.lit(3600)) / 60).cast("int"),
        F.pmod(sod, F.lit(60)).cast("int"),
    )
