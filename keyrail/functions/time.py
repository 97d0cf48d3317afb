"""Event-time arithmetic in whole microseconds (the precision of TIMESTAMP)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(c) -> Column:
    """Microseconds since the epoch of a TIMESTAMP column."""
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def window_start_micros(ts_micros: Column, size_micros: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    return ts_micros - F.pmod(ts_micros, F.lit(size_micros))


def parse_duration_micros(duration) -> int:
    """Microseconds of a duration given as seconds (number) or a timedelta."""
    if hasattr(duration, "total_seconds"):
        return round(duration.total_seconds() * 1_000_000)
    return round(float(duration) * 1_000_000)


UNIT_MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def utc_unit(c, unit: str) -> Column:
    """Start of the UTC minute, hour or day of a TIMESTAMP, whatever the session's time zone."""
    return F.timestamp_micros(window_start_micros(epoch_micros(c), UNIT_MICROS[unit]))
