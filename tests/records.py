"""Building small record frames for tests."""

from __future__ import annotations

import datetime as dt

BASE = dt.datetime(2024, 1, 1)
SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"


def at(seconds: float) -> dt.datetime:
    """A timestamp ``seconds`` after 2024-01-01 00:00:00 UTC."""
    return BASE + dt.timedelta(seconds=seconds)


def records(spark, rows, topic: str = "t"):
    """Rows of (key, value[, t_seconds[, partition[, offset]]]) as a record frame.

    Missing offsets count up in list order; missing times are the row index.
    """
    out = []
    for i, r in enumerate(rows):
        key, value = r[0], r[1]
        t = r[2] if len(r) > 2 else i
        part = r[3] if len(r) > 3 else 0
        off = r[4] if len(r) > 4 else i
        out.append((key, value, topic, part, off, at(t)))
    return spark.createDataFrame(out, SCHEMA)
