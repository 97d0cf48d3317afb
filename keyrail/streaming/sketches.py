"""Bounded-memory key statistics maintained by streaming queries.

* ``heavy_hitters_stream``: per topic, a Misra-Gries summary of at most
  ``ceil(1 / eps)`` counters and the record total live in the state store;
  each micro-batch is folded in and the keys holding at least
  ``(phi - eps)`` of the topic so far are emitted (update mode).
* ``distinct_keys_stream``: HyperLogLog++ sketches per topic and hour in a
  watermarked streaming aggregation; an hour's state is dropped once the
  watermark passes it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyrail.operators.sketches import _shrink

OUT_SCHEMA = "topic string, key string, approx_records bigint, topic_records bigint"
STATE_SCHEMA = "counters string, total bigint"


def _update(k: int, phi: float, eps: float):
    def run(group, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        topic = group[0]
        if state.exists:
            raw, total = state.get
            counts = pd.Series(json.loads(raw), dtype="int64")
        else:
            counts, total = pd.Series(dtype="int64"), 0
        for pdf in batches:
            total += len(pdf)
            counts = _shrink(counts.add(pdf["key"].dropna().value_counts(), fill_value=0), k)
        state.update((json.dumps({str(a): int(b) for a, b in counts.items()}), int(total)))
        hot = counts[counts >= (phi - eps) * total]
        yield pd.DataFrame(
            {"topic": topic, "key": hot.index.astype(str), "approx_records": hot.values.astype("int64"), "topic_records": total}
        )

    return run


def heavy_hitters_stream(records: DataFrame, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Per topic, the keys holding at least ``phi`` of its records so far (update mode)."""
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    k = math.ceil(1 / eps)
    return records.select("topic", "key").groupBy("topic").applyInPandasWithState(
        _update(k, phi, eps), OUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def distinct_keys_stream(records: DataFrame, lateness: str = "2 hours", rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and hour, finalised when the watermark passes the hour."""
    hour = F.window("timestamp", "1 hour")
    return (
        records.withWatermark("timestamp", lateness)
        .groupBy("topic", hour)
        .agg(F.approx_count_distinct("key", rsd).alias("approx_keys"))
        .select("topic", F.col("window.start").alias("hour"), "approx_keys")
    )
