"""Bounded-memory summaries of key frequencies.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
topic in every task (over Arrow batches, so memory stays bounded however
many keys a task sees), then merges the task summaries per topic.  Merging
Misra-Gries summaries (sum the counters, subtract the (k+1)-th largest, drop
the non-positive ones) keeps the guarantee that each counter undercounts its
key by at most ``N / (k + 1)``.  With ``k = ceil(1 / eps)`` every key holding
at least ``phi * N`` records is reported and none below ``(phi - eps) * N``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrail.functions.time import utc_unit

_TOTAL = "__total__"


def _shrink(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _partial(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[str, pd.Series] = {}
        totals: dict[str, int] = {}
        part = None
        for pdf in batches:
            if part is None and len(pdf):
                part = int(pdf["_part"].iloc[0])
            for topic, g in pdf.groupby("topic", sort=False):
                totals[topic] = totals.get(topic, 0) + len(g)
                vc = g["key"].dropna().value_counts()
                s = summaries.get(topic)
                s = vc if s is None else s.add(vc, fill_value=0)
                summaries[topic] = _shrink(s, k)
        rows = []
        for topic, s in summaries.items():
            rows += [(topic, key, int(c), False, part) for key, c in s.items()]
        rows += [(topic, None, int(n), True, part) for topic, n in totals.items()]
        yield pd.DataFrame(rows, columns=["topic", "key", "n", "is_total", "_part"])

    return run


def _merge_level(k: int):
    def run(group: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        topic, part = group
        total = int(pdf.loc[pdf["is_total"], "n"].sum())
        s = _shrink(pdf.loc[~pdf["is_total"]].groupby("key")["n"].sum(), k)
        rows = [(topic, key, int(c), False, part) for key, c in s.items()] + [(topic, None, total, True, part)]
        return pd.DataFrame(rows, columns=["topic", "key", "n", "is_total", "_part"])

    return run


def _merge(k: int, phi: float, eps: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        topic = pdf["topic"].iloc[0]
        total = int(pdf.loc[pdf["is_total"], "n"].sum())
        s = _shrink(pdf.loc[~pdf["is_total"]].groupby("key")["n"].sum(), k)
        s = s[s >= (phi - eps) * total]
        return pd.DataFrame({"topic": topic, "key": s.index.astype(str), "approx_records": s.values.astype("int64")})

    return run


def heavy_hitters(records: DataFrame, phi: float = 0.01, eps: float = 0.001, merge_fanin: int = 64, levels: int = 3) -> DataFrame:
    """Keys holding at least ``phi`` of their topic's records, with undercounted counts.

    Task summaries are merged in a tree of ``levels`` levels below the topic,
    ``merge_fanin`` at a time. So up to ``merge_fanin ** (levels + 1)`` tasks,
    no merge holds more than about ``merge_fanin * k`` counters.
    """
    if not 0 < eps <= phi <= 1:
        raise ValueError("need 0 < eps <= phi <= 1")
    k = math.ceil(1 / eps)
    summary = "topic string, key string, n bigint, is_total boolean"
    partial = records.select("topic", "key", F.spark_partition_id().alias("_part")).mapInPandas(
        _partial(k), summary + ", _part int"
    )
    for _ in range(levels):
        group = F.floor(F.col("_part") / F.lit(merge_fanin)).cast("int").alias("_part")
        partial = partial.groupBy("topic", group).applyInPandas(_merge_level(k), summary + ", _part int")
    return partial.groupBy("topic").applyInPandas(
        _merge(k, phi, eps), "topic string, key string, approx_records bigint"
    )


def distinct_keys_per_hour(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null keys per topic and hour (HyperLogLog++).

    Copies of a record do not change a distinct count, so no deduplication
    shuffle is needed; the sketches are merged after a partial aggregation.
    """
    return records.groupBy("topic", utc_unit("timestamp", "hour").alias("hour")).agg(
        F.approx_count_distinct("key", rsd).alias("approx_keys")
    )
