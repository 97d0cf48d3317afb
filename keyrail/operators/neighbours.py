"""The row before or after each row of its key, found without one task per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrail.functions.time import UNIT_MICROS


def with_neighbour(
    rows: DataFrame, key: str, order: Sequence[str], value: Column, name: str, ahead: bool = True, bucket_us: int = UNIT_MICROS["hour"]
) -> DataFrame:
    """Adds ``name``: the ``value`` of the key's next row, or of the one before unless ``ahead``; null where there is none.

    ``order`` begins with a timestamp and must tell all rows of a key apart.
    ``value`` is never null (wrap nullable columns in a struct), and neither is
    ``key``.  Time is cut into buckets, so a hot key is spread over tasks; only
    a table with one row per key and bucket is ordered by key alone.
    """
    shift, edge = (F.lead, F.min_by) if ahead else (F.lag, F.max_by)
    cut = rows.withColumns({"_bucket": F.floor(F.unix_micros(order[0]) / F.lit(bucket_us)), name: value})
    edges = cut.groupBy(key, "_bucket").agg(edge(F.col(name), F.struct(*order)).alias("_edge"))
    beyond = edges.select(key, "_bucket", shift("_edge").over(Window.partitionBy(key).orderBy("_bucket")).alias("_beyond"))
    inside = cut.withColumn(name, shift(name).over(Window.partitionBy(key, "_bucket").orderBy(*order)))
    return inside.join(beyond, [key, "_bucket"]).withColumn(name, F.coalesce(name, "_beyond")).drop("_bucket", "_beyond")
