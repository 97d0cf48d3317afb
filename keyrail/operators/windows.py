"""Tumbling windows, stream time and retention.

Windows are ``[start, start + size)``, aligned to the epoch.  A windowed
reduction keeps a window for a retention period (24 h by default) measured
in *stream time*: the highest record timestamp seen so far in the record's
partition, including the record itself and records with null keys or
values.  A record whose stream time has reached ``window_start + retention``
is dropped.

Stream time is a running maximum per partition in offset order; it is
computed with the chunked prefix scan of ``scans.running_max`` so that each
task scans a bounded range of offsets even though a topic has few
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrail.functions.text import utf16_length
from keyrail.functions.time import window_start_micros
from keyrail.operators import scans

DEFAULT_WINDOW_US = 20 * 1_000_000
DEFAULT_RETENTION_US = 24 * 3600 * 1_000_000


def distinct_positions(records: DataFrame, chunk_width: int = scans.DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """One topic's records without copies, laid out by (partition, chunk) for the stream-time scan."""
    cols = ["key", "value", "partition", "offset", "timestamp"]
    return scans.distinct_by_chunk(records.select(*cols), ["partition"], partition_col=None, chunk_width=chunk_width)


def add_window(df: DataFrame, size_us: int = DEFAULT_WINDOW_US, ts_col: str = "timestamp") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the record's tumbling window."""
    start = window_start_micros(F.unix_micros(F.col(ts_col)), size_us)
    return df.withColumns(
        {"window_start": F.timestamp_micros(start), "window_end": F.timestamp_micros(start + F.lit(size_us))}
    )


def add_stream_time(
    df: DataFrame,
    group_cols=("partition",),
    inclusive: bool = True,
    out_col: str = "stream_time",
    chunk_width: int = scans.DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add the highest timestamp among the group's records at (or strictly below) each offset."""
    return scans.running_max(
        df, list(group_cols), "timestamp", out_col, inclusive=inclusive, chunk_width=chunk_width
    )


def classify_retention(
    df: DataFrame,
    size_us: int = DEFAULT_WINDOW_US,
    retention_us: int = DEFAULT_RETENTION_US,
    chunk_width: int = scans.DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Keyed, valued records with window, stream time and a ``dropped`` flag.

    Stream time is computed over all records of the frame (null keys and
    values advance it); only records with a key and value are returned.
    """
    extra = [c for c in ("_chunk", "arrived_at") if c in df.columns]
    records = df.select("key", "value", "partition", "offset", "timestamp", *extra)
    timed = add_stream_time(records, chunk_width=chunk_width)
    timed = add_window(timed.filter(F.col("key").isNotNull() & F.col("value").isNotNull()), size_us)
    closes = F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(retention_us))
    return timed.withColumn("dropped", F.col("stream_time") >= closes)


def late_drops(df: DataFrame, size_us: int = DEFAULT_WINDOW_US, retention_us: int = DEFAULT_RETENTION_US) -> DataFrame:
    """Records a windowed reduction drops for arriving after their window's retention."""
    c = classify_retention(df, size_us, retention_us).filter("dropped")
    lateness = F.floor((F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("timestamp"))) / F.lit(1000))
    return c.select(
        "partition", "offset", "key", "timestamp", "window_start", "stream_time", lateness.cast("bigint").alias("lateness_ms")
    )


def window_reduce(
    df: DataFrame, size_us: int = DEFAULT_WINDOW_US, retention_us: int = DEFAULT_RETENTION_US, sep: str = " "
) -> DataFrame:
    """Final space-joined accepted values per key and window, in (partition, offset) order."""
    acc = classify_retention(df, size_us, retention_us).filter(~F.col("dropped"))
    out = acc.groupBy("key", "window_start", "window_end").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("partition", "offset", "value"))), lambda s: s["value"]),
            sep,
        ).alias("value")
    )
    return out.select("key", "window_start", "window_end", "value")


def window_changes(
    df: DataFrame, size_us: int = DEFAULT_WINDOW_US, retention_us: int = DEFAULT_RETENTION_US, sep: str = " "
) -> DataFrame:
    """One row per accepted record: its window's value so far, itself included."""
    acc = classify_retention(df, size_us, retention_us).filter(~F.col("dropped"))
    return value_changes(acc, sep)


def value_changes(accepted: DataFrame, sep: str = " ", order=("partition", "offset"), *extra: str) -> DataFrame:
    """Each accepted record with its window's values up to it in ``order``, and the columns ``extra``."""
    w = Window.partitionBy("key", "window_start").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    value = F.array_join(F.collect_list("value").over(w), sep).alias("value")
    return accepted.select("partition", "offset", "key", "window_start", "window_end", value, *extra)


def window_counts(df: DataFrame, size_us: int = DEFAULT_WINDOW_US) -> DataFrame:
    """Records and UTF-16 value length per key and window, whatever the lateness."""
    k = add_window(df.filter(F.col("key").isNotNull() & F.col("value").isNotNull()), size_us)
    return k.groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("records"), F.sum(utf16_length("value")).cast("bigint").alias("char_count")
    )
