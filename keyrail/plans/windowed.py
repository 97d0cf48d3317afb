"""Tumbling-window jobs over the names topic: reduce, changelog, late drops, counts, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.binary import decode_windowed_key, encode_windowed_key
from keyrail.functions.time import parse_duration_micros
from keyrail.operators import windows
from keyrail.sources.topics import read_topic

NAMES_TOPIC = "shelter.names"
_COLS = ("key", "value", "partition", "offset", "timestamp")

_STREAM_TIME_SQL = """
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", timestamp
  FROM topic_log WHERE topic = 'shelter.names'
), t AS (
  SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
         to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 20000000)) / 1000000) AS window_start
  FROM r
), c AS (
  SELECT *, window_start + INTERVAL 20 SECOND AS window_end,
         stream_time >= window_start + INTERVAL 24 HOUR AS dropped
  FROM t WHERE key IS NOT NULL AND value IS NOT NULL
)
"""

# DuckDB SQL stating the final window reduction.
WINDOW_REDUCE_SQL = _STREAM_TIME_SQL + """
SELECT key, window_start, window_end, string_agg(value, ' ' ORDER BY partition, "offset") AS value
FROM c WHERE NOT dropped GROUP BY key, window_start, window_end
"""

# DuckDB SQL stating the records dropped after retention.
WINDOW_LATE_DROPS_SQL = _STREAM_TIME_SQL + """
SELECT partition, "offset", key, timestamp, window_start, stream_time,
       CAST(floor((epoch_us(stream_time) - epoch_us(timestamp)) / 1000) AS BIGINT) AS lateness_ms
FROM c WHERE dropped
"""

# DuckDB SQL stating the per-record window changelog.
WINDOW_CHANGES_SQL = _STREAM_TIME_SQL + """
SELECT partition, "offset", key, window_start, window_end,
       string_agg(value, ' ') OVER (PARTITION BY key, window_start ORDER BY partition, "offset"
                                    ROWS UNBOUNDED PRECEDING) AS value
FROM c WHERE NOT dropped
"""

# DuckDB SQL stating per-key window counts (no lateness drops).
WINDOW_KEY_COUNTS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", timestamp
  FROM topic_log WHERE topic = 'shelter.names'
), k AS (
  SELECT *, to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 20000000)) / 1000000) AS window_start
  FROM r WHERE key IS NOT NULL AND value IS NOT NULL
)
SELECT key, window_start, window_start + INTERVAL 20 SECOND AS window_end, CAST(count(*) AS BIGINT) AS records,
  CAST(sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) AS BIGINT) AS char_count
FROM k GROUP BY ALL
"""


def _names(spark, tables_dir, topic):
    return read_topic(spark, tables_dir, topic, columns=_COLS)


def _positions(spark, tables_dir, topic):
    raw = read_topic(spark, tables_dir, topic, columns=_COLS, dedupe=False)
    return windows.distinct_positions(raw)


def window_reduce(
    spark: SparkSession,
    tables_dir: str,
    size_s: float = 20,
    retention_s: float = 24 * 3600,
    topic: str = NAMES_TOPIC,
) -> DataFrame:
    """Final space-joined values per key and tumbling window, after retention drops."""
    return windows.window_reduce(
        _positions(spark, tables_dir, topic), parse_duration_micros(size_s), parse_duration_micros(retention_s)
    )


def window_names_to_topic(
    spark: SparkSession,
    tables_dir: str,
    size_s: float = 20,
    retention_s: float = 24 * 3600,
    topic: str = NAMES_TOPIC,
) -> DataFrame:
    """Changelog of the window reduction: one row per accepted record, keyed by its position."""
    return windows.window_changes(
        _positions(spark, tables_dir, topic), parse_duration_micros(size_s), parse_duration_micros(retention_s)
    )


def window_late_drops(
    spark: SparkSession,
    tables_dir: str,
    size_s: float = 20,
    retention_s: float = 24 * 3600,
    topic: str = NAMES_TOPIC,
) -> DataFrame:
    """Records the window reduction drops because their window's retention had passed."""
    return windows.late_drops(
        _positions(spark, tables_dir, topic), parse_duration_micros(size_s), parse_duration_micros(retention_s)
    )


def window_key_counts(spark: SparkSession, tables_dir: str, size_s: float = 20, topic: str = NAMES_TOPIC) -> DataFrame:
    """Records and UTF-16 value length per key and tumbling window, every record counted."""
    return windows.window_counts(_names(spark, tables_dir, topic), parse_duration_micros(size_s))


def windowed_export(reduced: DataFrame, size_s: float = 20) -> DataFrame:
    """Binary windowed keys and UTF-8 values of a window reduction."""
    return reduced.select(
        "key",
        "window_start",
        encode_windowed_key("key", "window_start").alias("key_bytes"),
        F.encode(F.col("value"), "UTF-8").alias("value_bytes"),
    )


def windowed_import(encoded: DataFrame, size_s: float = 20) -> DataFrame:
    """Read key, window start and end back from binary windowed keys, given the window size."""
    key, start, end = decode_windowed_key("key_bytes", round(size_s * 1000))
    return encoded.withColumns({"key_back": key, "window_start_back": start, "window_end_back": end})


def export_windowed_keys(
    spark: SparkSession,
    tables_dir: str,
    size_s: float = 20,
    retention_s: float = 24 * 3600,
    topic: str = NAMES_TOPIC,
    out_dir: str | None = None,
) -> DataFrame:
    """The final window reduction with binary windowed keys, decoded back.

    With ``out_dir`` the encoded table is written there and read back.
    """
    encoded = windowed_export(window_reduce(spark, tables_dir, size_s, retention_s, topic), size_s)
    if out_dir is not None:
        encoded.write.mode("errorifexists").parquet(out_dir)
        encoded = spark.read.parquet(out_dir)
    return windowed_import(encoded, size_s).select(
        "key", "window_start", "key_bytes", "value_bytes", "key_back", "window_start_back", "window_end_back"
    )


def window_tumbling(spark: SparkSession, tables_dir: str, size_s: float = 20, topic: str = NAMES_TOPIC) -> DataFrame:
    """Each keyed, valued record with the bounds of its epoch-aligned tumbling window."""
    df = _names(spark, tables_dir, topic).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return windows.add_window(df, parse_duration_micros(size_s)).select(
        "partition", "offset", "key", "value", "timestamp", "window_start", "window_end"
    )


WINDOW_TUMBLING_SQL = """
SELECT DISTINCT partition, "offset", key, value, timestamp,
  to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 20000000)) / 1000000) AS window_start,
  to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 20000000)) / 1000000) + INTERVAL 20 SECOND AS window_end
FROM topic_log WHERE topic = 'shelter.names' AND key IS NOT NULL AND value IS NOT NULL
"""
