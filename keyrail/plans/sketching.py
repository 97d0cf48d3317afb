"""Approximate key statistics for capacity planning and skew detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrail.operators import partitioning, sketches
from keyrail.sources.topics import read_table, read_topic, read_topics

NAMES_TOPIC = "shelter.names"

# DuckDB SQL stating the exact distinct-key counts the estimate targets.
DISTINCT_KEYS_EXACT_SQL = """
SELECT topic, date_trunc('hour', timestamp) AS hour, CAST(count(DISTINCT key) AS BIGINT) AS approx_keys
FROM topic_log GROUP BY ALL
"""


def hot_keys_approx(spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """Keys holding at least ``phi`` of their topic's records, by mergeable Misra-Gries summaries."""
    return sketches.heavy_hitters(read_topics(spark, tables_dir, None, columns=("key",)), phi, eps)


def distinct_keys_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and hour."""
    return sketches.distinct_keys_per_hour(read_table(spark, tables_dir, "topic_log").select("topic", "key", "timestamp"), rsd)


def repartition_by_key(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, partitions: int = 4) -> DataFrame:
    """Every record of the topic with the partition the default key hash picks."""
    return partitioning.repartition_by_key(
        read_topic(spark, tables_dir, topic, columns=("key", "value", "partition", "offset", "timestamp")), partitions
    )
