"""Record-level topic jobs: copy, filter, map, flat-map, branch, positioned reads, subscriptions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.operators import transforms
from keyrail.session import run_dir
from keyrail.sources.topics import read_topic, records_from_position
from keyrail.streaming import jobs
from keyrail.streaming.history import read_changes

NAMES_TOPIC = "shelter.names"
VISIT_TOPICS = ("shelter.checkins", "shelter.checkouts")

_DISTINCT_NAMES = """
WITH r AS (
  SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", timestamp
  FROM topic_log WHERE topic = 'shelter.names'
)
"""

# DuckDB SQL stating the topic copy.
COPY_TOPIC_SQL = _DISTINCT_NAMES + """
SELECT key, value, 'shelter.names-copy' AS topic, partition, "offset" AS source_offset, timestamp FROM r
"""

# DuckDB SQL stating the value-prefix filter.
FILTER_VALUES_SQL = _DISTINCT_NAMES + """
SELECT key, value, partition, "offset", timestamp FROM r WHERE starts_with(value, 'a')
"""

# DuckDB SQL stating the key-prefix branches.
BRANCH_KEYS_SQL = _DISTINCT_NAMES + """
SELECT CASE WHEN starts_with(key, 'a') THEN 'a' WHEN starts_with(key, 'b') THEN 'b' ELSE 'other' END AS branch,
       key, value, partition, "offset", timestamp FROM r
"""

# DuckDB SQL stating reading the whole topic from the earliest record.
READ_EARLIEST_SQL = _DISTINCT_NAMES + """
SELECT key, value, partition, "offset", timestamp FROM r
"""

# DuckDB SQL stating the two-topic subscription lines.
CONSUME_TWO_TOPICS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log
  WHERE topic IN ('shelter.checkins', 'shelter.checkouts')
)
SELECT topic, partition, "offset",
  'key=' || coalesce(key, 'null') || ', value=' || coalesce(value, 'null') || ', topic=' || topic
  || ', partition=' || partition || ', offset=' || "offset" AS line
FROM r
"""


_RECORD = ("key", "value", "partition", "offset", "timestamp")


def _names(spark, tables_dir, topic):
    return read_topic(spark, tables_dir, topic, columns=_RECORD)


def _published(spark: SparkSession, tables_dir: str, topic: str, transform: Callable[[DataFrame], DataFrame], route_col: str | None = None) -> DataFrame:
    """Run a topic job over the log as a stream, to its end, and read the topic that it wrote below the shared folder."""
    run = run_dir(spark, "topic")
    # A stream opens a single file only by a pattern.
    stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*")
    jobs.start_transform(stream, topic, transform, f"{run}/topic", f"{run}/checkpoint", route_col=route_col).awaitTermination()
    written = transform(spark.createDataFrame([], jobs.RECORD_SCHEMA))
    return read_changes(spark, f"{run}/topic", written.schema).select(*written.columns)


def copy_topic(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, target: str | None = None) -> DataFrame:
    """Every distinct record of the source topic, unchanged, under the target topic name."""
    return _published(spark, tables_dir, topic, lambda records: jobs.copied(records, target or f"{topic}-copy"))


def filter_values_to_topic(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, prefix: str = "a") -> DataFrame:
    """Records whose value starts with ``prefix`` (exact characters, case-sensitive)."""
    return _published(spark, tables_dir, topic, lambda records: transforms.filter_value_prefix(records, prefix).select(*_RECORD))


def upper_values_to_topic(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC) -> DataFrame:
    """Each record with its value upper-cased by full Unicode case mapping."""
    return _published(spark, tables_dir, topic, lambda records: transforms.upper_values(records).select(*_RECORD))


def case_variants_to_topic(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC) -> DataFrame:
    """Each record twice: seq 0 upper-cased and seq 1 lower-cased value."""
    columns = ["key", "value", "partition", "offset", "seq", "timestamp"]
    return _published(spark, tables_dir, topic, lambda records: transforms.case_variants(records).select(*columns))


def branch_keys_to_topics(
    spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, prefixes: Sequence[str] = ("a", "b")
) -> DataFrame:
    """Each record routed to the first key prefix it starts with, else ``other``; one folder per branch."""
    columns = ["branch", *_RECORD]
    return _published(spark, tables_dir, topic, lambda records: transforms.branch_by_key_prefix(records, prefixes).select(*columns), "branch")


def read_topic_from_position(
    spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, start="earliest"
) -> DataFrame:
    """Records of a topic from ``earliest``, ``latest`` or per-partition starting offsets."""
    return records_from_position(_names(spark, tables_dir, topic), start).select(*_RECORD)


def consume_two_topics(spark: SparkSession, tables_dir: str, topics: Sequence[str] = VISIT_TOPICS) -> DataFrame:
    """One printed line per distinct record of the subscribed topics."""
    run = run_dir(spark, "lines")
    stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*")
    jobs.start_subscribe(stream, topics, f"{run}/lines", f"{run}/checkpoint").awaitTermination()
    return read_changes(spark, f"{run}/lines", "topic string, partition int, offset bigint, line string")


def source_stream(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC) -> DataFrame:
    """A topic's distinct records with text key and value (the stored form of a topic stream)."""
    df = read_topic(spark, tables_dir, topic)
    return df.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic", "partition", "offset", "timestamp")


SOURCE_STREAM_SQL = """
SELECT DISTINCT key, value, topic, partition, "offset", timestamp FROM topic_log WHERE topic = 'shelter.names'
"""
