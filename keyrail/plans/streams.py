"""Streaming changelogs of the topic log in the order in which its records arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.time import parse_duration_micros
from keyrail.operators.partitioning import spread
from keyrail.plans.visits import CHECKINS, CHECKOUTS, DEFAULT_WIDTH_S
from keyrail.plans.windowed import NAMES_TOPIC
from keyrail.session import run_dir
from keyrail.sources.topics import read_table
from keyrail.streaming import jobs
from keyrail.streaming.counts import read_count_changes
from keyrail.streaming.joins import read_join_changes
from keyrail.streaming.sessions import read_sessions
from keyrail.streaming.windows import read_window_changes

_ARRIVED_SQL = """
WITH r AS (
  SELECT DISTINCT ON (t.topic, t.partition, t."offset") t.*, coalesce(a.arrived_at, t.timestamp) AS arrived
  FROM topic_log t LEFT JOIN arrivals a ON a.topic = t.topic AND a.partition = t.partition AND a."offset" = t."offset"
)
"""

# DuckDB SQL stating the eager join changelog in arrival order.
ARRIVED_JOIN_CHANGES_SQL = _ARRIVED_SQL + """
, l AS (SELECT * FROM r WHERE topic = 'shelter.checkins' AND key IS NOT NULL AND value IS NOT NULL),
  o AS (SELECT * FROM r WHERE topic = 'shelter.checkouts' AND key IS NOT NULL AND value IS NOT NULL),
  p AS (
  SELECT l.key, 'left=' || l.value || ', right=' || o.value AS value, l.partition AS lp, l."offset" AS lo,
         o.partition AS rp, o."offset" AS ro, l.arrived AS la, o.arrived AS ra
  FROM l JOIN o ON l.key = o.key AND abs(epoch_us(l.timestamp) - epoch_us(o.timestamp)) <= 300000000
), c AS (
  SELECT ['inner', 'left', 'outer'] AS routes, key, value, lp, lo, rp, ro FROM p
  UNION ALL
  SELECT ['left', 'outer'], key, 'left=' || value || ', right=null', partition, "offset", NULL, NULL FROM l
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE lp = l.partition AND lo = l."offset" AND ra < la)
  UNION ALL
  SELECT ['outer'], key, 'left=null, right=' || value, NULL, NULL, partition, "offset" FROM o
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE rp = o.partition AND ro = o."offset" AND la <= ra)
)
SELECT unnest(routes) AS route, key, value, lp AS left_partition, lo AS left_offset, rp AS right_partition, ro AS right_offset FROM c
"""

# DuckDB SQL stating the window changelog in arrival order.
ARRIVED_WINDOW_CHANGES_SQL = _ARRIVED_SQL + """
, t AS (
  SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset" ROWS UNBOUNDED PRECEDING) AS stream_time,
         to_timestamp((epoch_us(timestamp) - (epoch_us(timestamp) % 20000000)) / 1000000) AS window_start
  FROM r WHERE topic = 'shelter.names'
)
SELECT partition, "offset", key, window_start, window_start + INTERVAL 20 SECOND AS window_end,
       string_agg(value, ' ') OVER (PARTITION BY key, window_start ORDER BY arrived, partition, "offset"
                                    ROWS UNBOUNDED PRECEDING) AS value
FROM t WHERE key IS NOT NULL AND value IS NOT NULL AND stream_time < window_start + INTERVAL 24 HOUR
"""

# DuckDB SQL stating both running counts in arrival order.
ARRIVED_COUNT_CHANGES_SQL = _ARRIVED_SQL + """
SELECT partition, "offset", key,
  CAST(sum(length(value) + length(regexp_replace(value, '[^\\x{10000}-\\x{10FFFF}]', '', 'g'))) OVER w AS BIGINT) AS char_count,
  CAST(count(*) OVER w AS BIGINT) AS record_count
FROM r WHERE topic = 'shelter.names' AND key IS NOT NULL AND value IS NOT NULL
WINDOW w AS (PARTITION BY key ORDER BY arrived, partition, "offset" ROWS UNBOUNDED PRECEDING)
"""

#: The topics that show a pet's activity, by the name of their count.
ACTIVITY = {"names": NAMES_TOPIC, "checkins": CHECKINS, "checkouts": CHECKOUTS}

# DuckDB SQL stating the sessions of activity.
ACTIVITY_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") key, topic, partition, "offset", timestamp AS t FROM topic_log
           WHERE topic IN ('shelter.names', 'shelter.checkins', 'shelter.checkouts') AND key IS NOT NULL AND value IS NOT NULL),
g AS (SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY key ORDER BY t)) > 300000000, true) AS starts FROM r),
s AS (SELECT *, sum(starts::INT) OVER (PARTITION BY key ORDER BY t RANGE UNBOUNDED PRECEDING) AS n FROM g)
SELECT key, min(t) AS session_start, max(t) AS session_end, count(*) FILTER (topic = 'shelter.names') AS names,
       count(*) FILTER (topic = 'shelter.checkins') AS checkins, count(*) FILTER (topic = 'shelter.checkouts') AS checkouts
FROM s GROUP BY key, n
"""


def arrived_records(spark: SparkSession, tables_dir: str, stream: DataFrame | None = None) -> DataFrame:
    """The topic log as a stream, each record with its ``arrived_at`` (its timestamp where that is unknown)."""
    if stream is None:
        # A stream opens a single file only by a pattern.
        stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*")
    position = ["topic", "partition", "offset"]
    # The stream's records are dealt in the same way to meet them.
    arrivals = spread(read_table(spark, tables_dir, "arrivals"), *position).groupBy(*position).agg(F.min("arrived_at").alias("arrived_at"))
    return stream.join(arrivals, position, "left").withColumn("arrived_at", F.coalesce("arrived_at", "timestamp"))


def join_changes_stream(
    spark: SparkSession, tables_dir: str, width_s: float = DEFAULT_WIDTH_S, left_topic: str = CHECKINS, right_topic: str = CHECKOUTS
) -> DataFrame:
    """Run the streaming join of check-ins and check-outs to the end of the log and read its three topics."""
    run = run_dir(spark, "join-changes")
    stream = arrived_records(spark, tables_dir)
    jobs.start_join_changes(
        stream, left_topic, right_topic, parse_duration_micros(width_s), f"{run}/topics", f"{run}/checkpoint"
    ).awaitTermination()
    return read_join_changes(spark, f"{run}/topics")


def agg_changes_stream(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC) -> DataFrame:
    """Run the streaming counts per key to the end of the log and read both changelogs."""
    run = run_dir(spark, "count-changes")
    jobs.start_count_changes(arrived_records(spark, tables_dir), topic, f"{run}/topics", f"{run}/checkpoint").awaitTermination()
    return read_count_changes(spark, f"{run}/topics")


def window_changes_stream(
    spark: SparkSession, tables_dir: str, size_s: float = 20, retention_s: float = 24 * 3600, topic: str = NAMES_TOPIC
) -> DataFrame:
    """Run the streaming window reduction to the end of the log and read its changelog."""
    run = run_dir(spark, "window-changes")
    size, retention = parse_duration_micros(size_s), parse_duration_micros(retention_s)
    stream = arrived_records(spark, tables_dir)
    jobs.start_window_changes(stream, topic, f"{run}/topic", f"{run}/checkpoint", size, retention).awaitTermination()
    return read_window_changes(spark, f"{run}/topic")


def activity_sessions(spark: SparkSession, tables_dir: str, gap_s: float = 300) -> DataFrame:
    """Run the streaming sessions of all pets to the end of the log and read them as they stand then."""
    run = run_dir(spark, "activity-sessions")
    stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*")
    jobs.start_sessions(stream, ACTIVITY, parse_duration_micros(gap_s), f"{run}/sessions", f"{run}/checkpoint").awaitTermination()
    return read_sessions(spark, f"{run}/sessions", ACTIVITY)


def merge_pets_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the streaming merge of the pets topic's upserts and deletions to the end of the log and read the table."""
    run = run_dir(spark, "merged-pets")
    stream = jobs.topic_stream(spark, f"{tables_dir}/pet_log.parquet*", schema=jobs.PET_RECORD_SCHEMA)
    jobs.start_merge(stream, f"{run}/table", f"{run}/checkpoint").awaitTermination()
    return jobs.read_merged(spark, f"{run}/table")


def join_visits_stream(
    spark: SparkSession, tables_dir: str, width_s: float = DEFAULT_WIDTH_S, left_topic: str = CHECKINS, right_topic: str = CHECKOUTS
) -> DataFrame:
    """Run the streaming join with records in the order of their own timestamps, and read its three topics."""
    run = run_dir(spark, "join-visits")
    stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*")
    jobs.start_join_changes(
        stream, left_topic, right_topic, parse_duration_micros(width_s), f"{run}/topics", f"{run}/checkpoint"
    ).awaitTermination()
    return read_join_changes(spark, f"{run}/topics")


def window_names_stream(
    spark: SparkSession, tables_dir: str, size_s: float = 20, retention_s: float = 24 * 3600, topic: str = NAMES_TOPIC
) -> DataFrame:
    """Run the streaming window reduction with records in the order of their positions, and read its changelog."""
    run = run_dir(spark, "window-names")
    size, retention = parse_duration_micros(size_s), parse_duration_micros(retention_s)
    # With one arrival time for all records, partition and offset alone order them.
    stream = jobs.topic_stream(spark, f"{tables_dir}/topic_log.parquet*").withColumn("arrived_at", F.timestamp_seconds(F.lit(0)))
    jobs.start_window_changes(stream, topic, f"{run}/topic", f"{run}/checkpoint", size, retention).awaitTermination()
    return read_window_changes(spark, f"{run}/topic")
