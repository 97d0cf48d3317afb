"""Health and maintenance jobs over the stored topic log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrail.operators import logs
from keyrail.sources.topics import read_table, read_topic, read_topics

NAMES_TOPIC = "shelter.names"
COUNTER_TOPIC = "shelter.counter"

# DuckDB SQL stating the redelivery deduplication.
DEDUPE_REDELIVERED_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, partition, "offset",
       any_value(timestamp) AS timestamp, CAST(count(*) AS BIGINT) AS copies
FROM topic_log GROUP BY topic, partition, "offset"
"""

# DuckDB SQL stating collapsing producer retries.
DEDUPE_PRODUCER_RETRIES_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
SELECT key, value, topic, partition, min("offset") AS "offset", timestamp, CAST(count(*) - 1 AS BIGINT) AS retries
FROM r GROUP BY topic, partition, key, value, timestamp
"""

# DuckDB SQL stating the per-partition summary.
PARTITION_OFFSET_SUMMARY_SQL = """
WITH c AS (SELECT topic, partition, "offset", count(*) AS n FROM topic_log GROUP BY ALL),
r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log)
SELECT r.topic, r.partition, CAST(count(*) AS BIGINT) AS records, CAST(sum(c.n - 1) AS BIGINT) AS copies,
  min(r."offset") AS min_offset, max(r."offset") AS max_offset,
  CAST(max(r."offset") - min(r."offset") + 1 - count(*) AS BIGINT) AS missing_offsets,
  CAST(count(*) FILTER (WHERE key IS NULL) AS BIGINT) AS null_keys,
  CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
  min(timestamp) AS min_timestamp, max(timestamp) AS max_timestamp,
  CAST(coalesce(sum(octet_length(encode(value))), 0) AS BIGINT) AS value_bytes
FROM r JOIN c USING (topic, partition, "offset") GROUP BY r.topic, r.partition
"""

# DuckDB SQL stating keys spread over several partitions.
KEY_PARTITION_SPREAD_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
p AS (SELECT topic, key, partition, count(*) AS n FROM r WHERE key IS NOT NULL GROUP BY ALL)
SELECT topic, key, CAST(count(*) AS BIGINT) AS partitions, CAST(sum(n) AS BIGINT) AS records,
  arg_max(partition, n * 100000 - partition) AS main_partition, CAST(max(n) AS BIGINT) AS main_records
FROM p GROUP BY topic, key HAVING count(*) >= 2
"""

# DuckDB SQL stating records behind their partition's stream time.
LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
t AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time FROM r)
SELECT topic, partition, "offset", key, timestamp, stream_time,
  CAST(floor((epoch_us(stream_time) - epoch_us(timestamp)) / 1000) AS BIGINT) AS lateness_ms
FROM t WHERE stream_time IS NOT NULL AND timestamp < stream_time
"""

# DuckDB SQL stating the top keys per topic.
HOT_KEYS_TOP_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
c AS (SELECT topic, key, count(*) AS records FROM r GROUP BY ALL),
t AS (SELECT topic, sum(records) AS total FROM c GROUP BY topic),
k AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key COLLATE "binary" ASC) AS rank
      FROM c WHERE key IS NOT NULL)
SELECT k.topic, CAST(rank AS INTEGER) AS rank, key, CAST(records AS BIGINT) AS records,
       CAST(records AS DOUBLE) / total AS share
FROM k JOIN t USING (topic) WHERE rank <= 10
"""

# DuckDB SQL stating the compacted names topic.
COMPACT_TOPIC_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_log WHERE topic = 'shelter.names'),
l AS (SELECT partition, key, arg_max(value, "offset") AS value, max("offset") AS "offset",
             arg_max(timestamp, "offset") AS timestamp,
             bool_or(value IS NULL AND "offset" = (SELECT 0)) AS unused
      FROM r WHERE key IS NOT NULL GROUP BY partition, key),
m AS (SELECT partition, key, max("offset") AS mo FROM r WHERE key IS NOT NULL GROUP BY ALL)
SELECT r.key, r.value, r.partition, r."offset", r.timestamp
FROM r JOIN m ON r.partition = m.partition AND r.key = m.key AND r."offset" = m.mo
WHERE r.value IS NOT NULL
"""

# DuckDB SQL stating the counter sequence check.
COUNTER_SEQUENCE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") * FROM topic_log
           WHERE topic = 'shelter.counter' AND key IS NOT NULL),
s AS (SELECT key, CASE WHEN regexp_full_match(value, '[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS seq FROM r),
g AS (SELECT DISTINCT key, seq FROM s WHERE seq IS NOT NULL),
c AS (SELECT g.key, g.seq + 1 AS cand FROM g LEFT JOIN g g2 ON g.key = g2.key AND g2.seq = g.seq + 1 WHERE g2.seq IS NULL
      UNION ALL SELECT key, 0 FROM g GROUP BY key HAVING min(seq) > 0),
f AS (SELECT key, min(cand) AS cand FROM c GROUP BY key),
a AS (SELECT key, count(DISTINCT seq) AS received, max(seq) AS max_seq, count(seq) AS valid,
             count(*) FILTER (WHERE seq IS NULL) AS bad FROM s GROUP BY key)
SELECT a.key, CAST(received AS BIGINT) AS received, max_seq, CAST(max_seq + 1 - received AS BIGINT) AS missing,
  CASE WHEN f.cand <= max_seq THEN f.cand END AS first_missing,
  CAST(valid - received AS BIGINT) AS duplicates, CAST(bad AS BIGINT) AS bad_values
FROM a LEFT JOIN f USING (key)
"""

# DuckDB SQL stating the send audit.
AUDIT_SENT_VS_LANDED_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
j AS (SELECT s.send_id, s.partition AS requested_partition, r.partition, r."offset"
      FROM send_log s LEFT JOIN r ON s.topic = r.topic AND s.key IS NOT DISTINCT FROM r.key
        AND s.value = r.value AND s.sent_at = r.timestamp)
SELECT send_id,
  CASE count("offset") WHEN 0 THEN 'missing' WHEN 1 THEN 'landed' ELSE 'duplicated' END AS status,
  CAST(count("offset") AS BIGINT) AS landed_copies,
  CAST(min(struct_pack(p := partition, o := "offset")).p AS INTEGER) AS partition,
  min(struct_pack(p := partition, o := "offset")).o AS "offset",
  any_value(requested_partition) AS requested_partition
FROM j GROUP BY send_id
"""


def dedupe_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of the topic log, with the number of delivered copies."""
    return logs.dedupe_redelivered(read_table(spark, tables_dir, "topic_log"))


def dedupe_producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with equal key, value and timestamp in one partition collapsed to the lowest offset."""
    return logs.dedupe_producer_retries(read_topics(spark, tables_dir, None))


def partition_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: records, copies, offsets and gaps, nulls, time range, value bytes."""
    return logs.partition_summary(read_table(spark, tables_dir, "topic_log"))


def key_partition_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose records lie in more than one partition of their topic."""
    return logs.key_partition_spread(read_topics(spark, tables_dir, None, columns=("key",)))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records behind the highest earlier event time of their partition, with the lateness."""
    return logs.late_records(read_table(spark, tables_dir, "topic_log"))


def hot_keys_top(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keys per topic with their share of the topic."""
    return logs.top_keys(read_topics(spark, tables_dir, None, columns=("key",)), k)


def compact_topic(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC) -> DataFrame:
    """The latest record per key in each partition, tombstoned keys removed."""
    return logs.compact(read_topic(spark, tables_dir, topic, columns=("key", "value", "timestamp")))


def counter_sequence_gaps(spark: SparkSession, tables_dir: str, topic: str = COUNTER_TOPIC) -> DataFrame:
    """Per counter key: received, highest, missing and duplicated sequence numbers."""
    return logs.sequence_gaps(read_topic(spark, tables_dir, topic, columns=("key", "value")))


def audit_sent_vs_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per send attempt: where it landed, or whether it is missing or duplicated."""
    sent = read_table(spark, tables_dir, "send_log")
    landed = read_table(spark, tables_dir, "topic_log")
    return logs.sent_vs_landed(sent, landed)


def topic_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and value bytes per topic and minute, with the busiest partition of each minute."""
    return logs.throughput(read_topics(spark, tables_dir, None, columns=("value", "timestamp"))).withColumnRenamed(
        "period", "minute"
    )


def new_keys_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and hour, how many keys appear for the first time."""
    return logs.new_keys(read_topics(spark, tables_dir, None, columns=("key", "timestamp"))).withColumnRenamed(
        "period", "hour"
    )


# DuckDB SQL stating the per-minute throughput.
TOPIC_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log),
p AS (SELECT topic, date_trunc('minute', timestamp) AS minute, partition, count(*) AS n,
             coalesce(sum(octet_length(encode(value))), 0) AS b FROM r GROUP BY ALL)
SELECT topic, minute, CAST(sum(n) AS BIGINT) AS records, CAST(sum(b) AS BIGINT) AS value_bytes,
       CAST(arg_max(partition, n * 100000 - partition) AS INTEGER) AS busiest_partition, CAST(max(n) AS BIGINT) AS busiest_records
FROM p GROUP BY topic, minute
"""

# DuckDB SQL stating the first appearances of keys per hour.
NEW_KEYS_PER_HOUR_SQL = """
WITH f AS (SELECT topic, key, min(timestamp) AS first_seen FROM topic_log WHERE key IS NOT NULL GROUP BY ALL)
SELECT topic, date_trunc('hour', first_seen) AS hour, CAST(count(*) AS BIGINT) AS new_keys FROM f GROUP BY ALL
"""
