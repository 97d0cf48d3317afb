"""How far consumer groups are behind the topics that they read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyrail.functions.time import window_start_micros
from keyrail.sources.topics import read_table

HOUR_US = 3600 * 1_000_000

# DuckDB SQL stating the hourly lag of every group.
CONSUMER_LAG_SQL = """
WITH c AS (SELECT DISTINCT *, date_trunc('hour', committed_at) + INTERVAL 1 HOUR AS hour FROM consumer_offsets),
  z AS (SELECT date_trunc('hour', max(t)) + INTERVAL 1 HOUR AS hour
        FROM (SELECT committed_at AS t FROM consumer_offsets UNION ALL SELECT arrived_at FROM arrivals)),
  f AS (SELECT group_id, topic, partition, min(c.hour) AS first, any_value(z.hour) AS last FROM c, z GROUP BY group_id, topic, partition),
  g AS (SELECT group_id, topic, partition, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS measured_at FROM f),
  m AS (SELECT g.group_id, g.topic, g.partition, g.measured_at, arg_max(c.committed_offset, c.committed_at) AS committed_offset
        FROM g JOIN c ON c.group_id = g.group_id AND c.topic = g.topic AND c.partition = g.partition AND c.committed_at < g.measured_at
        GROUP BY ALL),
  e AS (SELECT m.group_id, m.topic, m.partition, m.measured_at, m.committed_offset, coalesce(max(a."offset") + 1, 0) AS log_end_offset
        FROM m LEFT JOIN arrivals a ON a.topic = m.topic AND a.partition = m.partition AND a.arrived_at < m.measured_at
        GROUP BY ALL)
SELECT *, greatest(log_end_offset - committed_offset, 0) AS lag FROM e
"""


def _next_hour(time: str) -> Column:
    """The first full hour (UTC) strictly after a timestamp."""
    return F.timestamp_micros(window_start_micros(F.unix_micros(time), HOUR_US) + F.lit(HOUR_US))


def _hours(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 hour"))).alias("measured_at")


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of each consumer group per topic partition at every full hour, from its first commit on.

    Commits and appended records are reduced to one row per hour first, so the
    windows that carry them forward see hours and not records.
    """
    commits, arrivals = read_table(spark, tables_dir, "consumer_offsets"), read_table(spark, tables_dir, "arrivals")
    times = commits.select(F.col("committed_at").alias("time")).unionAll(arrivals.select("arrived_at"))
    last = times.agg(F.max("time").alias("time")).select(_next_hour("time")).scalar()
    log, reader = ["topic", "partition"], ["group_id", "topic", "partition"]

    committed = commits.groupBy(*reader, _next_hour("committed_at").alias("measured_at")).agg(
        F.max_by("committed_offset", "committed_at").alias("committed_offset")
    )
    appended = arrivals.groupBy(*log, _next_hour("arrived_at").alias("measured_at")).agg((F.max("offset") + 1).alias("log_end_offset"))
    read_hours = committed.groupBy(*reader).agg(F.min("measured_at").alias("first")).select(*reader, _hours(F.col("first"), last))
    log_hours = appended.groupBy(*log).agg(F.min("measured_at").alias("first")).select(*log, _hours(F.col("first"), last))

    def so_far(*keys: str):
        return Window.partitionBy(*keys).orderBy("measured_at").rowsBetween(Window.unboundedPreceding, 0)

    ends = log_hours.join(appended, [*log, "measured_at"], "left").withColumn("log_end_offset", F.max("log_end_offset").over(so_far(*log)))
    latest = F.last("committed_offset", ignorenulls=True).over(so_far(*reader))
    reads = read_hours.join(committed, [*reader, "measured_at"], "left").withColumn("committed_offset", latest)
    end = F.coalesce("log_end_offset", F.lit(0))
    return reads.join(ends, [*log, "measured_at"], "left").select(
        *reader, "measured_at", "committed_offset", end.alias("log_end_offset"), F.greatest(end - F.col("committed_offset"), F.lit(0)).alias("lag")
    )
