"""Moving a topic to another number of partitions together with its consumer groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.murmur import key_partition
from keyrail.operators.numbering import numbered
from keyrail.operators.scans import running_max
from keyrail.plans.windowed import NAMES_TOPIC
from keyrail.session import run_dir
from keyrail.sources.topics import read_table, read_topic

RECORD = ("key", "value", "topic", "partition", "offset", "timestamp")


def in_new_partitions(records: DataFrame, arrivals: DataFrame, partitions: int) -> DataFrame:
    """Each record with its new ``partition`` and ``offset``; ``old_partition`` and ``old_offset`` tell where it was.

    The key's hash picks the partition; records without a key stay together by
    their old one.  Offsets count from 0 in the order in which the records
    arrived.  A record without an arrival time has the latest one before it in
    its old partition, so the order within an old partition is kept.
    """
    arrived = arrivals.groupBy("partition", "offset").agg(F.max("arrived_at").alias("arrived_at"))
    found = records.withColumn("_record", F.lit(True)).join(arrived, ["partition", "offset"], "full")
    timed = running_max(found, ["partition"], "arrived_at", "_time").filter("_record")
    new = F.coalesce(key_partition("key", partitions), F.pmod(F.col("partition"), F.lit(partitions))).cast("int")
    placed = timed.select("key", "value", "topic", "timestamp", "_time", F.col("partition").alias("old_partition"), F.col("offset").alias("old_offset"), new.alias("partition"))
    return numbered(placed, ["partition"], ["_time", "old_partition", "old_offset"], "offset").drop("_time")


def resume_points(moved: DataFrame, commits: DataFrame, partitions: int) -> DataFrame:
    """Where each group goes on in each new partition: at its first unread record, or else at the end.

    ``reread`` counts the records behind that point which the group had read
    before the move.  Both passes over the records add up within each task, one
    sum per group and partition.
    """
    latest = commits.groupBy("group_id", F.col("partition").alias("old_partition")).agg(F.max_by("committed_offset", "committed_at").alias("committed"))
    groups = latest.select("group_id").distinct()
    last = moved.agg(F.max("old_partition")).scalar()
    # One row per group and old partition, also where the group has never committed.
    reads = groups.select("group_id", F.explode(F.sequence(F.lit(0), last)).alias("old_partition")).join(latest, ["group_id", "old_partition"], "left")
    positions = moved.select("partition", "offset", "old_partition", "old_offset").join(F.broadcast(reads), "old_partition")
    read = F.coalesce(F.col("old_offset") < F.col("committed"), F.lit(False))
    first = positions.filter(~read).groupBy("group_id", "partition").agg(F.min("offset").alias("first_unread"))
    again = positions.filter(read).join(F.broadcast(first), ["group_id", "partition"]).filter("offset > first_unread")
    again = again.groupBy("group_id", "partition").agg(F.count("*").alias("reread"))
    ends = moved.groupBy("partition").agg(F.count("*").alias("end_offset"))
    all_points = groups.select("group_id", F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias("partition"))
    points = all_points.join(ends, "partition", "left").join(first, ["group_id", "partition"], "left").join(again, ["group_id", "partition"], "left")
    end = F.coalesce("end_offset", F.lit(0))
    return points.select(
        "group_id",
        F.col("partition").alias("new_partition"),
        F.coalesce("first_unread", end).alias("resume_offset"),
        end.alias("end_offset"),
        F.coalesce("reread", F.lit(0)).alias("reread"),
    )


def move_topic(spark: SparkSession, tables_dir: str, out_dir: str, topic: str, new_topic: str, partitions: int) -> DataFrame:
    """Write ``new_topic`` and its groups' commits as tables below ``out_dir``, and return the resume points."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    records = read_topic(spark, tables_dir, topic, columns=RECORD)
    arrivals, commits = (read_table(spark, tables_dir, t).filter(F.col("topic") == topic) for t in ("arrivals", "consumer_offsets"))
    moved = in_new_partitions(records, arrivals, partitions).withColumn("topic", F.lit(new_topic))
    ordered = moved.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    ordered.select(*RECORD, "old_partition", "old_offset").write.parquet(f"{out_dir}/topic_log.parquet")
    points = resume_points(spark.read.parquet(f"{out_dir}/topic_log.parquet"), commits, partitions)
    stored = points.withColumns({"topic": F.lit(new_topic), "committed_at": F.current_timestamp()})
    stored.select(
        "group_id", "topic", F.col("new_partition").alias("partition"), F.col("resume_offset").alias("committed_offset"), "committed_at", "end_offset", "reread"
    ).write.parquet(f"{out_dir}/consumer_offsets.parquet")
    return spark.read.parquet(f"{out_dir}/consumer_offsets.parquet").select(
        "group_id", F.col("partition").alias("new_partition"), F.col("committed_offset").alias("resume_offset"), "end_offset", "reread"
    )


def move_topic_with_groups(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, partitions: int = 8) -> DataFrame:
    """Move a topic to a new one below the shared folder and show where each consumer group resumes."""
    return move_topic(spark, tables_dir, run_dir(spark, "moved-topic"), topic, f"{topic}-{partitions}", partitions)
