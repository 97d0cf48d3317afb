"""Sessions of activity per key, maintained batch by batch.

The job keeps each key's activity in slots as long as the gap that ends a
session. Records of one slot always share a session, so a slot needs only its
first and last time and its counts, and slots of different batches add up. What
is kept for a key grows with its active time and not with its records.

A late record can extend a session or close the gap between two. The batch then
takes back the sessions it replaces: each change row adds a session or removes it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyrail.functions.time import window_start_micros
from keyrail.operators.partitioning import spread
from keyrail.streaming.history import is_done, read_changes
from keyrail.streaming.intake import Intake


def _slots_schema(counts) -> str:
    return ", ".join(["key string", *(f"{c} bigint" for c in ("slot", "first", "last", *counts))])


def _added(slots: DataFrame) -> DataFrame:
    counts = [c for c in slots.columns if c not in ("key", "slot", "first", "last")]
    return slots.groupBy("key", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in counts))


def sessions(slots: DataFrame, gap_us: int) -> DataFrame:
    """Joins a key's slots into sessions: a pause of more than ``gap_us`` starts a new one."""
    counts = [c for c in slots.columns if c not in ("key", "slot", "first", "last")]
    order = Window.partitionBy("key").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(order) > gap_us, F.lit(True))
    told = slots.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = told.groupBy("key", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), *(F.sum(c).alias(c) for c in counts))
    return joined.select("key", F.timestamp_micros("first").alias("session_start"), F.timestamp_micros("last").alias("session_end"), *counts)


def session_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, topics: Mapping[str, str], gap_us: int) -> None:
    """Publish the sessions that a batch adds and removes; a finished batch is not done again.

    ``topics`` maps a count's name to the topic whose records it counts.
    """
    if is_done(spark, folder, batch_id):
        return
    intake = Intake(spark, folder, batch_id)
    us = F.unix_micros("timestamp")
    counted = [(F.col("topic") == topic).cast("bigint").alias(name) for name, topic in topics.items()]
    records = intake.fresh(batch).filter("key is not null and value is not null")
    slots = _added(records.select("key", window_start_micros(us, gap_us).alias("slot"), us.alias("first"), us.alias("last"), *counted))
    kept = intake.kept("slots", _slots_schema(topics)).join(slots.select("key").distinct(), "key", "left_semi")
    before = sessions(_added(kept), gap_us).withColumn("change", F.lit(-1))
    after = sessions(_added(kept.unionByName(slots)), gap_us).withColumn("change", F.lit(1))
    changes = _net(before.unionByName(after)).filter("change <> 0")
    intake.add("slots", slots, _added)
    intake.commit(batch, changes)


def _net(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*(c for c in changes.columns if c != "change")).agg(F.sum("change").cast("bigint").alias("change"))


def read_sessions(spark: SparkSession, folder: str, topics: Mapping[str, str]) -> DataFrame:
    """The sessions as they stand after the last finished batch."""
    schema = ", ".join(["key string, session_start timestamp, session_end timestamp", *(f"{name} bigint" for name in topics), "change bigint"])
    return _net(spread(read_changes(spark, folder, schema), "key", "session_start")).filter("change > 0").drop("change")
