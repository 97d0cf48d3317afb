"""Publishing a producer's queued sends as records of their topics, each exactly once.

A send names its topic and may name a partition. Otherwise the hash of its key
picks one, and sends without a key take turns over all partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.murmur import key_hash
from keyrail.operators.numbering import numbered
from keyrail.session import run_dir
from keyrail.sources.topics import read_table
from keyrail.streaming import manifests

RECORD = "send_id bigint, topic string, partition int, offset bigint, key string, value string, timestamp timestamp"
SEND_ORDER = ("timestamp", "send_id")


def published_sends(spark: SparkSession, folder: str) -> DataFrame:
    """The records that finished runs have published below ``folder``."""
    done = manifests.newest(spark, folder)
    paths = [f"{folder}/records/{run}" for run in done["runs"]] if done else []
    return spark.read.schema(RECORD).parquet(*paths) if paths else spark.createDataFrame([], RECORD)


def place_sends(sends: DataFrame, known: DataFrame, turns: dict[str, int], least_partitions: int = 2) -> DataFrame:
    """Give each send its partition and offset.

    A topic has as many partitions as the sends and the ``known`` records need,
    and at least ``least_partitions``.  Offsets go on after the known records',
    in the order of time and ``send_id``.  ``turns`` has the number of sends
    of each topic that took a turn in earlier runs; ``turn`` marks those that do now.
    """
    rows = sends.select("send_id", "topic", F.col("partition").alias("asked"), "key", "value", F.col("sent_at").alias("timestamp"))
    needed = rows.select("topic", "asked").unionByName(known.select("topic", F.col("partition").alias("asked")))
    sizes = needed.groupBy("topic").agg(F.greatest(F.coalesce(F.max("asked") + 1, F.lit(0)), F.lit(least_partitions)).alias("partitions"))
    sized = rows.join(sizes, "topic").withColumn("turn", F.col("asked").isNull() & F.col("key").isNull())
    earlier = F.coalesce(*(F.when(F.col("topic") == topic, n) for topic, n in turns.items()), F.lit(0))
    waiting = numbered(sized.filter("turn"), ["topic"], SEND_ORDER, "number")
    waiting = waiting.withColumn("partition", F.pmod(F.col("number") + earlier, "partitions").cast("int")).drop("number")
    chosen = F.coalesce("asked", F.pmod(key_hash("key"), "partitions").cast("int"))
    placed = sized.filter("not turn").withColumn("partition", chosen).unionByName(waiting)
    placed = numbered(placed, ["topic", "partition"], SEND_ORDER, "number")
    ends = known.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    offset = F.col("number") + F.coalesce("end", F.lit(0))
    return placed.join(ends, ["topic", "partition"], "left").withColumn("offset", offset)


def publish_sends(sends: DataFrame, folder: str, least_partitions: int = 2) -> DataFrame:
    """Publish the sends that are not published yet, and return all published records.

    A run's records count from the moment its manifest is written.  A run that
    was cut off leaves files that nobody reads, and one that is repeated finds
    its sends published and adds nothing.  One run at a time may write to a folder.
    """
    spark = sends.sparkSession
    done = manifests.newest(spark, folder) or {"runs": [], "turns": {}}
    known = published_sends(spark, folder)
    new = sends.join(known.select("send_id"), "send_id", "left_anti") if done["runs"] else sends
    if new.isEmpty():
        return known
    placed = place_sends(new, known, done["turns"], least_partitions)
    run = uuid.uuid4().hex
    columns = [field.split()[0] for field in RECORD.split(", ")]
    placed.select(*columns, "turn").write.parquet(f"{folder}/records/{run}")
    # One number per topic.
    took = spark.read.parquet(f"{folder}/records/{run}").filter("turn").groupBy("topic").count().collect()
    turns = done["turns"] | {r["topic"]: r["count"] + done["turns"].get(r["topic"], 0) for r in took}
    runs = [*done["runs"], run]
    manifests.publish(spark, f"{folder}/manifests/{len(runs)}.json", {"runs": runs, "turns": turns})
    return published_sends(spark, folder)


def publish_sends_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the whole send log to a new topic folder below the shared one, and read the topic's records."""
    return publish_sends(read_table(spark, tables_dir, "send_log"), run_dir(spark, "sends"))
