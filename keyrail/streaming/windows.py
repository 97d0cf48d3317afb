"""The changelog of the tumbling-window reduction, maintained batch by batch.

Lateness is judged by each partition's own stream time, the highest timestamp
it has shown so far. These clocks are carried from batch to batch, so a
partition that runs ahead takes no records from the others. Kept hours stay, as a
partition that appears late may still bring their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.operators import scans, windows
from keyrail.streaming.history import BatchHistory, is_done, read_changes

CHANGES_SCHEMA = "partition int, offset bigint, key string, window_start timestamp, window_end timestamp, value string"


def window_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    folder: str,
    size_us: int = windows.DEFAULT_WINDOW_US,
    retention_us: int = windows.DEFAULT_RETENTION_US,
    sep: str = " ",
) -> None:
    """Publish one topic's window changes that a batch brings; a finished batch is not done again.

    ``arrived_at``, where the records have it, orders a window's values; otherwise their timestamp does.
    """
    if is_done(spark, folder, batch_id):
        return
    history = BatchHistory(spark, folder, batch_id, "window_start")
    clocks = history.manifest.get("clocks", {})
    arrived = "arrived_at" if "arrived_at" in batch.columns else "timestamp"
    # Copies are dropped in the shuffle that lays the records out for the scan of the stream time.
    chunk = F.floor(F.col("offset") / F.lit(scans.DEFAULT_CHUNK_WIDTH)).cast("bigint")
    records = batch.withColumns({"arrived_at": F.col(arrived), "_chunk": chunk})
    records = records.repartition("partition", "_chunk").dropDuplicates(["partition", "_chunk", "offset"])
    before = spark.createDataFrame([(int(p), us) for p, us in clocks.items()], "partition int, clock bigint")
    timed = windows.classify_retention(records, size_us, retention_us).join(before, "partition", "left")
    past = F.coalesce(F.col("clock") >= F.unix_micros("window_start") + F.lit(retention_us), F.lit(False))
    accepted = timed.filter(~F.col("dropped") & ~past).select(
        "key", "value", "partition", "offset", "arrived_at", "window_start", "window_end"
    )
    known = history.add(accepted, ("partition", "offset"))
    changes = windows.value_changes(known, sep, ("arrived_at", "partition", "offset"), "fresh").filter("fresh").drop("fresh")
    # One row per topic partition.
    for row in batch.groupBy("partition").agg(F.max(F.unix_micros("timestamp")).alias("clock")).collect():
        clocks[str(row["partition"])] = max(row["clock"], clocks.get(str(row["partition"]), row["clock"]))
    history.commit(changes, clocks=clocks)


def read_window_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The published changes, one row per accepted record."""
    return read_changes(spark, folder, CHANGES_SCHEMA)
