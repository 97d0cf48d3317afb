"""Dealing rows to tasks by their keys, and rewriting a topic so that each key lives in the partition its hash picks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrail.functions.murmur import key_partition

#: About so many rows go to one task where they are dealt by their number.
ROWS_PER_TASK = 1 << 20


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition the rows by ``keys`` into tasks whose size doesn't grow with the table.

    Adaptive execution merges shuffle partitions by their compressed bytes.
    Offsets and recurring keys compress so well that a task would then hold
    many millions of records in memory, so large tables get a fixed number of
    partitions by their rows. Small ones are left to adaptive execution.
    """
    tasks = _tasks_for(rows)
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


def _tasks_for(rows: DataFrame) -> int | None:
    """The number of tasks that a large table needs, or None for one that is left to adaptive execution."""
    spark = rows.sparkSession
    tasks = -(-rows.count() // ROWS_PER_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return None
    return max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))


@contextmanager
def dealt_by_rows(rows: DataFrame) -> Iterator[None]:
    """While it lasts, every shuffle in the session of ``rows`` has as many tasks as ``spread`` would give them.

    For jobs that take a table through many steps, each with a shuffle of its own.
    """
    conf, tasks = rows.sparkSession.conf, _tasks_for(rows)
    if not tasks:
        yield
        return
    wanted = {"spark.sql.shuffle.partitions": str(tasks), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            conf.set(name, value)


def repartition_by_key(records: DataFrame, partitions: int = 4) -> DataFrame:
    """Assign every record its new partition; null keys keep ``source partition mod n``."""
    if partitions < 1:
        raise ValueError("partitions must be positive")
    new = F.when(F.col("key").isNull(), F.pmod(F.col("partition"), F.lit(partitions))).otherwise(
        key_partition("key", partitions)
    )
    return records.select(
        "key",
        "value",
        "timestamp",
        new.cast("int").alias("new_partition"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )


def write_repartitioned(df: DataFrame, out_dir: str) -> None:
    """Write each new partition to its own folder, records in source order.

    A range partitioning on ``(new_partition, source_partition,
    source_offset)`` gives every task a contiguous slice of one new
    partition's order, and task files are named in that order, so reading a
    folder's files by name yields the records in source order while the
    write stays parallel.
    """
    ordered = df.repartitionByRange("new_partition", "source_partition", "source_offset").sortWithinPartitions(
        "new_partition", "source_partition", "source_offset"
    )
    ordered.write.mode("errorifexists").partitionBy("new_partition").parquet(out_dir)
