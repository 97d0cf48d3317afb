"""Publishing records to topic folders.

A topic folder holds Parquet record files; appends are atomic per job (the
file committer), so a failed publish writes nothing and a retried one
writes again, as with a producer that waits for full acknowledgement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.operators.numbering import numbered
from keyrail.operators.transforms import route_column


def sequence_records(
    spark: SparkSession,
    topic: str,
    n: int = 100,
    key: str = "count",
    split_at: int | None = 50,
    partitions: tuple[int, int] = (0, 1),
) -> DataFrame:
    """Records ``"0"`` .. ``str(n - 1)`` under one key, numbered by ``spark.range``.

    With ``split_at`` the producer picks each record's partition itself:
    the first partition below ``split_at``, the second from it on; otherwise
    the partition is left null for the partitioner to choose.
    """
    ids = spark.range(n)
    part = (
        route_column([(str(partitions[0]), F.col("id") < split_at)], default=str(partitions[1])).cast("int")
        if split_at is not None
        else F.lit(None).cast("int")
    )
    return ids.select(
        F.lit(key).alias("key"),
        F.col("id").cast("string").alias("value"),
        F.lit(topic).alias("topic"),
        part.alias("partition"),
        F.col("id").alias("send_id"),
        F.current_timestamp().alias("sent_at"),
    )


def assign_offsets(records: DataFrame, partition_col: str = "partition", order_col: str = "send_id", start: int = 0) -> DataFrame:
    """Give records consecutive offsets within their partition, in ``order_col`` order."""
    return numbered(records, [partition_col], [order_col], "offset").withColumn("offset", F.col("offset") + F.lit(start))


def publish(records: DataFrame, topic_dir: str, route_col: str | None = None) -> None:
    """Append records to a topic folder (one folder per route value when ``route_col`` is set)."""
    w = records.write.mode("append")
    if route_col:
        w = w.partitionBy(route_col)
    w.parquet(topic_dir)


def publish_split(df: DataFrame, flag_col: str, out_dir: str) -> None:
    """Write accepted and rejected rows in one pass, split by a boolean column.

    ``<out_dir>/<flag_col>=true`` receives the accepted rows (the output
    topic) and ``<out_dir>/<flag_col>=false`` the rejects with their reason;
    the input is read once.
    """
    df.write.mode("append").partitionBy(flag_col).parquet(out_dir)
