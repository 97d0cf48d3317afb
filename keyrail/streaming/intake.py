"""Taking in each record of a stream once, however often and however late its copies come again.

What was seen is kept as one bit per offset, in bitmaps of 32768 offsets. Runs
of offsets without gaps compress to next to nothing, so the kept state grows
with the gaps and not with the records. Every batch adds a small table of
bitmaps of its own; now and then the tables are merged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.sources.topics import TOPIC_IDENTITY
from keyrail.streaming import manifests

#: A batch reads so many tables of earlier ones at most; then they become one.
MOST_PARTS = 12
SEEN_SCHEMA = "topic string, partition int, bucket bigint, bits binary"


class Intake:
    """One batch's view of what a job below ``folder`` has taken in, and the tables that the job keeps for itself.

    Nothing that a batch writes counts before its manifest, so a batch that was
    cut off is done afresh and leaves no trace.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id
        self.parts: dict[str, list[str]] = (manifests.newest(spark, folder, before=batch_id) or {"parts": {}})["parts"]
        self.version = f"{batch_id}-{uuid.uuid4().hex}"

    def kept(self, table: str, schema: str) -> DataFrame:
        """The rows that earlier batches have added to ``table``."""
        paths = [f"{self.folder}/{table}/{part}" for part in self.parts.get(table, [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, table: str, rows: DataFrame, merged: Callable[[DataFrame], DataFrame]) -> None:
        """Add a batch's rows to ``table``; ``merged`` joins rows that belong together."""
        parts = self.parts.get(table, [])
        if len(parts) >= MOST_PARTS:
            rows, parts = merged(self.kept(table, rows.schema.simpleString()[7:-1].replace(":", " ")).unionByName(rows)), []
        rows.write.parquet(f"{self.folder}/{table}/{self.version}")
        self.parts = self.parts | {table: [*parts, self.version]}

    def fresh(self, batch: DataFrame) -> DataFrame:
        """The batch's records that no earlier batch had, each once."""
        rows = batch.dropDuplicates(list(TOPIC_IDENTITY)).withColumn("_bucket", F.bitmap_bucket_number("offset"))
        if not self.parts.get("seen"):
            return rows.drop("_bucket")
        least, most = batch.select(F.bitmap_bucket_number("offset").alias("b")).agg(F.min("b"), F.max("b")).first()
        near = self.kept("seen", SEEN_SCHEMA).filter(F.col("bucket").between(least or 0, most or 0))
        seen = _merged_bitmaps(near).withColumnRenamed("bucket", "_bucket")
        known = rows.join(seen, ["topic", "partition", "_bucket"], "left")
        return known.filter(~F.coalesce(_bit(F.col("bits"), F.bitmap_bit_position("offset")), F.lit(False))).drop("_bucket", "bits")

    def commit(self, batch: DataFrame, changes: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write the batch's ``changes`` and make them count, together with its offsets and kept tables."""
        changes.write.partitionBy(*partition_by).parquet(f"{self.folder}/changes/run={self.version}")
        bucket, position = F.bitmap_bucket_number("offset").alias("bucket"), F.bitmap_bit_position("offset")
        self.add("seen", batch.groupBy("topic", "partition", bucket).agg(F.bitmap_construct_agg(position).alias("bits")), _merged_bitmaps)
        manifests.publish(self.spark, f"{self.folder}/manifests/{self.batch_id}.json", {"changes": self.version, "parts": self.parts})


def _merged_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic", "partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))


def _bit(bits: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bits, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), position % 8)) % 2 == 1
