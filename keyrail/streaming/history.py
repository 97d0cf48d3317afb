"""Records that a streaming job has taken in, kept by the hour of their event time.

Jobs whose records can meet partners of any age cannot bound their state by a
watermark. They keep the records in the shared folder instead. A batch opens
only the hours that its own records touch, derives its changes from them with
the operators of the batch jobs, and adds its own records to those hours. An hour
that has many files by then is written anew as one. Then the batch's manifest
makes records and changes count together, so a restart neither loses nor
repeats a row. Files that are no longer named stay in storage.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyrail.streaming import manifests

HOUR_US = 3600 * 1_000_000
#: So many batches add to an hour before its records are merged.
MOST_PARTS = 12


class BatchHistory:
    """One batch's view of the kept records below ``folder``; ``time_col`` gives a record's hour."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int, time_col: str):
        self.spark, self.folder, self.batch_id, self.time_col = spark, folder, batch_id, time_col
        self.manifest = manifests.newest(spark, folder, before=batch_id) or {"current": {}}
        self.current: dict[str, list[str]] = dict(self.manifest["current"])
        self.version = f"{batch_id}-{uuid.uuid4().hex}"

    def _read(self, hours: Sequence[int], schema) -> DataFrame:
        paths = [f"{self.folder}/records/{version}/hour={h}" for h in hours for version in self.current.get(str(h), [])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def add(self, records: DataFrame, identity: Sequence[str], reach_us: int = 0) -> DataFrame:
        """Store the records whose identity is not there yet; no two of ``records`` may share theirs.

        Returns all kept records of the touched hours and of those within
        ``reach_us`` of them; ``fresh`` marks the ones that this batch brought.
        """
        hour = F.floor(F.unix_micros(self.time_col) / F.lit(HOUR_US))
        rows = fresh = records.withColumn("batch", F.lit(self.batch_id).cast("bigint"))
        hours, full = [], []
        # Without earlier records, the hours are known when the batch's own are written, and it is worked out only once.
        first = not self.current
        if not first:
            # One value per hour of event time.
            hours = sorted(r[0] for r in records.select(hour).distinct().collect())
            known = self._read(hours, fresh.schema)
            rows = fresh.join(known.select(*identity), list(identity), "left_anti")
            full = [h for h in hours if len(self.current.get(str(h), [])) >= MOST_PARTS]
            if full:
                rows = rows.unionByName(self._read(full, fresh.schema))
        if hours or first:
            # Large hours are split over several tasks and small ones share a task.
            rows.withColumn("hour", hour).hint("rebalance", "hour").write.partitionBy("hour").parquet(f"{self.folder}/records/{self.version}")
            # An hour that copies alone touched has no new files.
            for h in manifests.values(self.spark, f"{self.folder}/records/{self.version}", "hour"):
                self.current[h] = [*([] if int(h) in full else self.current.get(h, [])), self.version]
        if first:
            hours = [int(h) for h in self.current]
        reach = -(-reach_us // HOUR_US)
        near = sorted({h + k for h in hours for k in range(-reach, reach + 1)})
        return self._read(near, fresh.schema).withColumn("fresh", F.col("batch") == self.batch_id).drop("batch")

    def commit(self, changes: DataFrame, partition_by: Sequence[str] = (), **facts) -> None:
        """Write the batch's changes and make them count, together with its records and ``facts``."""
        # A window's texts repeat each other, which this compression makes the most of.
        changes.write.option("compression", "zstd").partitionBy(*partition_by).parquet(f"{self.folder}/changes/run={self.version}")
        manifest = {"current": self.current, "changes": self.version, **facts}
        manifests.publish(self.spark, f"{self.folder}/manifests/{self.batch_id}.json", manifest)


def is_done(spark: SparkSession, folder: str, batch_id: int) -> bool:
    return manifests.exists(spark, f"{folder}/manifests/{batch_id}.json")


def read_changes(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """All changes that finished batches published below ``folder``."""
    if not manifests.batches(spark, folder):
        return spark.createDataFrame([], schema)
    # One row per batch.
    named = spark.read.text(f"{folder}/manifests/*.json", wholetext=True).select(F.get_json_object("value", "$.changes"))
    paths = [f"{folder}/changes/run={r[0]}" for r in named.collect()]
    return spark.read.schema(schema).option("basePath", f"{folder}/changes").parquet(*paths).drop("run")
