"""The eager band-join changelog, maintained batch by batch.

Each batch joins its records with all that came before, by key and time bucket
as in ``keyrail.operators.joins``. Records of any age can still find partners,
and a hot key is spread over its time buckets. A record without an earlier
partner is written with a null side at once, and that row is never retracted.
For batches in arrival order the rows equal those of the batch job, however the
records are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.operators.joins import band_join_changes
from keyrail.streaming.history import BatchHistory, is_done, read_changes

CHANGES_SCHEMA = (
    "key string, value string, left_partition int, left_offset bigint, right_partition int, right_offset bigint, route string"
)
_RECORD = ("key", "value", "topic", "partition", "offset", "timestamp")


def join_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str, left_topic: str, right_topic: str, width_us: int) -> None:
    """Publish the join changes that one batch brings; a finished batch is not done again.

    ``arrived_at``, where the records have it, orders them; otherwise their timestamp does.
    """
    if is_done(spark, folder, batch_id):
        return
    history = BatchHistory(spark, folder, batch_id, "timestamp")
    arrived = "arrived_at" if "arrived_at" in batch.columns else "timestamp"
    records = batch.filter(F.col("topic").isin(left_topic, right_topic) & F.col("key").isNotNull() & F.col("value").isNotNull())
    identity = ["topic", "partition", "offset"]
    known = history.add(records.select(*_RECORD, F.col(arrived).alias("arrived_at")).dropDuplicates(identity), identity, width_us)
    left, right = (known.filter(F.col("topic") == topic) for topic in (left_topic, right_topic))
    history.commit(band_join_changes(left, right, width_us), ["route"])


def read_join_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The published changes: ``route``, ``key``, ``value`` and the positions of both records."""
    return read_changes(spark, folder, CHANGES_SCHEMA).select(
        "route", "key", "value", "left_partition", "left_offset", "right_partition", "right_offset"
    )
