"""The changelog of each key's running counts, maintained batch by batch.

The job keeps every key's totals. A batch numbers its own records with parallel
running sums, in which a hot key is spread over many tasks, and adds the totals
of the batches before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.text import utf16_length
from keyrail.operators.numbering import running_totals
from keyrail.operators.partitioning import spread
from keyrail.streaming.history import is_done, read_changes
from keyrail.streaming.intake import Intake

COUNTS = ("char_count", "record_count")
CHANGES_SCHEMA = "key string, partition int, offset bigint, value bigint, route string"
TOTALS_SCHEMA = "key string, char_count bigint, record_count bigint"


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(*(F.sum(c).alias(c) for c in COUNTS))


def count_batch(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> None:
    """Publish the changes that one batch brings, each count in its own topic; a finished batch is not done again.

    ``arrived_at``, where the records have it, orders them; otherwise their timestamp does.
    """
    if is_done(spark, folder, batch_id):
        return
    intake = Intake(spark, folder, batch_id)
    arrived = "arrived_at" if "arrived_at" in batch.columns else "timestamp"
    records = intake.fresh(batch).filter("key is not null and value is not null").select(
        "key", "partition", "offset", F.col(arrived).alias("arrived_at"), utf16_length("value").cast("bigint").alias("char_count"), F.lit(1).cast("bigint").alias("record_count")
    )
    earlier = _summed(intake.kept("totals", TOTALS_SCHEMA)).select("key", *(F.col(c).alias(f"earlier_{c}") for c in COUNTS))
    running = running_totals(records, ["key"], ["arrived_at", "partition", "offset"], COUNTS).join(earlier, "key", "left")
    routes = F.array(*(F.struct(F.lit(c).alias("route"), (F.col(c) + F.coalesce(f"earlier_{c}", F.lit(0))).alias("value")) for c in COUNTS))
    changes = running.select("key", "partition", "offset", F.explode(routes).alias("change")).select("key", "partition", "offset", "change.value", "change.route")
    intake.add("totals", _summed(records), _summed)
    intake.commit(batch, changes, ["route"])


def read_count_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The published changes of both counts, one row per record."""
    changes = spread(read_changes(spark, folder, CHANGES_SCHEMA), "partition", "offset")
    values = [F.max(F.when(F.col("route") == c, F.col("value"))).alias(c) for c in COUNTS]
    return changes.groupBy("partition", "offset", "key").agg(*values)
