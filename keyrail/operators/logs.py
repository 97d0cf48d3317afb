"""Audits and maintenance of stored topics: copies, retries, compaction, partition health.

All of these group on record identity or on ``(topic, partition)`` /
``(topic, key)`` with aggregates Spark pre-aggregates before the shuffle, so
hot keys and the handful of partitions per topic do not concentrate work in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrail.functions.time import utc_unit
from keyrail.operators import scans

_ID = ["topic", "partition", "offset"]


def dedupe_redelivered(df: DataFrame) -> DataFrame:
    """One row per record identity with the number of copies delivered."""
    return df.groupBy(*_ID).agg(
        F.any_value("key").alias("key"),
        F.any_value("value").alias("value"),
        F.any_value("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("copies"),
    ).select("key", "value", "topic", "partition", "offset", "timestamp", "copies")


def dedupe_producer_retries(distinct: DataFrame) -> DataFrame:
    """Collapse equal (key, value, timestamp) records of one topic partition to the lowest offset.

    Grouping keys compare nulls as equal, and text exactly.
    """
    return distinct.groupBy("topic", "partition", "key", "value", "timestamp").agg(
        F.min("offset").alias("offset"), (F.count(F.lit(1)) - 1).alias("retries")
    ).select("key", "value", "topic", "partition", "offset", "timestamp", "retries")


def compact(distinct: DataFrame) -> DataFrame:
    """Latest record per (partition, key); keys whose latest record is a tombstone vanish."""
    latest = distinct.filter(F.col("key").isNotNull()).groupBy("partition", "key").agg(
        F.max_by(F.struct("value", "offset", "timestamp"), F.col("offset")).alias("r")
    )
    return latest.filter(F.col("r.value").isNotNull()).select(
        "key", F.col("r.value").alias("value"), "partition", F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp")
    )


def partition_summary(df: DataFrame) -> DataFrame:
    """Per (topic, partition): counts, offset range and gaps, nulls, time range, value bytes."""
    per_record = df.groupBy(*_ID).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.col("key").isNull().cast("int")).alias("null_key"),
        F.max(F.col("value").isNull().cast("int")).alias("null_value"),
        F.any_value("timestamp").alias("timestamp"),
        F.max(F.octet_length("value")).alias("bytes"),
    )
    s = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("n") - 1).alias("copies"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum("null_key").cast("bigint").alias("null_keys"),
        F.sum("null_value").cast("bigint").alias("null_values"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    return s.select(
        "topic",
        "partition",
        "records",
        F.col("copies").cast("bigint").alias("copies"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
        "null_keys",
        "null_values",
        "min_timestamp",
        "max_timestamp",
        "value_bytes",
    )


def key_partition_spread(distinct: DataFrame) -> DataFrame:
    """Keys whose records lie in two or more partitions of a topic, with the main partition."""
    per_part = distinct.filter(F.col("key").isNotNull()).groupBy("topic", "key", "partition").agg(
        F.count(F.lit(1)).alias("n")
    )
    # The main partition holds most records; on a tie the lowest partition wins.
    spread = per_part.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("n").alias("records"),
        F.max(F.struct(F.col("n"), (-F.col("partition")).alias("neg"))).alias("main"),
    )
    return spread.filter(F.col("partitions") >= 2).select(
        "topic",
        "key",
        "partitions",
        F.col("records").cast("bigint").alias("records"),
        (-F.col("main.neg")).cast("int").alias("main_partition"),
        F.col("main.n").alias("main_records"),
    )


def late_records(records: DataFrame, chunk_width: int = scans.DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Records whose timestamp lies behind the highest earlier timestamp of their partition.

    Copies are dropped in the same shuffle that lays records out by
    (topic, partition, chunk) for the running maximum.
    """
    laid_out = scans.distinct_by_chunk(
        records.select("topic", "partition", "offset", "key", "timestamp"), ["topic", "partition"], partition_col=None,
        chunk_width=chunk_width,
    )
    timed = scans.running_max(
        laid_out,
        ["topic", "partition"],
        "timestamp",
        "stream_time",
        inclusive=False,
        chunk_width=chunk_width,
    )
    late = timed.filter(F.col("stream_time").isNotNull() & (F.col("timestamp") < F.col("stream_time")))
    lateness = F.floor((F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("timestamp"))) / F.lit(1000))
    return late.select(
        "topic", "partition", "offset", "key", "timestamp", "stream_time", lateness.cast("bigint").alias("lateness_ms")
    )


def top_keys(distinct: DataFrame, k: int = 10) -> DataFrame:
    """The k keys with most records per topic, with their share of the topic's records.

    ``row_number() <= k`` lets Spark cut each task's keys to its local top k
    before the per-topic shuffle (window group limit).
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    counts = distinct.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = counts.groupBy("topic").agg(F.sum("records").alias("total"))
    # The null key ranks after every real key instead of being filtered out
    # first, so ranking and totals share one counting aggregate.
    w = Window.partitionBy("topic").orderBy(F.col("key").isNull().asc(), F.col("records").desc(), F.col("key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).filter((F.col("rank") <= k) & F.col("key").isNotNull())
    return ranked.join(totals, "topic").select(
        "topic",
        F.col("rank").cast("int").alias("rank"),
        "key",
        "records",
        (F.col("records") / F.col("total")).cast("double").alias("share"),
    )


SEQ_PATTERN = r"^[0-9]+\z"


def sequence_gaps(distinct: DataFrame) -> DataFrame:
    """Per key, whether decimal sequence numbers arrived complete and once.

    The first missing number is found with an anti join of ``seq + 1``
    against the received numbers, so no key's numbers are sorted in one task.
    """
    k = distinct.filter(F.col("key").isNotNull())
    seq = F.when(F.col("value").rlike(SEQ_PATTERN), F.col("value").try_cast("bigint"))
    k = k.select("key", seq.alias("seq"))
    stats = k.groupBy("key").agg(
        F.count_distinct("seq").alias("received"),
        F.max("seq").alias("max_seq"),
        F.count("seq").alias("valid"),
        F.count_if(F.col("seq").isNull()).alias("bad_values"),
    )
    got = k.filter(F.col("seq").isNotNull()).select("key", "seq").distinct()
    after_gap = got.select("key", (F.col("seq") + 1).alias("seq")).join(got, ["key", "seq"], "left_anti")
    zero = got.groupBy("key").agg(F.min("seq").alias("lo")).filter(F.col("lo") > 0).select("key", F.lit(0).cast("bigint").alias("seq"))
    candidates = after_gap.unionByName(zero).groupBy("key").agg(F.min("seq").alias("cand"))
    out = stats.join(candidates, "key", "left")
    return out.select(
        "key",
        "received",
        "max_seq",
        (F.col("max_seq") + 1 - F.col("received")).alias("missing"),
        F.when(F.col("cand") <= F.col("max_seq"), F.col("cand")).alias("first_missing"),
        (F.col("valid") - F.col("received")).alias("duplicates"),
        F.col("bad_values").cast("bigint").alias("bad_values"),
    )


def sent_vs_landed(sent: DataFrame, landed: DataFrame) -> DataFrame:
    """Per send attempt: landed copies, status and the first landing position.

    A landed record matches an attempt when topic, key (null matches null),
    value and timestamp = sent_at agree.
    """
    s = sent.select("send_id", "topic", "key", "value", "sent_at", F.col("partition").alias("requested_partition"))
    l = landed.select(
        F.col("topic").alias("l_topic"),
        F.col("key").alias("l_key"),
        F.col("value").alias("l_value"),
        F.col("timestamp").alias("l_ts"),
        F.col("partition").alias("l_partition"),
        F.col("offset").alias("l_offset"),
    )
    cond = (
        (F.col("topic") == F.col("l_topic"))
        & F.col("key").eqNullSafe(F.col("l_key"))
        & (F.col("value") == F.col("l_value"))
        & (F.col("sent_at") == F.col("l_ts"))
    )
    # Copies of one landed record are counted once through their identity, so
    # the landed side needs no separate deduplication shuffle.
    j = s.join(l, cond, "left")
    agg = j.groupBy("send_id", "requested_partition").agg(
        F.count_distinct("l_partition", "l_offset").alias("landed_copies"),
        F.min(F.when(F.col("l_offset").isNotNull(), F.struct("l_partition", "l_offset"))).alias("first"),
    )
    status: Column = (
        F.when(F.col("landed_copies") == 0, F.lit("missing"))
        .when(F.col("landed_copies") == 1, F.lit("landed"))
        .otherwise(F.lit("duplicated"))
    )
    return agg.select(
        "send_id",
        status.alias("status"),
        "landed_copies",
        F.col("first.l_partition").alias("partition"),
        F.col("first.l_offset").alias("offset"),
        "requested_partition",
    )


def throughput(distinct: DataFrame, unit: str = "minute") -> DataFrame:
    """Records and value bytes per topic and time unit, with the busiest partition of the unit.

    Two partially aggregated group-bys: per (topic, unit, partition), then per
    (topic, unit); the busiest partition is the one with most records, the
    lowest on a tie.
    """
    t = utc_unit("timestamp", unit).alias("period")
    per_part = distinct.groupBy("topic", t, "partition").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).alias("b")
    )
    out = per_part.groupBy("topic", "period").agg(
        F.sum("n").alias("records"),
        F.sum("b").alias("value_bytes"),
        F.max(F.struct(F.col("n"), (-F.col("partition")).alias("neg"))).alias("top"),
    )
    return out.select(
        "topic",
        "period",
        F.col("records").cast("bigint").alias("records"),
        F.col("value_bytes").cast("bigint").alias("value_bytes"),
        (-F.col("top.neg")).cast("int").alias("busiest_partition"),
        F.col("top.n").alias("busiest_records"),
    )


def new_keys(distinct: DataFrame, unit: str = "hour") -> DataFrame:
    """Per topic and time unit, the keys whose first record falls in it (keyed-state growth)."""
    first = distinct.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.min("timestamp").alias("first_seen"))
    return first.groupBy("topic", utc_unit("first_seen", unit).alias("period")).agg(
        F.count(F.lit(1)).alias("new_keys")
    )
