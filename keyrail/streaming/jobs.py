"""Continuous topic jobs: copy, subscribe, record transforms, keyed changelogs, upsert merge."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyrail.functions.binary import encode_int32_be, encode_int64_be, int32_or_fail
from keyrail.functions.json import lenient_fields
from keyrail.operators import transforms
from keyrail.operators.partitioning import dealt_by_rows
from keyrail.plans.ingest import split_lines
from keyrail.plans.pets import latest_per_id, validate_pets
from keyrail.plans.schemas import check_framed
from keyrail.sources.topics import records_from_position
from keyrail.streaming.counts import count_batch
from keyrail.streaming.history import is_done
from keyrail.streaming.intake import Intake
from keyrail.streaming.joins import join_batch
from keyrail.streaming.manifests import exists, newest, publish, published
from keyrail.streaming.sessions import session_batch
from keyrail.streaming.windows import window_batch

RECORD_SCHEMA = "key string, value string, topic string, partition int, offset bigint, timestamp timestamp"
PET_RECORD_SCHEMA = "key bigint, value string, topic string, partition int, offset bigint, timestamp timestamp"


def topic_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    schema: str = RECORD_SCHEMA,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic folder of Parquet record files as a stream (files are read once, in arrival order)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, out_dir: str, checkpoint: str, once: bool, partition_by: Sequence[str] = ()) -> StreamingQuery:
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start(out_dir)


def distinct_stream(stream: DataFrame, identity: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Drop redelivered copies of a record within the stream.

    Copies can recur at any later point and late records are legitimate, so
    the seen identities are kept in the state store without a watermark.
    """
    return stream.dropDuplicates(list(identity))


def _start_records(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    once: bool,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Publish what ``transform`` makes of each record that was not there before (``history.read_changes``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not is_done(spark, out_dir, batch_id):
            intake = Intake(spark, out_dir, batch_id)
            intake.commit(batch, transform(intake.fresh(batch)), partition_by)

    return _start_batches(stream, run, checkpoint, once)


def copied(records: DataFrame, target: str) -> DataFrame:
    """The records unchanged under the topic name ``target``, with the offsets they came from."""
    return records.select("key", "value", F.lit(target).alias("topic"), "partition", F.col("offset").alias("source_offset"), "timestamp")


def start_copy(
    stream: DataFrame, topic: str, target: str, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Copy every distinct record of ``topic`` unchanged into the target topic folder."""
    return start_transform(stream, topic, lambda records: copied(records, target), out_dir, checkpoint, once)


def start_subscribe(
    stream: DataFrame, topics: Sequence[str], out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Print every distinct record of the subscribed topics as a line, with its metadata."""

    def lines(records: DataFrame) -> DataFrame:
        return transforms.describe_records(records).select("topic", "partition", "offset", "line")

    return _start_records(stream.filter(F.col("topic").isin(list(topics))), lines, out_dir, checkpoint, once)


def start_transform(
    stream: DataFrame,
    topic: str,
    transform: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    once: bool = True,
    route_col: str | None = None,
) -> StreamingQuery:
    """Apply a stateless record operator (filter, map, flat-map, branch) to one topic.

    With ``route_col`` the output is split into one folder per route value,
    so one read of the source feeds every branch.
    """
    return _start_records(stream.filter(F.col("topic") == topic), transform, out_dir, checkpoint, once, [route_col] if route_col else ())


# --- Keyed aggregate changelog -------------------------------------------------

_AGG_OUT = "key string, partition int, offset bigint, char_count bigint, record_count bigint, reduced string"
_AGG_STATE = "char_count bigint, record_count bigint, reduced string"


def _utf16_len(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def _aggregate_updates(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    chars, count, reduced = state.get if state.exists else (0, 0, None)
    # A key's records of one micro-batch may arrive in several chunks; the
    # order inside the batch is restored before folding.
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["partition", "offset"])
    rows = []
    for p, o, v in zip(pdf["partition"], pdf["offset"], pdf["value"]):
        chars += _utf16_len(v)
        count += 1
        reduced = v if reduced is None else f"{reduced} {v}"
        rows.append((key[0], int(p), int(o), chars, count, reduced))
    state.update((chars, count, reduced))
    yield pd.DataFrame(rows, columns=["key", "partition", "offset", "char_count", "record_count", "reduced"])


def aggregate_changes_stream(stream: DataFrame, topic: str) -> DataFrame:
    """Per-record changelog of character count, record count and reduce, with per-key state."""
    s = distinct_stream(stream.filter(F.col("topic") == topic), ("partition", "offset"))
    s = s.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select("key", "value", "partition", "offset")
    return s.groupBy("key").applyInPandasWithState(
        _aggregate_updates, _AGG_OUT, _AGG_STATE, "append", GroupStateTimeout.NoTimeout
    )


def start_key_aggregates(
    stream: DataFrame, topic: str, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Publish each aggregate's per-record changes to its own topic folder (``route=...``).

    The character count is checked to fit 32 bits before it is written.
    """
    ch = aggregate_changes_stream(stream, topic)
    routed = ch.select(
        "key",
        "partition",
        "offset",
        F.explode(
            F.array(
                F.struct(F.lit("char_count").alias("route"), encode_int32_be(int32_or_fail("char_count", "char_count")).alias("value")),
                F.struct(F.lit("record_count").alias("route"), encode_int64_be("record_count").alias("value")),
                F.struct(F.lit("reduced").alias("route"), F.encode(F.col("reduced"), "UTF-8").alias("value")),
            )
        ).alias("r"),
    ).select("key", "partition", "offset", F.col("r.route").alias("route"), F.col("r.value").alias("value"))
    return _start(routed, out_dir, checkpoint, once, ["route"])


# --- Upsert merge ------------------------------------------------------------

MERGE_BUCKETS = 64


def merged_state(spark: SparkSession, table_dir: str, before: int | None = None, buckets: list[str] | None = None) -> DataFrame | None:
    """The merged table's current rows (live rows and tombstones), or None before the first batch.

    A batch writes new versions of the buckets it touches into a folder of its
    own, and then a manifest that names the current folder of every bucket. Only
    the folders that the newest manifest names are read. ``before`` and
    ``buckets`` restrict that to earlier batches and to some buckets.
    """
    manifest = newest(spark, table_dir, before)
    current = {b: v for b, v in manifest["current"].items() if buckets is None or b in buckets} if manifest else {}
    if not current:
        return None
    paths = [f"{table_dir}/versions/{version}/bucket={bucket}" for bucket, version in current.items()]
    schema = "id int, value string, partition int, offset bigint, deleted boolean"
    return spark.read.schema(schema).parquet(*paths)


def _latest_rows(df: DataFrame) -> DataFrame:
    return df.groupBy("id").agg(
        F.max_by(F.struct("value", "partition", "offset", "deleted"), F.struct("partition", "offset")).alias("r")
    ).select("id", "r.value", "r.partition", "r.offset", "r.deleted")


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_dir: str, buckets: int = MERGE_BUCKETS) -> None:
    """Fold one micro-batch of pet records into the stored table.

    The table is bucketed by ``pmod(hash(id), buckets)``; the number is chosen
    when the table is created, and later batches use the stored one.  A batch
    reads and writes only the buckets its ids fall in.  Per id the table keeps
    the latest record by (partition, offset), deletions included as tombstones,
    so a later batch holding an older record cannot bring a deleted id back.

    The batch counts once its manifest is there.  If it was cut off before, its
    files are named nowhere, and the replay starts from the manifest of the
    batch before.  The replay of a finished batch does nothing.
    """
    if exists(spark, f"{table_dir}/manifests/{batch_id}.json"):
        return
    manifest = newest(spark, table_dir, before=batch_id) or {"buckets": buckets, "current": {}}
    bucket = F.pmod(F.hash(F.col("id")), F.lit(manifest["buckets"]))
    update = latest_per_id(batch).select("id", "value", "partition", "offset", "deleted")
    # At most one row per bucket.
    touched = [str(r[0]) for r in update.select(bucket).distinct().collect()]
    state = merged_state(spark, table_dir, before=batch_id, buckets=touched)
    if state is not None:
        update = state.select(*update.columns).unionByName(update)
    version = f"{batch_id}-{uuid.uuid4().hex}"
    if touched:
        _latest_rows(update).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(f"{table_dir}/versions/{version}")
    current = manifest["current"] | {b: version for b in touched}
    publish(spark, f"{table_dir}/manifests/{batch_id}.json", {"buckets": manifest["buckets"], "current": current})


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live rows of a merged pets table: ``id, nombre, edad, tamano, partition, offset``."""
    state = merged_state(spark, table_dir)
    if state is None:
        return spark.createDataFrame([], "id int, nombre string, edad int, tamano string, partition int, offset bigint")
    fields = lenient_fields("value")
    return state.filter(~F.col("deleted")).select(
        "id", *[c.alias(n) for n, c in fields.items()], "partition", "offset"
    )


def start_merge(stream: DataFrame, table_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Continuously merge a pets record stream's upserts and deletions into ``table_dir``."""
    spark = stream.sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id, table_dir)

    return _start_batches(stream, run, checkpoint, once)


def _start_batches(stream: DataFrame, run: Callable[[DataFrame, int], None], checkpoint: str, once: bool) -> StreamingQuery:
    def run_dealt(batch: DataFrame, batch_id: int) -> None:
        with dealt_by_rows(batch):
            run(batch, batch_id)

    w = stream.writeStream.foreachBatch(run_dealt).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="10 seconds")
    return w.start()


def start_join_changes(
    stream: DataFrame,
    left_topic: str,
    right_topic: str,
    width_us: int,
    out_dir: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingQuery:
    """Publish the eager inner, left and outer join changelogs, one folder per route (``joins.read_join_changes``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        join_batch(batch.sparkSession, batch, batch_id, out_dir, left_topic, right_topic, width_us)

    return _start_batches(stream, run, checkpoint, once)


def start_count_changes(stream: DataFrame, topic: str, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Publish the changelogs of each key's character count and record count (``counts.read_count_changes``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        count_batch(batch.sparkSession, batch, batch_id, out_dir)

    return _start_batches(stream.filter(F.col("topic") == topic), run, checkpoint, once)


def start_sessions(stream: DataFrame, topics: Mapping[str, str], gap_us: int, out_dir: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Maintain each key's sessions of activity over several topics (``sessions.read_sessions``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        session_batch(batch.sparkSession, batch, batch_id, out_dir, topics, gap_us)

    return _start_batches(stream.filter(F.col("topic").isin(*topics.values())), run, checkpoint, once)


def start_window_changes(
    stream: DataFrame,
    topic: str,
    out_dir: str,
    checkpoint: str,
    size_us: int = 20_000_000,
    retention_us: int = 24 * 3600 * 1_000_000,
    once: bool = True,
) -> StreamingQuery:
    """Publish one topic's window changelog (``windows.read_window_changes``)."""

    def run(batch: DataFrame, batch_id: int) -> None:
        window_batch(batch.sparkSession, batch, batch_id, out_dir, size_us, retention_us)

    return _start_batches(stream.filter(F.col("topic") == topic), run, checkpoint, once)


def stream_from_position(
    spark: SparkSession, stream: DataFrame, folder: str, start, file_glob: str | None = None, ends_file: str | None = None
) -> DataFrame:
    """A topic-folder stream starting at ``earliest``, ``latest`` or per-partition offsets.

    ``latest`` passes only records beyond the highest offset that each partition
    has at the first start; partitions not yet present start at their first
    record. These offsets are stored in ``ends_file``, which belongs beside the
    query's checkpoint. A restart reads them again, so records that arrive while
    the job is stopped are not lost.
    """
    if start != "latest":
        return records_from_position(stream, start)
    if not ends_file:
        raise ValueError("a start at latest needs ends_file, a path beside the checkpoint")
    if not exists(spark, ends_file):
        reader = spark.read.option("pathGlobFilter", file_glob) if file_glob else spark.read
        # One row per topic partition.
        found = reader.parquet(folder).groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()
        publish(spark, ends_file, {"ends": [[r["topic"], r["partition"], r["end"]] for r in found]})
    ends = spark.createDataFrame([tuple(x) for x in published(spark, ends_file)["ends"]], "topic string, partition int, _end bigint")
    return stream.join(ends, ["topic", "partition"], "left").filter(
        F.col("_end").isNull() | (F.col("offset") > F.col("_end"))
    ).drop("_end")


def start_validate_pets(stream: DataFrame, out_dir: str, checkpoint: str, once: bool = True, allow_extra: bool = False) -> StreamingQuery:
    """Validate a pets record stream: valid records under ``valid=true``, rejects with reasons under ``valid=false``."""

    def checked(records: DataFrame) -> DataFrame:
        return validate_pets(records, allow_extra=allow_extra, keep_record=True)

    return _start_records(stream, checked, out_dir, checkpoint, once, ["valid"])


def start_check_schema_ids(
    stream: DataFrame, registry: DataFrame, out_dir: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Check framed records against the registry (a static table joined to each micro-batch).

    Admitted records keep their body and go under ``valid=true``; rejects are
    quarantined under ``valid=false`` with their reason.
    """
    return _start_records(stream, lambda records: check_framed(records, registry, keep_record=True), out_dir, checkpoint, once, ["valid"])


def start_ingest_lines(lines: DataFrame, out_dir: str, checkpoint: str, sep: str = ":", once: bool = True) -> StreamingQuery:
    """Split arriving console lines into records (``accepted=true``) and rejected lines (``accepted=false``)."""
    return _start(split_lines(lines, sep), out_dir, checkpoint, once, ["accepted"])
