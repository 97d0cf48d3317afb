"""Stream equals batch: the same records fed in several micro-batches, with a restart."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keyrail.operators import partitioning, transforms
from keyrail.plans import streams
from keyrail.session import run_dir
from keyrail.sources.topics import read_table
from keyrail.streaming import history, intake, jobs
from keyrail.streaming.counts import read_count_changes
from keyrail.streaming.history import BatchHistory, read_changes
from keyrail.streaming.intake import Intake
from keyrail.streaming.joins import read_join_changes
from keyrail.streaming.manifests import newest
from keyrail.streaming.sessions import read_sessions, session_batch
from keyrail.streaming.windows import read_window_changes, window_batch
from tests.compare import assert_same
from tests.records import records


def _stage(spark, df, folder, pieces):
    """Write ``df`` as ``pieces`` files in position order (one micro-batch each)."""
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("partition", "offset")))
    for i in range(1, pieces + 1):
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_copy_resumes_without_loss_or_repeats(spark, small_dir):
    run = run_dir(spark, "stream-copy")
    src = read_table(spark, small_dir, "topic_log")
    names = src.filter("topic = 'shelter.names'")
    first = names.filter("offset < 150")
    rest = names.filter("offset >= 150")
    first.write.parquet(f"{run}/in")
    q = jobs.start_copy(jobs.topic_stream(spark, f"{run}/in"), "shelter.names", "copy", f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    rest.write.mode("append").parquet(f"{run}/in")
    first.limit(5).write.mode("append").parquet(f"{run}/in")  # redelivered copies
    q = jobs.start_copy(jobs.topic_stream(spark, f"{run}/in"), "shelter.names", "copy", f"{run}/out", f"{run}/ck")
    q.awaitTermination()
    out = read_changes(spark, f"{run}/out", jobs.copied(src, "copy").schema)
    cols = ["key", "value", "partition", "source_offset", "timestamp"]
    exp = names.distinct().withColumnRenamed("offset", "source_offset")
    assert _rows(out, cols) == _rows(exp, cols)


def test_subscribe_and_branch_match_batch(spark, small_dir):
    run = run_dir(spark, "stream-sub")
    src = read_table(spark, small_dir, "topic_log")
    _stage(spark, src, f"{run}/in", 3)
    topics = ["shelter.checkins", "shelter.checkouts"]
    jobs.start_subscribe(jobs.topic_stream(spark, f"{run}/in", max_files_per_trigger=1), topics, f"{run}/sub", f"{run}/ck1").awaitTermination()
    exp = transforms.describe_records(src.filter(F.col("topic").isin(topics)).distinct())
    assert _rows(read_changes(spark, f"{run}/sub", "topic string, partition int, offset bigint, line string"), ["topic", "partition", "offset", "line"]) == _rows(exp, ["topic", "partition", "offset", "line"])
    jobs.start_transform(
        jobs.topic_stream(spark, f"{run}/in", max_files_per_trigger=1),
        "shelter.names",
        lambda d: transforms.branch_by_key_prefix(d).select("branch", "key", "value", "partition", "offset"),
        f"{run}/br",
        f"{run}/ck2",
        route_col="branch",
    ).awaitTermination()
    exp = transforms.branch_by_key_prefix(src.filter("topic = 'shelter.names'").distinct())
    cols = ["branch", "key", "value", "partition", "offset"]
    assert _rows(read_changes(spark, f"{run}/br", exp.select(*cols).schema), cols) == _rows(exp, cols)


def test_key_aggregates_publish_routes(spark, small_dir):
    run = run_dir(spark, "stream-routes")
    src = read_table(spark, small_dir, "topic_log").filter("topic = 'shelter.names'")
    src.write.parquet(f"{run}/in")
    jobs.start_key_aggregates(jobs.topic_stream(spark, f"{run}/in"), "shelter.names", f"{run}/out", f"{run}/ck").awaitTermination()
    out = spark.read.parquet(f"{run}/out")
    assert {r.route for r in out.select("route").distinct().collect()} == {"char_count", "record_count", "reduced"}
    assert out.filter("route = 'char_count'").select(F.max(F.octet_length("value"))).first()[0] == 4


def _fed_in_arrival_order(spark, tables_dir, topics, folder, start):
    """Run a job on four files in arrival order, stopped after the second; redelivered copies come in later files too."""
    position = ["topic", "partition", "offset"]
    log = read_table(spark, tables_dir, "topic_log").filter(F.col("topic").isin(*topics)).distinct()
    arrivals = read_table(spark, tables_dir, "arrivals").distinct()
    order = Window.orderBy(F.coalesce("arrived_at", "timestamp"), "topic", "partition", "offset")
    pieces = log.join(arrivals, position, "left").withColumn("piece", F.ntile(4).over(order)).drop("arrived_at").cache()
    for run in ((1, 2), (3, 4)):
        for i in run:
            again = (F.col("piece") < i) & (F.col("offset") % 7 == i)
            pieces.filter((F.col("piece") == i) | again).drop("piece").coalesce(1).write.mode("append").parquet(folder)
        start(streams.arrived_records(spark, tables_dir, jobs.topic_stream(spark, folder, max_files_per_trigger=1))).awaitTermination()


def test_join_changelog_keeps_late_partners(spark, small_dir):
    run = run_dir(spark, "stream-join")
    topics = ("shelter.checkins", "shelter.checkouts")
    _fed_in_arrival_order(
        spark, small_dir, topics, f"{run}/in", lambda s: jobs.start_join_changes(s, *topics, 300 * 1_000_000, f"{run}/out", f"{run}/ck")
    )
    assert_same(read_join_changes(spark, f"{run}/out"), streams.ARRIVED_JOIN_CHANGES_SQL, small_dir)


def test_count_changelog_in_arrival_order(spark, small_dir, monkeypatch):
    monkeypatch.setattr(intake, "MOST_PARTS", 2)  # kept tables are merged during the test
    run = run_dir(spark, "stream-counts")
    _fed_in_arrival_order(spark, small_dir, ["shelter.names"], f"{run}/in", lambda s: jobs.start_count_changes(s, "shelter.names", f"{run}/out", f"{run}/ck"))
    assert_same(read_count_changes(spark, f"{run}/out"), streams.ARRIVED_COUNT_CHANGES_SQL, small_dir)


def test_sessions_merge_in_arrival_order(spark, small_dir, monkeypatch):
    monkeypatch.setattr(intake, "MOST_PARTS", 2)
    run = run_dir(spark, "stream-sessions")
    topics, gap = streams.ACTIVITY, 300 * 1_000_000
    _fed_in_arrival_order(spark, small_dir, topics.values(), f"{run}/in", lambda s: jobs.start_sessions(s, topics, gap, f"{run}/out", f"{run}/ck"))
    assert_same(read_sessions(spark, f"{run}/out", topics), streams.ACTIVITY_SESSIONS_SQL, small_dir)


def test_late_record_closes_a_gap(spark):
    folder, topics, gap = run_dir(spark, "sessions"), {"seen": "t"}, 10 * 1_000_000
    batches = [[("k", "v", 0, 0, 0), ("k", "v", 20.000001, 0, 1)], [("k", "v", 10, 0, 2)], [("k", "v", 10.000001, 0, 3), ("k", "v", 10, 0, 2)]]
    ends = []
    for i, rows in enumerate(batches):
        session_batch(spark, records(spark, rows), i, folder, topics, gap)
        found = read_sessions(spark, folder, topics).orderBy("session_start").collect()
        ends.append([((r.session_end - r.session_start).total_seconds(), r.seen) for r in found])
    assert ends == [[(0, 1), (0, 1)], [(10, 2), (0, 1)], [(20.000001, 4)]]


def test_intake_tells_every_offset(spark):
    folder, schema = run_dir(spark, "intake"), "topic string, partition int, offset bigint"
    batches = [[0, 1, 8, 32768, 32769, 70000], [0, 2, 8, 9, 32768, 65536], [*range(12), 32767, 32769, 65536, 70000]]
    taken = []
    for i, offsets in enumerate(batches):
        batch = spark.createDataFrame([("t", p, o) for o in offsets for p in (0, 1) if p == 0 or o % 2 == 0] * 2, schema)
        own = Intake(spark, folder, i)
        taken += [(r.partition, r.offset) for r in own.fresh(batch).collect()]
        own.commit(batch, own.fresh(batch))
    assert sorted(taken) == sorted({(p, o) for offsets in batches for o in offsets for p in (0, 1) if p == 0 or o % 2 == 0})


def test_hours_grow_by_new_records_until_merged(spark, monkeypatch):
    monkeypatch.setattr(history, "MOST_PARTS", 2)
    folder = run_dir(spark, "history")
    for i in range(4):
        batch = BatchHistory(spark, folder, i, "timestamp")
        kept = batch.add(records(spark, [("k", "v", j, 0, j) for j in range(max(0, i - 1), i + 1)]), ["partition", "offset"])
        assert sorted((r.offset, r.fresh) for r in kept.collect()) == [(j, j == i) for j in range(i + 1)]
        batch.commit(kept)
        assert len(next(iter(newest(spark, folder)["current"].values()))) == [1, 2, 1, 2][i]


def test_window_changelog_goes_by_each_partitions_clock(spark, small_dir):
    run = run_dir(spark, "stream-window")
    _fed_in_arrival_order(
        spark, small_dir, ["shelter.names"], f"{run}/in", lambda s: jobs.start_window_changes(s, "shelter.names", f"{run}/out", f"{run}/ck")
    )
    assert_same(read_window_changes(spark, f"{run}/out"), streams.ARRIVED_WINDOW_CHANGES_SQL, small_dir)


def test_window_batches_carry_clocks_and_keep_past_hours(spark):
    from tests.records import records

    folder = run_dir(spark, "window-batches")
    # Partition 1 runs two days ahead and must not close the windows of partition 0.
    rows = [("1", "a", 1, 0, 0), ("9", "z", 200000, 1, 0), ("1", "b", 2, 0, 1), ("2", "y", 86400, 0, 2), ("1", "c", 3, 0, 3), (None, None, 200000, 0, 4), ("1", "d", 5, 2, 0)]
    for i, row in enumerate(rows):
        window_batch(spark, records(spark, [row]), i, folder)
        window_batch(spark, records(spark, [row]), i, folder)
    got = sorted((r.partition, r.offset, r.key, r.value) for r in read_window_changes(spark, folder).collect())
    # Partition 2 appears last; by its own clock it is not late.
    assert got == [(0, 0, "1", "a"), (0, 1, "1", "a b"), (0, 2, "2", "y"), (1, 0, "9", "z"), (2, 0, "1", "a b d")]


def test_merge_batch_tombstones_and_replay(spark):
    from tests.records import at

    run = run_dir(spark, "merge-unit")
    schema = "key bigint, value string, topic string, partition int, offset bigint, timestamp timestamp"

    # Made-up pet records for the test.
    def batch(rows):
        return spark.createDataFrame([(k, v, "shelter.pets", p, o, at(o)) for k, v, p, o in rows], schema)

    first = batch([(1, '{"nombre":"a"}', 0, 5), (2, '{"nombre":"b"}', 0, 1), (3, '{"nombre":"c"}', 1, 0)])
    second = batch([(1, None, 0, 6), (2, '{"nombre":"old"}', 0, 0), (3, "{bad", 1, 1)])
    jobs.merge_batch(spark, first, 0, f"{run}/t")
    jobs.merge_batch(spark, second, 1, f"{run}/t")
    jobs.merge_batch(spark, second, 1, f"{run}/t")  # a replayed batch changes nothing
    got = sorted((r.id, r.nombre, r.partition, r.offset) for r in jobs.read_merged(spark, f"{run}/t").collect())
    assert got == [(2, "b", 0, 1), (3, "c", 1, 0)]
    # An older record of a deleted id arriving later does not bring it back.
    jobs.merge_batch(spark, batch([(1, '{"nombre":"z"}', 0, 2)]), 2, f"{run}/t")
    assert sorted(r.id for r in jobs.read_merged(spark, f"{run}/t").collect()) == [2, 3]


def test_sketch_streams(spark, small_dir):
    from keyrail.plans import sketching
    from keyrail.streaming.sketches import distinct_keys_stream, heavy_hitters_stream

    run = run_dir(spark, "stream-sketch")
    src = read_table(spark, small_dir, "topic_log").distinct()
    _stage(spark, src, f"{run}/in", 3)
    stream = jobs.topic_stream(spark, f"{run}/in", max_files_per_trigger=1)
    q = heavy_hitters_stream(stream, phi=0.05, eps=0.01).writeStream.outputMode("update").format("memory").queryName(
        "hh_stream_test"
    ).option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start()
    q.awaitTermination()
    final = spark.sql(
        "SELECT topic, key, max_by(approx_records, topic_records) AS n, max(topic_records) AS total "
        "FROM hh_stream_test GROUP BY topic, key HAVING max(topic_records) = "
        "(SELECT max(topic_records) FROM hh_stream_test h WHERE h.topic = hh_stream_test.topic)"
    ).collect()
    exact = {(r.topic, r.key): r["count"] for r in src.groupBy("topic", "key").count().collect()}
    totals = {r.topic: r["count"] for r in src.groupBy("topic").count().collect()}
    got = {(r.topic, r.key): r.n for r in final}
    for (t, key), n in exact.items():
        if key is not None and n >= 0.05 * totals[t]:
            assert (t, key) in got
    for (t, key), n in got.items():
        assert exact[(t, key)] - 0.01 * totals[t] <= n <= exact[(t, key)]
    assert sketching.hot_keys_approx(spark, small_dir, 0.05, 0.01).count() >= 1
    # Closed hours never exceed the batch estimate: the stream drops records later
    # than the watermark's lateness (here whole partitions arrive after others).
    dk = distinct_keys_stream(jobs.topic_stream(spark, f"{run}/in", max_files_per_trigger=1))
    dk.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck2").trigger(availableNow=True).start(
        f"{run}/dk"
    ).awaitTermination()
    streamed = {(r.topic, r.hour): r.approx_keys for r in spark.read.parquet(f"{run}/dk").collect()}
    batch = {(r.topic, r.hour): r.approx_keys for r in sketching.distinct_keys_approx(spark, small_dir).collect()}
    assert streamed and all(v <= batch[k] * 1.05 + 1 for k, v in streamed.items())


def test_case_variants_and_line_ingest_streams(spark, small_dir):
    from keyrail.plans import ingest

    run = run_dir(spark, "stream-case")
    src = read_table(spark, small_dir, "topic_log")
    _stage(spark, src, f"{run}/in", 2)
    jobs.start_transform(
        jobs.topic_stream(spark, f"{run}/in", max_files_per_trigger=1),
        "shelter.names",
        lambda d: transforms.case_variants(d).select("key", "value", "partition", "offset", "seq", "timestamp"),
        f"{run}/cv",
        f"{run}/ck1",
    ).awaitTermination()
    exp = transforms.case_variants(src.filter("topic = 'shelter.names'").distinct())
    cols = ["key", "value", "partition", "offset", "seq"]
    assert _rows(read_changes(spark, f"{run}/cv", exp.select(*cols).schema), cols) == _rows(exp, cols)

    read_table(spark, small_dir, "console_lines").write.parquet(f"{run}/lines")
    lines = spark.readStream.schema("file string, line_no bigint, line string").parquet(f"{run}/lines")
    jobs.start_ingest_lines(lines, f"{run}/ing", f"{run}/ck2").awaitTermination()
    got = spark.read.parquet(f"{run}/ing").withColumn("accepted", F.col("accepted").cast("boolean"))
    exp = ingest.ingest_console_text(spark, small_dir)
    cols = ["file", "line_no", "accepted", "key", "value"]
    assert _rows(got, cols) == _rows(exp, cols)


def test_merge_replays_a_batch_that_was_cut_off(spark, monkeypatch):
    from tests.records import at

    run = run_dir(spark, "merge-crash")
    schema = "key bigint, value string, topic string, partition int, offset bigint, timestamp timestamp"

    # Made-up pet records for the test.
    def batch(ids, offset):
        return spark.createDataFrame([(i, f'{{"nombre":"n{i}"}}', "shelter.pets", 0, offset + i, at(i)) for i in ids], schema)

    jobs.merge_batch(spark, batch(range(40), 0), 0, f"{run}/t", buckets=4)

    def stop(*_):
        raise RuntimeError("stopped before the manifest")

    with monkeypatch.context() as m:
        m.setattr(jobs, "publish", stop)
        with pytest.raises(RuntimeError):
            jobs.merge_batch(spark, batch([40], 100), 1, f"{run}/t")
    assert jobs.read_merged(spark, f"{run}/t").count() == 40
    jobs.merge_batch(spark, batch([40], 100), 1, f"{run}/t")
    assert jobs.read_merged(spark, f"{run}/t").count() == 41
    files = jobs.merged_state(spark, f"{run}/t").inputFiles()
    assert len({f.split("bucket=")[1].split("/")[0] for f in files}) == len({f.rsplit("/", 1)[0] for f in files}) == 4


def test_large_batches_are_dealt_by_their_rows(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 10)
    run, seen = run_dir(spark, "dealt"), []
    names = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]

    def count_tasks(batch, batch_id):
        seen.append((batch.groupBy("offset").count().rdd.getNumPartitions(), [batch.sparkSession.conf.get(n) for n in names]))

    for i, n in enumerate((200, 20)):
        records(spark, [("k", "v", 0, 0, 1000 * i + j) for j in range(n)]).coalesce(1).write.mode("append").parquet(f"{run}/in")
        stream = jobs.topic_stream(spark, f"{run}/in")
        jobs._start_batches(stream, count_tasks, f"{run}/ck", once=True).awaitTermination()
    assert seen[0] == (20, ["20", "false"])
    # A small batch is left to adaptive execution, which brings its rows together.
    assert seen[1][0] < 8 and seen[1][1] == [spark.conf.get(n) for n in names]


def test_arrivals_are_dealt_by_their_rows(spark, small_dir, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    log, arrivals = (read_table(spark, small_dir, name) for name in ("topic_log", "arrivals"))
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as for tables too large to be sent to every task
    try:
        arrived = streams.arrived_records(spark, small_dir, log)
        assert arrived.rdd.getNumPartitions() == -(-arrivals.count() // 100)
        assert arrived.count() == log.count()
    finally:
        spark.conf.set(broadcast, before)


def test_first_batch_is_worked_out_once(spark):
    worked_out = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def counted(time):
        worked_out.add(1)
        return time

    batch = records(spark, [("k", "v", 3600 * i, 0, i) for i in range(5)]).withColumn("timestamp", counted("timestamp"))
    kept = BatchHistory(spark, run_dir(spark, "worked-out"), 0, "timestamp").add(batch, ["partition", "offset"])
    assert kept.count() == 5 and worked_out.value == 5
