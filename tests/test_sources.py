"""Publishing, start positions and connector options."""

from __future__ import annotations

from pyspark.sql import functions as F
from keyrail.session import run_dir
from keyrail.sources import kafka, publish
from keyrail.sources.topics import records_from_position
from keyrail.streaming import jobs
from tests.records import records


def test_sequence_partitions(spark):
    df = publish.assign_offsets(publish.sequence_records(spark, "counts"))
    rows = {r.value: (r.key, r.partition, r.offset) for r in df.collect()}
    assert len(rows) == 100
    assert rows["0"] == ("count", 0, 0) and rows["49"] == ("count", 0, 49)
    assert rows["50"] == ("count", 1, 0) and rows["99"] == ("count", 1, 49)


def test_positions(spark):
    df = records(spark, [("a", "x", 0, 0, 0), ("a", "y", 1, 0, 1), ("b", "z", 2, 1, 0), ("b", "w", 3, 1, 5)])
    assert records_from_position(df, "earliest").count() == 4
    assert records_from_position(df, "latest").count() == 0
    got = sorted((r.partition, r.offset) for r in records_from_position(df, {0: 1}).collect())
    assert got == [(0, 1)]
    got = sorted((r.partition, r.offset) for r in records_from_position(df, {1: 3, 0: 0}).collect())
    assert got == [(0, 0), (0, 1), (1, 5)]


def test_start_at_latest_survives_a_restart(spark):
    run = run_dir(spark, "latest")
    records(spark, [("a", "old", 0, 0, 0), ("a", "old2", 1, 0, 1)]).write.parquet(f"{run}/in")

    def start():
        stream = jobs.stream_from_position(spark, jobs.topic_stream(spark, f"{run}/in"), f"{run}/in", "latest", ends_file=f"{run}/ends.json")
        return stream.writeStream.format("parquet").option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start(f"{run}/out")

    start().awaitTermination()
    # These arrive while the job is stopped.
    records(spark, [("a", "new", 2, 0, 2), ("b", "new", 2, 3, 0)]).write.mode("append").parquet(f"{run}/in")
    start().awaitTermination()
    assert sorted(r.value for r in spark.read.parquet(f"{run}/out").collect()) == ["new", "new"]


def test_publish_routes(spark):
    run = run_dir(spark, "publish")
    df = records(spark, [("a1", "x"), ("b1", "y")]).withColumn("branch", F.substring("key", 1, 1))
    publish.publish(df, f"{run}/topics", route_col="branch")
    assert sorted(r.branch for r in spark.read.parquet(f"{run}/topics").collect()) == ["a", "b"]


def test_kafka_starting_offsets():
    assert kafka.starting_offsets("t", "earliest") == "earliest"
    assert kafka.starting_offsets("t", {1: 5, 0: 2}) == '{"t": {"1": 5, "0": 2}}'


def test_scale_conf_sizes_partitions():
    from keyrail.session import scale_conf

    big = scale_conf(100 << 40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) >= (100 << 40) // (256 << 20)
    assert int(big["spark.sql.shuffle.partitions"]) % 8000 == 0
    small = scale_conf(10 << 20, 8)
    assert small["spark.sql.shuffle.partitions"] == "16"


def test_kafka_columns_keep_bytes_and_partition(spark):
    df = spark.sql("select cast('k' as binary) key, X'00FF' value, 't' topic, 3 partition, 5L offset, timestamp'2024-01-01' timestamp")
    assert dict(kafka.incoming(df).dtypes)["value"] == "string"
    assert kafka.incoming(df, binary=True).first()["value"] == b"\x00\xff"
    assert tuple(kafka.outgoing(df).first()) == (b"k", b"\x00\xff", "t", 3)
    assert kafka.outgoing(df.withColumn("value", F.lit(7)), "other").dtypes == [("key", "binary"), ("value", "string"), ("partition", "int")]


def test_read_text_files_in_splits(spark, tmp_path):
    from keyrail.plans.ingest import read_text_files

    lines = [f"line {i}" * (i % 5) + "\r" * (i % 2) for i in range(3000)]
    (tmp_path / "a.txt").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.txt").write_bytes(b"one\n\ntwo\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = sorted((r.file[-5:], r.line_no, r.line) for r in read_text_files(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [("a.txt", i + 1, x) for i, x in enumerate(lines)] + [("b.txt", 1, "one"), ("b.txt", 2, ""), ("b.txt", 3, "two")]


def test_read_text_files_numbers_lines(spark):
    import os

    from keyrail.plans.ingest import read_text_files, split_lines

    run = run_dir(spark, "text")
    local = run.replace("file:", "")
    os.makedirs(local, exist_ok=True)
    # Made-up console captures for the test, with a carriage return and an empty line.
    with open(os.path.join(local, "batch-1.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("dog-7:tobi\r\nno separator\n\ncat-1:a:b\n")
    with open(os.path.join(local, "batch-2.txt"), "w", encoding="utf-8", newline="") as f:
        f.write("ñu:x")
    lines = read_text_files(spark, run)
    got = sorted((os.path.basename(r.file), r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("batch-1.txt", 1, "dog-7:tobi\r"),
        ("batch-1.txt", 2, "no separator"),
        ("batch-1.txt", 3, ""),
        ("batch-1.txt", 4, "cat-1:a:b"),
        ("batch-2.txt", 1, "ñu:x"),
    ]
    acc = sorted((r.line_no, r.accepted, r.key, r.value) for r in split_lines(lines).collect() if r.file.endswith("1.txt"))
    assert acc == [(1, True, "dog-7", "tobi\r"), (2, False, None, None), (3, False, None, None), (4, True, "cat-1", "a:b")]
