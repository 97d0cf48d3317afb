"""Publishing queued sends, against a plain loop over them."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from keyrail.functions.murmur import partition_for
from keyrail.operators.numbering import numbered
from keyrail.plans import sends
from keyrail.session import run_dir
from keyrail.sources.topics import read_table


def expected(rows):
    partitions = defaultdict(lambda: 2)
    for r in rows:
        partitions[r.topic] = max(partitions[r.topic], 1 + (-1 if r.partition is None else r.partition))
    turns, ends, out = Counter(), Counter(), {}
    for r in sorted(rows, key=lambda r: (r.sent_at, r.send_id)):
        partition = r.partition
        if partition is None and r.key is not None:
            partition = partition_for(r.key, partitions[r.topic])
        elif partition is None:
            partition = turns[r.topic] % partitions[r.topic]
            turns[r.topic] += 1
        out[r.send_id] = (r.topic, partition, ends[r.topic, partition], r.key, r.value, r.sent_at)
        ends[r.topic, partition] += 1
    return out


def by_id(records):
    rows = records.collect()
    found = {r.send_id: (r.topic, r.partition, r.offset, r.key, r.value, r.timestamp) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("tables", ["mid_dir", "odd_dir"])
def test_every_send_becomes_one_record(spark, request, tables):
    tables = request.getfixturevalue(tables)
    log = read_table(spark, tables, "send_log")
    more = log.withColumn("send_id", F.col("send_id") + 10**6).withColumn("topic", F.lit("other")).withColumn("key", F.when(F.col("send_id") % 3 > 0, F.col("key")))
    log = log.unionByName(more)
    assert by_id(sends.publish_sends(log, run_dir(spark, "sends"))) == expected(log.collect())


def test_runs_go_on_where_the_last_one_ended(spark, small_dir):
    log = read_table(spark, small_dir, "send_log").withColumn("key", F.when(F.col("send_id") % 4 > 0, F.col("key")))
    folder, half = run_dir(spark, "sends"), log.agg(F.expr("percentile_approx(sent_at, 0.5)")).first()[0]
    first = by_id(sends.publish_sends(log.filter(F.col("sent_at") <= half), folder))
    # A run that was cut off before its manifest.
    log.limit(5).write.parquet(f"{folder}/records/cut-off")
    both = by_id(sends.publish_sends(log, folder))
    assert both == expected(log.collect()) and first.items() <= both.items()
    assert by_id(sends.publish_sends(log, folder)) == both


def test_numbers_have_no_gaps_in_a_large_group(spark):
    rows = spark.range(20_000).select((F.col("id") % 7 == 0).cast("int").alias("group"), F.xxhash64("id").alias("order"))
    found = numbered(rows, ["group"], ["order"], "number").collect()
    for group in (0, 1):
        own = sorted((r for r in found if r.group == group), key=lambda r: r.order)
        assert [r.number for r in own] == list(range(len(own)))
