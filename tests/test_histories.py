"""Versions of pets, erased pets and moved topics, against plain Python and by running the jobs on their own output."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyrail.functions.murmur import partition_for
from keyrail.operators.neighbours import with_neighbour
from keyrail.plans import erasure, moves, rooms
from keyrail.plans.windowed import NAMES_TOPIC
from keyrail.session import run_dir
from keyrail.sources.topics import read_table, read_topic
from tests.records import at, records

TABLES = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def test_neighbours_reach_over_buckets(spark):
    rows = records(spark, [("a", "1", 0), ("a", "2", 5), ("a", "3", 900), ("b", "4", 3)])
    for bucket_us in (1_000_000, 10_000_000, 10**12):
        for ahead, want in ((True, {"1": "2", "2": "3", "3": None, "4": None}), (False, {"1": None, "2": "1", "3": "2", "4": None})):
            found = with_neighbour(rows, "key", ["timestamp", "offset"], F.col("value"), "near", ahead, bucket_us)
            assert {r.value: r.near for r in found.collect()} == want


def test_occupancy_between_and_at_full_hours(spark):
    hour = 3600
    stays = [("r", 0, 3 * hour + 60), ("r", hour, 2 * hour), ("r", 2 * hour, 2 * hour + 1800), ("s", 5, 6)]
    frame = spark.createDataFrame([(r, int(a * 1e6), int(b * 1e6)) for r, a, b in stays], "room string, start bigint, end bigint")
    found = {(r.room, int(r.hour.timestamp()) // hour): (r.peak, round(r.pet_hours, 9)) for r in rooms.occupancy(frame).collect()}
    first = min(h for _, h in found)
    assert {(r, h - first): v for (r, h), v in found.items()} == {
        ("r", 0): (1, 1.0), ("r", 1): (2, 2.0), ("r", 2): (2, 1.5), ("r", 3): (1, round(60 / hour, 9)), ("s", 0): (1, round(1 / hour, 9))
    }


@TABLES
def test_erased_pets_are_gone_and_all_else_stays(spark, request, tables):
    tables, out = request.getfixturevalue(tables), run_dir(spark, "erase-test")
    erased = erasure.erase_pets(spark, tables, out)
    assert erased.count() > 0
    for table in ("pet_log", "topic_log", "avro_log"):
        rows, left = read_table(spark, tables, table), read_table(spark, out, table)
        kept = rows.join(erased, ["topic", "partition", "offset"], "left_anti").select(*rows.columns)
        assert left.exceptAll(kept).isEmpty() and kept.exceptAll(left).isEmpty()
    assert erasure.erase_pets(spark, out, run_dir(spark, "erase-again")).isEmpty()


@TABLES
def test_moved_topic_and_its_groups(spark, request, tables):
    tables, out, n = request.getfixturevalue(tables), run_dir(spark, "move-test"), 5
    arrived = {}
    for r in read_table(spark, tables, "arrivals").filter(F.col("topic") == NAMES_TOPIC).collect():
        arrived.setdefault(r.partition, []).append((r.offset, r.arrived_at))
    log = read_topic(spark, tables, NAMES_TOPIC, columns=moves.RECORD).collect()
    order, latest, parts = [], {}, {p: sorted(a) for p, a in arrived.items()}
    for r in sorted(log, key=lambda r: (r.partition, r.offset)):
        waiting = parts.get(r.partition, [])
        while waiting and waiting[0][0] <= r.offset:
            latest[r.partition] = max(latest.get(r.partition, at(-(10**9))), waiting.pop(0)[1])
        new = r.partition % n if r.key is None else partition_for(r.key, n)
        order.append((new, latest.get(r.partition, at(-(10**9))), r.partition, r.offset, r.key, r.value))
    moved = {p: [x[2:] for x in sorted(order, key=lambda x: x[:4]) if x[0] == p] for p in range(n)}
    points = moves.move_topic(spark, tables, out, NAMES_TOPIC, "moved", n).collect()
    written = read_table(spark, out, "topic_log").orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset, r.old_partition, r.old_offset, r.key, r.value) for r in written] == [(p, i, *x) for p in range(n) for i, x in enumerate(moved[p])]
    commits = {}
    for r in read_table(spark, tables, "consumer_offsets").filter(F.col("topic") == NAMES_TOPIC).orderBy("committed_at").collect():
        commits.setdefault(r.group_id, {})[r.partition] = r.committed_offset
    want = set()
    for group, ends in commits.items():
        for p, rows in moved.items():
            read = [x[1] < ends.get(x[0], 0) for x in rows]
            resume = read.index(False) if False in read else len(read)
            want.add((group, p, resume, len(read), sum(read[resume:])))
    assert {tuple(r) for r in points} == want and len(points) == len(want)
