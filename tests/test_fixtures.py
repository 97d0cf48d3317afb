"""Golden cases: small hand-built walkthrough inputs and edge cases.

All record values here (pet names, rooms, keys) are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from keyrail.functions.binary import decode_int32_be, encode_int32_be, encode_int64_be, encode_windowed_key
from keyrail.functions.text import utf16_length
from keyrail.operators import joins, transforms, windows
from keyrail.plans.ingest import split_lines
from tests.records import at, records


def _kv(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("partition", "offset").collect()]


def test_filter_value_prefix(spark):
    df = records(spark, [("1", "apricot"), ("1", "barley"), ("1", "apricot"), ("1", None), (None, "ab")])
    out = transforms.filter_value_prefix(df, "a")
    assert _kv(out, "key", "value") == [("1", "apricot"), ("1", "apricot"), (None, "ab")]


def test_upper_and_case_variants(spark):
    df = records(spark, [("1", "pepper"), ("2", "moss"), ("3", "fern"), ("4", "123"), ("5", "straße"), ("6", None)])
    up = transforms.upper_values(df)
    assert _kv(up, "key", "value") == [("1", "PEPPER"), ("2", "MOSS"), ("3", "FERN"), ("4", "123"), ("5", "STRASSE"), ("6", None)]
    cv = transforms.case_variants(df)
    got = [(r["key"], r["seq"], r["value"]) for r in cv.orderBy("offset", "seq").collect()]
    assert got[:6] == [("1", 0, "PEPPER"), ("1", 1, "pepper"), ("2", 0, "MOSS"), ("2", 1, "moss"), ("3", 0, "FERN"), ("3", 1, "fern")]
    assert ("4", 0, "123") in got and ("4", 1, "123") in got
    assert [g for g in got if g[0] == "6"] == [("6", 0, None), ("6", 1, None)]


def test_branch_first_match(spark):
    df = records(spark, [("a", "fig"), ("b", "plum"), ("c", "pear"), ("ab", "x"), (None, "y"), ("Ab", "z")])
    out = transforms.branch_by_key_prefix(df, ["a", "ab"])
    assert [r["branch"] for r in out.orderBy("offset").collect()] == ["a", "other", "other", "a", "other", "other"]
    out = transforms.branch_by_key_prefix(df, ["a", "b"])
    assert [r["branch"] for r in out.orderBy("offset").collect()] == ["a", "b", "other", "a", "other", "other"]


def test_describe_prints_null(spark):
    df = records(spark, [(None, "v"), ("k", None)])
    lines = [r["line"] for r in transforms.describe_records(df).orderBy("offset").collect()]
    assert lines == [
        "key=null, value=v, topic=t, partition=0, offset=0",
        "key=k, value=null, topic=t, partition=0, offset=1",
    ]


def test_utf16_length(spark):
    df = spark.createDataFrame([("a😀",), ("",), ("é",), ("e\u0301",)], "v string")
    assert [r[0] for r in df.select(utf16_length("v")).collect()] == [3, 0, 1, 2]


def _join_inputs(spark):
    left = records(spark, [("1", "pepper", 0), ("3", "oslo", 1)], topic="l")
    right = records(spark, [("1", "moss", 10), ("1", "fern", 11), ("2", "kiwi", 12), ("3", "rome", 13)], topic="r")
    return left, right


def test_join_walkthrough(spark):
    left, right = _join_inputs(spark)
    w = 300 * 1_000_000
    inner = {(r.key, r.value) for r in joins.band_join(left, right, w, "inner").collect()}
    assert inner == {("1", "left=pepper, right=moss"), ("1", "left=pepper, right=fern"), ("3", "left=oslo, right=rome")}
    assert {(r.key, r.value) for r in joins.band_join(left, right, w, "left").collect()} == inner
    outer = {(r.key, r.value) for r in joins.band_join(left, right, w, "outer").collect()}
    assert outer == inner | {("2", "left=null, right=kiwi")}
    ch = joins.band_join_changes(left, right, w)
    by_route = {}
    for r in ch.collect():
        by_route.setdefault(r.route, set()).add((r.key, r.value))
    eager = {("1", "left=pepper, right=null"), ("3", "left=oslo, right=null")}
    assert by_route["inner"] == inner
    assert by_route["left"] == inner | eager
    assert by_route["outer"] == inner | eager | {("2", "left=null, right=kiwi")}


def test_join_band_bounds_and_nulls(spark):
    left = records(spark, [("k", "a", 0), ("n", None, 0), (None, "x", 0), ("s", "solo", 0)], topic="l")
    right = records(spark, [("k", "b", 300), ("k", "c", 300.001), ("k", None, 1), ("n", "y", 0)], topic="r")
    out = joins.band_join(left, right, 300 * 1_000_000, "outer")
    got = sorted((r.key, r.value) for r in out.collect())
    assert got == [
        ("k", "left=a, right=b"),
        ("k", "left=null, right=c"),
        ("n", "left=null, right=y"),
        ("s", "left=solo, right=null"),
    ]


def test_join_changes_right_first_gives_pair_only(spark):
    left = records(spark, [("k", "late", 100)], topic="l")
    right = records(spark, [("k", "early", 50)], topic="r")
    ch = joins.band_join_changes(left, right, 300 * 1_000_000)
    left_route = sorted(r.value for r in ch.filter("route = 'left'").collect())
    assert left_route == ["left=late, right=early"]
    outer_route = sorted(r.value for r in ch.filter("route = 'outer'").collect())
    assert outer_route == ["left=late, right=early", "left=null, right=early"]


def test_join_hot_key_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    lrows = [("h" if rnd.random() < 0.7 else f"k{rnd.randint(0, 3)}", f"l{i}", rnd.uniform(0, 3000), rnd.randint(0, 1), i) for i in range(150)]
    rrows = [("h" if rnd.random() < 0.7 else f"k{rnd.randint(0, 3)}", f"r{i}", rnd.uniform(0, 3000), rnd.randint(0, 1), i) for i in range(150)]
    left, right = records(spark, lrows, "l"), records(spark, rrows, "r")
    w = 120 * 1_000_000
    got = sorted((r.left_offset, r.right_offset) for r in joins.band_join(left, right, w, "inner").collect())
    lt = {r.offset: r for r in left.collect()}
    rt = {r.offset: r for r in right.collect()}
    exp = sorted(
        (a.offset, b.offset)
        for a in lt.values()
        for b in rt.values()
        if a.key == b.key and abs((b.timestamp - a.timestamp).total_seconds() * 1e6) <= w
    )
    assert got == exp


def test_windows_walkthrough(spark):
    df = records(spark, [("1", "pepper", 1), ("1", "moss", 2), ("2", "fern", 3), ("2", "niebla", 4), ("1", "kiwi", 29)])
    final = {(r.key, r.window_start, r.value) for r in windows.window_reduce(df).collect()}
    assert final == {("1", at(0), "pepper moss"), ("2", at(0), "fern niebla"), ("1", at(20), "kiwi")}
    ch = [(r.key, r.value) for r in windows.window_changes(df).orderBy("offset").collect()]
    assert ch == [("1", "pepper"), ("1", "pepper moss"), ("2", "fern"), ("2", "fern niebla"), ("1", "kiwi")]


def test_window_boundary(spark):
    df = records(spark, [("1", "a", 19.999), ("1", "b", 20)])
    starts = sorted(r.window_start for r in windows.window_reduce(df).collect())
    assert starts == [at(0), at(20)]


def test_late_drop_example(spark):
    df = records(spark, [("1", "a", 1), ("2", "x", 86399), ("1", "b", 2), ("2", "y", 86400), ("1", "c", 3)])
    final = {(r.key, r.window_start): r.value for r in windows.window_reduce(df).collect()}
    assert final[("1", at(0))] == "a b"
    drops = windows.late_drops(df).collect()
    assert [(d.key, d.offset, d.lateness_ms) for d in drops] == [("1", 4, 86397000)]


def test_null_records_advance_stream_time(spark):
    df = records(spark, [("1", "a", 1), (None, "x", 90000), ("1", "b", 2)])
    assert [r.offset for r in windows.late_drops(df).collect()] == [2]


def test_int_codecs(spark):
    df = spark.createDataFrame([(14, 3), (-2, -1)], "c int, n bigint")
    out = df.select(
        F.hex(encode_int32_be("c")).alias("c4"), F.hex(encode_int64_be("n")).alias("n8"), decode_int32_be(encode_int32_be("c")).alias("back")
    ).collect()
    assert [(r.c4, r.n8, r.back) for r in out] == [("0000000E", "0000000000000003", 14), ("FFFFFFFE", "FFFFFFFFFFFFFFFF", -2)]


def test_windowed_key_bytes(spark):
    df = spark.createDataFrame([("1", at(0))], "key string, ws timestamp")
    assert df.select(F.hex(encode_windowed_key("key", "ws"))).first()[0] == "310000018CC251F400"


def test_split_lines(spark):
    df = spark.createDataFrame([("a:b:c",), ("ab",), ("",), (":v",), ("k:\r",), (" k :",)], "line string")
    got = [(r.accepted, r.key, r.value) for r in split_lines(df).collect()]
    assert got == [(True, "a", "b:c"), (False, None, None), (False, None, None), (True, "", "v"), (True, "k", "\r"), (True, " k ", "")]


def test_asof_next_across_buckets_and_ties(spark):
    left = records(spark, [("k", "in1", 0), ("k", "in2", 50), ("k", "in3", 95), ("j", "in4", 10), ("k", "in5", 200)], topic="l")
    right = records(
        spark, [("k", "out1", 50, 1, 7), ("k", "out1b", 50, 0, 9), ("k", "out2", 160), ("j", "out3", 5)], topic="r"
    )
    got = {r.left_offset: (r.right_partition, r.right_offset) for r in joins.asof_next(left, right, bucket_us=30 * 1_000_000).collect()}
    # in1 and in2 take the earliest check-out at 50 s, partition 0 first; in3 crosses
    # empty buckets to 160 s; in4's only check-out is earlier; in5 has none after it.
    assert got == {0: (0, 9), 1: (0, 9), 2: (0, 2), 3: (None, None), 4: (None, None)}


def test_int32_guard_fails_instead_of_truncating(spark):
    import pytest

    from keyrail.functions.binary import int32_or_fail

    ok = spark.createDataFrame([(2**31 - 1,), (-(2**31),), (None,)], "c bigint").select(int32_or_fail("c").alias("v"))
    assert [r.v for r in ok.collect()] == [2**31 - 1, -(2**31), None]
    too_big = spark.createDataFrame([(2**31,)], "c bigint").select(int32_or_fail("c", "char_count").alias("v"))
    with pytest.raises(Exception, match="does not fit 32 bits"):
        too_big.collect()


def test_top_keys_ranks_ties_by_key_and_counts_null_keys(spark):
    import pytest

    from keyrail.operators.logs import top_keys

    df = records(spark, [("b", "x"), ("a", "x"), ("b", "y"), ("a", "y"), ("c", "z"), (None, "n"), (None, "m")])
    got = [(r.rank, r.key, r.records, r.share) for r in top_keys(df, 2).orderBy("rank").collect()]
    assert got == [(1, "a", 2, 2 / 7), (2, "b", 2, 2 / 7)]
    with pytest.raises(ValueError):
        top_keys(df, 0)
