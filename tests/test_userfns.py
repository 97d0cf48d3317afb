"""User-function operators against plain-Python evaluation."""

from __future__ import annotations

import duckdb

from keyrail.operators import udfs
from keyrail.plans import userfns
from tests.records import records


def _names(tables_dir):
    q = (
        f"SELECT DISTINCT key, value, partition, \"offset\" FROM '{tables_dir}/topic_log.parquet' "
        "WHERE topic = 'shelter.names' ORDER BY partition, \"offset\""
    )
    return duckdb.sql(q).fetchall()


def test_scalar_and_flat_map(spark, small_dir):
    recs = _names(small_dir)
    got = {(r.partition, r.offset): (r.key, r.value) for r in userfns.udf_scalar(spark, small_dir).collect()}
    exp = {(p, o): userfns.tidy_name(k, v) for k, v, p, o in recs if userfns.has_letters(k, v)}
    assert got == exp
    fm = sorted((r.partition, r.offset, r.seq, r.value) for r in userfns.udtf_flat_map(spark, small_dir).collect())
    exp_fm = sorted((p, o, i, w) for k, v, p, o in recs for i, (_, w) in enumerate(userfns.name_words(k, v)))
    assert fm == exp_fm


def test_fold_final_and_changes(spark, small_dir):
    recs = [r for r in _names(small_dir) if r[0] is not None and r[1] is not None]
    exp = {}
    for k, v, p, o in recs:
        exp[k] = v if k not in exp else userfns.longest_first(exp[k], v)
    assert {r.key: r.result for r in userfns.udaf_fold(spark, small_dir).collect()} == exp
    from keyrail.sources.topics import read_topic

    names = read_topic(spark, small_dir, "shelter.names")
    seq = {r.key: r.result for r in udfs.fold(names, userfns.longest_first).collect()}
    assert seq == exp


def test_fold_with_seed_and_changes(spark):
    df = records(spark, [("k", "a", 0, 0, 0), ("k", "b", 1, 1, 1), ("k", "c", 2, 0, 5), ("j", "x", 3, 0, 2)])

    def step(acc, v):
        return acc + v

    out = {r.key: r.result for r in udfs.fold(df, step, seed="", combine=step, chunk_width=2).collect()}
    assert out == {"k": "acb", "j": "x"}
    ch = udfs.fold_changes(df, step, seed=">", combine=lambda a, b: a + b[1:], chunk_width=2)
    got = sorted((r.partition, r.offset, r.result) for r in ch.collect())
    assert got == [(0, 0, ">a"), (0, 2, ">x"), (0, 5, ">ac"), (1, 1, ">acb")]
    seq = sorted((r.partition, r.offset, r.result) for r in udfs.fold_changes(df, step, seed=">").collect())
    assert seq == got


def test_joiner_and_branch(spark):
    df = records(spark, [("a1", "x"), ("b1", "y"), ("c1", None)])
    out = udfs.branch_with(df, [("a", lambda k, v: k.startswith("a")), ("b", lambda k, v: k.startswith("b"))])
    assert [r.branch for r in out.orderBy("offset").collect()] == ["a", "b", "other"]
    j = df.withColumn("joined", udfs.joiner_column(lambda l, r: f"{l}|{r}", "key", "value"))
    assert [r.joined for r in j.orderBy("offset").collect()] == ["a1|x", "b1|y", "c1|None"]
