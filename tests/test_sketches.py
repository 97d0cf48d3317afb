"""Bounds of the approximate key statistics against exact counts."""

from __future__ import annotations

from keyrail.plans import sketching
from tests.compare import duck


def test_heavy_hitter_bounds(spark, mid_dir):
    phi, eps = 0.01, 0.001
    got = {(r.topic, r.key): r.approx_records for r in sketching.hot_keys_approx(spark, mid_dir, phi, eps).collect()}
    exact = duck(
        'WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log), '
        "c AS (SELECT topic, key, count(*) AS n FROM r GROUP BY ALL), t AS (SELECT topic, sum(n) AS tot FROM c GROUP BY topic) "
        "SELECT c.topic, key, n, tot FROM c JOIN t USING (topic)",
        mid_dir,
    )
    for r in exact.itertuples():
        if r.key is None:
            continue
        if r.n >= phi * r.tot:
            assert (r.topic, r.key) in got
        if (r.topic, r.key) in got:
            assert r.n - eps * r.tot <= got[(r.topic, r.key)] <= r.n
            assert r.n >= (phi - eps) * r.tot
    assert len(got) == len(set(got))


def test_heavy_hitters_tiny_budget(spark):
    from keyrail.operators.sketches import heavy_hitters
    from tests.records import records

    rows = [("hot", "v")] * 60 + [(f"k{i}", "v") for i in range(40)] + [(None, "v")] * 10
    df = records(spark, [(k, v, i, i % 3, i) for i, (k, v) in enumerate(rows)])
    out = {r.key: r.approx_records for r in heavy_hitters(df, phi=0.3, eps=0.1).collect()}
    assert set(out) == {"hot"} and 60 - 11 <= out["hot"] <= 60


def test_distinct_keys_within_bound(spark, mid_dir):
    got = {(r.topic, r.hour): r.approx_keys for r in sketching.distinct_keys_approx(spark, mid_dir).collect()}
    exact = duck(sketching.DISTINCT_KEYS_EXACT_SQL, mid_dir)
    close = 0
    for r in exact.itertuples():
        hour = r.hour.tz_convert("UTC").tz_localize(None).to_pydatetime()
        est = got[(r.topic, hour)]
        assert est >= 0
        close += abs(est - r.approx_keys) <= 0.05 * r.approx_keys
    assert len(got) == len(exact) and close >= 0.95 * len(exact)


def test_repartition_by_key(spark, small_dir):
    from keyrail.functions.murmur import murmur2, partition_for

    assert [murmur2(s.encode()) for s in ("21", "foobar", "abc")] == [-973932308, -790332482, 479470107]
    rows = sketching.repartition_by_key(spark, small_dir).collect()
    by_key = {}
    for r in rows:
        if r.key is None:
            assert r.new_partition == r.source_partition % 4
        else:
            assert r.new_partition == partition_for(r.key, 4)
            by_key.setdefault(r.key, set()).add(r.new_partition)
    assert all(len(v) == 1 for v in by_key.values())


def test_write_repartitioned_keeps_order(spark, small_dir):
    import glob
    import os

    import pyarrow.parquet as pq

    from keyrail.operators.partitioning import write_repartitioned
    from keyrail.session import run_dir

    out = run_dir(spark, "repartition-test")
    df = sketching.repartition_by_key(spark, small_dir)
    write_repartitioned(df, out)
    local = out.replace("file:", "")
    for folder in sorted(glob.glob(os.path.join(local, "new_partition=*"))):
        seq = []
        for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
            t = pq.read_table(f, columns=["source_partition", "source_offset"])
            seq += list(zip(t.column(0).to_pylist(), t.column(1).to_pylist()))
        assert seq == sorted(seq)
