"""Case-mapping jobs against Python's Unicode default full case mapping."""

from __future__ import annotations

import duckdb
import pytest

from keyrail.plans import topics


@pytest.fixture(params=["small", "odd"])
def names_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def _names(tables_dir):
    q = (
        f"SELECT DISTINCT key, value, partition, \"offset\" FROM '{tables_dir}/topic_log.parquet' "
        "WHERE topic = 'shelter.names'"
    )
    return duckdb.sql(q).fetchall()


def test_upper_values(spark, names_dir):
    exp = {(p, o): (k, None if v is None else v.upper()) for k, v, p, o in _names(names_dir)}
    got = {(r.partition, r.offset): (r.key, r.value) for r in topics.upper_values_to_topic(spark, names_dir).collect()}
    assert got == exp
    assert all(v is None or v == v.upper() for _, v in got.values())


def test_case_variants(spark, names_dir):
    recs = _names(names_dir)
    exp = {}
    for k, v, p, o in recs:
        exp[(p, o, 0)] = (k, None if v is None else v.upper())
        exp[(p, o, 1)] = (k, None if v is None else v.lower())
    rows = topics.case_variants_to_topic(spark, names_dir).collect()
    got = {(r.partition, r.offset, r.seq): (r.key, r.value) for r in rows}
    assert len(rows) == 2 * len(recs)
    assert got == exp
