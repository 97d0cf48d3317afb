"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd

TABLES = ("topic_log", "send_log", "pet_log", "avro_log", "schema_registry", "console_lines")


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo"):
        try:
            t = pd.Timestamp(v)
            if t.tzinfo is not None:
                t = t.tz_convert("UTC").tz_localize(None)
            return t.value // 1000
        except (TypeError, ValueError):
            return v
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(sdf, columns) -> list[tuple]:
    pdf = pd.DataFrame([r.asDict() for r in sdf.select(*columns).collect()], columns=list(columns), dtype=object)
    return rows(pdf, columns)


def assert_same(sdf, sql: str, tables_dir: str, columns=None, approx: float | None = None):
    columns = list(columns or sdf.columns)
    got = spark_rows(sdf, columns)
    exp = rows(duck(sql, tables_dir), columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        if approx is None:
            assert g == e, f"{g} != {e}"
        else:
            for a, b in zip(g, e):
                if isinstance(a, float) and isinstance(b, float):
                    assert abs(a - b) <= approx * max(1.0, abs(b)), f"{g} != {e}"
                else:
                    assert a == b, f"{g} != {e}"
