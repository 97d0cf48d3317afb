"""User-supplied Python functions inside record operators.

Built-in Column expressions are the fast path; these wrappers are the
fallback for logic Spark cannot express.  Every wrapper is an Arrow-batched
pandas UDF or a grouped pandas function: the user's per-record function is a
small helper called inside tasks that Spark partitions and shuffles.

* ``predicate_column`` / ``mapper_column`` / ``joiner_column``: scalar
  functions of ``(key, value)`` or ``(left, right)`` for filters, maps,
  branches and join values.
* ``flat_map``: a one-to-many function ``(key, value) -> iterable of
  (key, value)``; results keep the function's order in ``seq``.
* ``fold`` / ``fold_changes``: an ordered fold of each key's values with a
  seed (aggregate) or without (reduce).  With an associative ``combine`` the
  fold runs per slice of positions in parallel and slice results are
  combined in order; without it, rows stream through one accumulator per
  key, so no task ever holds a whole group in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.operators.scans import DEFAULT_CHUNK_WIDTH

_NO_SEED = object()


def predicate_column(fn: Callable[[str | None, str | None], bool], key="key", value="value") -> Column:
    """Boolean column from a user predicate of (key, value)."""

    @F.pandas_udf("boolean")
    def run(keys: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([bool(fn(k, v)) for k, v in zip(_py(keys), _py(values))], dtype="boolean")

    return run(F.col(key), F.col(value))


def mapper_column(fn: Callable[[str | None, str | None], tuple], key="key", value="value") -> Column:
    """Struct ``<key, value>`` column from a user mapper of (key, value) -> (key, value)."""

    @F.pandas_udf("key string, value string")
    def run(keys: pd.Series, values: pd.Series) -> pd.DataFrame:
        out = [fn(k, v) for k, v in zip(_py(keys), _py(values))]
        return pd.DataFrame(out if out else None, columns=["key", "value"])

    return run(F.col(key), F.col(value))


def joiner_column(fn: Callable[[str | None, str | None], str | None], left: str, right: str) -> Column:
    """Text column from a user joiner of (left value, right value)."""

    @F.pandas_udf("string")
    def run(ls: pd.Series, rs: pd.Series) -> pd.Series:
        return pd.Series([fn(a, b) for a, b in zip(_py(ls), _py(rs))], dtype="object")

    return run(F.col(left), F.col(right))


def _py(s: pd.Series) -> list:
    return [None if v is None or (isinstance(v, float) and v != v) else v for v in s.tolist()]


def filter_with(df: DataFrame, fn) -> DataFrame:
    """Keep records for which the user predicate holds."""
    return df.filter(predicate_column(fn))


def map_with(df: DataFrame, fn) -> DataFrame:
    """Replace key and value by the user mapper's result, metadata kept."""
    m = mapper_column(fn)
    return df.withColumn("_m", m).withColumns({"key": F.col("_m.key"), "value": F.col("_m.value")}).drop("_m")


def branch_with(df: DataFrame, predicates: Iterable[tuple[str, Callable]], default: str = "other") -> DataFrame:
    """Route each record to the first branch whose user predicate holds."""
    expr = None
    for name, fn in predicates:
        cond = predicate_column(fn)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("branch", F.lit(default) if expr is None else expr.otherwise(F.lit(default)))


def flat_map(df: DataFrame, fn: Callable[[str | None, str | None], Iterable[tuple]], seq_col: str = "seq") -> DataFrame:
    """Each record to the user function's (key, value) results, numbered in its order."""

    @F.pandas_udf("array<struct<key:string,value:string>>")
    def run(keys: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([[{"key": a, "value": b} for a, b in fn(k, v)] for k, v in zip(_py(keys), _py(values))])

    out = df.withColumn("_fm", run(F.col("key"), F.col("value")))
    out = out.select("*", F.posexplode("_fm").alias(seq_col, "_r")).drop("_fm")
    return out.withColumns({"key": F.col("_r.key"), "value": F.col("_r.value"), seq_col: F.col(seq_col).cast("int")}).drop(
        "_r"
    )


def _fold_values(values: list, step, seed):
    acc = seed
    started = seed is not _NO_SEED
    for v in values:
        if not started:
            acc, started = v, True
        else:
            acc = step(acc, v)
    return acc if started else None


def fold(
    df: DataFrame,
    step: Callable,
    seed=_NO_SEED,
    combine: Callable | None = None,
    key: str = "key",
    value: str = "value",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    result_type: str = "string",
) -> DataFrame:
    """Final fold of each key's values in ascending (partition, offset) order.

    Without ``seed`` the first value starts the accumulator (reduce).  With
    ``combine(acc_a, acc_b)`` - the accumulator of two consecutive runs -
    ordered slices of positions are folded in parallel (a hot key is cut
    across tasks) and combined in order; the seed must then be an identity of
    ``combine``.  Without ``combine`` the fold is sequential per key: each
    task streams its keys' sorted rows with one accumulator in memory.
    """
    d = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("value"), "partition", "offset"
    )
    schema = f"key string, result {result_type}"
    if combine is None:
        # A non-associative fold is sequential per key: keys are range
        # partitioned whole and each task streams its keys' sorted rows
        # through the fold, holding one accumulator, never a whole group.
        by_key = d.repartitionByRange("key").sortWithinPartitions("key", "partition", "offset")

        def sequential(batches):
            cur, acc = None, _NO_SEED
            for pdf in batches:
                out = []
                for k, v in zip(pdf["key"], pdf["value"]):
                    if k != cur:
                        if cur is not None:
                            out.append((cur, acc))
                        cur, acc = k, seed
                    acc = v if acc is _NO_SEED else step(acc, v)
                yield pd.DataFrame(out, columns=["key", "result"])
            if cur is not None:
                yield pd.DataFrame([(cur, acc)], columns=["key", "result"])

        return by_key.mapInPandas(sequential, schema)

    # A range partitioning on (key, partition, offset) hands every task a
    # contiguous slice of the global order, splitting a hot key across tasks.
    # Each task folds its runs; runs of a key are then combined in order.
    ordered = d.repartitionByRange("key", "partition", "offset").sortWithinPartitions("key", "partition", "offset")

    def fold_runs(batches):
        cur, first, acc = None, None, _NO_SEED
        for pdf in batches:
            out = []
            for k, p, o, v in zip(pdf["key"], pdf["partition"], pdf["offset"], pdf["value"]):
                if (k, p) != cur:
                    if cur is not None:
                        out.append((cur[0], int(cur[1]), first, acc))
                    cur, first, acc = (k, p), int(o), seed
                acc = v if acc is _NO_SEED else step(acc, v)
            yield pd.DataFrame(out, columns=["key", "partition", "first_offset", "result"])
        if cur is not None:
            yield pd.DataFrame([(cur[0], int(cur[1]), first, acc)], columns=["key", "partition", "first_offset", "result"])

    runs = ordered.mapInPandas(fold_runs, f"key string, partition int, first_offset bigint, result {result_type}")
    by_key = runs.repartitionByRange("key").sortWithinPartitions("key", "partition", "first_offset")

    def combine_runs(batches):
        cur, acc = None, _NO_SEED
        for pdf in batches:
            out = []
            for k, r in zip(pdf["key"], pdf["result"]):
                if k != cur:
                    if cur is not None:
                        out.append((cur, acc))
                    cur, acc = k, r
                else:
                    acc = combine(acc, r)
            yield pd.DataFrame(out, columns=["key", "result"])
        if cur is not None:
            yield pd.DataFrame([(cur, acc)], columns=["key", "result"])

    return by_key.mapInPandas(combine_runs, schema)


def fold_changes(
    df: DataFrame,
    step: Callable,
    seed=_NO_SEED,
    combine: Callable | None = None,
    key: str = "key",
    value: str = "value",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    result_type: str = "string",
) -> DataFrame:
    """The fold's new accumulator after every record: ``key, partition, offset, result``.

    With ``combine``, each chunk starts from the combined results of the
    key's earlier chunks (an exclusive scan over the small chunk table), so
    chunks are folded in parallel.
    """
    d = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull()).select(
        F.col(key).alias("key"), F.col(value).alias("value"), "partition", "offset"
    )
    out_schema = f"key string, partition int, offset bigint, result {result_type}"

    def scan(pdf: pd.DataFrame, start) -> pd.DataFrame:
        pdf = pdf.sort_values(["partition", "offset"])
        acc, res = start, []
        for v in pdf["value"].tolist():
            acc = v if acc is _NO_SEED else step(acc, v)
            res.append(acc)
        return pd.DataFrame(
            {"key": pdf["key"].tolist(), "partition": pdf["partition"].tolist(), "offset": pdf["offset"].tolist(), "result": res}
        )

    if combine is None:
        by_key = d.repartitionByRange("key").sortWithinPartitions("key", "partition", "offset")

        def sequential(batches):
            cur, acc = None, _NO_SEED
            for pdf in batches:
                res = []
                for k, v in zip(pdf["key"], pdf["value"]):
                    if k != cur:
                        cur, acc = k, seed
                    acc = v if acc is _NO_SEED else step(acc, v)
                    res.append(acc)
                yield pd.DataFrame(
                    {"key": pdf["key"], "partition": pdf["partition"], "offset": pdf["offset"], "result": res}
                )

        return by_key.mapInPandas(sequential, out_schema)

    chunked = d.withColumn("_chunk", F.floor(F.col("offset") / F.lit(chunk_width)))

    def chunk_total(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("offset")
        first = pdf.iloc[0]
        return pd.DataFrame(
            {
                "key": [first["key"]],
                "partition": [int(first["partition"])],
                "_chunk": [int(first["_chunk"])],
                "total": [_fold_values(pdf["value"].tolist(), step, seed)],
            }
        )

    chunk_schema = f"key string, partition int, _chunk bigint, total {result_type}"
    totals = chunked.groupBy("key", "partition", "_chunk").applyInPandas(chunk_total, chunk_schema)
    # Each chunk starts from the combined totals of the key's earlier chunks:
    # one sorted pass over the chunk table, carrying a single accumulator.
    ordered_totals = totals.repartitionByRange("key").sortWithinPartitions("key", "partition", "_chunk")

    def carry(batches):
        cur, acc = None, _NO_SEED
        for pdf in batches:
            out = []
            for k, p, c, t in zip(pdf["key"], pdf["partition"], pdf["_chunk"], pdf["total"]):
                if k != cur:
                    cur, acc = k, _NO_SEED
                out.append((k, int(p), int(c), acc is not _NO_SEED, None if acc is _NO_SEED else acc))
                acc = t if acc is _NO_SEED else combine(acc, t)
            yield pd.DataFrame(out, columns=["key", "partition", "_chunk", "_has", "_before"])

    prefix = ordered_totals.mapInPandas(
        carry, f"key string, partition int, _chunk bigint, _has boolean, _before {result_type}"
    )
    with_prefix = chunked.join(prefix, ["key", "partition", "_chunk"])

    def chunk_scan(pdf: pd.DataFrame) -> pd.DataFrame:
        acc = seed
        if bool(pdf["_has"].iloc[0]):
            before = pdf["_before"].iloc[0]
            acc = before if acc is _NO_SEED else combine(acc, before)
        return scan(pdf, acc)

    return with_prefix.groupBy("key", "partition", "_chunk").applyInPandas(chunk_scan, out_schema)
