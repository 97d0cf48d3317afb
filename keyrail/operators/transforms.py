"""Stateless record operators: filter, map, flat-map, branch and describe.

Each takes a record frame and returns one; metadata columns (partition,
offset, timestamp) pass through unchanged.  Predicates and mappers are Spark
Columns so they stay inside whole-stage code generation; a Python callable
can be supplied through ``keyrail.operators.udfs`` when no built-in
expression fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.functions.text import describe_record, starts_with, to_lower, to_upper


def filter_records(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep records for which the predicate is true (null counts as false)."""
    return df.filter(F.coalesce(predicate, F.lit(False)))


def filter_value_prefix(df: DataFrame, prefix: str, value_col: str = "value") -> DataFrame:
    """Keep records whose value starts with ``prefix`` (exact, case-sensitive)."""
    return filter_records(df, starts_with(value_col, prefix))


def map_records(df: DataFrame, key: Column | None = None, value: Column | None = None) -> DataFrame:
    """One record to one: replace key and/or value, keep the metadata."""
    cols = {}
    if key is not None:
        cols["key"] = key
    if value is not None:
        cols["value"] = value
    return df.withColumns(cols)


def upper_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Map each record to its value upper-cased by full Unicode case mapping."""
    return map_records(df, value=to_upper(value_col))


def flat_map_records(df: DataFrame, values: Sequence[Column], seq_col: str = "seq") -> DataFrame:
    """One record to ``len(values)`` records, numbered by ``seq_col`` in list order.

    Every output is emitted, even when two are equal.
    """
    exploded = df.select("*", F.posexplode(F.array(*values)).alias(seq_col, "_fm_value"))
    return exploded.withColumn("value", F.col("_fm_value")).drop("_fm_value").withColumn(
        seq_col, F.col(seq_col).cast("int")
    )


def case_variants(df: DataFrame, value_col: str = "value", seq_col: str = "seq") -> DataFrame:
    """Each record twice: seq 0 upper-cased, seq 1 lower-cased."""
    return flat_map_records(df, [to_upper(value_col), to_lower(value_col)], seq_col=seq_col)


def route_column(conditions: Sequence[tuple[str, Column]], default: str = "other") -> Column:
    """Name of the first branch whose condition holds, else ``default``."""
    expr = None
    for name, cond in conditions:
        expr = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) if expr is None else expr.when(
            F.coalesce(cond, F.lit(False)), F.lit(name)
        )
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def branch_by_key_prefix(
    df: DataFrame, prefixes: Sequence[str] = ("a", "b"), default: str = "other", branch_col: str = "branch"
) -> DataFrame:
    """Route each record to the first prefix its key starts with, else ``default``.

    The route is a column, so one pass over the input feeds every branch; a
    writer then splits it with ``partitionBy(branch_col)``.
    """
    return df.withColumn(branch_col, route_column([(p, starts_with("key", p)) for p in prefixes], default))


def describe_records(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``key=…, value=…, topic=…, partition=…, offset=…`` as a text column."""
    return df.withColumn(line_col, describe_record())
