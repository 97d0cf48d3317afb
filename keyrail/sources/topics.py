"""Topic tables as record frames.

A stored topic is a Parquet table of records ``key, value, topic, partition,
offset, timestamp``.  A record is identified by ``(topic, partition, offset)``;
an at-least-once dump may hold several identical copies of one record, which
every job counts once.  Producer retries (same content at a new offset) are
distinct records.

Deduplication is a shuffle on the record identity, which spreads evenly even
when one key holds a large share of the rows; topic filters and column
selections are applied before it so that they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.operators.partitioning import spread

TOPIC_IDENTITY = ("topic", "partition", "offset")
RECORD_IDENTITY = ("partition", "offset")
RECORD_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def distinct_records(df: DataFrame, identity: Iterable[str] = TOPIC_IDENTITY) -> DataFrame:
    """One row per record identity; copies of a record are equal in every column.

    Because copies agree in every column, a plain ``distinct`` over the
    selected columns (which include the identity) removes them; it runs as a
    hash aggregate on the grouping keys alone instead of the sort-based
    aggregate that picking ``first`` values needs.  Copies rarely share a
    task, so map-side combining would hash every row for little reduction:
    the rows are hash-partitioned on the identity first, which also satisfies
    the aggregate's distribution, and deduplicated after the exchange.
    """
    missing = [c for c in identity if c not in df.columns]
    if missing:
        raise ValueError(f"identity columns {missing} are not selected")
    return spread(df, *identity).distinct()


def read_topics(
    spark: SparkSession,
    tables_dir: str,
    topics: Iterable[str] | None,
    table: str = "topic_log",
    columns: Iterable[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Records of several topics as one frame, each keeping its own topic.

    ``topics=None`` reads every topic.  The topic filter is pushed to the scan.
    """
    df = read_table(spark, tables_dir, table)
    if topics is not None:
        df = df.filter(F.col("topic").isin(list(topics)))
    if columns is not None:
        cols = list(dict.fromkeys([*columns, *TOPIC_IDENTITY]))
        df = df.select(*cols)
    return distinct_records(df) if dedupe else df


def read_topic(
    spark: SparkSession,
    tables_dir: str,
    topic: str,
    table: str = "topic_log",
    columns: Iterable[str] | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Distinct records of one topic."""
    return read_topics(spark, tables_dir, [topic], table=table, columns=columns, dedupe=dedupe)


def records_from_position(df: DataFrame, start) -> DataFrame:
    """Records at or after a start position.

    ``start`` is ``"earliest"`` (everything), ``"latest"`` (only records that
    arrive after the read starts: nothing of a stored table), or a mapping from
    partition to the first offset to read; partitions absent from the mapping
    return nothing.
    """
    if isinstance(start, str):
        if start == "earliest":
            return df
        if start == "latest":
            return df.filter(F.lit(False))
        raise ValueError(f"unknown start position {start!r}")
    if isinstance(start, Mapping):
        if not start:
            return df.filter(F.lit(False))
        starts = F.create_map(*[x for p, o in sorted(start.items()) for x in (F.lit(int(p)), F.lit(int(o)).cast("bigint"))])
        first = F.try_element_at(starts, F.col("partition"))
        return df.filter(first.isNotNull() & (F.col("offset") >= first))
    raise TypeError("start must be 'earliest', 'latest' or a mapping of partition to offset")
