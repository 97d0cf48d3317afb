"""Reading and writing a live log through Spark's Kafka connector.

These build the reader and writer a deployment uses; the record frame's
column names are the connector's own, so every operator applies unchanged.
The connector jar must be on the classpath (``spark.jars.packages``).
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def starting_offsets(topic: str, start) -> str:
    """The connector's ``startingOffsets``: earliest, latest, or per-partition offsets."""
    if isinstance(start, str):
        if start not in ("earliest", "latest"):
            raise ValueError("start must be earliest, latest or a mapping")
        return start
    if isinstance(start, Mapping):
        return json.dumps({topic: {str(int(p)): int(o) for p, o in start.items()}})
    raise TypeError("start must be earliest, latest or a mapping of partition to offset")


def _starting(topics: Sequence[str], start) -> str:
    if isinstance(start, str) or len(topics) == 1:
        return starting_offsets(topics[0], start)
    # Several topics: a mapping of topic to {partition: offset}.
    return json.dumps({t: {str(int(p)): int(o) for p, o in parts.items()} for t, parts in start.items()})


def incoming(df: DataFrame, binary: bool = False) -> DataFrame:
    """The record columns of the connector's frame; key and value as text, or as they are with ``binary``."""
    kind = "binary" if binary else "string"
    return df.select(F.col("key").cast(kind), F.col("value").cast(kind), "topic", "partition", "offset", "timestamp")


def outgoing(df: DataFrame, topic: str | None = None) -> DataFrame:
    """What the connector writes: key and value as text or bytes, the row's topic unless ``topic`` is set, and its partition.

    A null ``partition`` leaves the choice to the producer; so does a frame without that column.
    """
    types = dict(df.dtypes)
    payload = [F.col(c).cast("binary" if types[c] == "binary" else "string").alias(c) for c in ("key", "value")]
    routing = [c for c in ("topic", "partition") if c in df.columns and (c == "partition" or topic is None)]
    return df.select(*payload, *routing)


def read_stream(
    spark: SparkSession, servers: str, topics: Sequence[str], start="earliest", options: Mapping | None = None, binary: bool = False
) -> DataFrame:
    """A record stream of one or more topics; ``binary`` keeps key and value as bytes."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", _starting(topics, start))
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return incoming(reader.load(), binary)


def write_stream(df: DataFrame, servers: str, checkpoint: str, topic: str | None = None, acks: str = "all") -> StreamingQuery:
    """Append a record stream to a topic (or to each row's ``topic`` column), fully acknowledged."""
    w = (
        outgoing(df, topic).writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("kafka.acks", acks)
        .option("checkpointLocation", checkpoint)
    )
    if topic is not None:
        w = w.option("topic", topic)
    return w.start()
