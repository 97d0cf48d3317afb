"""Jobs that run user-supplied Python functions over the names topic.

The default functions are examples of what a user passes: a predicate and a
mapper (tidy pet names), a one-to-many splitter (words of a name) and an
ordered fold (the longest name seen first per key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyrail.operators import udfs
from keyrail.sources.topics import read_topic

NAMES_TOPIC = "shelter.names"
_COLS = ("key", "value", "partition", "offset", "timestamp")


def has_letters(key, value) -> bool:
    """Example predicate: the value holds at least one letter."""
    return value is not None and any(ch.isalpha() for ch in value)


def tidy_name(key, value):
    """Example mapper: same key, value stripped of blanks and title-cased."""
    return key, None if value is None else value.strip().title()


def name_words(key, value):
    """Example one-to-many function: one record per blank-separated word of the value."""
    return [] if value is None else [(key, w) for w in value.split()]


def longest_first(acc: str, value: str) -> str:
    """Example fold step: keep the longest value, the earlier one on a tie."""
    return value if len(value) > len(acc) else acc


def _names(spark, tables_dir, topic):
    return read_topic(spark, tables_dir, topic, columns=_COLS).select(*_COLS)


def udf_scalar(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, predicate=has_letters, mapper=tidy_name) -> DataFrame:
    """Filter the topic with a user predicate, then map it with a user mapper."""
    return udfs.map_with(udfs.filter_with(_names(spark, tables_dir, topic), predicate), mapper)


def udtf_flat_map(spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, fn=name_words) -> DataFrame:
    """Expand each record with a user one-to-many function, numbered in its order."""
    return udfs.flat_map(_names(spark, tables_dir, topic), fn).select(
        "key", "value", "partition", "offset", "seq", "timestamp"
    )


def udaf_fold(
    spark: SparkSession, tables_dir: str, topic: str = NAMES_TOPIC, step=longest_first, combine=longest_first
) -> DataFrame:
    """Fold each key's values in arrival order with a user function (reduce, no seed)."""
    return udfs.fold(_names(spark, tables_dir, topic), step, combine=combine)
