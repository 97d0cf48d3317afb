"""Reading topic tables and folders, and writing them back."""

from keyrail.sources.topics import (
    RECORD_IDENTITY,
    TOPIC_IDENTITY,
    distinct_records,
    read_table,
    read_topic,
    read_topics,
    records_from_position,
)

__all__ = [
    "RECORD_IDENTITY",
    "TOPIC_IDENTITY",
    "distinct_records",
    "read_table",
    "read_topic",
    "read_topics",
    "records_from_position",
]
