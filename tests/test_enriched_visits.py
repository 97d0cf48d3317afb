"""Visits with their pet's data at that time, against a plain search through the pets topic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from keyrail.operators.joins import asof_state


def test_states_are_carried_over_many_buckets(spark):
    history = spark.createDataFrame([("a", 0, 0, 0, "x"), ("a", 10, 0, 1, None), ("a", 10, 1, 0, "y"), ("b", 5, 0, 2, "z")], "key string, s int, partition int, offset long, v string")
    history = history.select("key", F.timestamp_seconds("s").alias("timestamp"), "partition", "offset", F.struct("v").alias("state"))
    events = spark.createDataFrame([("a", 0), ("a", 9), ("a", 10), ("a", 900), ("b", 4), ("c", 5), (None, 9)], "key string, s int").withColumn("timestamp", F.timestamp_seconds("s"))
    for bucket_us in (1_000_000, 7_000_000, 10**12):
        found = {(r.key, r.s): r.state and r.state.v for r in asof_state(events, history, bucket_us).collect()}
        assert found == {("a", 0): "x", ("a", 9): "x", ("a", 10): "y", ("a", 900): "y", ("b", 4): None, ("c", 5): None, (None, 9): None}
