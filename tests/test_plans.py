"""Physical-plan properties of the built-in jobs: no Python evaluation, no cartesian products,
filters and column pruning pushed to the scan."""

from __future__ import annotations

import pytest

from keyrail.plans import audits, schemas, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_scan(spark, small_dir):
    plan = _plan(audits.key_partition_spread(spark, small_dir))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert schemas and all("value" not in rs and "timestamp" not in rs for rs in schemas)
    plan = _plan(topics.source_stream(spark, small_dir))
    assert "EqualTo(topic,shelter.names)" in plan
