"""Framed binary records: bodies written by hand, every kind of fault, and the way back."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from keyrail.plans import schemas
from keyrail.sources.topics import read_table
from tests import pets_model

PET = json.dumps({"type": "record", "name": "Pet", "fields": [{"name": n, "type": t} for n, t in pets_model.SCHEMA] + [{"name": "chip", "type": ["null", "string"]}]})


GOOD = b"\x0e" + b"\x06Ana" + b"\x05" + b"\x04\xc3\xb1" + b"\x00"
BODIES = [
    (GOOD, None),
    (GOOD[:-1] + b"\x02\x02x", None),
    (GOOD[:-1], "body"),  # ends early
    (GOOD + b"\x00", "body"),  # bytes left over
    (GOOD[:-1] + b"\x04", "body"),  # no such branch
    (b"\x0e\x05", "body"),  # negative length
    (b"\xff\xff\xff\xff\x1f" + GOOD[1:], "body"),  # beyond 32 bits
    (b"\xff\xff\xff\xff\x0f" + GOOD[1:], None),  # the least int
    (b"\xff" * 11 + GOOD[1:], "body"),  # a number without end
    (GOOD.replace(b"\xc3\xb1", b"\xc3\xc3"), "body"),  # not UTF-8
    (b"", "body"),
]


def test_misfits_keep_their_bytes(spark):
    frame = b"\x00\x00\x00\x00\x07"
    values = [(frame + body, reason) for body, reason in BODIES]
    values += [(None, "null"), (b"\x00\x00", "short"), (b"\x01" + frame[1:] + GOOD, "magic"), (frame[:4] + b"\x08" + GOOD, "unregistered")]
    rows = [("k", v, "pets", 0, i) for i, (v, _) in enumerate(values)]
    records = spark.createDataFrame(rows, "key string, value binary, topic string, partition int, offset long").withColumn("timestamp", F.current_timestamp())
    registry = spark.createDataFrame([("pets-value", 1, 7, PET), ("cats-value", 1, 8, PET)], "subject string, version int, schema_id int, schema string")
    found = sorted(schemas.decode_framed(records, registry).collect(), key=lambda r: r.offset)
    assert [r.reason for r in found] == [reason for _, reason in values]
    assert [None if r.value is None else bytes(r.value) for r in found] == [v if reason else None for v, reason in values]
    assert (found[0].id, found[0].nombre, found[0].edad, found[0].tamano, found[0].telefono) == (7, "Ana", -3, "ñ", None)
    assert found[7].id == -(2**31) and found[2].nombre is None and found[11].schema_id is None and found[14].schema_id == 8


def test_an_unregistered_version_is_an_error(spark, small_dir):
    with pytest.raises(LookupError):
        schemas.registered_schema(read_table(spark, small_dir, "schema_registry"), "shelter.pets-avro-value", 99)
