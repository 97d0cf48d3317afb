"""Framed binary records: checks of their schema ids, and reading and writing their bodies.

A framed record value is byte 0 (magic, must be 0), a 4-byte big-endian
schema id, then the encoded body.  The id must be registered under the
topic's value subject ``<topic>-value``.  The checks never open the body;
``decode_framed`` reads it by its own registered schema.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.binary import decode_int32_be, encode_int32_be
from keyrail.functions.framed import decode_body, encode_record
from keyrail.session import run_dir
from keyrail.sources.publish import publish_split
from keyrail.sources.topics import TOPIC_IDENTITY, distinct_records, read_table

# DuckDB SQL stating the per-record schema-id check.
CHECK_SCHEMA_IDS_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", value FROM avro_log),
f AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) >= 5
    THEN CAST(('0x' || substr(hex(value), 3, 8))::BIGINT - CASE WHEN substr(hex(value), 3, 1) >= '8'
         THEN 4294967296 ELSE 0 END AS INTEGER) END AS schema_id
  FROM r
),
reg AS (SELECT subject, schema_id, max(version) AS version FROM schema_registry GROUP BY ALL),
c AS (
  SELECT f.topic, f.partition, f."offset", f.schema_id, reg.version,
    CASE WHEN value IS NULL THEN 'null'
         WHEN octet_length(value) < 5 THEN 'short'
         WHEN substr(hex(value), 1, 2) <> '00' THEN 'magic'
         WHEN reg.version IS NULL THEN 'unregistered' END AS reason
  FROM f LEFT JOIN reg ON reg.subject = f.topic || '-value' AND reg.schema_id = f.schema_id
)
SELECT topic, partition, "offset", schema_id, version, reason IS NULL AS valid, reason FROM c
"""

# DuckDB SQL stating schema-id usage counts.
SCHEMA_ID_USAGE_SQL = "SELECT topic, schema_id, coalesce(reason, 'admitted') AS reason, max(version) AS version, " \
    "CAST(count(*) AS BIGINT) AS records FROM (" + CHECK_SCHEMA_IDS_SQL + ") GROUP BY ALL"


#: Columns that decoded records show, whatever schema they were written by.
SHELTER_FIELDS = {"id": "int", "nombre": "string", "edad": "int", "tamano": "string", "telefono": "string", "mascotas": "int"}


def registered_versions(registry: DataFrame) -> DataFrame:
    """Highest version and its schema per (subject, schema id)."""
    return registry.groupBy("subject", "schema_id").agg(F.max("version").alias("version"), F.max_by("schema", "version").alias("schema"))


def _checked(records: DataFrame, registry: DataFrame) -> DataFrame:
    """The records with their registered schema and the first failure that shows without the body (``reason``)."""
    v = F.col("value")
    n = F.octet_length(v)
    framed = records.withColumns(
        {
            "schema_id": F.when(v.isNotNull() & (n >= 5), decode_int32_be(F.substring(v, 2, 4))),
            "_magic_ok": F.hex(F.substring(v, 1, 1)) == F.lit("00"),
            "subject": F.concat(F.col("topic"), F.lit("-value")),
        }
    )
    j = framed.join(registered_versions(registry), ["subject", "schema_id"], "left")
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(n < 5, F.lit("short"))
        .when(~F.col("_magic_ok"), F.lit("magic"))
        .when(F.col("version").isNull(), F.lit("unregistered"))
    )
    return j.withColumn("reason", reason)


def check_framed(records: DataFrame, registry: DataFrame, keep_record: bool = False) -> DataFrame:
    """One row per record: schema id, registered version, valid flag and first failure.

    ``keep_record`` also keeps the record's key and framed value, so admitted
    records can be passed on to consumers unchanged.
    """
    return _checked(records, registry).select(
        *(["key", "value"] if keep_record else []),
        "topic",
        "partition",
        "offset",
        "timestamp",
        "schema_id",
        "version",
        F.col("reason").isNull().alias("valid"),
        "reason",
    )


def decode_framed(records: DataFrame, registry: DataFrame, fields: Mapping[str, str] = SHELTER_FIELDS) -> DataFrame:
    """Typed rows of framed records, each read by the schema that its id names.

    ``reason`` is the first failure: ``null``, ``short``, ``magic``,
    ``unregistered``, or ``body`` where the bytes don't fit the schema.  Such
    rows keep their framed ``value`` and have none of ``fields``; the others
    have fields where their schema has them, and no ``value``.
    """
    checked = _checked(records, registry)
    body = F.when(F.col("reason").isNull(), F.expr("substring(value, 6)"))
    read = checked.withColumn("read", decode_body(fields)(body, F.col("schema")))
    reason = F.coalesce("reason", F.when(~F.col("read.fits"), "body"))
    return read.withColumn("reason", reason).select(
        "key",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "schema_id",
        "reason",
        *[F.col("read")[name].alias(name) for name in fields],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
    )


def encode_framed(schema_id: int, schema: str, values: Mapping[str, Column]) -> Column:
    """A framed value: byte 0, the schema id and the record's body."""
    return F.concat(F.lit(b"\x00"), encode_int32_be(F.lit(schema_id)), encode_record(schema, values))


def registered_schema(registry: DataFrame, subject: str, version: int) -> tuple[int, str]:
    """Id and text of one registered schema; the driver receives that row alone."""
    found = registry.filter((F.col("subject") == subject) & (F.col("version") == version)).first()
    if found is None:
        raise LookupError(f"version {version} of {subject} is not registered")
    return found["schema_id"], found["schema"]


def _records(spark, tables_dir):
    return distinct_records(read_table(spark, tables_dir, "avro_log"), TOPIC_IDENTITY)


def check_schema_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed records admitted when their schema id is registered for the topic's subject."""
    c = check_framed(_records(spark, tables_dir), read_table(spark, tables_dir, "schema_registry"))
    return c.select("topic", "partition", "offset", "schema_id", "version", "valid", "reason")


def schema_id_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic, embedded schema id and outcome (``admitted`` or the reason)."""
    c = check_framed(_records(spark, tables_dir), read_table(spark, tables_dir, "schema_registry"))
    return c.groupBy("topic", "schema_id", F.coalesce(F.col("reason"), F.lit("admitted")).alias("reason")).agg(
        F.max("version").alias("version"), F.count(F.lit(1)).alias("records")
    )


def decode_framed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the framed records as typed rows; those that can't be read are set aside with their reason and bytes.

    Both are written below the shared folder, as ``decoded=true`` and
    ``decoded=false``, and read back from there.
    """
    rows = decode_framed(_records(spark, tables_dir), read_table(spark, tables_dir, "schema_registry"))
    loaded = run_dir(spark, "framed-records")
    publish_split(rows.withColumn("decoded", F.col("reason").isNull()), "decoded", loaded)
    columns = ["topic", "partition", "offset", "key", "schema_id", "reason", *SHELTER_FIELDS]
    return spark.read.schema(rows.schema).parquet(loaded).select(*columns)
