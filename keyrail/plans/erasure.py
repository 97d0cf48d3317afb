"""Erasing deleted pets from every topic that mentions them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.plans.pets import latest_per_id, pet_records
from keyrail.plans.visits import CHECKINS, CHECKOUTS
from keyrail.plans.windowed import NAMES_TOPIC
from keyrail.session import run_dir
from keyrail.sources.topics import TOPIC_IDENTITY, read_table

#: Stored tables and those of their topics whose keys name pets.
MENTIONS = {"topic_log": (NAMES_TOPIC, CHECKINS, CHECKOUTS), "avro_log": ("shelter.pets-avro",)}
#: A pet's tag: any text, a hyphen and the pet's number, perhaps with blanks behind it.
PET_TAG = r"-([0-9]+)[\x20\x09-\x0D]*\z"

# DuckDB SQL stating the records to erase.
ERASED_RECORDS_SQL = r"""
WITH p AS (SELECT DISTINCT ON (partition, "offset") * FROM pet_log WHERE key IS NOT NULL),
j AS (SELECT * FROM p WHERE value IS NULL OR CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY partition DESC, "offset" DESC) AS n FROM j),
d AS (SELECT key AS pet_id, partition AS lp, "offset" AS lo FROM l WHERE n = 1 AND value IS NULL),
m AS (SELECT topic, partition, "offset", key FROM topic_log WHERE topic IN ('shelter.names', 'shelter.checkins', 'shelter.checkouts')
      UNION SELECT topic, partition, "offset", key FROM avro_log WHERE topic = 'shelter.pets-avro')
SELECT topic, partition, "offset", pet_id FROM p JOIN d ON key = pet_id WHERE (partition, "offset") <> (lp, lo)
UNION ALL
SELECT topic, partition, "offset", pet_id FROM m JOIN d ON TRY_CAST(regexp_extract(key, '-([0-9]+)\s*$', 1) AS BIGINT) = pet_id
"""


def erase_pets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Rewrite the tables below ``tables_dir`` to ``out_dir`` without the deleted pets, and list what was erased.

    A pet is deleted if the latest of its valid records is a deletion.  That
    record stays, so later readers learn of it; everything else under the pet's
    number goes.  All other records are written unchanged, under the tables' own
    names, and the list holds positions and numbers only.  Run on its own output
    the job erases nothing.
    """
    latest = latest_per_id(pet_records(spark, tables_dir)).filter("deleted")
    latest.select(F.col("id").cast("bigint").alias("_pet"), F.struct("partition", "offset").alias("_last")).write.parquet(f"{out_dir}/deleted")
    deleted = spark.read.parquet(f"{out_dir}/deleted")
    erased = []
    for table in ("pet_log", *MENTIONS):
        rows = read_table(spark, tables_dir, table)
        if table in MENTIONS:
            number = F.regexp_extract("key", PET_TAG, 1).try_cast("bigint")
            pet, last = F.when(F.col("topic").isin(*MENTIONS[table]), number), F.lit(False)
        else:
            pet, last = F.col("key"), F.struct("partition", "offset") == F.col("_last")
        marked = rows.withColumn("_pet", pet).join(deleted, "_pet", "left").withColumn("_erase", F.col("_last").isNotNull() & ~F.coalesce(last, F.lit(False)))
        marked.filter("not _erase").select(*rows.columns).write.parquet(f"{out_dir}/{table}.parquet")
        erased.append(marked.filter("_erase").select(*TOPIC_IDENTITY, F.col("_pet").alias("pet_id")).distinct())
    reduce(DataFrame.unionByName, erased).write.parquet(f"{out_dir}/erased")
    return spark.read.parquet(f"{out_dir}/erased")


def erase_deleted_pets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all topics without the deleted pets to a new folder below the shared one, and list the erased records."""
    return erase_pets(spark, tables_dir, run_dir(spark, "erased-pets"))
