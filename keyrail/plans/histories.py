"""The pets table through time: every version of a pet with the time it held."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.json import PET_VALUE_COLUMNS
from keyrail.operators.neighbours import with_neighbour
from keyrail.plans.pets import pet_records
from keyrail.plans.visits import pet_states
from keyrail.session import run_dir


def pet_versions(records: DataFrame) -> DataFrame:
    """One row per version: ``id``, ``valid_from``, ``valid_to`` (null while it holds) and the pet's data.

    Of an id's records with one timestamp the last counts.  Records that repeat
    the data before them belong to the same version, and a deletion ends it.  At
    any time ``t`` the pets present are those with ``valid_from <= t`` and
    ``valid_to`` null or later than ``t``.
    """
    states = pet_states(records).filter("key is not null")
    instants = states.groupBy("key", "timestamp").agg(F.max_by("state", F.struct("partition", "offset")).alias("state"))
    compared = with_neighbour(instants, "key", ["timestamp"], F.col("state"), "before", ahead=False)
    changes = compared.filter(~F.col("state").eqNullSafe(F.col("before"))).select("key", "timestamp", "state")
    ended = with_neighbour(changes, "key", ["timestamp"], F.struct("timestamp"), "next")
    return ended.filter(~F.col("state.deleted")).select(
        F.col("key").alias("id"),
        F.col("timestamp").alias("valid_from"),
        F.col("next.timestamp").alias("valid_to"),
        *(F.col("state")[name].alias(name) for name, _ in PET_VALUE_COLUMNS),
    )


def pets_version_history(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Store the versions of all pets as the table ``name`` (by default a new one) and read it.

    The table's files lie below the shared folder and stay when its name is dropped.
    """
    name = name or f"pets_history_{uuid.uuid4().hex[:10]}"
    versions = pet_versions(pet_records(spark, tables_dir))
    versions.write.option("path", run_dir(spark, "pets-history")).saveAsTable(name)
    return spark.table(name)
