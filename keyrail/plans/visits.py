"""Check-in / check-out band joins (same key within five minutes)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyrail.functions.json import PET_VALUE_COLUMNS, json_object_map, lenient_fields_from
from keyrail.functions.time import parse_duration_micros
from keyrail.operators import joins
from keyrail.operators.joins import asof_state
from keyrail.sources.topics import RECORD_IDENTITY, distinct_records, read_table, read_topic, read_topics

CHECKINS = "shelter.checkins"
CHECKOUTS = "shelter.checkouts"
DEFAULT_WIDTH_S = 300
_COLS = ("key", "value", "partition", "offset", "timestamp")

_SIDES_SQL = """
WITH l AS (
  SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", epoch_us(timestamp) AS us
  FROM topic_log WHERE topic = 'shelter.checkins'
), r AS (
  SELECT DISTINCT ON (partition, "offset") key, value, partition, "offset", epoch_us(timestamp) AS us
  FROM topic_log WHERE topic = 'shelter.checkouts'
), lk AS (SELECT * FROM l WHERE key IS NOT NULL AND value IS NOT NULL),
   rk AS (SELECT * FROM r WHERE key IS NOT NULL AND value IS NOT NULL),
   p AS (
  SELECT lk.key, 'left=' || lk.value || ', right=' || rk.value AS value,
         lk.partition AS left_partition, lk."offset" AS left_offset,
         rk.partition AS right_partition, rk."offset" AS right_offset, lk.us AS l_us, rk.us AS r_us
  FROM lk JOIN rk ON lk.key = rk.key AND abs(rk.us - lk.us) <= 300000000
)
"""

# DuckDB SQL stating the settled left join.
JOIN_LEFT_SETTLED_SQL = _SIDES_SQL + """
SELECT key, value, left_partition, left_offset, right_partition, right_offset FROM p
UNION ALL
SELECT key, 'left=' || value || ', right=null', partition, "offset", NULL, NULL FROM lk
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.left_partition = lk.partition AND p.left_offset = lk."offset")
"""

# DuckDB SQL stating the settled full outer join.
JOIN_OUTER_SETTLED_SQL = JOIN_LEFT_SETTLED_SQL + """
UNION ALL
SELECT key, 'left=null, right=' || value, NULL, NULL, partition, "offset" FROM rk
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.right_partition = rk.partition AND p.right_offset = rk."offset")
"""

# DuckDB SQL stating the eager changelog of the three joins.
JOIN_CHANGES_SQL = _SIDES_SQL + """
, lf AS (
  SELECT key, 'left=' || value || ', right=null' AS value, partition AS left_partition, "offset" AS left_offset,
         CAST(NULL AS INTEGER) AS right_partition, CAST(NULL AS BIGINT) AS right_offset FROM lk
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.left_partition = lk.partition AND p.left_offset = lk."offset" AND p.r_us < p.l_us)
), rf AS (
  SELECT key, 'left=null, right=' || value AS value, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), partition, "offset" FROM rk
  WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.right_partition = rk.partition AND p.right_offset = rk."offset" AND p.l_us <= p.r_us)
)
SELECT 'inner' AS route, key, value, left_partition, left_offset, right_partition, right_offset FROM p
UNION ALL SELECT 'left', key, value, left_partition, left_offset, right_partition, right_offset FROM p
UNION ALL SELECT 'left', * FROM lf
UNION ALL SELECT 'outer', key, value, left_partition, left_offset, right_partition, right_offset FROM p
UNION ALL SELECT 'outer', * FROM lf
UNION ALL SELECT 'outer', * FROM rf
"""


def _sides(spark: SparkSession, tables_dir: str, left_topic: str, right_topic: str):
    return (
        read_topic(spark, tables_dir, left_topic, columns=_COLS),
        read_topic(spark, tables_dir, right_topic, columns=_COLS),
    )


def join_left_settled(
    spark: SparkSession,
    tables_dir: str,
    width_s: float = DEFAULT_WIDTH_S,
    left_topic: str = CHECKINS,
    right_topic: str = CHECKOUTS,
) -> DataFrame:
    """Pairs within the band plus every check-in that never found a partner."""
    l, r = _sides(spark, tables_dir, left_topic, right_topic)
    return joins.band_join(l, r, parse_duration_micros(width_s), "left")


def join_outer_settled(
    spark: SparkSession,
    tables_dir: str,
    width_s: float = DEFAULT_WIDTH_S,
    left_topic: str = CHECKINS,
    right_topic: str = CHECKOUTS,
) -> DataFrame:
    """Pairs within the band plus unpartnered records of either side."""
    l, r = _sides(spark, tables_dir, left_topic, right_topic)
    return joins.band_join(l, r, parse_duration_micros(width_s), "outer")


def join_inner(
    spark: SparkSession,
    tables_dir: str,
    width_s: float = DEFAULT_WIDTH_S,
    left_topic: str = CHECKINS,
    right_topic: str = CHECKOUTS,
) -> DataFrame:
    """Every pair within the band."""
    l, r = _sides(spark, tables_dir, left_topic, right_topic)
    return joins.band_join(l, r, parse_duration_micros(width_s), "inner")


def join_visits_to_topics(
    spark: SparkSession,
    tables_dir: str,
    width_s: float = DEFAULT_WIDTH_S,
    left_topic: str = CHECKINS,
    right_topic: str = CHECKOUTS,
) -> DataFrame:
    """Inner, left and outer join changelogs, routed by a ``route`` column.

    ``keyrail.sources.publish.publish`` with ``route_col="route"`` writes each
    route to its own topic folder in one pass.
    """
    l, r = _sides(spark, tables_dir, left_topic, right_topic)
    return joins.band_join_changes(l, r, parse_duration_micros(width_s))


def join_left_changes(spark: SparkSession, tables_dir: str, width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """What an eager left join writes: pairs plus each check-in unmatched on arrival."""
    ch = join_visits_to_topics(spark, tables_dir, width_s)
    return ch.filter(ch.route == "left").drop("route")


def join_outer_changes(spark: SparkSession, tables_dir: str, width_s: float = DEFAULT_WIDTH_S) -> DataFrame:
    """What an eager outer join writes: the left changes plus each check-out unmatched on arrival."""
    ch = join_visits_to_topics(spark, tables_dir, width_s)
    return ch.filter(ch.route == "outer").drop("route")


JOIN_LEFT_CHANGES_SQL = (
    "SELECT key, value, left_partition, left_offset, right_partition, right_offset FROM ("
    + JOIN_CHANGES_SQL
    + ") WHERE route = 'left'"
)
JOIN_OUTER_CHANGES_SQL = (
    "SELECT key, value, left_partition, left_offset, right_partition, right_offset FROM ("
    + JOIN_CHANGES_SQL
    + ") WHERE route = 'outer'"
)


def visit_stays(
    spark: SparkSession, tables_dir: str, left_topic: str = CHECKINS, right_topic: str = CHECKOUTS
) -> DataFrame:
    """Each check-in with the first check-out of the same key at or after it, and the stay in ms."""
    l, r = _sides(spark, tables_dir, left_topic, right_topic)
    a = joins.asof_next(l, r)
    stay = F.floor((F.unix_micros("right_timestamp") - F.unix_micros("left_timestamp")) / F.lit(1000)).cast("bigint")
    return a.select(
        "key",
        "left_partition",
        "left_offset",
        F.col("left_timestamp").alias("checkin_time"),
        "right_partition",
        "right_offset",
        F.col("right_timestamp").alias("checkout_time"),
        stay.alias("stay_ms"),
    )


# DuckDB SQL stating the stays (brute force over same-key pairs).
VISIT_STAYS_SQL = """
WITH l AS (SELECT DISTINCT ON (partition, "offset") key, partition, "offset", timestamp
           FROM topic_log WHERE topic = 'shelter.checkins' AND key IS NOT NULL AND value IS NOT NULL),
r AS (SELECT DISTINCT ON (partition, "offset") key, partition, "offset", timestamp
      FROM topic_log WHERE topic = 'shelter.checkouts' AND key IS NOT NULL AND value IS NOT NULL),
m AS (SELECT l.key, l.partition AS lp, l."offset" AS lo, l.timestamp AS lt,
             min(struct_pack(us := epoch_us(r.timestamp), p := r.partition, o := r."offset")) AS n
      FROM l LEFT JOIN r ON l.key = r.key AND r.timestamp >= l.timestamp
      GROUP BY l.key, l.partition, l."offset", l.timestamp)
SELECT key, lp AS left_partition, lo AS left_offset, lt AS checkin_time,
       n.p AS right_partition, n.o AS right_offset, make_timestamp(n.us) AS checkout_time,
       CAST(floor((n.us - epoch_us(lt)) / 1000) AS BIGINT) AS stay_ms
FROM m
"""


def pet_states(records: DataFrame) -> DataFrame:
    """The history of the pets table: per record its ``state``, the pet's data or ``deleted``.

    Values that are neither null nor JSON objects change nothing and are left out.
    """
    parsed = records.withColumn("_members", json_object_map("value")).filter("value is null or _members is not null")
    fields = [c.alias(n) for n, c in lenient_fields_from(F.col("_members")).items()]
    return parsed.select("key", "timestamp", "partition", "offset", F.struct(F.col("value").isNull().alias("deleted"), *fields).alias("state"))


def enrich_visits(visits: DataFrame, pets: DataFrame) -> DataFrame:
    """Each visit with its pet's data as it stood at the visit's time.

    The pet's id is the number at the end of the visit's key.  ``found`` is
    false, and the pet's columns are null, where there is no such number or the
    pet was unknown or deleted then.
    """
    pet_id = F.regexp_extract("key", r"-([0-9]+)\z", 1).try_cast("bigint")
    named = visits.select(pet_id.alias("key"), "timestamp", F.struct("topic", "partition", "offset", "key").alias("visit"))
    known = asof_state(named, pet_states(pets))
    found = F.coalesce(~F.col("state.deleted"), F.lit(False))
    shown = [F.when(found, F.col("state")[name]).alias(name) for name, _ in PET_VALUE_COLUMNS]
    return known.select("visit.*", "timestamp", F.col("key").alias("pet_id"), found.alias("found"), *shown)


def enrich_visits_with_pets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All check-ins and check-outs with the data that the pets topic had for them at that moment."""
    visits = read_topics(spark, tables_dir, [CHECKINS, CHECKOUTS], columns=["key", "timestamp"])
    pets = distinct_records(read_table(spark, tables_dir, "pet_log").select(*_COLS), RECORD_IDENTITY)
    return enrich_visits(visits, pets)
