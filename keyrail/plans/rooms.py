"""How full the shelter's rooms are, from check-ins and check-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyrail.functions.time import UNIT_MICROS, window_start_micros
from keyrail.operators.neighbours import with_neighbour
from keyrail.plans.visits import CHECKINS, CHECKOUTS
from keyrail.sources.topics import read_topics

HOUR_US = UNIT_MICROS["hour"]

# DuckDB SQL stating the occupancy: every stay is cut into hours, and each arrival counts the stays around it.
ROOM_OCCUPANCY_SQL = """
WITH r AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM topic_log
           WHERE topic IN ('shelter.checkins', 'shelter.checkouts') AND key IS NOT NULL AND value IS NOT NULL),
n AS (SELECT *, lead(timestamp) OVER (PARTITION BY key ORDER BY timestamp, topic, partition, "offset") AS next FROM r),
s AS (SELECT value AS room, epoch_us(timestamp) AS a, epoch_us(coalesce(next, (SELECT max(timestamp) FROM r))) AS b
      FROM n WHERE topic = 'shelter.checkins'),
h AS (SELECT room, a, b, unnest(range(a - a % 3600000000, b, 3600000000)) AS hour FROM s WHERE a < b),
i AS (SELECT DISTINCT room, hour, greatest(a, hour) AS at FROM h),
p AS (SELECT i.room, i.hour, i.at, count(*) AS pets FROM i JOIN h ON h.room = i.room AND h.hour = i.hour AND h.a <= i.at AND i.at < h.b
      GROUP BY ALL),
m AS (SELECT room, hour, max(pets) AS peak FROM p GROUP BY ALL),
t AS (SELECT room, hour, sum(least(b, hour + 3600000000) - greatest(a, hour)) / 3600000000 AS pet_hours FROM h GROUP BY ALL)
SELECT room, make_timestamp(hour) AS hour, peak, pet_hours FROM m JOIN t USING (room, hour)
"""


def room_stays(visits: DataFrame) -> DataFrame:
    """Each stay that takes time: ``room``, ``start`` and ``end`` in microseconds, the end exclusive.

    A stay ends with the pet's next check-in or check-out, or else with the
    last record of all.
    """
    records = visits.filter("key is not null and value is not null").withColumn("leaves", F.col("topic") == CHECKOUTS)
    latest = records.agg(F.max("timestamp")).scalar()
    followed = with_neighbour(records, "key", ["timestamp", "leaves", "partition", "offset"], F.struct("timestamp"), "next")
    end = F.unix_micros(F.coalesce("next.timestamp", latest))
    stays = followed.filter("not leaves").select(F.col("value").alias("room"), F.unix_micros("timestamp").alias("start"), end.alias("end"))
    return stays.filter("start < end")


def occupancy(stays: DataFrame) -> DataFrame:
    """Per ``room`` and UTC ``hour`` with a pet in it: the ``peak`` number of pets and their ``pet_hours``.

    Arrivals and departures become steps of the room's number of pets.  Each
    hour is summed for itself and then raised by the number that it began with,
    so the only window over a whole room has one row per hour.
    """
    moves = F.explode(F.array(F.struct(F.col("start").alias("us"), F.lit(1).alias("step")), F.struct(F.col("end").alias("us"), F.lit(-1).alias("step"))))
    steps = stays.select("room", moves.alias("move")).groupBy("room", "move.us").agg(F.sum("move.step").alias("step"))
    steps = steps.withColumn("hour", window_start_micros(F.col("us"), HOUR_US))
    order = Window.partitionBy("room", "hour").orderBy("us")
    inside = steps.select(
        "room",
        "hour",
        "us",
        "step",
        F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("pets"),
        (F.coalesce(F.lead("us").over(order), F.col("hour") + F.lit(HOUR_US)) - F.col("us")).alias("held"),
    )
    hours = inside.groupBy("room", "hour").agg(
        F.min("us").alias("first"), F.sum("step").alias("change"), F.max("pets").alias("most"), F.sum(F.col("pets") * F.col("held")).alias("time")
    )
    room = Window.partitionBy("room").orderBy("hour")
    carried = hours.withColumns({
        "began": F.coalesce(F.sum("change").over(room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "next": F.lead("hour").over(room),
    })
    # A step at the very start of the hour replaces the number that it began with.
    peak = F.greatest(F.col("began") + F.col("most"), F.when(F.col("first") > F.col("hour"), F.col("began")))
    busy = carried.select("room", "hour", peak.alias("peak"), (F.col("began") * F.lit(HOUR_US) + F.col("time")).alias("time"))
    level = F.col("began") + F.col("change")
    unchanged = carried.filter((level > 0) & (F.col("next") > F.col("hour") + F.lit(HOUR_US))).select(
        "room", F.explode(F.sequence(F.col("hour") + F.lit(HOUR_US), F.col("next") - F.lit(HOUR_US), F.lit(HOUR_US))).alias("hour"), level.alias("peak"), (level * F.lit(HOUR_US)).alias("time")
    )
    return busy.unionByName(unchanged).filter("peak > 0").select(
        "room", F.timestamp_micros("hour").alias("hour"), "peak", (F.col("time") / F.lit(HOUR_US)).alias("pet_hours")
    )


def room_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly occupancy of all rooms that the check-ins name."""
    visits = read_topics(spark, tables_dir, [CHECKINS, CHECKOUTS], columns=["key", "value", "timestamp"])
    return occupancy(room_stays(visits))
