"""Stream-to-stream joins on equal keys within a symmetric time band.

A pair is a left record ``l`` and right record ``r`` with ``l.key = r.key``
and ``|r.timestamp - l.timestamp| <= width`` (both bounds inclusive, compared
in microseconds).  Records with a null key or value never join and never
appear as unmatched rows.

Plan: the band becomes an equi-join on ``(key, time bucket)`` with buckets of
twice the band width.  Each right record sits in one bucket; each left record
is expanded to its own bucket and the one neighbour its band reaches into, so
every pair is found exactly once and a hot key is split across its time
buckets instead of being compared all-against-all in one task.  The pairs,
the left records and the right records then form one tagged frame, and
window maxima over record identity flag the records that found a partner,
so the band join runs once for every form of the result and a hot key is
never one group.

Two result forms:

* *settled* (``band_join``): pairs plus records that never matched, what a
  join that waits for its windows to close reports;
* *changes* (``band_join_changes``): what an eager join writes to its output
  topic record by record: a null-padded row for every record that found no
  partner *earlier in arrival order*, never retracted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyrail.functions.text import null_text

_SIDE_COLS = ("key", "value", "partition", "offset", "timestamp")


def _side(df: DataFrame, prefix: str) -> DataFrame:
    """Records that can join, with their time ``us``, their arrival ``at`` and whether they are ``fresh``."""
    arrived = "arrived_at" if "arrived_at" in df.columns else "timestamp"
    return df.filter(F.col("key").isNotNull() & F.col("value").isNotNull()).select(
        *[F.col(c).alias(f"{prefix}_{c}") for c in _SIDE_COLS],
        F.unix_micros("timestamp").alias(f"{prefix}_us"),
        F.unix_micros(arrived).alias(f"{prefix}_at"),
        (F.col("fresh") if "fresh" in df.columns else F.lit(True)).alias(f"{prefix}_fresh"),
    )


def joined_value(left_value: Column, right_value: Column) -> Column:
    """``left=<l>, right=<r>`` with a missing side printed as ``null``."""
    return F.format_string("left=%s, right=%s", null_text(left_value), null_text(right_value))


def band_pairs(left: DataFrame, right: DataFrame, width_us: int) -> DataFrame:
    """Every (left, right) pair within the band, columns prefixed ``l_`` and ``r_``."""
    return band_pairs_of(_side(left, "l"), _side(right, "r"), width_us)


def band_pairs_of(l: DataFrame, r: DataFrame, width_us: int) -> DataFrame:
    """Pairs of two prepared sides (``_side`` output)."""
    if width_us < 0:
        raise ValueError("band width must not be negative")
    bucket = max(2 * width_us, 1)
    l = l.withColumn("_lb", F.floor(F.col("l_us") / F.lit(bucket)))
    # The band of a left record reaches the previous bucket when it sits in the
    # first half of its bucket, and the next one otherwise.
    half = F.pmod(F.col("l_us"), F.lit(bucket)) < F.lit(width_us)
    neighbour = F.when(half, F.col("_lb") - 1).otherwise(F.col("_lb") + 1)
    l = l.withColumn("_b", F.explode(F.array(F.col("_lb"), neighbour))).drop("_lb")
    r = r.withColumn("_b", F.floor(F.col("r_us") / F.lit(bucket)))
    cond = (
        (F.col("l_key") == F.col("r_key"))
        & (F.col("l__b") == F.col("r__b"))
        & (F.abs(F.col("r_us") - F.col("l_us")) <= F.lit(width_us))
    )
    l = l.withColumnRenamed("_b", "l__b")
    r = r.withColumnRenamed("_b", "r__b")
    return l.join(r, cond, "inner").drop("l__b", "r__b")


def _tagged(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs, left records and right records as one frame with a ``kind`` of P, L or R."""
    null_i, null_l, null_s = F.lit(None).cast("int"), F.lit(None).cast("bigint"), F.lit(None).cast("string")
    p = pairs.select(
        F.lit("P").alias("kind"), F.col("l_key").alias("key"), "l_value", "r_value",
        "l_partition", "l_offset", "r_partition", "r_offset", "l_at", "r_at",
    )
    l = left.select(
        F.lit("L").alias("kind"), F.col("l_key").alias("key"), "l_value", null_s.alias("r_value"),
        "l_partition", "l_offset", null_i.alias("r_partition"), null_l.alias("r_offset"), "l_at", null_l.alias("r_at"),
    )
    r = right.select(
        F.lit("R").alias("kind"), F.col("r_key").alias("key"), null_s.alias("l_value"), "r_value",
        null_i.alias("l_partition"), null_l.alias("l_offset"), "r_partition", "r_offset", null_l.alias("l_at"), "r_at",
    )
    return p.unionByName(l).unionByName(r)


def _flagged(tagged: DataFrame, left_hit, right_hit) -> DataFrame:
    """Flag each left (right) record that has a pair satisfying ``left_hit`` (``right_hit``).

    The flags are window maxima over record identity: a group is one record
    and its pairs, so a hot key never forms one large group.  Rows of the
    other side form their own single-row groups.
    """
    kind = F.col("kind")
    def ident(side: int, prefix: str) -> Column:
        return F.struct(
            F.lit(side).alias("s"), F.col(f"{prefix}_partition").alias("p"), F.col(f"{prefix}_offset").alias("o")
        )

    left_id = F.when(kind == "R", ident(1, "r")).otherwise(ident(0, "l"))
    right_id = F.when(kind == "L", ident(1, "l")).otherwise(ident(0, "r"))
    hit_l = F.max(F.when((kind == "P") & left_hit, 1).otherwise(0)).over(Window.partitionBy(left_id))
    hit_r = F.max(F.when((kind == "P") & right_hit, 1).otherwise(0)).over(Window.partitionBy(right_id))
    return tagged.withColumn("_hit_l", hit_l).withColumn("_hit_r", hit_r)


def _rows(flagged: DataFrame) -> DataFrame:
    kind = F.col("kind")
    return flagged.select(
        "kind",
        "key",
        joined_value(
            F.when(kind != "R", F.col("l_value")), F.when(kind != "L", F.col("r_value"))
        ).alias("value"),
        "l_partition",
        "l_offset",
        "r_partition",
        "r_offset",
        "_hit_l",
        "_hit_r",
    )


_OUT = ("key", "value", "left_partition", "left_offset", "right_partition", "right_offset")


def _named(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {"l_partition": "left_partition", "l_offset": "left_offset", "r_partition": "right_partition", "r_offset": "right_offset"}
    )


def band_join(left: DataFrame, right: DataFrame, width_us: int, how: str = "inner") -> DataFrame:
    """Settled band join: ``inner``, ``left`` or ``outer``.

    Columns: ``key, value, left_partition, left_offset, right_partition, right_offset``.
    The band join runs once; records without any pair are found by the
    identity-window flags rather than by anti joins against the pairs.
    """
    if how not in ("inner", "left", "outer"):
        raise ValueError("how must be inner, left or outer")
    l, r = _side(left, "l"), _side(right, "r")
    pairs = band_pairs_of(l, r, width_us)
    if how == "inner":
        return pairs.select(
            F.col("l_key").alias("key"),
            joined_value(F.col("l_value"), F.col("r_value")).alias("value"),
            F.col("l_partition").alias("left_partition"),
            F.col("l_offset").alias("left_offset"),
            F.col("r_partition").alias("right_partition"),
            F.col("r_offset").alias("right_offset"),
        )
    flagged = _rows(_flagged(_tagged(pairs, l, r), F.lit(True), F.lit(True)))
    kind = F.col("kind")
    keep = (kind == "P") | ((kind == "L") & (F.col("_hit_l") == 0))
    if how == "outer":
        keep = keep | ((kind == "R") & (F.col("_hit_r") == 0))
    return _named(flagged.filter(keep)).select(*_OUT)


def band_join_changes(left: DataFrame, right: DataFrame, width_us: int) -> DataFrame:
    """The three changelogs of an eager band join, as one frame with a ``route`` column.

    Arrival order across the two inputs is ascending ``(arrived_at, side with
    left first, partition, offset)``; without a column ``arrived_at`` the
    timestamp takes its place.  Where the inputs have a boolean column
    ``fresh``, only changes that fresh records cause are returned.  Routes:

    * ``inner``: every pair;
    * ``left``: every pair, plus ``(l, null)`` for each left record with no
      partner earlier in arrival order (even if one arrives later);
    * ``outer``: the left route plus ``(null, r)`` for each right record with
      no partner earlier in arrival order.
    """
    l, r = _side(left, "l"), _side(right, "r")
    pairs = band_pairs_of(l, r, width_us).filter("l_fresh or r_fresh")
    tagged = _tagged(pairs, l.filter("l_fresh"), r.filter("r_fresh"))
    # At equal arrival times the left side comes first.
    flagged = _rows(_flagged(tagged, F.col("r_at") < F.col("l_at"), F.col("l_at") <= F.col("r_at")))
    kind = F.col("kind")
    routes = (
        F.when(kind == "P", F.array(F.lit("inner"), F.lit("left"), F.lit("outer")))
        .when((kind == "L") & (F.col("_hit_l") == 0), F.array(F.lit("left"), F.lit("outer")))
        .when((kind == "R") & (F.col("_hit_r") == 0), F.array(F.lit("outer")))
        .otherwise(F.array().cast("array<string>"))
    )
    out = _named(flagged.withColumn("route", F.explode(routes)))
    return out.select("route", *_OUT)


def asof_next(left: DataFrame, right: DataFrame, bucket_us: int = 3600 * 1_000_000) -> DataFrame:
    """Each left record with the first right record of its key at or after it (as-of join, forward).

    "First" orders by ``(timestamp, partition, offset)``.  Plan: time is cut
    into buckets per key.  Inside a bucket a window over the tagged union of
    both sides finds each left record's next right record; for left records
    with none later in their bucket, the earliest right record of any later
    bucket comes from a suffix minimum over the (key, bucket) table, whose
    size follows the time span, not the record count.
    No group grows beyond one key's bucket, so a hot key stays split.
    Columns: ``key, left_partition, left_offset, left_timestamp,
    right_partition, right_offset, right_timestamp`` (right columns null when
    no later right record exists).
    """
    l, r = _side(left, "l"), _side(right, "r")
    ll = l.select(
        F.col("l_key").alias("key"), F.col("l_us").alias("us"), F.lit(0).alias("side"),
        F.col("l_partition").alias("partition"), F.col("l_offset").alias("offset"),
    )
    rr = r.select(
        F.col("r_key").alias("key"), F.col("r_us").alias("us"), F.lit(1).alias("side"),
        F.col("r_partition").alias("partition"), F.col("r_offset").alias("offset"),
    )
    u = ll.unionByName(rr).withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_us)))
    right_struct = F.when(
        F.col("side") == 1, F.struct(F.col("us").alias("us"), F.col("partition").alias("p"), F.col("offset").alias("o"))
    )
    # At equal timestamps a right record counts as "at or after" the left one,
    # so left rows sort before right rows of the same instant.
    # The rows are read backwards, so the nearest right record ahead is the last
    # one seen and each row is visited once.
    backwards = [F.desc(c) for c in ("us", "side", "partition", "offset")]
    following = Window.partitionBy("key", "bucket").orderBy(*backwards).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    u = u.withColumn("_next", F.last(right_struct, ignorenulls=True).over(following))
    # One row per (key, bucket) holding records of either side: its earliest
    # right record (null if none), then the earliest of all later buckets.
    per_bucket = u.groupBy("key", "bucket").agg(F.min(right_struct).alias("_first"))
    later = Window.partitionBy("key").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = per_bucket.select("key", "bucket", F.min("_first").over(later).alias("_later"))
    lefts = u.filter(F.col("side") == 0)
    resolved = (
        lefts.filter(F.col("_next").isNull())
        .join(suffix, ["key", "bucket"], "left")
        .select("key", "partition", "offset", "us", F.col("_later").alias("_next"))
    )
    done = lefts.filter(F.col("_next").isNotNull()).select("key", "partition", "offset", "us", "_next")
    out = done.unionByName(resolved)
    return out.select(
        "key",
        F.col("partition").alias("left_partition"),
        F.col("offset").alias("left_offset"),
        F.timestamp_micros(F.col("us")).alias("left_timestamp"),
        F.col("_next.p").alias("right_partition"),
        F.col("_next.o").alias("right_offset"),
        F.timestamp_micros(F.col("_next.us")).alias("right_timestamp"),
    )


def asof_state(events: DataFrame, history: DataFrame, bucket_us: int = 3600 * 1_000_000) -> DataFrame:
    """Each event with the last ``state`` that its key had reached by then (as-of join, backward).

    ``events`` has ``key`` and ``timestamp``; ``history`` has ``key``,
    ``timestamp``, ``partition``, ``offset`` and ``state``, and "last" orders by
    these three.  A state of the same instant counts.  ``state`` must be a
    struct, so that one made of nulls is told from none.  Events and states
    without a key never meet.

    Time is cut into buckets per key.  Inside a bucket one window finds the
    states; an event with none earlier in its bucket takes the last state of the
    buckets before, from a table with one row per key and bucket.  So a hot key is
    split, and what the window over buckets holds follows the time span.
    """
    columns = events.columns
    states = history.filter("key is not null").select(
        "key", F.unix_micros("timestamp").alias("us"), F.lit(0).alias("side"), "partition", "offset", "state", F.lit(None).cast(events.schema).alias("event")
    )
    none = F.lit(None)
    asked = events.filter("key is not null").select(
        "key",
        F.unix_micros("timestamp").alias("us"),
        F.lit(1).alias("side"),
        none.cast(history.schema["partition"].dataType).alias("partition"),
        none.cast(history.schema["offset"].dataType).alias("offset"),
        none.cast(history.schema["state"].dataType).alias("state"),
        F.struct(*columns).alias("event"),
    )
    both = states.unionByName(asked).withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_us)))
    so_far = Window.partitionBy("key", "bucket").orderBy("us", "side", "partition", "offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = both.withColumn("state", F.last("state", ignorenulls=True).over(so_far))
    latest = F.max_by("state", F.when(F.col("state").isNotNull(), F.struct("us", "partition", "offset")))
    buckets = both.groupBy("key", "bucket").agg(latest.alias("state"))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("key", "bucket", F.last("state", ignorenulls=True).over(earlier).alias("carried"))
    found = seen.filter("side = 1").join(carried, ["key", "bucket"]).select("event.*", F.coalesce("state", "carried").alias("state"))
    return found.unionByName(events.filter("key is null").withColumn("state", none.cast(history.schema["state"].dataType)))
