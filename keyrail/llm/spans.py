"""Places of matches in texts, in code points, from Spark's own functions.

A span is a struct with at least ``kind``, ``start`` and ``end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def matches(rows: DataFrame, name: str, pattern: str, nearby: int = 0) -> DataFrame:
    """Adds ``name``: token, start and end of each leftmost match of ``pattern`` in column ``text``.

    The texts between the matches give the positions, as Spark returns matches
    without them. With ``nearby`` each match also gets ``near``: so many code
    points before and after it, up to the neighbouring matches.
    """
    rows = rows.withColumn(name, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    between = F.when(F.size(name) > 0, F.split("text", pattern, -1))
    fields = "token:string,start:int,end:int" + (",near:string" if nearby else "")
    none = F.array().cast(f"array<struct<{fields}>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def step(so_far: Column, pair: Column) -> Column:
        first = so_far["at"] + F.length(pair["gap"])
        last = first + F.length(pair["token"])
        near = [pair["near"].alias("near")] if nearby else []
        span = F.struct(pair["token"].alias("token"), first.alias("start"), last.alias("end"), *near)
        return F.struct(last.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    gaps = F.slice(between, 1, F.size(name))
    if nearby:
        around = F.zip_with(gaps, F.slice(between, 2, F.size(name)), lambda a, b: F.struct(a.alias("gap"), F.concat_ws(" ", F.right(a, F.lit(nearby)), F.left(b, F.lit(nearby))).alias("near")))
        pairs = F.zip_with(around, F.col(name), lambda a, token: F.struct(a["gap"].alias("gap"), token.alias("token"), a["near"].alias("near")))
    else:
        pairs = F.zip_with(gaps, F.col(name), lambda gap, token: F.struct(gap.alias("gap"), token.alias("token")))
    return rows.withColumn(name, F.when(F.size(name) > 0, F.aggregate(pairs, start, step, lambda end: end["found"])).otherwise(none))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def overlaps(spans: Column, x: Column) -> Column:
    return F.exists(spans, lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def replaced(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with each span replaced by ``mark(span)``; of overlapping spans, sorted by start, the first gives the mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(so_far: Column, x: Column) -> Column:
        gap = F.substring(text, so_far["at"] + 1, F.greatest(F.lit(0), x["start"] - so_far["at"]))
        new = F.when(x["start"] >= so_far["at"], F.concat(so_far["out"], gap, mark(x))).otherwise(so_far["out"])
        return F.struct(new.alias("out"), F.greatest(so_far["at"], x["end"]).alias("at"))

    joined = F.aggregate(spans, start, step, lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
