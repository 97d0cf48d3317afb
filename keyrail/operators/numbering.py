"""Running totals and consecutive numbers within large groups, made by many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrail.session import run_dir


def running_totals(rows: DataFrame, groups: Sequence[str], order: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Replaces each of ``measures`` by its sum over the group's rows up to this one, in ascending ``order``.

    ``groups`` columns must not be null, and no two rows of a group may have the
    same ``order``.  The rows are dealt into slices by ranges of group and
    order, so a group of any size spreads over many tasks.  Each slice is summed
    for itself and starts from the totals of the slices before it.  The slices are
    written to the shared folder once, so a lost executor can't deal them anew
    in between.
    """
    spark = rows.sparkSession
    dealt = rows.repartitionByRange(*groups, *order).withColumn("_slice", F.spark_partition_id())
    path = run_dir(spark, "slices")
    dealt.write.parquet(path)
    dealt = spark.read.schema(dealt.schema).parquet(path)
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*groups, "_slice").agg(*(F.sum(m).alias(m) for m in measures))
    starts = sums.select(*groups, "_slice", *(F.coalesce(F.sum(m).over(before), F.lit(0)).alias(f"_before_{m}") for m in measures))
    inside = Window.partitionBy(*groups, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = dealt.withColumns({m: F.sum(m).over(inside) for m in measures}).join(starts, [*groups, "_slice"])
    return own.withColumns({m: F.col(m) + F.col(f"_before_{m}") for m in measures}).select(*rows.columns)


def numbered(rows: DataFrame, groups: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Adds ``name``: the rank of each row in its group, from 0 without gaps, in ascending ``order`` (see ``running_totals``)."""
    ones = rows.withColumn(name, F.lit(1).cast("bigint"))
    return running_totals(ones, groups, order, [name]).withColumn(name, F.col(name) - 1)
