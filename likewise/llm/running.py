"""Running totals over large groups, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, group: list[str], key: str, amount: Column, name: str,
                  buckets: int = 1024) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the group's rows that come before a row.

    Rows are ordered by ``key``, a long without ties in a group and spread evenly over
    its range, such as a hash with a unique tail.  Each group is cut into
    ``buckets`` ranges of the key: totals of whole ranges are added up first, then
    rows inside a range, so a group of any size is spread over many tasks.
    """
    width = (1 << 63) // buckets * 2
    rows = rows.withColumn("_range", F.floor(F.col(key) / F.lit(width)))
    ranges = rows.groupBy(*group, "_range").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.col("_range").alias("_r"),
                            F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    same = F.col("_range") == F.col("_r")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    inside = Window.partitionBy(*group, "_range").orderBy(key, amount).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
            .join(offsets, same)
            .withColumn(name, F.col("_before") + F.col("_inside"))
            .drop("_range", "_r", "_before", "_inside", *[f"_g{i}" for i in range(len(group))]))
