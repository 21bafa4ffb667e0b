"""Positions of rows in an order, without one task for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, order: list[Column], group: list[str] | None = None) -> DataFrame:
    """Adds ``position``, a row's place from 0 in its group, and ``size``, the group's number of rows.

    ``order`` sorts all rows and begins with the group's columns.  Rows are dealt to
    tasks by ranges of that order, so a group of any size is spread over many of
    them; only the number of rows that each task holds of each group is added up.
    """
    group = group or []
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_place", F.monotonically_increasing_id()))
    placed = placed.checkpoint()  # places must not change between the sums and their use
    task = F.shiftright("_place", 33)
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = placed.groupBy(task.alias("_task"), *group).agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
    runs = runs.select("_task", *[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)],
                       (F.col("_first") - F.coalesce(F.sum("_rows").over(before), F.lit(0))).alias("_shift"),
                       F.sum("_rows").over(whole).alias("size"))
    same = task == F.col("_task")
    for i, c in enumerate(group):
        same = same & F.col(c).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(runs, same).select(*rows.columns, (F.col("_place") - F.col("_shift")).alias("position"), "size")
