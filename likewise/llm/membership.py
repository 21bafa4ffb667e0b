"""Parts rows by whether their id can be in a set, without a shuffle of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 16  # for each id of the set: one in so many other rows is taken for a possible member


def part_by_membership(rows: DataFrame, column: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose ``column`` may be among ``ids``, and those where it is surely not.

    Only bitmaps with two bytes for each id are broadcast, so rows with long
    texts stay where they are, and a join with the set needs to move the first
    part alone.  ``ids`` has one column and is read twice.
    """
    bits = max(1, ids.count()) * _BITS

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(bits)) + 1

    marks = ids.select(place(ids.columns[0]).alias("_place"))
    marks = marks.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap"))
    bit = F.bitmap_bit_position(place(column))
    byte = F.conv(F.hex(F.substring("_bitmap", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    found = rows.withColumn("_bucket", F.bitmap_bucket_number(place(column))).join(F.broadcast(marks), "_bucket", "left")
    return found.where(marked).select(*rows.columns), found.where(~marked).select(*rows.columns)
