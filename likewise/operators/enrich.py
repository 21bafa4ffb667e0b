"""Enrichment of swipes with the member dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.  Tier and
# region rows are about 100 bytes, so this bounds a broadcast to ~200 MB.
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counts at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def dimension_side(users: DataFrame, max_rows: int | None) -> DataFrame:
    """The dimension, marked for broadcast only when its size is proven small."""
    limit = DEFAULT_BROADCAST_ROWS if max_rows is None else max_rows
    if limit > 0 and fits_broadcast(users, limit):
        return F.broadcast(users)
    return users


def enrich_swipes(swipes: DataFrame, users: DataFrame, *,
                  broadcast_rows: int | None = None) -> DataFrame:
    """Left join on the swiping member: add ``subscription_tier`` and ``region``.

    Ids match exactly and are unique in the dimension; swipers without a
    member row get nulls.  The member
    dimension is broadcast when it is proven to hold at most
    ``broadcast_rows`` rows; above that the join is a shuffle join, and
    adaptive execution splits skewed swiper keys.
    """
    dim = users.select(F.col("user_id").alias("_uid"), "subscription_tier", "region")
    dim = dimension_side(dim, broadcast_rows)
    return (swipes.join(dim, swipes["user_id"] == dim["_uid"], "left")
            .drop("_uid"))
