"""Aggregates and previews of the enriched swipe table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.time import utc_day_start, utc_hour_of_day
from likewise.schemas import SWIPE_TABLE_COLUMNS

TRENDS_VIEW = "daily_swipe_trends"


def daily_swipe_trends(table: DataFrame, view: str | None = TRENDS_VIEW) -> DataFrame:
    """Swipes and likes per UTC day (as midnight), region and tier; also a view.

    Null region or tier is its own group and text is exact.  Every row is a
    swipe, undecodable ones included; only ``is_like`` true is a like.
    """
    trends = (table.groupBy(utc_day_start(F.col("ingest_time")).alias("swipe_date"),
                            "region", "subscription_tier")
              .agg(F.count("*").alias("total_swipes"),
                   F.count_if(F.col("is_like")).alias("total_likes")))
    if view:
        trends.createOrReplaceTempView(view)
    return trends


def table_summary(table: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``is_empty``."""
    return table.agg(F.count("*").alias("row_count")).select(
        "row_count", (F.col("row_count") == 0).alias("is_empty"))


def partition_stats(table: DataFrame) -> DataFrame:
    """Per (ingest_date, region) partition: rows, likes, undecodable rows, distinct swipers."""
    return table.groupBy("ingest_date", "region").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("is_like")).alias("likes"),
        F.count_if(F.col("user_id").isNull()).alias("undecodable"),
        F.count_distinct("user_id").alias("swipers"),
    )


def like_ratio_by_hour(table: DataFrame) -> DataFrame:
    """Share of likes per UTC hour of day and tier (rows with unknown ``is_like`` left out)."""
    return (table.where(F.col("is_like").isNotNull())
            .groupBy(utc_hour_of_day(F.col("ingest_time")).alias("hour"), "subscription_tier")
            .agg(F.count("*").alias("swipes"), F.count_if(F.col("is_like")).alias("likes"))
            .withColumn("like_ratio", F.col("likes") / F.col("swipes")))


def _row_hash(table: DataFrame):
    return F.xxhash64(*[F.col(c) for c in SWIPE_TABLE_COLUMNS])


def sample_swipes(table: DataFrame, n: int = 5) -> DataFrame:
    """``n`` rows of the table, the same ones on every run for the same table.

    Rows are ranked by a hash of their content (ties by the columns), and
    the top ``n`` kept with a top-k, so no ordering of files matters.
    """
    ordered = [_row_hash(table)] + [F.col(c).asc_nulls_first() for c in SWIPE_TABLE_COLUMNS]
    return table.orderBy(*ordered).limit(n).select(*SWIPE_TABLE_COLUMNS)


def stratified_swipe_sample(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with chance ``fraction`` (Bernoulli sampling).

    Every region, null included, is sampled at the same rate, and copies of
    a row are decided independently.  A seeded hash of the row and its copy
    number decides, so the same rows give the same sample whatever the files,
    partitions or order; equal rows are counted before the shuffle.
    """
    copies = table.groupBy(*SWIPE_TABLE_COLUMNS).agg(F.count("*").alias("_copies"))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("_copy"), *SWIPE_TABLE_COLUMNS), F.lit(1 << 40)) / float(1 << 40)
    return (copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .where(chance < fraction).select(*SWIPE_TABLE_COLUMNS))
