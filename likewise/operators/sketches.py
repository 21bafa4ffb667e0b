"""Bounded-memory estimates: distinct admirers, heavy hitters and latency quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.time import utc_date_of_ms


def distinct_admirers_approx(swipes: DataFrame, log2_size: int = 12) -> DataFrame:
    """Sketch estimate of distinct admirers per liked member.

    A sketch lists its members while they are few, so small counts are
    near-exact, and grows to ``2 ** log2_size`` buckets for popular targets.
    Tasks send one sketch per target and sketches merge after the shuffle.
    """
    likes = swipes.where(F.col("is_like")
                         & (F.coalesce(F.length("user_id"), F.lit(0)) > 0)
                         & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
                         & (F.col("user_id") != F.col("target_id")))
    return likes.groupBy("target_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)).alias("est_admirers"))


def hot_targets_approx(swipes: DataFrame, phi: float = 0.01) -> DataFrame:
    """Targets receiving at least ``phi`` of all likes, with their like counts.

    Counts are a partial aggregate (each task sends one row per target it
    saw), which also makes them exact, well inside any error allowance; the
    total is a single extra scalar aggregate over those counts.
    """
    likes = swipes.where(F.col("is_like") & (F.coalesce(F.length("target_id"), F.lit(0)) > 0))
    counts = likes.groupBy("target_id").agg(F.count("*").alias("est_likes"))
    total = counts.agg(F.sum("est_likes")).first()[0] or 0
    result = counts.where(F.col("est_likes") >= F.lit(phi * total))
    return result


def match_latency_quantiles(waits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``match_ts``: match count and approximate p50/p90/p99 of ``waited_ms``.

    ``percentile_approx`` keeps a mergeable summary per day whose rank error
    is at most ``1 / accuracy`` of the day's matches.
    """
    q = F.percentile_approx("waited_ms", [0.5, 0.9, 0.99], accuracy)
    return (waits.groupBy(utc_date_of_ms(F.col("match_ts")).alias("match_date"))
            .agg(F.count("*").alias("matches"), q.alias("_q"))
            .select("match_date", "matches",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms")))
