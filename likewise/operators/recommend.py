"""Recommending members to each other from who liked whom.

A member is most likely to like those who liked them already, and those whom
everybody likes.  Both chances are learned from the past: how often a like is
returned, and what share of the members liked a target.  The candidates of a
member are thus their admirers and as many of the most admired members as it
takes, so the work grows with the likes, not with the pairs of members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.functions.ranking import numbered


def past_pairs(swipes: DataFrame, cut: Column) -> DataFrame:
    """Who swiped on whom before ``cut``, and since when ``user_id`` likes ``target_id`` (null if never)."""
    known = (F.col("user_id") != "") & (F.col("target_id") != "") & (F.col("user_id") != F.col("target_id"))
    return (swipes.where(known & (F.col("timestamp") < cut)).groupBy("user_id", "target_id")
            .agg(F.min(F.when(F.col("is_like"), F.col("timestamp"))).alias("liked_at")))


def return_rate(likes: DataFrame) -> float:
    """Share of likes that are mutual."""
    pairs = likes.groupBy(F.least("user_id", "target_id"), F.greatest("user_id", "target_id")).count()
    mutual, total = pairs.agg(F.sum(F.when(F.col("count") > 1, 2).otherwise(0)), F.sum("count")).first()
    return mutual / total if total else 0.0


def most_admired(pairs: DataFrame) -> DataFrame:
    """All members seen in a swipe with their distinct admirers, and their position by that number, from 0."""
    liked = F.when(F.col("liked_at").isNotNull(), 1).otherwise(0)
    admirers = (pairs.select(F.col("target_id"), liked.alias("likes"))
                .unionAll(pairs.select(F.col("user_id"), F.lit(0)))
                .groupBy("target_id").agg(F.sum("likes").alias("admirers")))
    return numbered(admirers, [F.desc("admirers"), F.asc("target_id")]).select("target_id", "admirers", "position")


def popular_targets(pairs: DataFrame, n: int = 10) -> DataFrame:
    """For every member who liked someone, at least ``n`` of the most admired members not swiped on yet.

    Whoever swiped on k members needs no more than the first ``n + k + 1``, as one
    may be the member.  ``position`` orders them; fewer come only if there are no more.
    """
    members = (pairs.groupBy("user_id").agg(F.count("*").alias("swiped"), F.count("liked_at").alias("likes"))
               .where("likes > 0"))
    wanted = members.select("user_id", F.explode(F.sequence(F.lit(0), F.col("swiped") + n)).alias("position"))
    return (wanted.join(most_admired(pairs), "position").where("user_id <> target_id")
            .join(pairs.select("user_id", "target_id"), ["user_id", "target_id"], "left_anti"))


def recommend_targets(swipes: DataFrame, cut: Column, n: int = 10) -> DataFrame:
    """``n`` members for each member who liked someone before ``cut``: ``user_id, rank, target_id``.

    Nobody is recommended to themselves or to a member who has swiped on them.
    Ties go to the newer like, then to the smaller id.  ``swipes`` has
    ``user_id, target_id, is_like, timestamp``.
    """
    pairs = past_pairs(swipes, cut).checkpoint()
    likes = pairs.where(F.col("liked_at").isNotNull())
    givers = likes.select("user_id").distinct()
    returned, members = return_rate(likes), max(1, givers.count())
    admirers = (likes.select(F.col("target_id").alias("user_id"), F.col("user_id").alias("target_id"), "liked_at")
                .join(givers, "user_id", "left_semi")
                .join(pairs.select("user_id", "target_id"), ["user_id", "target_id"], "left_anti"))
    share = F.col("admirers") / members
    candidates = (popular_targets(pairs, n).select("user_id", "target_id", share.alias("share"), F.lit(None).cast("timestamp").alias("liked_at"))
                  .unionByName(admirers.withColumn("share", F.lit(0.0)))
                  .groupBy("user_id", "target_id").agg(F.max("share").alias("share"), F.max("liked_at").alias("liked_at")))
    back = F.when(F.col("liked_at").isNotNull(), F.lit(returned)).otherwise(0.0)
    chance = 1 - (1 - F.col("share")) * (1 - back)
    best = Window.partitionBy("user_id").orderBy(F.desc("chance"), F.desc_nulls_last("liked_at"), "target_id")
    return (candidates.withColumn("chance", chance).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= n).select("user_id", "rank", "target_id"))
