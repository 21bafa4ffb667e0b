"""Recommendations: their rules on made-up swipes, and their hits among later swipes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from likewise.operators import recommend
from likewise.plans import jobs

DAY = datetime(2026, 3, 2)


def test_rules_on_a_small_graph(spark):
    """Made up: h is liked by most, a swiped on everybody, s only passes, and z comes after the cut."""
    swipes = [("a", t, t != "p", 0) for t in ["b", "c", "d", "h", "p", "s"]]
    swipes += [("b", "h", True, 1), ("c", "h", True, 1), ("d", "b", True, 2), ("c", "b", True, 3), ("h", "h", True, 1),
               ("s", "a", False, 1), ("p", "c", True, 1), ("", "a", True, 1), ("z", "a", True, 9), ("b", "c", True, 9), (None, "b", True, 1)]
    frame = spark.createDataFrame([(u, t, like, DAY + timedelta(days=d)) for u, t, like, d in swipes],
                                  "user_id string, target_id string, is_like boolean, timestamp timestamp")
    found = {}
    for r in recommend.recommend_targets(frame, F.lit(DAY + timedelta(days=5)), 3).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append(r.target_id)
        assert r.rank == len(found[r.user_id])
    # No like was returned, so only admirers count: 3 for b and h, 2 for c, 1 for d and s, none for a and p.
    assert found == {"b": ["c", "d", "s"], "c": ["d", "s", "p"], "d": ["h", "c", "s"], "p": ["b", "h", "d"]}


def test_hits_beat_the_most_admired(spark, sf01):
    swipes = jobs.decoded_swipes(spark, sf01)
    cut = F.lit(jobs.swipe_log(spark, sf01).agg(F.max("timestamp")).first()[0] - timedelta(days=7))
    pairs = recommend.past_pairs(swipes, cut)
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("position"))
    usual = recommend.popular_targets(pairs).withColumn("rank", place).where("rank <= 10")
    found = jobs.recommend_targets(spark, sf01)
    later = swipes.where((F.col("timestamp") >= cut) & F.col("is_like")).select("user_id", "target_id").distinct()
    hits, usual_hits = (frame.join(later, ["user_id", "target_id"]).count() for frame in (found, usual))
    assert hits >= 1.5 * usual_hits > 0
    assert found.join(pairs, ["user_id", "target_id"], "left_semi").count() == 0
    givers = pairs.where("liked_at is not null").select("user_id").distinct().count()
    assert found.count() == 10 * givers == found.select("user_id", "target_id").distinct().count()
