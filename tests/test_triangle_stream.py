"""Triangles found batch by batch equal those of the whole log, and Bloom filters spare lookups whole files."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import functions as F

from likewise.operators import clustering
from likewise.plans import jobs
from likewise.session import run_dir
from likewise.streaming import triangles


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_three_batches_equal_the_whole_log(spark, sf01):
    """The log comes out of order, over restarts."""
    base, log = run_dir(spark, "triangles"), jobs.swipe_log(spark, sf01)
    for part in (1, 2, 0):
        log.where(F.col("offset") % 3 == part).write.mode("append").parquet(f"{base}/log")
        triangles.run_triangle_finder(spark, f"{base}/log", f"{base}/store", f"{base}/checkpoint", available_now=True).awaitTermination()
    found = triangles.read_triangles(spark, f"{base}/store").checkpoint()
    want = jobs.like_triangles(spark, sf01)
    assert rows_of(found.select("a", "b", "c", "no_return")) == rows_of(want.select("a", "b", "c", "no_return")) != []
    likes = {}
    for r in jobs.decoded_swipes(spark, sf01).where("is_like").collect():
        key = r.user_id, r.target_id
        likes[key] = min(likes.get(key, r.timestamp), r.timestamp)
    assert all(r.closed_at == max(likes[r.a, r.b], likes[r.b, r.c], likes[r.c, r.a]) for r in found.collect())


def test_every_new_like_closes_its_triangles(spark):
    """Made up: in a group of four who all like each other, each new like closes two cycles."""
    likes = spark.createDataFrame(list(permutations("dbca", 2)) + [("x", "a"), ("a", "y")], "src string, dst string")
    whole = triangles.closed_triangles(likes, likes)
    assert rows_of(whole) == sorted((a, b, c) for a, b, c in permutations("abcd", 3) if a < min(b, c))
    one = likes.where("src = 'd' and dst = 'b'")
    assert rows_of(triangles.closed_triangles(one, likes)) == [("a", "d", "b"), ("b", "c", "d")]


def test_bloom_filters_skip_files_without_the_member(spark):
    ids = spark.range(40_000).select(F.format_string("m%06d", F.col("id") * 2).alias("user_id"), F.lit("t").alias("target_id"))
    read = {}
    for name, options in (("plain", {}), ("filtered", clustering.BLOOM_FILTERS)):
        folder = f"{run_dir(spark, 'bloom')}/{name}"
        # Without a dictionary, only the range of ids and the filter can rule a file out.
        ids.repartition(8).write.option("parquet.enable.dictionary", "false").options(**options).parquet(folder)
        lookup = clustering.swipes_between(spark.read.parquet(folder).withColumns(
            {c: F.lit(None) for c in clustering.SWIPE_TABLE_COLUMNS if c not in ids.columns}), user="m000777")
        assert lookup.count() == 0
        plan = lookup.select("user_id")._jdf.queryExecution().executedPlan()
        plan.executeCollect()
        read[name] = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert read["plain"] > 0 and read["filtered"] < read["plain"] / 4
