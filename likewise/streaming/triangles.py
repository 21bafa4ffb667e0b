"""Love triangles kept up to date while the swipe log streams in.

Each trigger stores its likes and looks only for cycles that one of its new
likes closes, among the likes stored so far.  Batches have folders of their
own, so one that comes again after a failure replaces itself.  Times and
returned likes are read from the stored likes, since a late record may change
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likewise.operators.decode import OK, distinct_swipes
from likewise.operators.matching import likes_only
from likewise.session import run_dir
from likewise.sources import logs

_LIKES = "src string, dst string, first_at timestamp, batch long"
_TRIANGLES = "a string, b string, c string, batch long"


def closed_triangles(new: DataFrame, likes: DataFrame) -> DataFrame:
    """Cycles ``a -> b -> c -> a`` of ``likes`` with at least one like from ``new``, from the smallest id ``a``.

    Both have distinct ``src, dst``, and ``likes`` holds the new ones too.  From a new
    like the search goes on with the likes that its target gave or those that
    its giver got, whichever are fewer, so neither heavy swipers nor popular
    members fan out.
    """
    given = likes.groupBy(F.col("src").alias("y")).agg(F.count("*").alias("given"))
    got = likes.groupBy(F.col("dst").alias("x")).agg(F.count("*").alias("got"))
    started = new.select(F.col("src").alias("x"), F.col("dst").alias("y")).join(given, "y").join(got, "x")
    onward = started.where("given <= got").join(likes.select(F.col("src").alias("y"), F.col("dst").alias("z")), "y")
    onward = onward.join(likes.select(F.col("src").alias("z"), F.col("dst").alias("x")), ["z", "x"], "left_semi")
    backward = started.where("given > got").join(likes.select(F.col("src").alias("z"), F.col("dst").alias("x")), "x")
    backward = backward.join(likes.select(F.col("src").alias("y"), F.col("dst").alias("z")), ["y", "z"], "left_semi")
    turns = [F.array(*turn) for turn in (("x", "y", "z"), ("y", "z", "x"), ("z", "x", "y"))]
    first = F.array_min(F.array(*turns))  # arrays compare by their first ids
    return (onward.select("x", "y", "z").unionAll(backward.select("x", "y", "z")).select(first.alias("t"))
            .select(*[F.col("t")[i].alias(name) for i, name in enumerate("abc")]).distinct())


def run_triangle_finder(spark: SparkSession, src: str, store: str, checkpoint: str, *, available_now: bool = False,
                        trigger: str = "1 minute", fmt: str = "parquet", max_per_trigger: int | None = None) -> StreamingQuery:
    """Starts the query that keeps likes and triangles in ``store``."""
    swipes = distinct_swipes(logs.read_log(spark, src, stream=True, fmt=fmt, max_per_trigger=max_per_trigger))
    likes = likes_only(swipes.where(F.col("status") == OK)).where("user_id <> target_id")

    def update(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        (batch.groupBy(F.col("user_id").alias("src"), F.col("target_id").alias("dst")).agg(F.min("timestamp").alias("first_at"))
         .write.mode("overwrite").parquet(f"{store}/likes/batch={number}"))
        stored = session.read.schema(_LIKES).parquet(f"{store}/likes").where(F.col("batch") <= number)
        since = stored.groupBy("src", "dst").agg(F.min("batch").alias("batch")).persist()
        try:
            (closed_triangles(since.where(F.col("batch") == number), since)
             .write.mode("overwrite").parquet(f"{store}/triangles/batch={number}"))
        finally:
            since.unpersist()

    writer = likes.select("user_id", "target_id", "timestamp").writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def read_triangles(spark: SparkSession, store: str) -> DataFrame:
    """All triangles found so far, when each closed, and whether none of its likes was returned."""
    likes = spark.read.schema(_LIKES).parquet(f"{store}/likes").groupBy("src", "dst").agg(F.min("first_at").alias("first_at"))

    def side(src: str, dst: str, own: bool) -> Column:
        return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"), F.lit(own).alias("own"))

    sides = F.array(*[side(x, y, own) for x, y in ("ab", "bc", "ca") for x, y, own in ((x, y, True), (y, x, False))])
    found = spark.read.schema(_TRIANGLES).parquet(f"{store}/triangles").select("a", "b", "c", F.inline(sides))
    return (found.join(likes, ["src", "dst"]).groupBy("a", "b", "c")
            .agg(F.max(F.when(F.col("own"), F.col("first_at"))).alias("closed_at"), F.every("own").alias("no_return")))


def like_triangles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles found while the whole swipe log streams in."""
    base = run_dir(spark, "triangles")
    run_triangle_finder(spark, f"{data_dir.rstrip('/')}/swipe_log.parquet", f"{base}/store", f"{base}/checkpoint",
                        available_now=True).awaitTermination()
    return read_triangles(spark, f"{base}/store")
