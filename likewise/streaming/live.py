"""Live aggregates over the logs, kept up to date at every trigger.

Each query is a checkpointed streaming aggregation in update mode.  Changed
rows of a trigger are written by ``foreachBatch`` into a folder named by
the batch id, so a replayed batch rewrites its own folder; the current
result is the newest version of each key across the batch folders.
"""

from __future__ import annotations

from bisect import insort
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from likewise.functions.time import DAY_MS, floor_ms, utc_day_start
from likewise.operators.decode import OK, distinct_swipes, normalize_swipes
from likewise.operators.enrich import enrich_swipes
from likewise.operators.matches import parse_matches
from likewise.session import rocksdb_state, run_dir
from likewise.sources import logs as log_io


def _swipe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_swipes(log_io.read_log(spark, f"{data_dir.rstrip('/')}/swipe_log.parquet", stream=True))


def _start_versioned(updates: DataFrame, out: str, checkpoint: str, *,
                     available_now: bool, trigger: str, mode: str = "update") -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite").parquet(f"{out}/batch={batch_id:012d}")

    w = (updates.writeStream.outputMode(mode).foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def latest_versions(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The newest row per key across the batch folders of a live result."""
    rows = spark.read.parquet(out)
    newest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys + ["_batch", "batch"]]),
                      F.col("_batch"))
    return rows.groupBy(*keys).agg(newest.alias("_r")).select(*keys, "_r.*")


def _run(spark: SparkSession, updates: DataFrame, name: str, *, mode: str = "update") -> str:
    base = run_dir(spark, name)
    q = _start_versioned(updates, f"{base}/result", f"{base}/checkpoint",
                         available_now=True, trigger="5 seconds", mode=mode)
    q.awaitTermination()
    return f"{base}/result"


# --------------------------------------------------------------------------
# Match rate per minute
# --------------------------------------------------------------------------


def match_rate_updates(matches: DataFrame, bucket_ms: int = 60_000) -> DataFrame:
    """Streaming count of parsed matches per epoch-aligned bucket (redeliveries count)."""
    return (matches.groupBy(floor_ms(F.col("match_ts"), bucket_ms).alias("bucket_ms"))
            .agg(F.count("*").alias("matches")))


def match_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per minute from the match log as a stream; the final counts."""
    log = log_io.read_log(spark, f"{data_dir.rstrip('/')}/match_log.parquet", stream=True)
    stream = parse_matches(log_io.dedupe_log(log))
    out = _run(spark, match_rate_updates(stream), "match-rate")
    return (latest_versions(spark, out, ["bucket_ms"])
            .select(F.timestamp_millis("bucket_ms").alias("bucket_start"), "matches"))


# --------------------------------------------------------------------------
# Daily swipe trends
# --------------------------------------------------------------------------


def swipe_trend_updates(rows: DataFrame) -> DataFrame:
    """Streaming swipe and like counts per UTC day, region and tier."""
    return (rows.groupBy(utc_day_start(F.col("ingest_time")).alias("swipe_date"),
                         "region", "subscription_tier")
            .agg(F.count("*").alias("total_swipes"),
                 F.count_if(F.col("is_like")).alias("total_likes")))


def live_swipe_trends_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily swipe trends kept current while the swipe log streams in."""
    from likewise.sources.tables import load_user_dim

    rows = enrich_swipes(normalize_swipes(_swipe_stream(spark, data_dir)),
                         load_user_dim(spark, f"{data_dir.rstrip('/')}/member_profiles.parquet"))
    out = _run(spark, swipe_trend_updates(rows), "swipe-trends")
    keys = ["swipe_date", "region", "subscription_tier"]
    rows = spark.read.parquet(out)
    # Region and tier can be null, so pick the newest version per key null-safely.
    w = Window.partitionBy(*keys).orderBy(F.desc("_batch"))
    return (rows.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
            .select(*keys, "total_swipes", "total_likes"))


# --------------------------------------------------------------------------
# Serial swiper alerts
# --------------------------------------------------------------------------

class LikeCounter(StatefulProcessor):
    """Counts likes per member and window, and reports the like that reaches ``min_likes``.

    A bucket's counts of one window are read and written together: one by one, the
    calls to the state would take most of the time.
    """

    def __init__(self, min_likes: int):
        self._min_likes = min_likes

    def init(self, handle) -> None:
        self._counts = handle.getMapState("window_likes", "window_ms long", "user_ids array<string>, likes array<int>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        columns = ["window_ms", "user_id", "micros", "partition", "offset"]
        likes = defaultdict(lambda: defaultdict(list))  # the first likes of each window and member in this trigger: no more can matter
        for frame in rows:
            for window_ms, user_id, *place in sorted(zip(*(frame[c].tolist() for c in columns), strict=True)):
                own = likes[window_ms][user_id]
                if len(own) < self._min_likes or place < own[-1]:
                    insort(own, place)
                    del own[self._min_likes:]
        for window_ms, members in likes.items():
            counts = dict(zip(*(self._counts.getValue((window_ms,)) or ((), ())), strict=True))
            out = []
            for user_id, own in members.items():
                count = counts.get(user_id, 0)
                if count < self._min_likes <= count + len(own):
                    out.append((user_id, window_ms, own[self._min_likes - count - 1][0]))
                counts[user_id] = min(count + len(own), self._min_likes)
            self._counts.updateValue((window_ms,), (list(counts), list(counts.values())))
            if out:
                yield pd.DataFrame(out, columns=["user_id", "window_ms", "alert_us"])


def serial_swiper_alerts(swipes: DataFrame, *, min_likes: int = 5,
                         window_ms: int = DAY_MS, buckets: int = 256) -> DataFrame:
    """One alert per (member, day) in the trigger that sees its ``min_likes``-th like.

    A member-day's count stays in the state, so likes that arrive days late
    still count.
    """
    likes = (swipes.where(F.col("is_like")
                          & (F.coalesce(F.length("user_id"), F.lit(0)) > 0)
                          & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
                          & (F.col("user_id") != F.col("target_id")))
             .select("user_id", "partition", "offset", F.unix_micros("timestamp").alias("micros"),
                     floor_ms(F.unix_millis("timestamp"), window_ms).alias("window_ms"),
                     F.pmod(F.xxhash64("user_id"), F.lit(buckets)).alias("bucket")))
    alerts = likes.groupBy("bucket").transformWithStateInPandas(
        LikeCounter(min_likes), "user_id string, window_ms long, alert_us long", "append", "none")
    return alerts.select("user_id", F.timestamp_millis("window_ms").alias("window_start"),
                         F.timestamp_micros("alert_us").alias("alert_time"))


def serial_swiper_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts raised while the swipe log streams in; all alerts at the end."""
    decoded = _swipe_stream(spark, data_dir)
    alerts = serial_swiper_alerts(decoded.where(F.col("status") == OK))
    with rocksdb_state(spark):
        out = _run(spark, alerts, "serial-alerts", mode="append")
    return spark.read.parquet(out).select("user_id", "window_start", "alert_time")


# --------------------------------------------------------------------------
# Hot targets per day
# --------------------------------------------------------------------------


def hot_target_counts(swipes: DataFrame) -> DataFrame:
    """Streaming likes per (UTC day, target), repeats counted."""
    likes = swipes.where(F.col("is_like") & (F.coalesce(F.length("target_id"), F.lit(0)) > 0))
    return (likes.groupBy(utc_day_start(F.col("timestamp")).alias("day_start"), "target_id")
            .agg(F.count("*").alias("likes")))


def flag_hot_targets(counts: DataFrame, share: float = 0.02) -> DataFrame:
    """Targets with at least ``share`` of their day's likes, with the day's total."""
    day_totals = counts.groupBy("day_start").agg(F.sum("likes").cast("long").alias("day_likes"))
    return (counts.join(day_totals, "day_start")
            .where(F.col("likes") >= F.lit(share) * F.col("day_likes"))
            .select("day_start", "target_id", "likes", "day_likes"))


def hot_target_stream(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Per-day hot targets from the swipe log as a stream.

    The streaming state holds the running count of every (day, target);
    after each trigger the changed days are re-flagged from the newest
    counts, and the flags of that trigger are written beside the counts.
    """
    base = run_dir(spark, "hot-targets")
    counts_dir, flags_dir = f"{base}/counts", f"{base}/flags"
    decoded = _swipe_stream(spark, data_dir)
    updates = hot_target_counts(decoded.where(F.col("status") == OK))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode(
            "overwrite").parquet(f"{counts_dir}/batch={batch_id:012d}")
        changed_days = batch.select("day_start").distinct()
        current = latest_versions(spark, counts_dir, ["day_start", "target_id"]).join(
            changed_days, "day_start", "left_semi")
        flag_hot_targets(current, share).write.mode("overwrite").parquet(
            f"{flags_dir}/batch={batch_id:012d}")

    q = (updates.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return flag_hot_targets(latest_versions(spark, counts_dir, ["day_start", "target_id"])
                            .select("day_start", "target_id", "likes"), share)
