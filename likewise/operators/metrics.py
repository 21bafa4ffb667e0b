"""Live dashboard metrics replayed as batch jobs: rates, totals and peaks.

Rates are counts per epoch-aligned bucket.  Idle buckets come from a
``spark.range`` spine between the first and the last busy bucket.  Running
totals and peaks are prefix scans; they are computed in blocks of buckets (a
window per block) plus a small prefix over the block summaries, so no single
task ever has to walk the whole time line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likewise.functions.time import floor_ms, parse_duration_ms

SCAN_BLOCK_BUCKETS = 1 << 16


def bucket_counts(events: DataFrame, ms: Column, bucket_ms: int, name: str) -> DataFrame:
    """``bucket_ms`` (bucket start in epoch ms) and ``name`` (events in it), busy buckets only."""
    return (events.select(floor_ms(ms, bucket_ms).alias("bucket_ms"))
            .groupBy("bucket_ms").agg(F.count("*").alias(name)))


def _spine(spark: SparkSession, counts: DataFrame, bucket_ms: int,
           first_ms: int | None = None) -> DataFrame | None:
    bounds = counts.agg(F.min("bucket_ms").alias("lo"), F.max("bucket_ms").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return None
    lo = bounds["lo"] if first_ms is None else max(first_ms, bounds["lo"])
    return spark.range(lo, bounds["hi"] + bucket_ms, bucket_ms).withColumnRenamed("id", "bucket_ms")


def zero_filled(spark: SparkSession, counts: DataFrame, bucket_ms: int, name: str,
                first_ms: int | None = None) -> DataFrame:
    """Every bucket from the first busy one (or ``first_ms``) to the last, idle ones as 0."""
    spine = _spine(spark, counts, bucket_ms, first_ms)
    if spine is None:
        return counts.limit(0)
    return (spine.join(counts, "bucket_ms", "left")
            .select("bucket_ms", F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)))


def running_scan(buckets: DataFrame, value: str, *, block: int = SCAN_BLOCK_BUCKETS,
                 bucket_ms: int = 1) -> DataFrame:
    """Add ``running_total`` (sum) and ``running_peak`` (max) of ``value`` by ``bucket_ms``.

    Buckets are cut into blocks of ``block`` buckets.  Each block is scanned
    by its own window; the blocks' totals and peaks (one row per block) get a
    prefix scan of their own, and each bucket adds its block's carry-in.
    """
    width = block * bucket_ms
    keyed = buckets.withColumn("_blk", F.floor(F.col("bucket_ms") / F.lit(width)))
    inner = Window.partitionBy("_blk").orderBy("bucket_ms").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scanned = (keyed.withColumn("_sum", F.sum(value).over(inner))
               .withColumn("_max", F.max(value).over(inner)))
    summary = keyed.groupBy("_blk").agg(F.sum(value).alias("_bs"), F.max(value).alias("_bm"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_blk",
        F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_cs"),
        F.max("_bm").over(before).alias("_cm"),
    )
    return (scanned.join(F.broadcast(carry), "_blk")
            .withColumn("running_total", (F.col("_sum") + F.col("_cs")).cast("long"))
            .withColumn("running_peak",
                        F.greatest(F.col("_max"), F.coalesce(F.col("_cm"), F.col("_max")))
                        .cast("long"))
            .drop("_blk", "_sum", "_max", "_cs", "_cm"))


def match_rate(spark: SparkSession, parsed: DataFrame, bucket: str | int = "1 second") -> DataFrame:
    """Matches per bucket over the whole span, idle buckets as 0; redeliveries count."""
    bucket_ms = parse_duration_ms(bucket)
    counts = bucket_counts(parsed, F.col("match_ts"), bucket_ms, "matches")
    return (zero_filled(spark, counts, bucket_ms, "matches")
            .select(F.timestamp_millis("bucket_ms").alias("bucket_start"), "matches"))


def match_stats(parsed: DataFrame, bucket: str | int = "1 second") -> DataFrame:
    """One row: total matches, latest bucket's rate, peak rate and its earliest bucket.

    Idle buckets can neither be the latest (it holds the newest match) nor
    the peak, so the busy-bucket counts are enough.
    """
    bucket_ms = parse_duration_ms(bucket)
    counts = bucket_counts(parsed, F.col("match_ts"), bucket_ms, "matches")
    return counts.agg(
        F.sum("matches").cast("long").alias("total_matches"),
        F.max_by("matches", "bucket_ms").alias("latest_rate"),
        F.max("matches").alias("peak_rate"),
        F.min_by("bucket_ms", F.struct(-F.col("matches"), F.col("bucket_ms"))).alias("_pk"),
    ).where(F.col("total_matches").isNotNull()).select(
        "total_matches", "latest_rate", "peak_rate",
        F.timestamp_millis("_pk").alias("peak_bucket"))


def running_match_stats(spark: SparkSession, parsed: DataFrame,
                        bucket: str | int = "1 second") -> DataFrame:
    """Per bucket (idle ones included): matches, running total and running peak."""
    bucket_ms = parse_duration_ms(bucket)
    counts = bucket_counts(parsed, F.col("match_ts"), bucket_ms, "matches")
    filled = zero_filled(spark, counts, bucket_ms, "matches")
    return running_scan(filled, "matches", bucket_ms=bucket_ms).select(
        F.timestamp_millis("bucket_ms").alias("bucket_start"), "matches",
        "running_total", "running_peak")


def rate_history(spark: SparkSession, parsed: DataFrame, n: int = 60,
                 bucket: str | int = "1 second") -> DataFrame:
    """The ``n`` latest buckets (idle ones included), oldest first, numbered from 1.

    Only those ``n`` buckets are generated: the spine starts ``n - 1``
    buckets before the last busy one.
    """
    bucket_ms = parse_duration_ms(bucket)
    counts = bucket_counts(parsed, F.col("match_ts"), bucket_ms, "matches")
    last = counts.agg(F.max("bucket_ms").alias("hi")).first()
    if last is None or last["hi"] is None:
        return spark.createDataFrame([], "position int, bucket_start timestamp, matches bigint")
    first_ms = last["hi"] - (n - 1) * bucket_ms
    filled = zero_filled(spark, counts, bucket_ms, "matches", first_ms=first_ms)
    w = Window.orderBy("bucket_ms")
    return filled.select(F.row_number().over(w).alias("position"),
                         F.timestamp_millis("bucket_ms").alias("bucket_start"), "matches")


def swipe_throughput(spark: SparkSession, log: DataFrame,
                     bucket: str | int = "1 minute") -> DataFrame:
    """Records per bucket, cumulative records and cumulative records per elapsed second.

    Every distinct record counts, whatever its value; elapsed time runs from
    the first bucket's start to the end of the current bucket.
    """
    bucket_ms = parse_duration_ms(bucket)
    records = log.select("topic", "partition", "offset", "timestamp").dropDuplicates(
        ["topic", "partition", "offset"])
    counts = bucket_counts(records, F.unix_millis("timestamp"), bucket_ms, "swipes")
    first = counts.agg(F.min("bucket_ms").alias("first")).first()
    if first is None or first["first"] is None:
        return spark.createDataFrame(
            [], "bucket_start timestamp, swipes bigint, cumulative bigint, per_second double")
    filled = zero_filled(spark, counts, bucket_ms, "swipes")
    scanned = running_scan(filled, "swipes", bucket_ms=bucket_ms)
    elapsed_s = (F.col("bucket_ms") + F.lit(bucket_ms - first["first"])) / F.lit(1000.0)
    return scanned.select(
        F.timestamp_millis("bucket_ms").alias("bucket_start"),
        "swipes",
        F.col("running_total").alias("cumulative"),
        (F.col("running_total") / elapsed_s).alias("per_second"),
    )
