"""Streaming jobs equal their batch forms over the whole log."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from likewise.operators.matches import parse_matches
from likewise.plans import jobs
from likewise.streaming import live


def test_serial_alerts_equal_batch(spark, sf001):
    alerts = live.serial_swiper_stream(spark, sf001)
    batch = jobs.serial_swipers(spark, sf001)
    pairs = ["user_id", "window_start"]
    assert sorted(alerts.select(*pairs).collect()) == sorted(batch.select(*pairs).collect())


def test_live_trends_equal_batch(spark, sf001):
    live_trends = live.live_swipe_trends_stream(spark, sf001)
    batch = jobs.daily_swipe_trends(spark, sf001)
    assert sorted(live_trends.collect(), key=repr) == \
        sorted(batch.select(*live_trends.columns).collect(), key=repr)


def test_match_rate_stream_equals_batch_minute_counts(spark, sf001):
    streamed = live.match_rate_stream(spark, sf001)
    parsed = jobs.parsed_matches(spark, sf001)
    batch = (parsed.groupBy(F.timestamp_millis(F.floor(F.col("match_ts") / 60000) * 60000)
                            .alias("bucket_start")).agg(F.count("*").alias("matches")))
    assert sorted(streamed.collect()) == sorted(batch.collect())
