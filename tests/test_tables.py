"""Swipe table: batch rows, streaming ingest, rewrites and pruned reads."""

from __future__ import annotations

from pyspark.sql import functions as F

from likewise.plans import jobs, table_jobs
from likewise.sources import tables
from likewise.operators import clustering


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_stream_equals_batch_and_rewrites_keep_rows(spark, sf001):
    table = table_jobs.build_swipe_table(spark, sf001)
    streamed = tables.read_swipe_table(spark, table)
    batch = table_jobs.swipe_table_batch(spark, sf001)
    assert _multiset(streamed) == _multiset(batch)
    clustering.compact_swipe_table(spark, table)
    assert _multiset(tables.read_swipe_table(spark, table)) == _multiset(batch)
    clustering.cluster_swipe_table(spark, table)
    assert _multiset(tables.read_swipe_table(spark, table)) == _multiset(batch)


def test_scan_prunes_partitions(spark, sf001):
    table = table_jobs.build_swipe_table(spark, sf001)
    df = tables.scan_swipe_table(spark, table, from_date="2026-03-09", to_date="2026-03-15",
                                 regions=["US_CA", None])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "ingest_date" in plan
    rows = df.collect()
    assert all(r.region in ("US_CA", None) for r in rows)


def test_backfill_is_idempotent(spark, sf001):
    table = table_jobs.build_swipe_table(spark, sf001)
    before = _multiset(tables.read_swipe_table(spark, table))
    log, users = jobs.swipe_log(spark, sf001), jobs.members(spark, sf001)
    clustering.backfill_swipe_table(spark, table, log, users, "2026-03-20", "2026-03-26")
    once = _multiset(tables.read_swipe_table(spark, table))
    clustering.backfill_swipe_table(spark, table, log, users, "2026-03-20", "2026-03-26")
    assert _multiset(tables.read_swipe_table(spark, table)) == once == before


def test_trends_sum_to_row_count(spark, sf001):
    trends = jobs.daily_swipe_trends(spark, sf001)
    total = trends.agg(F.sum("total_swipes"), F.sum("total_likes")).first()
    assert total[0] == jobs.swipe_table(spark, sf001).count()
    assert spark.table("daily_swipe_trends").count() == trends.count()
