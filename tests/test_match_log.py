"""Match log parsing, timelines and dashboard metrics."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from likewise.operators import matches, metrics
from likewise.plans import jobs, sql
from likewise.schemas import LOG_SCHEMA

from .oracle import rows_equal


def _log(spark, values):
    rows = [(None, v if v is None else v.encode("utf-8"), "matches", 0, i, None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA).withColumn(
        "timestamp", F.timestamp_millis(F.col("offset") * 1000))


def test_parse_rules(spark):
    good = '{"matchId":"m1","userAId":"a","userBId":"b","timestamp":5}'
    values = [
        good,
        '{"matchId":"m1","userAId":"a","userBId":"b","timestamp":"5"}',
        '{"x":1,"timestamp":5,"userBId":"b","userAId":"a","matchId":"m1"}',
        '{"matchId":"m1","userAId":"a","timestamp":5}',
        '{"matchId":"m1","userAId":null,"userBId":"b","timestamp":5}',
        '{"matchId":"m1","userAId":"a","userBId":"b","timestamp":5.5}',
        '{"matchId":"m1","userAId":"a","userBId":"b","timestamp":"5x"}',
        "not json",
        None,
        '{"matchId":"m1","userAId":"\\u00c1","userBId":"b","timestamp":7}',
    ]
    got = {r.offset: r for r in matches.parse_matches(_log(spark, values)).collect()}
    assert sorted(got) == [0, 1, 2, 9]
    assert got[1].match_ts == 5
    assert got[9].user_a_id == "Á"
    skipped = matches.skipped_matches(_log(spark, values)).count()
    assert skipped == len(values) - 4


def test_publish_then_parse_round_trip(spark):
    m = spark.createDataFrame([("m:1", "Ágata", "b c", 12)],
                              "match_id string, user_a_id string, user_b_id string, match_ts long")
    rec = matches.match_records(m).collect()[0]
    assert json.loads(bytes(rec.value).decode()) == {
        "matchId": "m:1", "userAId": "Ágata", "userBId": "b c", "timestamp": 12}
    log = spark.createDataFrame([(rec.key, rec.value, "matches", 0, 0, None)], LOG_SCHEMA)
    back = matches.parse_matches(log).collect()[0]
    assert (back.match_id, back.user_a_id, back.user_b_id, back.match_ts) == ("m:1", "Ágata", "b c", 12)


@pytest.mark.parametrize("name", ["parse_matches", "duplicate_match_deliveries",
                                  "timeline_key_collisions", "match_stats",
                                  "one_sided_timelines", "dedupe_swipe_log", "offset_gaps"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_log_jobs_equal_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got, want = rows_equal(getattr(jobs, name)(spark, data_dir), sql.ORACLE_SQL[name], data_dir)
    assert got == want


def test_rates_sum_and_fill_idle_buckets(spark, sf001):
    parsed = jobs.parsed_matches(spark, sf001)
    total = parsed.count()
    rate = metrics.match_rate(spark, parsed, "1 hour")
    rows = rate.orderBy("bucket_start").collect()
    assert sum(r.matches for r in rows) == total
    starts = [r.bucket_start for r in rows]
    assert all((b - a).total_seconds() == 3600 for a, b in zip(starts, starts[1:]))
    running = metrics.running_match_stats(spark, parsed, "1 hour").orderBy("bucket_start").collect()
    assert running[-1].running_total == total
    assert all(a.running_peak <= b.running_peak for a, b in zip(running, running[1:]))
    hist = metrics.rate_history(spark, parsed, 60, "1 hour").collect()
    assert [r.position for r in hist] == list(range(1, len(hist) + 1))
    assert [r.matches for r in hist] == [r.matches for r in rows[-60:]]


def test_running_scan_crosses_blocks(spark):
    df = spark.range(0, 50).select(F.col("id").alias("bucket_ms"),
                                   (F.col("id") % 7).alias("v"))
    out = metrics.running_scan(df, "v", block=8).orderBy("bucket_ms").collect()
    total = peak = 0
    for r in out:
        total += r.bucket_ms % 7
        peak = max(peak, r.bucket_ms % 7)
        assert (r.running_total, r.running_peak) == (total, peak)
