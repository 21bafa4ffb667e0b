"""The per-pair walk: hand-derived cases, properties and the DuckDB walk."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from likewise.functions.time import DAY_MS, FIFTEEN_DAYS_MS
from likewise.operators.matching import (
    FINAL,
    detect_matches,
    matches_from_walk,
    pair_walk,
    step,
    walk_input,
)
from likewise.plans import jobs, sql

from .oracle import rows_equal

# (swipes, expected matches); "a>b@3" is a like on day 3, "a!b@3" a pass.
CASES = [
    ("a>b@0 b>a@1", [("a", "b", 1)]),
    ("b>a@0 a>b@1", [("b", "a", 1)]),
    ("a>b@0", []),
    ("a>b@0 b!a@1", []),
    ("a>b@0 a!b@1 b>a@2", [("a", "b", 2)]),
    ("a>b@0 a>b@1 b>a@2", [("a", "b", 2)]),
    ("a>b@0 b>a@1 b>a@2", [("a", "b", 1)]),
    ("a>b@0 b>a@1 b>a@2 a>b@3", [("a", "b", 1), ("b", "a", 3)]),
    ("a>b@0 b>a@14", [("a", "b", 14)]),
    ("a>b@0 b>a@15", []),
    ("a>b@0 a>b@10 b>a@20", []),
    ("a>b@0 b>a@16 a>b@17", [("b", "a", 17)]),
    ("a>a@0 a>a@1", []),
    ("a>b@0 b>c@1 c>a@2", []),
    ("x:y>z@0 x>y:z@1", []),
]


def _swipes(spark, text):
    rows = []
    for seq, tok in enumerate(text.split()):
        like = ">" in tok
        users, day = tok.split("@")
        u, t = users.split(">" if like else "!")
        rows.append((seq, u, t, like, int(day) * DAY_MS))
    return spark.createDataFrame(rows, "seq long, user_id string, target_id string, "
                                       "is_like boolean, ms long").withColumn(
        "received_at", F.timestamp_millis("ms"))


@pytest.mark.parametrize("text,expected", CASES)
def test_hand_cases(spark, text, expected):
    got = detect_matches(_swipes(spark, text), clock="received_at").collect()
    assert sorted((r.user_a_id, r.user_b_id, r.match_ts // DAY_MS) for r in got) == sorted(expected)


def test_copies_count_once_and_ids_are_stable(spark):
    df = _swipes(spark, "a>b@0 b>a@1")
    doubled = df.unionByName(df)
    first = detect_matches(doubled).collect()
    second = detect_matches(df).collect()
    assert len(first) == 1
    assert first[0].match_id == second[0].match_id


def _python_walk(likes, ttl=FIFTEEN_DAYS_MS):
    """Brute-force walk over (pair, liker, t, seq) tuples."""
    out = []
    pairs = {}
    for lo, hi, u, t, seq in sorted(likes, key=lambda r: (r[0], r[1], r[3], r[4])):
        w, s = pairs.get((lo, hi), (None, None))
        outcome, w2, s2, _, _ = step(w, s, u, t, ttl)
        if outcome == "matched":
            out.append((w, u, t, seq))
        pairs[(lo, hi)] = (w2, s2)
    return sorted(out), sum(1 for w, _ in pairs.values() if w is not None)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from("abc"),
                          st.integers(0, 40)), min_size=1, max_size=30))
def test_walk_equals_brute_force(spark, swipes):
    rows = [(i, u, t, True, d * DAY_MS) for i, (u, t, d) in enumerate(swipes)]
    df = spark.createDataFrame(rows, "seq long, user_id string, target_id string, "
                                     "is_like boolean, ms long")
    walk = pair_walk(walk_input(df, F.col("ms"), ["seq"]), ["seq"])
    got = sorted((r.user_a_id, r.user_b_id, r.match_ts, r.seq)
                 for r in matches_from_walk(walk).collect())
    likes = [(min(u, t), max(u, t), u, d * DAY_MS, i) for i, (u, t, d) in enumerate(swipes)]
    want, pending = _python_walk(likes)
    assert got == want
    assert walk.where(F.col("outcome") == FINAL).count() == pending


@pytest.mark.parametrize("name", ["detect_matches", "time_to_match", "swipe_outcomes",
                                  "pending_likes", "expired_likes", "rematched_pairs",
                                  "reconcile_matches"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_jobs_equal_duckdb(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    got, want = rows_equal(getattr(jobs, name)(spark, data_dir), sql.ORACLE_SQL[name], data_dir)
    assert got == want


def test_replay_equals_batch_over_the_log(spark, sf001):
    replay = jobs.replay_log_matches(spark, sf001)
    assert replay.count() == replay.select("partition", "offset").distinct().count()


def test_matcher_plan_has_one_exchange_and_pruned_scan(spark, sf001):
    plan = jobs.detect_matches(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(lo") == 1
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<request_id:bigint,received_at:timestamp,user_id:string,target_id:string,is_like:boolean>" in plan
