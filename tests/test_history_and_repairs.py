"""Sessions, client clocks, timeline repair, table resets, imported history and the like-back model."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from likewise.operators import like_back
from likewise.operators.matching import pair_walk, walk_input
from likewise.plans import jobs, table_jobs
from likewise.session import run_dir
from likewise.sources import tables
from likewise.streaming.ingest import run_ingest_pipeline

DAY = datetime(2026, 3, 2)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_reset_reads_the_log_again(spark, sf001):
    base, table = run_dir(spark, "reset"), f"swipes_{uuid.uuid4().hex[:12]}"
    users = jobs.members(spark, sf001)

    def ingest(dimension, **options):
        run_ingest_pipeline(spark, f"{sf001}/swipe_log.parquet", dimension, table, f"{base}/checkpoint",
                            available_now=True, **options).awaitTermination()
        return rows_of(tables.read_swipe_table(spark, table))

    want = rows_of(table_jobs.swipe_table_batch(spark, sf001))
    assert {r[-1] for r in ingest(users.limit(0))} == {None}
    assert ingest(users) != want  # an ordinary start leaves the table as it is
    assert ingest(users, reset=True) == want
    assert ingest(users) == want


def test_imported_history_joins_the_table_once(spark, sf001):
    base = run_dir(spark, "import")
    table = table_jobs.build_swipe_table(spark, sf001)
    before = rows_of(tables.read_swipe_table(spark, table))
    for _ in range(2):
        table_jobs.add_request_history(spark, sf001, table, base)
        after = rows_of(tables.read_swipe_table(spark, table))
        journal = jobs.requests(spark, sf001).dropDuplicates(["request_id"])
        assert len(after) == len(before) + journal.count()
    added = tables.read_swipe_table(spark, table).where(F.col("ingest_time") < "2026-03-02")
    wanted = journal.where(F.col("received_at") < "2026-03-02").select(
        "user_id", "target_id", "is_like", "timestamp", "received_at")
    assert rows_of(added.select("user_id", "target_id", "is_like", "event_timestamp", "ingest_time")) == rows_of(wanted)


def test_like_back_learns_from_earlier_activity_only(spark):
    # Made-up members: "keen" ones gave many likes early on and return every like; "idle" ones return none.
    rows, liked = [], 0
    for i in range(60):
        keen = i % 2 == 0
        rows += [(f"t{i}", f"x{k}", 1 + k / 10) for k in range(8 if keen else 1)]
        rows.append((f"u{i}", f"t{i}", 20.0))
        if keen:
            rows.append((f"t{i}", f"u{i}", 21.0))
        rows.append((f"w{i}", f"t{i}", 40.0))
        rows += [(f"t{i}", f"y{k}", 15 + k / 10) for k in range(8 if keen else 1)]
    swipes = spark.createDataFrame([(n, DAY + timedelta(days=d), u, t, True) for n, (u, t, d) in enumerate(rows)],
                                   "request_id long, received_at timestamp, user_id string, target_id string, is_like boolean")
    users = spark.createDataFrame([], "user_id string, subscription_tier string, region string")
    end = swipes.agg(F.max(F.unix_millis("received_at"))).first()[0]

    def walk(frame):
        return pair_walk(walk_input(frame, F.unix_millis("received_at"), ["request_id"]), ["request_id"])

    train = like_back.training_rows(swipes, walk(swipes), users, end)
    answered = train.where(F.col("user_id").startswith("u"))
    assert {(r.label, round(r.target_likes_given, 3)) for r in answered.collect()} == {(1.0, 2.197), (0.0, 0.693)}
    assert like_back.held_out_auc(answered) == 1.0
    scores = {r.target_id: r.p_return for r in like_back.score_pending(swipes, walk(swipes), users, end).collect()
              if r.user_id.startswith("w")}
    assert len(scores) == 60 and min(scores[f"t{i}"] for i in range(0, 60, 2)) > max(scores[f"t{i}"] for i in range(1, 60, 2))
    nothing = like_back.score_pending(swipes.limit(0), walk(swipes.limit(0)), users, end)
    assert nothing.count() == 0
