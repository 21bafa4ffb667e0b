"""Streams over several batches with restarts, late files, rewrites and replayed batches."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from likewise.operators import clustering
from likewise.operators.decode import swipe_table_rows
from likewise.operators.matches import parse_matches, skipped_matches
from likewise.plans import jobs, table_jobs
from likewise.session import run_dir
from likewise.sources import logs, tables
from likewise.streaming.ingest import run_ingest_pipeline
from likewise.streaming.live import match_rate_updates


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def newest_first(log, parts=3):
    """The log in pieces, the newest first."""
    days = log.withColumn("_d", F.ntile(parts).over(Window.orderBy("timestamp")))
    return [days.where(F.col("_d") == k).drop("_d") for k in range(parts, 0, -1)]


def new_table():
    return f"swipes_{uuid.uuid4().hex[:12]}"


def test_ingest_over_restarts_and_rewrites(spark, sf01):
    base, table = run_dir(spark, "restarts"), new_table()
    users = jobs.members(spark, sf01)
    for number, piece in enumerate(newest_first(jobs.swipe_log(spark, sf01))):
        piece.write.mode("append").parquet(f"{base}/log")
        run_ingest_pipeline(spark, f"{base}/log", users, table, f"{base}/checkpoint",
                            available_now=True).awaitTermination()
        if number == 1:
            clustering.compact_swipe_table(spark, table)
            # The last batch comes again, as after a crash between its write and the checkpoint.
            before = tables.read_swipe_table(spark, table).count()
            again = tables.stored_swipes(spark, table).checkpoint()
            tables.append_swipe_rows(spark, table, again, may_repeat=True)
            assert tables.read_swipe_table(spark, table).count() == before
    want = rows_of(table_jobs.swipe_table_batch(spark, sf01))
    assert rows_of(tables.read_swipe_table(spark, table)) == want
    assert any(r[-1] == "" for r in want) and any(r[-1] is None for r in want)
    for region in ("", None):
        got = tables.scan_swipe_table(spark, table, regions=[region])
        assert rows_of(got) == [r for r in want if r[-1] == region]
    for _ in range(2):
        clustering.backfill_swipe_table(spark, table, jobs.swipe_log(spark, sf01), users, "2026-03-20", "2026-03-22")
        assert rows_of(tables.read_swipe_table(spark, table)) == want


def test_a_trigger_writes_one_file_per_partition(spark, sf01):
    """Adaptive execution is off inside a stream with state, so it must not be needed."""
    table = new_table()
    rows = tables.with_region_folder(swipe_table_rows(
        jobs.swipe_log(spark, sf01), jobs.members(spark, sf01), ["topic", "partition", "offset"]).withColumn("ingest", F.lit("live")))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tables.create_swipe_table(spark, table)
        tables.append_swipe_rows(spark, table, rows)
        stored = tables.stored_swipes(spark, table)
        sizes = {(r[0], r[1]): r[2] for r in stored.groupBy(*tables.STORED_PARTITIONS).count().collect()}
        assert len(stored.inputFiles()) == len(sizes)
        # A partition with many rows is split over several tasks.
        placed = tables.gathered(rows, 10).select(*tables.STORED_PARTITIONS, F.spark_partition_id().alias("task")).distinct()
        tasks = placed.groupBy(*tables.STORED_PARTITIONS).count().collect()
        assert max(r[2] for r in tasks) > 1 and all(r[2] == 1 for r in tasks if sizes[r[0], r[1]] <= 10)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_rewrite_refuses_a_table_that_grew_meanwhile(spark, sf001):
    table = table_jobs.build_swipe_table(spark, sf001)
    folder, count = tables.table_folder(spark, table), tables.read_swipe_table(spark, table).count()

    def slow(rows):
        tables.append_swipe_rows(spark, table, tables.stored_swipes(spark, table).limit(1).withColumn("ingest", F.lit("other")))
        return rows

    with pytest.raises(RuntimeError):
        tables.replace_table(spark, table, slow)
    assert tables.table_folder(spark, table) == folder and tables.read_swipe_table(spark, table).count() == count + 1


def test_live_counts_take_late_records(spark, sf001):
    base = run_dir(spark, "late")
    log = jobs.match_log(spark, sf001)
    for piece in newest_first(log):
        piece.write.mode("append").parquet(f"{base}/log")
        stream = parse_matches(logs.dedupe_log(logs.read_log(spark, f"{base}/log", stream=True)))
        (match_rate_updates(stream).writeStream.outputMode("complete").trigger(availableNow=True)
         .option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(lambda b, i: b.write.mode("overwrite").parquet(f"{base}/counts")).start().awaitTermination())
    assert spark.read.parquet(f"{base}/counts").agg(F.sum("matches")).first()[0] == parse_matches(log).count()


def test_last_write_in_log_order_wins_across_batches(spark):
    store = run_dir(spark, "order")
    schema = "pk string, sk string, partner_id string, match_id string, match_ts long"
    tables.put_timeline_items(spark, store, spark.createDataFrame([("p", "s", "x", "seed", 1), ("q", "s", "x", "old", 1)], schema))
    for minute, match_id in [(5, "new"), (3, "late"), (5, "new")]:
        item = spark.createDataFrame([("p", "s", "x", match_id, 1)], schema).withColumns({
            "log_time": F.lit(f"2026-03-02 00:0{minute}:00").cast("timestamp"), "partition": F.lit(0),
            "offset": F.lit(minute).cast("long")})
        tables.put_timeline_items(spark, store, item)
    assert {r["pk"]: r["match_id"] for r in tables.read_timeline(spark, store).collect()} == {"p": "new", "q": "old"}


def test_timeline_buckets(spark, sf001):
    """An owner's read touches one bucket, and a write rewrites only the buckets of its owners."""
    store = run_dir(spark, "buckets")
    items = jobs.timeline_items(spark, sf001)
    tables.put_timeline_items(spark, store, items)
    assert rows_of(tables.read_timeline(spark, store)) == rows_of(items)
    owner = items.groupBy("pk").count().orderBy(F.desc("count"), "pk").first()["pk"]
    own = tables.read_timeline(spark, store, owner)
    assert rows_of(own) == rows_of(items.where(F.col("pk") == owner))
    before = set(tables.read_timeline(spark, store).inputFiles())
    tables.put_timeline_items(spark, store, own.limit(1).withColumn("partner_id", F.lit("new")).checkpoint())
    after = set(tables.read_timeline(spark, store).inputFiles())
    assert len(before) > 1 and len(after - before) == len(before - after) == 1
    assert tables.read_timeline(spark, store).count() == items.count()


def test_values_after_the_object_are_refused(spark):
    good = '{"matchId":"m","userAId":"a","userBId":"b","timestamp":1}'
    values = [good, f" {good} ", f"{good} xyz", f"{good}{good}", f"{good},{good}", "[]", "", None]
    log = spark.createDataFrame([(None, None if v is None else v.encode(), "matches", 0, i, None) for i, v in enumerate(values)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert {r["offset"] for r in parse_matches(log).collect()} == {0, 1}
    reasons = {r["offset"]: r["reason"] for r in skipped_matches(log).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json", 7: "null"}


def test_reasons_of_skipped_fields(spark):
    values = ['{"matchId":"m","userAId":"a","userBId":null,"timestamp":1}', '{"matchId":7,"userAId":"a","userBId":"b","timestamp":1}',
              '{"matchId":"m","userAId":"a","userBId":"b","timestamp":99999999999999999999}', '{"matchId":"m"']
    log = spark.createDataFrame([(None, v.encode(), "matches", 0, i, None) for i, v in enumerate(values)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    assert {r["offset"]: r["reason"] for r in skipped_matches(log).collect()} == \
        {0: "missing", 1: "invalid", 2: "invalid", 3: "not_json"}


def test_log_queries_agree(spark, sf001):
    outcomes = jobs.swipe_outcomes_log(spark, sf001)
    counts = {r[0]: r[1] for r in outcomes.groupBy("outcome").count().collect()}
    log = jobs.swipe_log(spark, sf001)
    assert sum(counts.values()) == log.select("topic", "partition", "offset").distinct().count()
    matched = outcomes.where("outcome = 'matched'").select("partition", "offset")
    assert rows_of(matched) == rows_of(jobs.replay_log_matches(spark, sf001).select("partition", "offset"))
    pending = jobs.pending_likes_log(spark, sf001)
    stored = outcomes.where("outcome = 'stored'").select("user_id", "target_id", F.col("ingest_time").alias("since"))
    assert set(rows_of(pending.select("user_id", "target_id", "since"))) <= set(rows_of(stored))
    gaps = jobs.match_gap_report(spark, sf001).agg(F.sum(F.col("missing") - F.col("surplus"))).first()[0]
    logged = jobs.parsed_matches(spark, sf001).select("match_id").distinct().count()
    assert gaps == matched.count() - logged
