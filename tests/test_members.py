"""Erasing members, filling in late profiles and exporting what is stored, on small made-up tables."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from likewise.operators import clustering
from likewise.plans import table_jobs
from likewise.session import run_dir
from likewise.sources import tables

DAY = datetime(2026, 3, 2, 12)
SWIPES = [  # user, target, tier, region
    ("a", "b", None, None), ("a", "b", None, None), ("b", "c", "free", ""), ("c", "a", None, None), ("A", "d", None, "US_CA"),
    ("d", "e", "plus", "US_CA"), (None, None, None, None), ("e", "d", None, None), ("f", "a", "free", "FR_IDF"),
]


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture
def table(spark):
    name = f"swipes_{uuid.uuid4().hex[:12]}"
    rows = [(u, t, True, i, DAY, DAY.date(), tier, region, "live", "swipes", 0, i) for i, (u, t, tier, region) in enumerate(SWIPES)]
    swipes = spark.createDataFrame(rows, """user_id string, target_id string, is_like boolean, event_timestamp long,
        ingest_time timestamp, ingest_date date, subscription_tier string, region string,
        ingest string, topic string, partition int, offset long""")
    tables.create_swipe_table(spark, name)
    tables.append_swipe_rows(spark, name, swipes)
    return name


def ids(spark, *members):
    return spark.createDataFrame([(m,) for m in members], "user_id string")


def test_erased_members_leave_no_version(spark, table):
    clustering.compact_swipe_table(spark, table)
    before = rows_of(tables.read_swipe_table(spark, table))
    for _ in range(2):
        clustering.erase_members(spark, table, ids(spark, "a", "f", "nobody", None))
        assert rows_of(tables.read_swipe_table(spark, table)) == [r for r in before if not {"a", "f"} & {r[0], r[1]}]
    versions = tables.all_versions(spark, table)
    assert len(versions) == 2
    for folder in versions:  # also in the files themselves, whatever the readers skip
        raw = spark.read.parquet(folder)
        assert raw.where(F.col("user_id").isin("a", "f") | F.col("target_id").isin("a", "f")).count() == 0


def test_erased_members_leave_the_timelines(spark):
    store = run_dir(spark, "timeline")
    items = spark.createDataFrame([(f"USER#{u}", f"MATCH#{i}", p, f"m{i}", i) for i, (u, p) in enumerate(
        [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b"), ("A", None)])], "pk string, sk string, partner_id string, match_id string, match_ts long")
    tables.put_timeline_items(spark, store, items)
    for _ in range(2):
        tables.erase_timeline_members(spark, store, ids(spark, "a"))
        assert [r[:2] for r in rows_of(tables.read_timeline(spark, store))] == [("USER#A", "MATCH#4"), ("USER#b", "MATCH#2"), ("USER#c", "MATCH#3")]
    assert spark.read.parquet(store).where("pk = 'USER#a' or partner_id = 'a'").count() == 0


def test_late_profiles_fill_only_gaps(spark, table):
    profiles = spark.createDataFrame([("a", "plus", "DE_BE"), ("b", "plus", "DE_BE"), ("c", None, ""), ("A", "free", "DE_BE"), ("e", "free", None)],
                                     "user_id string, subscription_tier string, region string")
    want = {"a": ("plus", "DE_BE"), "b": ("free", ""), "c": (None, ""), "A": (None, "US_CA"), "e": ("free", None),
            "d": ("plus", "US_CA"), "f": ("free", "FR_IDF"), None: (None, None)}
    for _ in range(2):
        clustering.fill_profiles(spark, table, profiles)
        got = tables.read_swipe_table(spark, table).collect()
        assert len(got) == len(SWIPES) and all((r.subscription_tier, r.region) == want[r.user_id] for r in got)
    assert tables.scan_swipe_table(spark, table, regions=["DE_BE"]).count() == 2


def test_exported_data_of_members(spark, table):
    profiles = spark.createDataFrame([("a", "plus", "", "Ann", DAY), ("", "free", None, None, DAY)],
                                     "user_id string, subscription_tier string, region string, display_name string, signup_time timestamp")
    items = spark.createDataFrame([("USER#a", "MATCH#7", "b", "m1", None), ("USER#c", "MATCH#x", None, "m2", None), ("OTHER#a", "MATCH#1", "b", "m3", 1)],
                                  "pk string, sk string, partner_id string, match_id string, match_ts long")
    swipes = tables.read_swipe_table(spark, table)
    noon = spark.createDataFrame([(DAY,)], "t timestamp").select(F.unix_millis("t")).first()[0]
    got = table_jobs.member_data(swipes, profiles, items, ids(spark, "a"))
    assert rows_of(got) == sorted([
        ("a", "profile", noon, None, None, None, None, "plus", "", "Ann"), ("a", "match", 7, "b", None, None, "m1", None, None, None),
        ("a", "swipe", noon, "b", True, 0, None, None, None, None), ("a", "swipe", noon, "b", True, 1, None, None, None, None)], key=repr)
    everyone = table_jobs.member_data(swipes, profiles, items)
    assert everyone.where("kind = 'match'").count() == 2 and everyone.where("member_id is null or member_id = ''").count() == 0
