"""Swipe table jobs: streaming ingest, maintenance rewrites and pruned reads.

Each job takes ``(spark, data_dir)``; the table it works on is created with a
new name, in the session's shared checkpoint folder, by running the streaming
ingest over the data folder's swipe log.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators import clustering, timeline
from likewise.operators.decode import swipe_table_rows
from likewise.plans import jobs
from likewise.schemas import SWIPE_TABLE_COLUMNS
from likewise.session import run_dir
from likewise.sources import tables
from likewise.streaming.ingest import run_ingest_pipeline


def build_swipe_table(spark: SparkSession, data_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> str:
    """Run the ingest stream over the whole swipe log; returns the table's name, by default a new one."""
    table = table or f"swipes_{uuid.uuid4().hex[:12]}"
    checkpoint = checkpoint or run_dir(spark, "ingest")
    query = run_ingest_pipeline(spark, jobs._path(data_dir, "swipe_log"),
                                jobs.members(spark, data_dir), table, checkpoint,
                                available_now=True)
    query.awaitTermination()
    return table


def ingest_swipe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the swipe log into the enriched table and read the table back."""
    return tables.read_swipe_table(spark, build_swipe_table(spark, data_dir))


def add_request_history(spark: SparkSession, data_dir: str, table: str, folder: str) -> None:
    """Publishes the request journal to a history log in ``folder`` and ingests that into the swipe table.

    The history has its own progress, so the live ingest is not touched.  With
    the same folder a second import adds nothing: its records are known.
    """
    jobs.publish_swipe_requests(spark, data_dir, f"{folder}/log")
    run_ingest_pipeline(spark, f"{folder}/log", jobs.members(spark, data_dir), table, f"{folder}/checkpoint",
                        available_now=True, ingest="history").awaitTermination()


def import_request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The swipe table with the older request journal added, so that trends reach further back."""
    table = build_swipe_table(spark, data_dir)
    add_request_history(spark, data_dir, table, run_dir(spark, "request-history"))
    return tables.read_swipe_table(spark, table)


def cluster_swipe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table in Z-order of (user_id, target_id); returns the table afterwards."""
    table = build_swipe_table(spark, data_dir)
    clustering.cluster_swipe_table(spark, table)
    return tables.read_swipe_table(spark, table)


def compact_swipe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ingest's small files into one file per partition; returns the table."""
    table = build_swipe_table(spark, data_dir)
    clustering.compact_swipe_table(spark, table)
    return tables.read_swipe_table(spark, table)


def backfill_swipe_table(spark: SparkSession, data_dir: str, from_date: str = "2026-03-20",
                         to_date: str = "2026-03-26") -> DataFrame:
    """Rebuild the chosen ingest days from the log; returns those days' rows afterwards."""
    table = build_swipe_table(spark, data_dir)
    log = jobs.swipe_log(spark, data_dir)
    clustering.backfill_swipe_table(spark, table, log, jobs.members(spark, data_dir),
                                    from_date, to_date)
    return tables.scan_swipe_table(spark, table, from_date=from_date, to_date=to_date)


def scan_swipe_table(spark: SparkSession, data_dir: str, from_date: str | None = "2026-03-09",
                     to_date: str | None = "2026-03-15",
                     regions: list | None = ("US_CA", "BR_SP", None)) -> DataFrame:
    """Rows of a date range and set of regions, reading only those partitions."""
    table = build_swipe_table(spark, data_dir)
    return tables.scan_swipe_table(spark, table, from_date=from_date, to_date=to_date,
                                   regions=None if regions is None else list(regions))


def swipes_between(spark: SparkSession, data_dir: str, user: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Swipes from ``user``, to ``target`` or between both, read from the clustered table.

    Without either id, the member with the most rows as swiper is used.
    """
    table = build_swipe_table(spark, data_dir)
    clustering.cluster_swipe_table(spark, table)
    df = tables.read_swipe_table(spark, table)
    if user is None and target is None:
        top = (df.where(F.col("user_id").isNotNull()).groupBy("user_id").count()
               .orderBy(F.desc("count"), F.asc("user_id")).first())
        if top is None:
            return df.limit(0)
        user = top["user_id"]
    return clustering.swipes_between(df, user=user, target=target)


def erase_members(spark: SparkSession, table: str, store: str, members: DataFrame) -> None:
    """Erases the members in ``user_id`` from the swipe table and the timeline store, as a deletion request demands.

    Stop the streams that write to them first; their progress stays as it is.
    """
    clustering.erase_members(spark, table, members)
    tables.erase_timeline_members(spark, store, members)


def member_data(swipes: DataFrame, profiles: DataFrame, items: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """What is stored about each member: profile, own swipes and matches, one row per fact.

    ``members`` limits it to the ids in ``user_id``.  Swipes by others are left out,
    since they tell who liked whom.
    """
    item = timeline.item_time(items.where(F.col("pk").startswith(timeline.USER_PREFIX)))
    parts = [
        profiles.select(F.col("user_id").alias("member_id"), F.lit("profile").alias("kind"),
                        F.unix_millis("signup_time").alias("at_ms"), "subscription_tier", "region", "display_name"),
        swipes.select(F.col("user_id").alias("member_id"), F.lit("swipe").alias("kind"), F.unix_millis("ingest_time").alias("at_ms"),
                      F.col("target_id").alias("other_id"), "is_like", "event_timestamp", "subscription_tier", "region"),
        item.select(F.expr(f"substring(pk, {len(timeline.USER_PREFIX) + 1})").alias("member_id"), F.lit("match").alias("kind"),
                    F.col("item_ts").alias("at_ms"), F.col("partner_id").alias("other_id"), "match_id"),
    ]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).where("member_id <> ''")
    if members is not None:
        facts = facts.join(members.select(F.col("user_id").alias("member_id")).distinct(), "member_id", "left_semi")
    return facts.select("member_id", "kind", "at_ms", "other_id", "is_like", "event_timestamp", "match_id",
                        "subscription_tier", "region", "display_name")


def export_member_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored data of every member, as a data access request demands."""
    return member_data(tables.read_swipe_table(spark, build_swipe_table(spark, data_dir)),
                       tables.read_table(spark, data_dir, "member_profiles"), jobs.timeline_items(spark, data_dir))


def swipe_table_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table's rows computed in one batch (the same rows the stream writes)."""
    return swipe_table_rows(jobs.swipe_log(spark, data_dir),
                            jobs.members(spark, data_dir)).select(*SWIPE_TABLE_COLUMNS)
