"""Ready-made batch jobs: each reads a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
as Parquet (``swipe_log.parquet``, ``swipe_requests.parquet``,
``member_profiles.parquet``, ``match_log.parquet``, ``timeline_items.parquet``),
and returns a DataFrame without collecting it.  Jobs that write (tables,
logs, stores) write under a fresh folder in the session's shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.functions.time import FIFTEEN_DAYS_MS
from likewise.operators import activity, delivery, graph, matches, metrics, recommend, sketches, timeline, trends
from likewise.operators.decode import (
    OK,
    decode_swipes,
    encode_swipe_records,
    ok_swipes,
    quarantine_swipe_log as _quarantine,
    swipe_table_rows,
    write_quarantine,
)
from likewise.operators.enrich import dimension_side
from likewise.operators.matching import (
    DUPLICATE,
    MATCHED,
    STORED,
    expirations_from_walk,
    matches_from_walk,
    other_member,
    pair_walk,
    pending_from_walk,
    walk_input,
)
from likewise.schemas import RECEIPT_SCHEMA
from likewise.session import run_dir
from likewise.sources import logs as log_io
from likewise.sources import tables

REQUEST_ORDER = ["request_id"]
LOG_ORDER = ["partition", "offset", "topic"]


# --------------------------------------------------------------------------
# Inputs
# --------------------------------------------------------------------------


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def swipe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_io.read_log(spark, _path(data_dir, "swipe_log"))


def match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_io.read_log(spark, _path(data_dir, "match_log"))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_requests(spark, _path(data_dir, "swipe_requests"))


def members(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_user_dim(spark, _path(data_dir, "member_profiles"))


def timeline_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema("pk string, sk string, partner_id string, match_id string, "
                             "match_ts bigint").parquet(_path(data_dir, "timeline_items"))


def parsed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.parse_matches(match_log(spark, data_dir))


def swipe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The swipe table's rows as the ingest job leaves them (computed in batch)."""
    return swipe_table_rows(swipe_log(spark, data_dir), members(spark, data_dir))


def decoded_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded ``ok`` swipes of the distinct swipe log records."""
    return ok_swipes(swipe_log(spark, data_dir))


# --------------------------------------------------------------------------
# Matching over the request journal
# --------------------------------------------------------------------------


def request_walk(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """The matcher's walk over the request journal, up to an instant."""
    reqs = requests(spark, data_dir)
    if as_of_ms is not None:
        reqs = reqs.where(F.unix_millis("received_at") <= F.lit(as_of_ms))
    likes = walk_input(reqs, F.unix_millis("received_at"), REQUEST_ORDER)
    return pair_walk(likes, REQUEST_ORDER, FIFTEEN_DAYS_MS)


def _request_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches_from_walk(request_walk(spark, data_dir), REQUEST_ORDER)


def detect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match in the request journal (a like returned within 15 days)."""
    return _request_matches(spark, data_dir).select(
        "match_id", "user_a_id", "user_b_id", "match_ts",
        F.col("request_id").alias("seq"))


def swipe_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request labelled pass, invalid, stored, matched or duplicate."""
    reqs = requests(spark, data_dir)
    has = (F.coalesce(F.length("user_id"), F.lit(0)) > 0) & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
    other = (reqs.where(~F.col("is_like") | ~has)
             .dropDuplicates(["request_id"])
             .select("request_id", "user_id", "target_id", "received_at",
                     F.when(~F.col("is_like"), F.lit("pass")).otherwise(F.lit("invalid"))
                     .alias("outcome")))
    walked = (request_walk(spark, data_dir)
              .where(F.col("outcome").isin(STORED, MATCHED, DUPLICATE))
              .select("request_id",
                      F.col("u").alias("user_id"),
                      other_member(F.col("lo"), F.col("hi"), F.col("u")).alias("target_id"),
                      F.timestamp_millis("t").alias("received_at"),
                      "outcome"))
    return other.unionByName(walked)


def _max_received_ms(spark: SparkSession, data_dir: str) -> int:
    return requests(spark, data_dir).agg(F.max(F.unix_millis("received_at"))).first()[0]


def pending_likes(spark: SparkSession, data_dir: str, as_of_ms: int | None = None) -> DataFrame:
    """Likes still waiting at ``as_of_ms`` (default: the newest request), with expiry."""
    as_of_ms = as_of_ms if as_of_ms is not None else _max_received_ms(spark, data_dir)
    walk = request_walk(spark, data_dir, as_of_ms)
    return pending_from_walk(walk, as_of_ms)


def expired_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waits that lapsed unanswered, per UTC day of expiry, with self-likes."""
    end_ms = _max_received_ms(spark, data_dir)
    expired = expirations_from_walk(request_walk(spark, data_dir), end_ms)
    from likewise.functions.time import utc_date_of_ms

    return (expired.groupBy(utc_date_of_ms(F.col("expired_at")).alias("expiry_date"))
            .agg(F.count("*").alias("expired"),
                 F.count_if(F.col("lo") == F.col("hi")).alias("self_likes")))


def _match_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    walk = request_walk(spark, data_dir)
    return (walk.where(F.col("outcome") == MATCHED)
            .select(F.col("request_id").alias("seq"),
                    F.col("waiting").alias("user_a_id"),
                    F.col("u").alias("user_b_id"),
                    (F.col("t") - F.col("since")).alias("waited_ms"),
                    F.col("t").alias("match_ts")))


def time_to_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every match, how long the first like waited (ms); a repeat never moves it."""
    return _match_waits(spark, data_dir).drop("match_ts")


def match_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of time to match per day."""
    return sketches.match_latency_quantiles(_match_waits(spark, data_dir))


def reconcile_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutually liking pairs with their number of matches (0 = lost to expiry)."""
    edges = graph.like_edges(requests(spark, data_dir))
    return graph.reconcile_matches(edges, detect_matches(spark, data_dir))


def rematched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that matched more than once."""
    return graph.rematched_pairs(detect_matches(spark, data_dir))


def matches_by_region_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily matches by region and tier of the completing member."""
    from likewise.functions.time import utc_date_of_ms

    m = detect_matches(spark, data_dir)
    dim = dimension_side(members(spark, data_dir).withColumnRenamed("user_id", "_uid"), None)
    return (m.join(dim, m["user_b_id"] == dim["_uid"], "left")
            .groupBy(utc_date_of_ms(F.col("match_ts")).alias("match_date"),
                     "region", "subscription_tier")
            .agg(F.count("*").alias("matches"),
                 F.count_distinct("user_b_id").alias("members")))


def match_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of the match graph."""
    return graph.match_communities(detect_matches(spark, data_dir))


def _nonempty(c: str):
    return F.coalesce(F.length(c), F.lit(0)) > 0


def tier_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tier (null its own group): members, likes given and received, matches.

    A match between two members of one tier counts once for that tier.
    """
    reqs = requests(spark, data_dir).dropDuplicates(["request_id"])
    dim = dimension_side(members(spark, data_dir).select("user_id", "subscription_tier"), None)

    def tier_of(col: str, alias: str) -> DataFrame:
        return dim.select(F.col("user_id").alias(col), F.col("subscription_tier").alias(alias))

    swipers = (reqs.where(_nonempty("user_id")).select("user_id").distinct()
               .join(tier_of("user_id", "tier"), "user_id", "left")
               .groupBy("tier").agg(F.count("*").alias("members")))
    likes = reqs.where(F.col("is_like") & _nonempty("user_id") & _nonempty("target_id"))
    given = (likes.join(tier_of("user_id", "tier"), "user_id", "left")
             .groupBy("tier").agg(F.count("*").alias("likes_given")))
    received = (likes.join(tier_of("target_id", "tier"), "target_id", "left")
                .groupBy("tier").agg(F.count("*").alias("likes_received")))
    m = (detect_matches(spark, data_dir)
         .join(tier_of("user_a_id", "tier_a"), "user_a_id", "left")
         .join(tier_of("user_b_id", "tier_b"), "user_b_id", "left"))
    sides = m.select("seq", F.col("tier_a").alias("tier")).unionByName(
        m.select("seq", F.col("tier_b").alias("tier")))
    matched = sides.distinct().groupBy("tier").agg(F.count("*").alias("matches"))
    # The four parts are one row per tier each; stack them and sum per tier so
    # the null tier lines up with itself.
    parts = []
    names = ["members", "likes_given", "likes_received", "matches"]
    for part, col in zip((swipers, given, received, matched), names):
        parts.append(part.select("tier", *[(F.col(col) if c == col else F.lit(0).cast("long"))
                                           .alias(c) for c in names]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.groupBy(F.col("tier").alias("subscription_tier"))
            .agg(*[F.sum(c).cast("long").alias(c) for c in names]))


def publish_matches(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Detect matches in the journal and publish them as match log records."""
    recs = matches.match_records(detect_matches(spark, data_dir)).select(
        "match_id", "user_a_id", "user_b_id", "match_ts", "key", "value", "seq")
    dst = dst or run_dir(spark, "match-log")
    log_io.write_log(recs.select("key", "value", F.lit("matches").alias("topic"), log_io.log_partition("key"),
                                 F.col("seq").alias("offset"), F.current_timestamp().alias("timestamp")), dst)
    return recs.drop("seq")


def publish_swipe_requests(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Publish each distinct journaled request as a swipe log record (no validation)."""
    recs = encode_swipe_records(requests(spark, data_dir).dropDuplicates(["request_id"]))
    out = recs.select("request_id", "key", "value")
    dst = dst or run_dir(spark, "swipe-log")
    log_io.write_log(recs.select("key", "value", F.lit("swipes").alias("topic"),
                                 log_io.log_partition("key"), F.col("request_id").alias("offset"),
                                 F.col("received_at").alias("timestamp")), dst)
    return out


def audit_swipe_delivery(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Whether each accepted swipe reached the log; those that did not are published again to ``dst``."""
    receipts = spark.read.schema(RECEIPT_SCHEMA).parquet(_path(data_dir, "swipe_receipts"))
    base = run_dir(spark, "delivery-audit")
    delivery.delivery_statuses(receipts, swipe_log(spark, data_dir)).write.parquet(f"{base}/statuses")
    statuses = spark.read.parquet(f"{base}/statuses")  # the report and the records to publish agree
    lost = encode_swipe_records(statuses.where(F.col("status") != delivery.DELIVERED).select("request_id", "swipe.*"))
    log_io.write_log(lost.select("key", "value", F.lit("swipes").alias("topic"), log_io.log_partition("key"),
                                 F.col("request_id").alias("offset"), F.current_timestamp().alias("timestamp")),
                     dst or f"{base}/swipe-log")
    return statuses.select("request_id", "status")


# --------------------------------------------------------------------------
# Swipe log
# --------------------------------------------------------------------------


def dedupe_swipe_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each swipe log record."""
    return log_io.dedupe_log(swipe_log(spark, data_dir))


def quarantine_swipe_log(spark: SparkSession, data_dir: str, good_dir: str | None = None,
                         bad_dir: str | None = None) -> DataFrame:
    """Validate every record; write good swipes and a quarantine with reasons."""
    base = run_dir(spark, "quarantine")
    _quarantine(swipe_log(spark, data_dir)).write.parquet(f"{base}/checked")
    checked = spark.read.parquet(f"{base}/checked")  # decoded once for both folders and the report
    write_quarantine(checked, good_dir or f"{base}/swipes", bad_dir or f"{base}/quarantine")
    return checked.select("topic", "partition", "offset", "status", "user_id", "target_id",
                          "is_like", "event_timestamp", "key_matches")


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges of every partition of both logs."""
    both = swipe_log(spark, data_dir).unionByName(match_log(spark, data_dir))
    return log_io.offset_gaps(both)


def swipe_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.swipe_throughput(spark, swipe_log(spark, data_dir))


def late_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.late_swipes(decoded_swipes(spark, data_dir))


def serial_swipers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.serial_swipers(decoded_swipes(spark, data_dir))


def user_swipe_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_swipe_summary(decoded_swipes(spark, data_dir))


def daily_active_swipers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_active_swipers(decoded_swipes(spark, data_dir))


def first_swipe_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.first_swipe_cohorts(decoded_swipes(spark, data_dir))


def swipe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.swipe_sessions(decoded_swipes(spark, data_dir))


def unknown_swipers(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.unknown_swipers(decoded_swipes(spark, data_dir), members(spark, data_dir))


def ghost_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.ghost_targets(decoded_swipes(spark, data_dir), members(spark, data_dir))


def _log_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.like_edges(decoded_swipes(spark, data_dir))


def like_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.like_triangles(_log_edges(spark, data_dir))


def hot_targets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return graph.hot_targets(_log_edges(spark, data_dir), k)


def reciprocity_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reciprocity_by_user(_log_edges(spark, data_dir))


def recommend_targets(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Ten members for each member, learned from the swipes before the log's last ``days``, which can judge them."""
    swipes = decoded_swipes(spark, data_dir)
    end = swipe_log(spark, data_dir).agg(F.max("timestamp")).first()[0]
    return recommend.recommend_targets(swipes, F.lit(end) - F.make_dt_interval(F.lit(days)))


def like_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.like_rank(_log_edges(spark, data_dir))


def hot_targets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.hot_targets_approx(decoded_swipes(spark, data_dir))


def distinct_admirers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_admirers_approx(decoded_swipes(spark, data_dir))


def replay_log_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch replay of the live matcher over the whole retained swipe log."""
    return (matches_from_walk(_log_walk(spark, data_dir), LOG_ORDER)
            .select("user_a_id", "user_b_id", "match_ts", "partition", "offset"))


def _log_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    order = ["timestamp", *LOG_ORDER]
    likes = walk_input(decoded_swipes(spark, data_dir), F.unix_millis("timestamp"), order)
    return pair_walk(likes, order, FIFTEEN_DAYS_MS)


def swipe_outcomes_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live matcher does with each swipe log record."""
    checked = decode_swipes(log_io.dedupe_log(swipe_log(spark, data_dir)))
    position = ["topic", "partition", "offset"]
    has = (F.coalesce(F.length("user_id"), F.lit(0)) > 0) & (F.coalesce(F.length("target_id"), F.lit(0)) > 0)
    good = F.col("status") == OK
    outcome = F.when(~good, "undecodable").when(~F.col("is_like"), "pass").when(~has, "invalid")
    other = checked.withColumn("outcome", outcome).where(F.col("outcome").isNotNull()).select(
        *position, F.col("timestamp").alias("ingest_time"),
        F.when(good, F.col("user_id")).alias("user_id"), F.when(good, F.col("target_id")).alias("target_id"), "outcome")
    walked = _log_walk(spark, data_dir).where(F.col("outcome").isin(STORED, MATCHED, DUPLICATE)).select(
        *position, F.col("timestamp").alias("ingest_time"), F.col("u").alias("user_id"),
        other_member(F.col("lo"), F.col("hi"), F.col("u")).alias("target_id"), "outcome")
    return other.unionByName(walked)


def pending_likes_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes still waiting for a return at the end of the swipe log, with their expiry."""
    end_ms = swipe_log(spark, data_dir).agg(F.max(F.unix_millis("timestamp"))).first()[0]
    return pending_from_walk(_log_walk(spark, data_dir), end_ms)


def match_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose number of matches in the match log differs from what a replay of the swipe log finds."""
    def side(rows: DataFrame, found: bool) -> DataFrame:
        return rows.select(F.least("user_a_id", "user_b_id").alias("user_lo"),
                           F.greatest("user_a_id", "user_b_id").alias("user_hi"), "match_ts", F.lit(found).alias("_found"))

    both = side(replay_log_matches(spark, data_dir), True).unionByName(
        side(matches.first_deliveries(parsed_matches(spark, data_dir)), False))
    times = [F.array_sort(F.collect_list(F.when(F.col("_found") == flag, F.col("match_ts")))) for flag in (True, False)]
    pairs = both.groupBy("user_lo", "user_hi").agg(times[0].alias("found_ts"), times[1].alias("logged_ts"))
    found, logged = F.size("found_ts").cast("long"), F.size("logged_ts").cast("long")
    zero = F.lit(0).cast("long")
    return pairs.where(found != logged).select(
        "user_lo", "user_hi", found.alias("found"), logged.alias("logged"), F.greatest(found - logged, zero).alias("missing"),
        F.greatest(logged - found, zero).alias("surplus"), "found_ts", "logged_ts")


def quarantine_match_log(spark: SparkSession, data_dir: str, dst: str | None = None) -> DataFrame:
    """Writes the match log records that can't be consumed to a quarantine folder, with the reason."""
    dst = dst or run_dir(spark, "match-quarantine")
    matches.skipped_matches(match_log(spark, data_dir)).write.parquet(dst)
    return spark.read.parquet(dst)


# --------------------------------------------------------------------------
# Match log, timeline and dashboard metrics
# --------------------------------------------------------------------------


def parse_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_matches(spark, data_dir)


def match_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.match_feed(parsed_matches(spark, data_dir))


def duplicate_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.duplicate_match_deliveries(parsed_matches(spark, data_dir))


def region_pair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.region_pair_matches(parsed_matches(spark, data_dir), members(spark, data_dir))


def recent_matches(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    return matches.recent_matches(parsed_matches(spark, data_dir), n)


def match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.match_rate(spark, parsed_matches(spark, data_dir))


def match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.match_stats(parsed_matches(spark, data_dir))


def running_match_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.running_match_stats(spark, parsed_matches(spark, data_dir))


def rate_history(spark: SparkSession, data_dir: str, n: int = 60) -> DataFrame:
    return metrics.rate_history(spark, parsed_matches(spark, data_dir), n)


def timeline_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.timeline_key_collisions(parsed_matches(spark, data_dir))


def one_sided_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.one_sided_timelines(timeline_items(spark, data_dir))


def repair_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline store with the items restored that a lost second write left out."""
    return timeline.repair_timelines(timeline_items(spark, data_dir))


def timeline_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline store after every match log record is put into it."""
    items = timeline.timeline_rows(parsed_matches(spark, data_dir))
    return timeline.apply_puts(timeline_items(spark, data_dir), items)


def user_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.user_match_counts(timeline_after_log(spark, data_dir))


def user_timeline(spark: SparkSession, data_dir: str, user: str | None = None,
                  since: int | None = None, until: int | None = None,
                  n: int | None = None) -> DataFrame:
    store = timeline_after_log(spark, data_dir)
    if user is None:
        user = timeline.busiest_owner(store)
    if user is None:
        return spark.createDataFrame(
            [], "position int, match_ts bigint, partner_id string, match_id string")
    return timeline.user_timeline(store, user, since=since, until=until, n=n)


def rebuild_timeline(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Rebuild the timeline store from the whole match log; commit only when complete."""
    store = store or run_dir(spark, "timeline")
    items = timeline.timeline_rows(parsed_matches(spark, data_dir))
    tables.put_timeline_items(spark, store, items, replace=True)
    return tables.read_timeline(spark, store)


# --------------------------------------------------------------------------
# Swipe table aggregates
# --------------------------------------------------------------------------


def daily_swipe_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_swipe_trends(swipe_table(spark, data_dir))


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.table_summary(swipe_table(spark, data_dir))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.partition_stats(swipe_table(spark, data_dir))


def like_ratio_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.like_ratio_by_hour(swipe_table(spark, data_dir))


def sample_swipes(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return trends.sample_swipes(swipe_table(spark, data_dir), n)


def stratified_swipe_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    return trends.stratified_swipe_sample(swipe_table(spark, data_dir), fraction, seed)


# --------------------------------------------------------------------------
# Like-back model
# --------------------------------------------------------------------------


def like_back_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score waiting likes by their learned chance of being returned within 15 days.

    A logistic regression (Spark ML) learns from stored likes whose 15 days
    have passed, with features of both members from before those likes, and
    is applied to the likes still pending at the end of the journal.
    """
    from likewise.operators import like_back

    reqs = requests(spark, data_dir)
    end_ms = _max_received_ms(spark, data_dir)
    if end_ms is None:
        return spark.createDataFrame([], "user_id string, target_id string, since timestamp, expires_at timestamp, p_return double")
    walk = request_walk(spark, data_dir).checkpoint()  # labels and waiting likes both come from it
    return like_back.score_pending(reqs, walk, members(spark, data_dir), end_ms)
