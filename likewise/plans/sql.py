"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each query reads the tables as views named after them (``swipe_requests``,
``match_log``, ``swipe_log``, ``timeline_items``) and is used by the tests to
check the Spark jobs row for row.  The matcher's walk is a recursive CTE
that visits each pair's likes one at a time.
"""

from __future__ import annotations

# Fifteen days in milliseconds: the lifetime of an unanswered like.
TTL_MS = 1_296_000_000

_REQUEST_WALK = f"""
WITH RECURSIVE sw AS (
  SELECT DISTINCT request_id, received_at, user_id, target_id, is_like FROM swipe_requests
), likes AS (
  SELECT least(user_id, target_id) AS lo, greatest(user_id, target_id) AS hi,
         user_id AS u, request_id AS seq, epoch_ms(received_at) AS t,
         row_number() OVER (PARTITION BY least(user_id, target_id), greatest(user_id, target_id)
                            ORDER BY received_at, request_id) AS n
  FROM sw WHERE is_like AND user_id <> '' AND target_id <> ''
), walk AS (
  SELECT lo, hi, n, seq, u, t, 'stored' AS outcome, u AS waiting, t AS since,
         CAST(NULL AS VARCHAR) AS prev_waiting, CAST(NULL AS BIGINT) AS prev_since
  FROM likes WHERE n = 1
  UNION ALL
  SELECT lo, hi, n, seq, u, t, o,
         CASE WHEN o = 'stored' THEN u WHEN o = 'matched' THEN waiting ELSE waiting END,
         CASE WHEN o = 'stored' THEN t ELSE since END,
         CASE WHEN o = 'stored' AND w_outcome <> 'matched' THEN waiting END,
         CASE WHEN o = 'stored' AND w_outcome <> 'matched' THEN since END
  FROM (SELECT l.*, w.waiting, w.since, w.outcome AS w_outcome,
               CASE WHEN w.outcome = 'matched' OR l.t >= w.since + {TTL_MS} THEN 'stored'
                    WHEN w.waiting <> l.u THEN 'matched'
                    ELSE 'duplicate' END AS o
        FROM walk w JOIN likes l ON l.lo = w.lo AND l.hi = w.hi AND l.n = w.n + 1)
)
"""

DETECT_MATCHES_SQL = _REQUEST_WALK + """
SELECT md5(concat_ws(':', length(lo), lo, hi, t, seq)) AS match_id,
       waiting AS user_a_id, u AS user_b_id, t AS match_ts, seq
FROM walk WHERE outcome = 'matched'
"""

TIME_TO_MATCH_SQL = _REQUEST_WALK + """
SELECT seq, waiting AS user_a_id, u AS user_b_id, t - since AS waited_ms
FROM walk WHERE outcome = 'matched'
"""

SWIPE_OUTCOMES_SQL = _REQUEST_WALK + """
SELECT request_id, user_id, target_id, received_at,
       CASE WHEN NOT is_like THEN 'pass' ELSE 'invalid' END AS outcome
FROM sw WHERE NOT is_like OR user_id = '' OR target_id = ''
UNION ALL
SELECT seq AS request_id, u AS user_id, CASE WHEN u = lo THEN hi ELSE lo END AS target_id,
       make_timestamp(t * 1000) AS received_at, outcome
FROM walk
"""

REMATCHED_PAIRS_SQL = _REQUEST_WALK + """
SELECT least(waiting, u) AS user_lo, greatest(waiting, u) AS user_hi,
       count(*) AS matches, min(t) AS first_match_ts, max(t) AS last_match_ts
FROM walk WHERE outcome = 'matched'
GROUP BY 1, 2 HAVING count(*) >= 2
"""

RECONCILE_MATCHES_SQL = _REQUEST_WALK + """
, edges AS (
  SELECT DISTINCT user_id AS src, target_id AS dst FROM sw
  WHERE is_like AND user_id <> '' AND target_id <> '' AND user_id <> target_id
), mutual AS (
  SELECT least(src, dst) AS user_lo, greatest(src, dst) AS user_hi
  FROM edges GROUP BY 1, 2 HAVING count(*) = 2
), m AS (
  SELECT least(waiting, u) AS user_lo, greatest(waiting, u) AS user_hi, count(*) AS matches
  FROM walk WHERE outcome = 'matched' GROUP BY 1, 2
)
SELECT mutual.user_lo, mutual.user_hi, coalesce(m.matches, 0) AS matches
FROM mutual LEFT JOIN m USING (user_lo, user_hi)
"""

PENDING_LIKES_SQL = _REQUEST_WALK + f"""
, last AS (
  SELECT lo, hi, arg_max(outcome, n) AS outcome, arg_max(waiting, n) AS waiting,
         arg_max(since, n) AS since
  FROM walk GROUP BY lo, hi
)
SELECT waiting AS user_id, CASE WHEN waiting = lo THEN hi ELSE lo END AS target_id,
       make_timestamp(since * 1000) AS since,
       make_timestamp((since + {TTL_MS}) * 1000) AS expires_at
FROM last
WHERE outcome <> 'matched'
  AND (SELECT epoch_ms(max(received_at)) FROM swipe_requests) < since + {TTL_MS}
"""

EXPIRED_LIKES_SQL = _REQUEST_WALK + f"""
, last AS (
  SELECT lo, hi, arg_max(outcome, n) AS outcome, arg_max(waiting, n) AS waiting,
         arg_max(since, n) AS since
  FROM walk GROUP BY lo, hi
), expiries AS (
  SELECT lo, hi, prev_since + {TTL_MS} AS expired_at FROM walk WHERE prev_since IS NOT NULL
  UNION ALL
  SELECT lo, hi, since + {TTL_MS} FROM last
  WHERE outcome <> 'matched'
    AND since + {TTL_MS} <= (SELECT epoch_ms(max(received_at)) FROM swipe_requests)
)
SELECT CAST(make_timestamp(expired_at * 1000) AS DATE) AS expiry_date,
       count(*) AS expired, count(*) FILTER (WHERE lo = hi) AS self_likes
FROM expiries GROUP BY 1
"""

_PARSED = """
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM match_log
), j AS (
  SELECT "partition", "offset", "timestamp" AS log_time,
         CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS v
  FROM rec WHERE value IS NOT NULL
), f AS (
  SELECT "partition", "offset", log_time,
         json_type(v) AS vt,
         json_type(v, '$.matchId') AS m_type, json_type(v, '$.userAId') AS a_type,
         json_type(v, '$.userBId') AS b_type, json_type(v, '$.timestamp') AS t_type,
         json_extract_string(v, '$.matchId') AS match_id,
         json_extract_string(v, '$.userAId') AS user_a_id,
         json_extract_string(v, '$.userBId') AS user_b_id,
         json_extract_string(v, '$.timestamp') AS ts_text
  FROM j WHERE v IS NOT NULL
), parsed AS (
  SELECT "partition", "offset", log_time, match_id, user_a_id, user_b_id,
         CAST(ts_text AS BIGINT) AS match_ts
  FROM f
  WHERE vt = 'OBJECT' AND m_type = 'VARCHAR' AND a_type = 'VARCHAR' AND b_type = 'VARCHAR'
    AND (t_type IN ('BIGINT', 'UBIGINT') OR (t_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+')))
)
"""

PARSE_MATCHES_SQL = _PARSED + "SELECT * FROM parsed"

DUPLICATE_MATCH_DELIVERIES_SQL = _PARSED + """
SELECT match_id, count(*) AS deliveries, min(log_time) AS first_log_time,
       max(log_time) AS last_log_time,
       count(DISTINCT (user_a_id, user_b_id, match_ts)) = 1 AS same_content
FROM parsed GROUP BY match_id HAVING count(*) >= 2
"""

TIMELINE_KEY_COLLISIONS_SQL = _PARSED + """
, items AS (
  SELECT 'USER#' || user_a_id AS pk, 'MATCH#' || match_ts AS sk, match_id, log_time, "partition", "offset" FROM parsed
  UNION ALL
  SELECT 'USER#' || user_b_id, 'MATCH#' || match_ts, match_id, log_time, "partition", "offset" FROM parsed
)
SELECT pk, sk, count(DISTINCT match_id) AS writes,
       arg_max(match_id, (log_time, "partition", "offset")) AS kept_match_id,
       count(DISTINCT match_id) - 1 AS lost
FROM items GROUP BY pk, sk HAVING count(DISTINCT match_id) >= 2
"""

MATCH_STATS_SQL = _PARSED + """
, b AS (SELECT floor(match_ts / 1000) * 1000 AS bucket_ms, count(*) AS c FROM parsed GROUP BY 1)
SELECT sum(c) AS total_matches, arg_max(c, bucket_ms) AS latest_rate, max(c) AS peak_rate,
       make_timestamp(CAST(arg_min(bucket_ms, (-c, bucket_ms)) AS BIGINT) * 1000) AS peak_bucket
FROM b
"""

ONE_SIDED_TIMELINES_SQL = """
SELECT substr(i.pk, 6) AS owner_id, i.sk, i.partner_id, i.match_id
FROM timeline_items i
WHERE starts_with(i.pk, 'USER#') AND i.partner_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM timeline_items m
                  WHERE m.pk = 'USER#' || i.partner_id AND m.sk = i.sk AND m.match_id = i.match_id)
"""

DEDUPE_SWIPE_LOG_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM swipe_log
"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT topic, "partition", "offset" FROM swipe_log
  UNION SELECT DISTINCT topic, "partition", "offset" FROM match_log
), l AS (
  SELECT topic, "partition", "offset",
         lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
  FROM o
)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

ORACLE_SQL = {
    "detect_matches": DETECT_MATCHES_SQL,
    "time_to_match": TIME_TO_MATCH_SQL,
    "swipe_outcomes": SWIPE_OUTCOMES_SQL,
    "rematched_pairs": REMATCHED_PAIRS_SQL,
    "reconcile_matches": RECONCILE_MATCHES_SQL,
    "pending_likes": PENDING_LIKES_SQL,
    "expired_likes": EXPIRED_LIKES_SQL,
    "parse_matches": PARSE_MATCHES_SQL,
    "duplicate_match_deliveries": DUPLICATE_MATCH_DELIVERIES_SQL,
    "timeline_key_collisions": TIMELINE_KEY_COLLISIONS_SQL,
    "match_stats": MATCH_STATS_SQL,
    "one_sided_timelines": ONE_SIDED_TIMELINES_SQL,
    "dedupe_swipe_log": DEDUPE_SWIPE_LOG_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
}
