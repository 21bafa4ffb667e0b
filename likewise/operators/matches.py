"""Match log records: parsing, publishing, notifications and delivery audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likewise.functions.time import utc_clock_text

PARSED_COLUMNS = ["partition", "offset", "log_time", "match_id", "user_a_id",
                  "user_b_id", "match_ts"]


def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _string_field(v: Column, path: str) -> Column:
    """The field's text when it is present as a JSON string, else null."""
    return F.when(_json_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def _integer_field(v: Column, path: str) -> Column:
    """A JSON integer, or a JSON string holding a decimal integer, else null."""
    kind = _json_type(v, path)
    text = F.try_variant_get(v, path, "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(v, path, "bigint"))
            .when((kind == "STRING") & text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint")))


def decode_match_values(log: DataFrame) -> DataFrame:
    """Every distinct record with its parsed fields (null when not valid).

    Adds ``match_id, user_a_id, user_b_id, match_ts``, ``valid`` and ``reason`` (null if valid).  The
    value must be a UTF-8 JSON object whose ids are non-null strings and
    whose timestamp is a JSON integer or a string holding a decimal integer;
    extra fields and field order do not matter.
    """
    records = log.dropDuplicates(["topic", "partition", "offset"])
    text = F.col("value").cast("string")
    # The parser stops after one object; inside an array, any further text is an error or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.rtrim(text).endswith("}") & F.try_variant_get(listed, "$[1]", "variant").isNull()
    v = F.when(listed.isNotNull() & alone & F.is_valid_utf8(text), F.try_parse_json(text))
    parsed = records.withColumn("_v", v).select(
        *records.columns,
        _string_field(F.col("_v"), "$.matchId").alias("match_id"),
        _string_field(F.col("_v"), "$.userAId").alias("user_a_id"),
        _string_field(F.col("_v"), "$.userBId").alias("user_b_id"),
        _integer_field(F.col("_v"), "$.timestamp").alias("match_ts"),
        F.schema_of_variant(F.col("_v")).startswith("OBJECT").alias("_obj"),
        F.exists(F.array(*[_json_type(F.col("_v"), f"$.{name}") for name in
                           ("matchId", "userAId", "userBId", "timestamp")]),
                 lambda kind: F.coalesce(kind, F.lit("VOID")) == "VOID").alias("_missing"),
    )
    valid = (F.coalesce(F.col("_obj"), F.lit(False))
             & F.col("match_id").isNotNull() & F.col("user_a_id").isNotNull()
             & F.col("user_b_id").isNotNull() & F.col("match_ts").isNotNull())
    reason = (F.when(F.col("value").isNull(), "null")
              .when(~F.coalesce(F.col("_obj"), F.lit(False)), "not_json")
              .when(F.col("_missing"), "missing").when(~valid, "invalid"))
    return parsed.withColumn("reason", reason).withColumn("valid", valid).drop("_obj", "_missing")


def parse_matches(log: DataFrame) -> DataFrame:
    """Typed matches from the match log, one row per valid distinct record.

    A match redelivered at another offset gives another row.
    """
    return (decode_match_values(log).where("valid")
            .select("partition", "offset", F.col("timestamp").alias("log_time"),
                    "match_id", "user_a_id", "user_b_id", "match_ts"))


def skipped_matches(log: DataFrame) -> DataFrame:
    """Records that :func:`parse_matches` skips, with their raw value and the reason.

    A reason is ``null``, ``not_json`` (not exactly one JSON object), ``missing``
    (a field is absent or null) or ``invalid`` (a field has the wrong type).
    """
    return (decode_match_values(log).where(~F.col("valid"))
            .select("topic", "partition", "offset", F.col("timestamp").alias("log_time"), "value", "reason"))


def match_records(matches: DataFrame) -> DataFrame:
    """Match log records: key = UTF-8 match id, value = JSON with the four fields.

    The JSON object holds ``matchId``, ``userAId``, ``userBId`` (strings) and
    ``timestamp`` (an integer), so parsing it gives the columns back.
    """
    payload = F.to_json(F.struct(
        F.col("match_id").alias("matchId"),
        F.col("user_a_id").alias("userAId"),
        F.col("user_b_id").alias("userBId"),
        F.col("match_ts").alias("timestamp"),
    ))
    return matches.withColumn("key", F.encode(F.col("match_id"), "UTF-8")).withColumn(
        "value", F.encode(payload, "UTF-8"))


def match_feed(parsed: DataFrame) -> DataFrame:
    """Notification per consumed match, with a JSON payload and a UTC clock time."""
    feed = parsed.select(
        "partition", "offset",
        F.col("user_a_id").alias("userA"),
        F.col("user_b_id").alias("userB"),
        F.col("match_id").alias("matchId"),
        F.col("match_ts").alias("timestamp"),
    )
    return feed.withColumn(
        "payload", F.to_json(F.struct("userA", "userB", "matchId", "timestamp"))
    ).withColumn("display_time", utc_clock_text(F.col("timestamp")))


def duplicate_match_deliveries(parsed: DataFrame) -> DataFrame:
    """Matches delivered two or more times: how often, how late, whether copies agree."""
    content = F.struct("user_a_id", "user_b_id", "match_ts")
    return (parsed.groupBy("match_id")
            .agg(F.count("*").alias("deliveries"),
                 F.min("log_time").alias("first_log_time"),
                 F.max("log_time").alias("last_log_time"),
                 F.min(content).alias("_lo"), F.max(content).alias("_hi"))
            .where(F.col("deliveries") >= 2)
            .select("match_id", "deliveries", "first_log_time", "last_log_time",
                    (F.col("_lo") == F.col("_hi")).alias("same_content")))


def first_deliveries(parsed: DataFrame) -> DataFrame:
    """One row per match id: its first delivery in (log_time, partition, offset) order."""
    first = F.min_by(F.struct(*PARSED_COLUMNS),
                     F.struct("log_time", "partition", "offset"))
    return parsed.groupBy("match_id").agg(first.alias("_r")).select("_r.*")


def region_pair_matches(parsed: DataFrame, users: DataFrame) -> DataFrame:
    """Matches by the regions of both members; ordered pairs kept apart."""
    from likewise.operators.enrich import dimension_side

    matches = first_deliveries(parsed)
    dim = dimension_side(users.select("user_id", "region"), None)
    a = dim.select(F.col("user_id").alias("_a"), F.col("region").alias("region_a"))
    b = dim.select(F.col("user_id").alias("_b"), F.col("region").alias("region_b"))
    return (matches.join(a, matches["user_a_id"] == a["_a"], "left")
            .join(b, matches["user_b_id"] == b["_b"], "left")
            .groupBy("region_a", "region_b").agg(F.count("*").alias("matches")))


def recent_matches(parsed: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest matches, newest first, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k: each task keeps its ``n``
    best rows and only those reach the final merge.
    """
    ordered = [F.desc("match_ts"), F.desc("log_time"), F.desc("partition"), F.desc("offset")]
    top = parsed.orderBy(*ordered).limit(n)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).alias("rank"), "match_id", "user_a_id",
                      "user_b_id", "match_ts", "partition", "offset")
