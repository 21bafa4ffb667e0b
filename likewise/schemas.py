"""Declared schemas of the logs and tables the jobs read and write."""

from pyspark.sql import types as T

# Records of a log topic (the Kafka record layout).
LOG_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Front-door request journal.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("is_like", T.BooleanType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# Requests with the log record that confirmed each, if any.
RECEIPT_SCHEMA = T.StructType(REQUEST_SCHEMA.fields + LOG_SCHEMA.fields[2:5])

# Member dimension.
MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("signup_time", T.TimestampType()),
    ]
)

# Enriched swipe table, partitioned by (ingest_date, region).
SWIPE_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("is_like", T.BooleanType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
        T.StructField("subscription_tier", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)
SWIPE_TABLE_COLUMNS = [f.name for f in SWIPE_TABLE_SCHEMA.fields]
SWIPE_TABLE_PARTITIONS = ["ingest_date", "region"]

# A detected match.
MATCH_SCHEMA = T.StructType(
    [
        T.StructField("match_id", T.StringType()),
        T.StructField("user_a_id", T.StringType()),
        T.StructField("user_b_id", T.StringType()),
        T.StructField("match_ts", T.LongType()),
    ]
)

# Per-member match timeline store, unique on (pk, sk).
TIMELINE_SCHEMA = T.StructType(
    [
        T.StructField("pk", T.StringType()),
        T.StructField("sk", T.StringType()),
        T.StructField("partner_id", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("match_ts", T.LongType()),
    ]
)

# Decoded swipe message fields.
SWIPE_FIELDS = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("target_id", T.StringType()),
        T.StructField("is_like", T.BooleanType()),
        T.StructField("event_timestamp", T.LongType()),
    ]
)
