"""Decoding, validation and normalisation of swipe log records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.functions.protobuf import decode_swipe_value, encode_swipe_message
from likewise.functions.time import utc_date
from likewise.schemas import SWIPE_TABLE_COLUMNS
from likewise.sources.logs import dedupe_log

OK = "ok"


def decode_swipes(log: DataFrame, on_error: str = "null") -> DataFrame:
    """Decode ``value`` into ``status, user_id, target_id, is_like, event_timestamp``.

    Every record keeps its row and its log columns.  ``status`` is ``null``,
    ``empty``, ``corrupt`` or ``ok``; the four fields are null unless ``ok``.
    With ``on_error="fail"`` a record that is not ``ok`` makes the job fail
    (``raise_error``), as a strict consumer would; an empty value is then a
    message with every field at its default.
    """
    decoded = log.withColumn("_m", decode_swipe_value(F.col("value")))
    cols = [c for c in log.columns]
    out = decoded.select(*cols, "_m.status", "_m.user_id", "_m.target_id",
                         "_m.is_like", "_m.event_timestamp")
    if on_error == "fail":
        empty = F.col("status") == "empty"
        out = out.select(
            *cols,
            F.when(empty, F.lit(OK)).otherwise(F.col("status")).alias("status"),
            F.when(empty, F.lit("")).otherwise(F.col("user_id")).alias("user_id"),
            F.when(empty, F.lit("")).otherwise(F.col("target_id")).alias("target_id"),
            F.when(empty, F.lit(False)).otherwise(F.col("is_like")).alias("is_like"),
            F.when(empty, F.lit(0).cast("long")).otherwise(F.col("event_timestamp"))
            .alias("event_timestamp"),
        )
        out = out.where(
            F.when(F.col("status") == OK, F.lit(True))
            .otherwise(F.raise_error(F.concat(F.lit("undecodable swipe at offset "),
                                              F.col("offset").cast("string"))))
        )
    return out


def distinct_swipes(log: DataFrame) -> DataFrame:
    """Each record of a streaming log once, decoded and without its key and value.

    Values are decoded before copies are looked for: done after it, both would
    keep a Python process for each task at the same time.
    """
    swipes = decode_swipes(log).drop("key", "value")
    # A null among whole numbers would make pandas round the others.
    time = F.col("event_timestamp")
    records = dedupe_log(swipes.withColumn("event_timestamp", F.coalesce(time, F.lit(0).cast("long"))))
    return records.withColumn("event_timestamp", F.when(F.col("status") == OK, time))


def quarantine_swipe_log(log: DataFrame) -> DataFrame:
    """Validate every distinct record of the swipe log.

    One row per distinct (topic, partition, offset) with its ``status``, the
    decoded fields (null unless ``ok``) and ``key_matches``: for ``ok`` rows,
    whether the record key equals the UTF-8 bytes of ``user_id`` (a null key
    never does); null otherwise.  ``value`` is kept for the quarantine folder.
    """
    decoded = decode_swipes(log.dropDuplicates(["topic", "partition", "offset"]))
    key_matches = F.when(
        F.col("status") == OK,
        F.coalesce(F.col("key") == F.encode(F.col("user_id"), "UTF-8"), F.lit(False)),
    )
    return decoded.select(
        "topic", "partition", "offset", "status", "user_id", "target_id",
        "is_like", "event_timestamp", key_matches.alias("key_matches"),
        "key", "value", "timestamp",
    )


def ok_swipes(log: DataFrame) -> DataFrame:
    """Decoded swipes of the distinct ``ok`` records, timed by record timestamp."""
    return (quarantine_swipe_log(log).where(F.col("status") == OK)
            .select("topic", "partition", "offset", "timestamp", "user_id",
                    "target_id", "is_like", "event_timestamp"))


def write_quarantine(checked: DataFrame, good_dir: str, bad_dir: str) -> None:
    """Write ``ok`` rows to ``good_dir`` and the others, with raw value, to ``bad_dir``."""
    (checked.where(F.col("status") == OK).drop("value", "key")
     .write.mode("overwrite").parquet(good_dir))
    (checked.where(F.col("status") != OK)
     .select("topic", "partition", "offset", "status", "timestamp", "key", "value")
     .write.mode("overwrite").parquet(bad_dir))


def normalize_swipes(decoded: DataFrame) -> DataFrame:
    """Name the clocks: client time ``event_timestamp``, record time ``ingest_time``.

    ``ingest_date`` is the UTC date of the record time.  The client time is
    kept as sent, never rescaled.  The place in the log stays.
    """
    return decoded.select(
        "topic", "partition", "offset",
        "user_id", "target_id", "is_like", "event_timestamp",
        F.col("timestamp").alias("ingest_time"),
        utc_date(F.col("timestamp")).alias("ingest_date"),
    )


def swipe_table_rows(log: DataFrame, users: DataFrame, kept: list[str] | None = None, *,
                     broadcast_rows: int | None = None) -> DataFrame:
    """Batch form of the ingest job: the swipe table's rows from a log.

    One row per distinct record; undecodable values keep their row with null
    fields; tier and region come from the member with exactly that id.  ``kept``
    names columns of the record to add.
    """
    from likewise.operators.enrich import enrich_swipes

    records = log.dropDuplicates(["topic", "partition", "offset"])
    rows = normalize_swipes(decode_swipes(records))
    return enrich_swipes(rows, users, broadcast_rows=broadcast_rows).select(*SWIPE_TABLE_COLUMNS, *(kept or []))


def encode_swipe_records(swipes: DataFrame) -> DataFrame:
    """Swipe log records: key = UTF-8 ``user_id`` as given, value = Protobuf message.

    Nothing is validated, trimmed or rescaled; other columns are kept.
    """
    return swipes.withColumn("key", F.encode(F.col("user_id"), "UTF-8")).withColumn(
        "value",
        encode_swipe_message(F.col("user_id"), F.col("target_id"), F.col("is_like"),
                             F.col("timestamp")),
    )
