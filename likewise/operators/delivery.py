"""Whether accepted swipes reached the swipe log, told from the front door's receipts.

The front door reports success before the log has confirmed the write, so an
accepted swipe can be lost or damaged.  A receipt that names its record is
compared with that record.  One that names none is looked for among the
records that no receipt names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.functions.ranking import numbered
from likewise.operators.decode import OK, decode_swipes
from likewise.sources.logs import RECORD_ID

DELIVERED, DAMAGED, MISSING, UNCONFIRMED = "delivered", "damaged", "missing", "unconfirmed"


def _message(timestamp: str) -> Column:
    """A swipe as its message has it, where an absent field and its default are the same."""
    defaults = {"user_id": "", "target_id": "", "is_like": False, timestamp: 0}
    return F.struct(*[F.coalesce(F.col(c), F.lit(d)).alias(c.removeprefix("event_")) for c, d in defaults.items()])


def _carried(records: DataFrame) -> DataFrame:
    """Adds ``carried``, the swipe that a record's ``value`` holds; null if it cannot be decoded."""
    decoded = decode_swipes(records)
    return decoded.select(*records.columns, F.when(F.col("status").isin(OK, "empty"), _message("event_timestamp")).alias("carried"))


def delivery_statuses(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """One row per ``request_id`` with its ``swipe`` and ``status``.

    ``receipts`` has the request's fields and the ``topic, partition, offset``
    that the log confirmed, or a null in them.  A request is ``delivered`` if its
    record carries exactly its swipe, ``damaged`` if the record holds something
    else and ``missing`` if the log lacks it.  Without a confirmed record it is
    ``delivered`` if a record that no receipt names carries it, else
    ``unconfirmed``.  Such a record serves one request; of equal requests the
    smallest ids come first.  Repeated receipts and records count once.

    Each record is decoded once: with its receipt if it has one, else in the search.
    """
    requests = receipts.dropDuplicates(["request_id"]).select("request_id", *RECORD_ID, _message("timestamp").alias("swipe"))
    records = log.dropDuplicates(RECORD_ID).select(*RECORD_ID, "value")
    has_place = F.col("topic").isNotNull() & F.col("partition").isNotNull() & F.col("offset").isNotNull()
    named, unnamed = requests.where(has_place), requests.where(~has_place).select("request_id", "swipe")

    found = _carried(named.join(records.withColumn("exists", F.lit(True)), RECORD_ID, "left"))
    confirmed = found.select("request_id", "swipe", F.when(F.col("exists").isNull(), MISSING)
                             .when(F.col("carried") == F.col("swipe"), DELIVERED).otherwise(DAMAGED).alias("status"))

    spare = _carried(records.join(named.select(*RECORD_ID), RECORD_ID, "left_anti")).select(F.col("carried").alias("swipe"))
    spare = spare.join(unnamed, "swipe", "left_semi").groupBy("swipe").agg(F.count("*").alias("records"))
    served = (numbered(unnamed.join(spare, "swipe"), [F.col("swipe"), F.col("request_id")], ["swipe"])
              .where(F.col("position") < F.col("records")).select("request_id", F.lit(DELIVERED).alias("served")))
    searched = unnamed.join(served, "request_id", "left").select(
        "request_id", "swipe", F.coalesce("served", F.lit(UNCONFIRMED)).alias("status"))
    return confirmed.unionByName(searched)
