"""Accepted swipes against the swipe log, by brute force and on small rows."""

from __future__ import annotations
from datetime import datetime

import pytest
from likewise.operators.decode import encode_swipe_records
from likewise.operators.delivery import delivery_statuses
from likewise.schemas import LOG_SCHEMA, RECEIPT_SCHEMA


def test_spare_records_serve_one_request_each(spark):
    """Made up: three equal requests without a confirmed record, two records that carry them."""
    now, swipe = datetime(2026, 3, 2), ("a", "b", True, 7)
    places = {5: (None, 0, 1), 3: (None, None, None), 4: ("swipes", 0, None), 6: ("swipes", 0, 1), 7: ("swipes", 0, 9),
              8: ("swipes", 0, 4)}
    receipts = [(i, now, *swipe, *place) for i, place in places.items()]
    receipts += [(9, now, "", "", False, 0, None, None, None), (10, now, "", "", False, 0, "swipes", 0, 6)]
    value = encode_swipe_records(spark.createDataFrame([swipe], "user_id string, target_id string, is_like boolean, timestamp long")
                                 ).first().value
    values = {1: value, 2: value, 3: value, 4: value[:2], 5: b"", 6: None}
    log = spark.createDataFrame([(None, v, "swipes", 0, o, now) for o, v in values.items()] * 2, LOG_SCHEMA)
    found = delivery_statuses(spark.createDataFrame(receipts * 2, RECEIPT_SCHEMA), log).collect()
    assert sorted((r.request_id, r.status) for r in found) == [
        (3, "delivered"), (4, "delivered"), (5, "unconfirmed"), (6, "delivered"), (7, "missing"), (8, "damaged"),
        (9, "delivered"), (10, "damaged")]
    assert delivery_statuses(spark.createDataFrame([], RECEIPT_SCHEMA), log).count() == 0
