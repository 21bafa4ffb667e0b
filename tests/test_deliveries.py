"""Repeated deliveries in streams: what is kept, and how little state it takes."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from likewise.plans import jobs
from likewise.session import run_dir
from likewise.sources import deliveries, logs


@given(st.lists(st.sets(st.integers(-5, 40), min_size=1), max_size=8))
def test_ranges_know_every_offset(batches):
    bounds, seen = np.zeros(0, np.int64), set()
    for batch in batches:
        offsets = np.array(sorted(batch), np.int64)
        fresh, bounds = deliveries.merge_offsets(bounds, offsets)
        assert set(offsets[fresh].tolist()) == batch - seen
        seen |= batch
        assert [k for a, b in bounds.reshape(-1, 2).tolist() for k in range(a, b)] == sorted(seen)
        assert len(bounds) == 2 * sum(k - 1 not in seen for k in seen)


def test_late_files_lose_nothing_and_repeats_are_dropped(spark, sf001):
    """The log comes in three parts, the newest first, and then once more."""
    base = run_dir(spark, "deliveries")
    log = jobs.swipe_log(spark, sf001)
    for part in (2, 1, 0, None):
        (log if part is None else log.where(F.col("offset") % 3 == part)).write.mode("append").parquet(f"{base}/log")
        stream = logs.dedupe_log(logs.read_log(spark, f"{base}/log", stream=True))
        (stream.writeStream.option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True)
         .format("parquet").option("path", f"{base}/kept").start().awaitTermination())
    kept = spark.read.parquet(f"{base}/kept")
    assert sorted(map(tuple, kept.collect()), key=repr) == sorted(map(tuple, log.dropDuplicates(logs.RECORD_ID).collect()), key=repr)
    state = spark.read.format("statestore").load(f"{base}/checkpoint")
    groups = log.groupBy("topic", "partition", F.floor(F.col("offset") / deliveries.BLOCK_OFFSETS)).count().count()
    gaps = jobs.offset_gaps(spark, sf001).count()
    assert state.count() == groups
    value = state.select("value.*").collect()[0]
    assert value is not None and gaps < log.count() / 10
