"""Repeated deliveries in a stream, told apart with little state.

A log numbers the records of a partition one after the other, so the offsets
that a stream has seen are a few long ranges, however many records they are.
The state keeps these ranges for each block of offsets: one pair of numbers
for a block without gaps, and more only where records were lost or are late.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_OFFSETS = 1 << 13
_STATE = "bounds array<bigint>"


def merge_offsets(bounds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Adds sorted distinct offsets to ranges; returns which were new, and the new ranges.

    ``bounds`` holds the first offset of each range and the one behind its last, in order.
    """
    fresh = np.searchsorted(bounds, offsets, "right") % 2 == 0
    new = offsets[fresh]
    # An edge that is both an end and a beginning joins two ranges and goes.
    edges, count = np.unique(np.concatenate((bounds, new, new + 1)), return_counts=True)
    return fresh, edges[count == 1]


def _keep_new(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bounds = np.array(state.get[0] if state.exists else [], np.int64)
    for frame in frames:
        offsets, first = np.unique(frame["offset"].to_numpy(np.int64), return_index=True)
        fresh, bounds = merge_offsets(bounds, offsets)
        if fresh.any():
            yield frame.iloc[np.sort(first[fresh])]
    state.update((bounds.tolist(),))


def first_deliveries(log: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The first delivery of each record of a streaming log, by topic, partition and offset.

    None is dropped as late, so a log read unevenly loses nothing.
    """
    blocks = log.withColumn("block", F.floor(F.col("offset") / block_offsets))
    kept = blocks.groupBy("topic", "partition", "block").applyInPandasWithState(
        _keep_new, blocks.schema, _STATE, "append", GroupStateTimeout.NoTimeout)
    # Dropping the block here, not in the function, also gives the rows the layout that later Python functions need.
    return kept.select(*log.columns)
