"""likewise: Spark jobs for two-sided swipe data.

Members like or pass on each other; a like returned within 15 days is a
match.  The package turns raw swipe and match logs into an enriched,
partitioned swipe table, detects matches in batch and in Structured
Streaming with per-pair state, keeps per-member match timelines, and
computes trends, live match rates and like-graph patterns.

Layout:

* ``sources``   -- log and table readers/writers (Parquet log folders or Kafka).
* ``functions`` -- column expressions and the Protobuf swipe codec.
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``streaming`` -- checkpointed streaming pipelines.
* ``plans``     -- ready-made jobs that read a data folder and return a result.
"""

from likewise.schemas import (
    LOG_SCHEMA,
    MATCH_SCHEMA,
    SWIPE_TABLE_SCHEMA,
    TIMELINE_SCHEMA,
)

__all__ = ["LOG_SCHEMA", "MATCH_SCHEMA", "SWIPE_TABLE_SCHEMA", "TIMELINE_SCHEMA"]
