"""Streaming ingest: swipe log -> decoded, enriched, partitioned swipe table.

One checkpointed streaming query reads the log from its earliest retained
offset (going on past lost offsets), drops repeated deliveries of a record,
decodes the Protobuf value (an undecodable value keeps its row with null
fields), names the two clocks, joins the member dimension and appends each
micro-batch to the swipe table.

Exactly once: a micro-batch can come again only right after a start, when the
stream failed between writing it and noting that in its checkpoint.  Rows keep
their place in the log, so those of the first batch that are in the table are
left out, also after a rewrite of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from likewise.operators.decode import distinct_swipes, normalize_swipes
from likewise.operators.enrich import enrich_swipes
from likewise.schemas import SWIPE_TABLE_COLUMNS
from likewise.sources import logs as log_io
from likewise.sources import tables


def enriched_swipe_stream(spark: SparkSession, src: str, users: DataFrame, *,
                          fmt: str = "parquet", max_per_trigger: int | None = None,
                          options: dict[str, str] | None = None) -> DataFrame:
    """The streaming DataFrame of swipe-table rows read from a log."""
    log = log_io.read_log(spark, src, stream=True, fmt=fmt, starting="earliest",
                          fail_on_data_loss=False, max_per_trigger=max_per_trigger,
                          options=options)
    rows = normalize_swipes(distinct_swipes(log))
    return enrich_swipes(rows, users).select(*SWIPE_TABLE_COLUMNS, "topic", "partition", "offset")


def run_ingest_pipeline(spark: SparkSession, src: str, users: DataFrame, table: str,
                        checkpoint: str, *, trigger: str | None = "5 seconds",
                        available_now: bool = False, fmt: str = "parquet",
                        max_per_trigger: int | None = None,
                        options: dict[str, str] | None = None, reset: bool = False,
                        ingest: str = tables.LIVE) -> StreamingQuery:
    """Start the ingest query; returns the running :class:`StreamingQuery`.

    ``trigger`` is the processing-time interval; ``available_now=True``
    processes everything present and stops.  ``reset=True`` empties the table
    and reads the log from its start again, as after a mistake in the dimension.
    Logs that are ingested into one table need different names in ``ingest``.
    """
    tables.create_swipe_table(spark, table)
    if reset:
        tables.reset_swipe_table(spark, table)
    # Progress goes with the table's content: after a reset, it begins anew.
    checkpoint = f"{checkpoint.rstrip('/')}/{tables.resets(spark, table)}"
    rows = enriched_swipe_stream(spark, src, users, fmt=fmt,
                                 max_per_trigger=max_per_trigger, options=options)
    started = []

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        tables.append_swipe_rows(batch.sparkSession, table, batch.withColumn("ingest", F.lit(ingest)), may_repeat=not started)
        started.append(batch_id)

    writer = rows.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
