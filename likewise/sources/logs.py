"""Swipe and match logs: read, write, de-duplicate and audit offsets.

A *log* is a DataFrame with the record columns of a Kafka topic
(``key, value, topic, partition, offset, timestamp``).  On a cluster the
transport is Kafka (``fmt="kafka"``); a folder of Parquet files with the same
columns stands in for it anywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likewise.schemas import LOG_SCHEMA
from likewise.sources import files
from likewise.sources.deliveries import first_deliveries

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]
RECORD_ID = ["topic", "partition", "offset"]


def read_log(spark: SparkSession, src: str, *, stream: bool = False,
             fmt: str = "parquet", starting: str = "earliest",
             fail_on_data_loss: bool = False,
             max_per_trigger: int | None = None,
             options: dict[str, str] | None = None, start_dir: str | None = None) -> DataFrame:
    """Read a log as a batch or streaming DataFrame with the declared record schema.

    ``src`` is a Parquet folder or file, or for ``fmt="kafka"`` the topic name
    (broker settings go in ``options``).  ``starting`` is ``earliest`` or
    ``latest``: a stream over a folder then skips the records that are there at its
    first start.  Where each partition began is kept in ``start_dir``, beside the
    stream's checkpoint, so that a restart skips nothing more.
    ``fail_on_data_loss=False`` goes on past offsets lost to retention.  ``max_per_trigger`` caps records (Kafka) or files (Parquet)
    per micro-batch.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("subscribe", src)
        opts.setdefault("startingOffsets", starting)
        opts.setdefault("failOnDataLoss", str(fail_on_data_loss).lower())
        if max_per_trigger and stream:
            opts.setdefault("maxOffsetsPerTrigger", str(max_per_trigger))
        reader = spark.readStream if stream else spark.read
        return reader.format("kafka").options(**opts).load().select(*LOG_COLUMNS)
    if stream and starting == "latest":
        if not start_dir:
            raise ValueError("a folder's stream that starts at the latest records needs start_dir")
        if not files.list_names(spark, start_dir):
            (read_log(spark, src, fmt=fmt, options=options).groupBy("topic", "partition")
             .agg(F.max("offset").alias("last")).coalesce(1).write.format("parquet").save(start_dir))
        begun = spark.read.schema("topic string, partition int, last long").parquet(start_dir)
        log = read_log(spark, src, stream=True, fmt=fmt, max_per_trigger=max_per_trigger, options=options)
        # One row per partition of the log.
        return (log.join(F.broadcast(begun), ["topic", "partition"], "left")
                .where(F.col("last").isNull() | (F.col("offset") > F.col("last"))).select(*LOG_COLUMNS))
    if stream:
        if max_per_trigger:
            opts.setdefault("maxFilesPerTrigger", str(max_per_trigger))
        if files.is_file(spark, src):
            # A file stream watches a folder; a single log file is picked by name.
            src, _, name = src.rpartition("/")
            opts.setdefault("pathGlobFilter", name)
        return (spark.readStream.schema(LOG_SCHEMA).options(**opts)
                .format(fmt).load(src).select(*LOG_COLUMNS))
    return spark.read.schema(LOG_SCHEMA).options(**opts).format(fmt).load(src).select(*LOG_COLUMNS)


def dedupe_log(log: DataFrame) -> DataFrame:
    """Keep one copy of each record, identified by (topic, partition, offset).

    Copies of a record are identical, so which one survives does not matter.
    In batch this is one shuffle on the record id with map-side partial
    de-duplication.  A stream keeps ranges of the offsets seen in its state, without a
    time limit: a log read unevenly, or a partition that lags by days, loses nothing.
    """
    return first_deliveries(log) if log.isStreaming else log.dropDuplicates(RECORD_ID)


def write_log(records: DataFrame, dst: str, *, fmt: str = "parquet",
              topic: str | None = None, options: dict[str, str] | None = None,
              mode: str = "append") -> None:
    """Publish records in one batch to a topic or a log folder.

    A topic needs ``key`` and ``value`` and numbers the records itself.  A log
    folder needs all record columns; ``partition`` and ``offset`` together must
    tell the records apart.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("topic", topic or dst)
        records.select("key", "value").write.format("kafka").options(**opts).save()
        return
    records.select(*LOG_COLUMNS).write.mode(mode).format(fmt).options(**opts).save(dst)


def log_partition(key: str, partitions: int = 8):
    """Partition of a record by its key, so that a key's records stay in order."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition")


def offset_gaps(log: DataFrame, *, block_size: int = 1 << 20) -> DataFrame:
    """Maximal runs of offsets missing between each partition's first and last offset.

    A single topic partition can hold a large share of all records, so the
    offsets are cut into blocks of ``block_size`` consecutive offsets.  Gaps
    inside a block come from comparing each present offset with the previous
    one in its block (a window per block, so no task sees more than one
    block).  Gaps that cross a block boundary come from the blocks' first and
    last offsets, a summary with one row per non-empty block.
    """
    keyed = (log.select("topic", "partition", "offset")
             .withColumn("block", F.floor(F.col("offset") / F.lit(block_size)))
             .distinct())
    inner_w = Window.partitionBy("topic", "partition", "block").orderBy("offset")
    inner = keyed.select(
        "topic", "partition",
        F.lag("offset").over(inner_w).alias("prev"),
        F.col("offset").alias("next"),
    )
    blocks = keyed.groupBy("topic", "partition", "block").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"))
    outer_w = Window.partitionBy("topic", "partition").orderBy("block")
    across = blocks.select(
        "topic", "partition",
        F.lag("last").over(outer_w).alias("prev"),
        F.col("first").alias("next"),
    )
    return (
        inner.unionByName(across)
        .where(F.col("next") - F.col("prev") > 1)
        .select(
            "topic",
            "partition",
            (F.col("prev") + 1).alias("first_missing"),
            (F.col("next") - 1).alias("last_missing"),
            (F.col("next") - F.col("prev") - 1).alias("missing"),
        )
    )
