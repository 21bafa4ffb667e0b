"""Tables: request journal, member dimension, swipe table and timeline store.

The swipe table is a catalog table of Parquet files, partitioned by ingest day
and region.  Appends go through the catalog.  A rewrite of the whole table
fills a new folder and then points the table to it, so a reader sees the old
files or the new ones, never a mix.  Changes to a few partitions overwrite just
those.  The timeline store is a Parquet folder partitioned by a hash of the owner.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from likewise.schemas import (
    MEMBER_SCHEMA,
    REQUEST_SCHEMA,
    SWIPE_TABLE_COLUMNS,
    SWIPE_TABLE_SCHEMA,
    TIMELINE_SCHEMA,
)
from likewise.session import shared_dir
from likewise.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_requests(spark: SparkSession, src: str) -> DataFrame:
    """The front-door swipe request journal with its declared schema."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(src)


def load_user_dim(spark: SparkSession, src: str) -> DataFrame:
    """Member dimension: ``user_id, subscription_tier, region`` (text exact)."""
    return (spark.read.schema(MEMBER_SCHEMA).parquet(src)
            .select("user_id", "subscription_tier", "region"))


# --------------------------------------------------------------------------
# Swipe table
# --------------------------------------------------------------------------

#: The folder of a region: Spark writes an empty and a null partition value alike, so regions are marked.
REGION_FOLDER = "region_folder"
STORED_PARTITIONS = ["ingest_date", REGION_FOLDER]
#: Which log record a row came from; ``ingest`` names the stream that brought it.
RECORD = ["ingest", "topic", "partition", "offset"]
LIVE = "live"
_STORED_SCHEMA = StructType([
    *[f for f in SWIPE_TABLE_SCHEMA.fields if f.name not in STORED_PARTITIONS],
    StructField("ingest", StringType()), StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), SWIPE_TABLE_SCHEMA["ingest_date"], StructField(REGION_FOLDER, StringType())])
STORED_COLUMNS = [f.name for f in _STORED_SCHEMA.fields]
TARGET_FILE_BYTES = 128 << 20
FILE_ROWS = 2_000_000


def region_folder(region: Column) -> Column:
    return F.when(region.isNull(), "none").otherwise(F.concat(F.lit("is_"), region))


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that the table points to now."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def create_swipe_table(spark: SparkSession, table: str, folder: str | None = None) -> None:
    """Creates the swipe table in the catalog if it is absent; existing data is never dropped.

    Its files go below ``folder``, by default in the shared folder.  Partitions are
    found by listing, not kept in a metastore, so that a switch of folders is one step.
    """
    if spark.catalog.tableExists(table):
        return
    folder = folder or f"{shared_dir(spark)}/likewise/tables/{table}"
    tracked = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(tracked)
    spark.conf.set(tracked, "false")
    try:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _STORED_SCHEMA.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(STORED_PARTITIONS)}) LOCATION '{_new_folder(folder, 0)}'")
    finally:
        spark.conf.set(tracked, before)


def _new_folder(parent: str, resets: int) -> str:
    return f"{parent.rstrip('/')}/{resets}-{uuid.uuid4().hex[:12]}"


def resets(spark: SparkSession, table: str) -> int:
    """How often the table was reset; its folder's name begins with that number."""
    return int(table_folder(spark, table).rpartition("/")[2].partition("-")[0])


def all_versions(spark: SparkSession, table: str) -> list[str]:
    """All folders that the table has ever pointed to, the present one last."""
    current = table_folder(spark, table)
    parent, _, name = current.rpartition("/")
    return [f"{parent}/{n}" for n in files.list_names(spark, parent) if n != name] + [current]


def _point_to(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def reset_swipe_table(spark: SparkSession, table: str) -> None:
    """Starts the swipe table afresh, without rows.

    Stop the ingest first.  Its progress belongs to the table's number of resets,
    so its next start reads the log from the beginning.  Removing the old files is
    left to the store's retention rules.
    """
    _point_to(spark, table, _new_folder(table_folder(spark, table).rpartition("/")[0], resets(spark, table) + 1))


def stored_swipes(spark: SparkSession, table: str, folder: str | None = None) -> DataFrame:
    """Rows of the swipe table, or of one of its folders, with their log records and region folders."""
    if folder is None:
        spark.catalog.refreshTable(table)  # a stream may have appended from a session of its own
        rows = spark.table(table)
    else:
        rows = spark.read.schema(_STORED_SCHEMA).parquet(folder)
    return rows.where(F.col("offset").isNotNull())


def read_swipe_table(spark: SparkSession, table: str) -> DataFrame:
    """All rows of the swipe table."""
    return stored_swipes(spark, table).select(*SWIPE_TABLE_COLUMNS)


def scan_swipe_table(spark: SparkSession, table: str, *, from_date=None, to_date=None,
                     regions: list | None = None) -> DataFrame:
    """Read the swipe table, keeping only the partitions that can match.

    The filters are on the partition columns, so Spark reads only the matching
    folders.  ``regions`` may hold ``None`` to select rows with a null region; an
    empty region is one of its own.
    """
    df = stored_swipes(spark, table)
    if from_date is not None:
        df = df.where(F.col("ingest_date") >= F.lit(from_date).cast("date"))
    if to_date is not None:
        df = df.where(F.col("ingest_date") <= F.lit(to_date).cast("date"))
    if regions is not None:
        df = df.where(F.col(REGION_FOLDER).isin(["none" if r is None else f"is_{r}" for r in regions]))
    return df.select(*SWIPE_TABLE_COLUMNS)


def with_region_folder(rows: DataFrame) -> DataFrame:
    """Rows with the table's columns and log records, as the table stores them."""
    return rows.withColumn(REGION_FOLDER, region_folder(F.col("region"))).select(*STORED_COLUMNS)


def gathered(rows: DataFrame, file_rows: int = FILE_ROWS) -> DataFrame:
    """Stored rows dealt out so that a partition is written as one file, or as one per ``file_rows`` rows.

    Only partitions with more rows than that are listed, at most one entry for
    each day and region.  This doesn't rely on adaptive execution, which Spark
    turns off in streams with state.
    """
    large = rows.groupBy(*STORED_PARTITIONS).count().where(F.col("count") > file_rows).collect()
    part = F.lit(0)
    if large:
        files_of = F.create_map(*[F.lit(v) for r in large for v in (f"{r[0]}/{r[1]}", -(-r["count"] // file_rows))])
        name = F.concat_ws("/", *[F.col(c).cast("string") for c in STORED_PARTITIONS])
        part = F.pmod(F.xxhash64(*RECORD), F.coalesce(F.try_element_at(files_of, name), F.lit(1)))
    return rows.repartition(*STORED_PARTITIONS, part)


def append_swipe_rows(spark: SparkSession, table: str, rows: DataFrame, *, may_repeat: bool = False) -> None:
    """Appends rows with their log records to the swipe table.

    ``may_repeat`` leaves out rows whose log record is in the table, as for a
    micro-batch that comes again after a failure.  Only the days of the new rows
    are searched.
    """
    rows = with_region_folder(rows).persist()
    try:
        added = rows
        if may_repeat:
            days = [r[0] for r in rows.select("ingest_date").distinct().collect()]
            present = stored_swipes(spark, table).where(F.col("ingest_date").isin(days)).select(*RECORD)
            added = rows.join(present, RECORD, "left_anti").select(*STORED_COLUMNS)
        gathered(added).write.insertInto(table)
    finally:
        rows.unpersist()


def replace_table(spark: SparkSession, table: str, rewrite, **options: str) -> None:
    """Writes ``rewrite`` of all stored rows to a new folder and switches the table to it.

    Run it while no ingest is appending; if files were added meanwhile, it raises
    RuntimeError and the table stays as it is.
    """
    before = stored_swipes(spark, table)
    names = set(before.inputFiles())
    folder = _new_folder(table_folder(spark, table).rpartition("/")[0], resets(spark, table))
    rewrite(before).select(*STORED_COLUMNS).write.options(**options).partitionBy(*STORED_PARTITIONS).parquet(folder)
    if set(stored_swipes(spark, table).inputFiles()) != names:
        raise RuntimeError(f"{table} was appended to during its rewrite; stop the ingest and try again")
    _point_to(spark, table, folder)


def overwrite_partitions(folder: str, rows: DataFrame, touched: DataFrame, columns: list[str]) -> None:
    """Replaces the partitions ``touched`` of a Parquet folder by ``rows``; all others stay.

    Spark writes all new files first and then swaps partition by partition.  A
    partition that it gets no row for would keep its old files, so each one also
    gets a row of nulls, which readers skip.
    """
    marks = touched.select(*columns).distinct().select(
        *[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    (rows.unionByName(marks).repartition(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*columns).parquet(folder))


# --------------------------------------------------------------------------
# Timeline store
# --------------------------------------------------------------------------

#: Items with the log position of their write; items older than the log have none.
_PUT_SCHEMA = StructType([*TIMELINE_SCHEMA.fields, StructField("log_time", TimestampType()),
                          StructField("partition", IntegerType()), StructField("offset", LongType())])
_PUT_COLUMNS = [f.name for f in _PUT_SCHEMA.fields]
_STORE_SCHEMA = StructType([*_PUT_SCHEMA.fields, StructField("bucket", IntegerType())])
TIMELINE_BUCKETS = 64


def _last_puts(puts: DataFrame) -> DataFrame:
    """The last write to each key in log order."""
    last = F.max_by(F.struct(*_PUT_COLUMNS), F.struct("log_time", "partition", "offset"))
    only = F.first(F.struct(*_PUT_COLUMNS))  # ``max_by`` gives null where no write has a log position
    return puts.groupBy("pk", "sk").agg(F.coalesce(last, only).alias("_put")).select("_put.*")


def _bucket_of(pk: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(pk), F.lit(buckets)).cast("int")


def stored_timeline(spark: SparkSession, store: str) -> DataFrame:
    """Items of a timeline store with the log positions of their writes and their buckets."""
    if not files.list_names(spark, store):
        return spark.createDataFrame([], _STORE_SCHEMA)
    return spark.read.schema(_STORE_SCHEMA).parquet(store).where(F.col("pk").isNotNull())


def put_timeline_items(spark: SparkSession, store: str, items: DataFrame, *, replace: bool = False,
                       buckets: int = TIMELINE_BUCKETS) -> None:
    """Writes items into the store; the last write to each key in log order stays.

    Only the buckets of the written owners are rewritten.  Items may lack
    ``log_time, partition, offset``: then any write with a log position wins over
    them.  Putting the same items again changes nothing.  ``replace`` swaps the
    whole store.  A store keeps the number of ``buckets`` it was created with.
    """
    for field in _PUT_SCHEMA.fields:
        if field.name not in items.columns:
            items = items.withColumn(field.name, F.lit(None).cast(field.dataType))
    items = items.select(*_PUT_COLUMNS)
    bucket = _bucket_of(F.col("pk"), buckets).alias("bucket")
    if replace:
        (_last_puts(items).select(*_PUT_COLUMNS, bucket).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(store))
        return
    touched = [r[0] for r in items.select(bucket).distinct().collect()]
    if not touched:
        return
    kept = stored_timeline(spark, store).where(F.col("bucket").isin(touched)).select(*_PUT_COLUMNS)
    merged = _last_puts(kept.unionAll(items)).select(*_PUT_COLUMNS, bucket)
    overwrite_partitions(store, merged, spark.createDataFrame([(b,) for b in touched], "bucket int"), ["bucket"])


def read_timeline(spark: SparkSession, store: str, owner: str | None = None,
                  buckets: int = TIMELINE_BUCKETS) -> DataFrame:
    """Current items of a timeline store (empty if there is none yet), or those of one owner's ``pk`` alone.

    One owner's items lie in one bucket, and only that is read.
    """
    items = stored_timeline(spark, store)
    if owner is not None:
        number = spark.range(1).select(_bucket_of(F.lit(owner), buckets)).first()[0]
        items = items.where((F.col("bucket") == number) & (F.col("pk") == owner))
    return items.select(*[f.name for f in TIMELINE_SCHEMA.fields])


def erase_timeline_members(spark: SparkSession, store: str, members: DataFrame) -> None:
    """Erases all items that belong to or name the members in ``user_id``; only their buckets are rewritten."""
    ids = members.select(F.col("user_id").alias("_id"), F.concat(F.lit("USER#"), "user_id").alias("_pk")).distinct()
    items = stored_timeline(spark, store)
    own = items.join(ids, F.col("_pk") == F.col("pk"), "left_semi")
    partners = items.join(ids, F.col("_id") == F.col("partner_id"), "left_semi")
    touched = own.unionAll(partners).select("bucket").distinct().checkpoint()
    if touched.isEmpty():
        return
    kept = items.join(touched, "bucket", "left_semi")
    for same in (F.col("_pk") == F.col("pk"), F.col("_id") == F.col("partner_id")):
        kept = kept.join(ids, same, "left_anti")
    overwrite_partitions(store, kept.select(*_PUT_COLUMNS, "bucket"), touched, ["bucket"])
