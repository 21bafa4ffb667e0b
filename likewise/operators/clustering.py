"""Swipe table rewrites: clustering, compaction, backfill, late profiles and erasure.

Clustering and compaction write the whole table anew and switch to it at once.
The others overwrite only the partitions that change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likewise.operators.decode import swipe_table_rows
from likewise.schemas import SWIPE_TABLE_COLUMNS
from likewise.sources import tables

RANK_BITS = 8
SAMPLE_ROWS = 100_000


def rank_boundaries(df: DataFrame, column: str, bits: int = RANK_BITS,
                    sample_rows: int = SAMPLE_ROWS, seed: int = 11) -> list[str]:
    """``2**bits - 1`` quantile boundaries of a string column, from a sample of about ``sample_rows``."""
    total = df.where(F.col(column).isNotNull()).count()
    if total == 0:
        return []
    fraction = min(1.0, sample_rows / total)
    sample = sorted(r[0] for r in df.where(F.col(column).isNotNull())
                    .select(column).sample(False, fraction, seed).collect())
    if not sample:
        return []
    buckets = 1 << bits
    return sorted({sample[(i * len(sample)) // buckets] for i in range(1, buckets)})


def rank_bucket(col: Column, bounds: list[str]) -> Column:
    """Approximate rank of ``col``: the number of boundaries at or below it (0 for null).

    The boundaries form a balanced tree of conditions, so an id is compared with few of them.
    """
    def below(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(col < bounds[middle], below(low, middle)).otherwise(below(middle + 1, high))

    return F.when(col.isNull(), 0).otherwise(below(0, len(bounds)))


def z_value(x: Column, y: Column, bits: int = RANK_BITS) -> Column:
    """Interleave the low ``bits`` bits of two ranks (x in the odd positions)."""
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = (z.bitwiseOR(F.shiftleft(F.shiftright(x.cast("long"), i).bitwiseAND(1), 2 * i + 1))
             .bitwiseOR(F.shiftleft(F.shiftright(y.cast("long"), i).bitwiseAND(1), 2 * i)))
    return z


def zorder(df: DataFrame, x: str = "user_id", y: str = "target_id",
           bits: int = RANK_BITS) -> DataFrame:
    """Rows laid out by partition, then by the Z-value of the ranks of ``x`` and ``y``.

    Range partitioning on ``(ingest_date, region, z)`` splits a large
    partition over several tasks, each writing files that cover a narrow
    range of both ids.
    """
    bx = rank_boundaries(df, x, bits)
    by = rank_boundaries(df, y, bits)
    keyed = df.withColumn("_z", z_value(rank_bucket(F.col(x), bx), rank_bucket(F.col(y), by), bits))
    return (keyed.repartitionByRange(*tables.STORED_PARTITIONS, "_z")
            .sortWithinPartitions(*tables.STORED_PARTITIONS, "_z", x, y)
            .drop("_z"))


#: Ids are spread over all files of a partition unless it is clustered, so only clustered files get Bloom filters.
BLOOM_FILTERS = {f"parquet.bloom.filter.{setting}#{column}": "true"
                 for column in ("user_id", "target_id") for setting in ("enabled", "adaptive.enabled")}


def cluster_swipe_table(spark: SparkSession, table: str) -> None:
    """Rewrite the table in Z-order of (user_id, target_id), with Bloom filters on both ids."""
    tables.replace_table(spark, table, zorder, **BLOOM_FILTERS)


def compact_swipe_table(spark: SparkSession, table: str, target_file_bytes: int = tables.TARGET_FILE_BYTES) -> None:
    """Merge the files of each (day, region) partition into files of about the target size.

    The number of files follows from the bytes that the partition holds now;
    its rows are dealt over as many tasks.  Rows are unchanged.
    """
    keys = tables.STORED_PARTITIONS

    def merged(rows: DataFrame) -> DataFrame:
        files = rows.select(*keys, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_size"))
        sizes = (files.distinct().groupBy(*keys)
                 .agg(F.greatest(F.lit(1), F.ceil(F.sum("_size") / target_file_bytes)).cast("int").alias("_files")))
        number = F.pmod(F.xxhash64(*tables.RECORD), F.col("_files"))
        return rows.join(sizes, keys).repartition(*keys, number)

    tables.replace_table(spark, table, merged)


def backfill_swipe_table(spark: SparkSession, table: str, log: DataFrame, users: DataFrame,
                         from_date: str, to_date: str, ingest: str = tables.LIVE) -> None:
    """Replace the ingest days ``from_date..to_date`` with rows rebuilt from the log.

    The rows are decoded and enriched as the ingest job does.  Rows that another
    ingest brought stay.  Running it twice gives the same table, and the ingest
    job's progress is not touched.
    """
    lo, hi = F.lit(from_date).cast("date"), F.lit(to_date).cast("date")
    in_range = F.col("ingest_date").between(lo, hi)
    # Bounds on the record time reach the log's files; the day itself is compared after.
    near = (F.col("timestamp") >= F.date_sub(lo, 1).cast("timestamp")) & (F.col("timestamp") < F.date_add(hi, 2).cast("timestamp"))
    rebuilt = swipe_table_rows(log.where(near), users, ["topic", "partition", "offset"]).where(in_range)
    rebuilt = tables.with_region_folder(rebuilt.withColumn("ingest", F.lit(ingest)))
    folder = tables.table_folder(spark, table)
    stored = tables.stored_swipes(spark, table, folder).where(in_range)
    rows = rebuilt.unionByName(stored.where(F.col("ingest") != ingest))
    tables.overwrite_partitions(folder, rows, rebuilt.unionByName(stored), tables.STORED_PARTITIONS)


def fill_profiles(spark: SparkSession, table: str, users: DataFrame) -> None:
    """Gives rows without tier and region those of their member's profile, as where it came after the swipe.

    Values already there are never replaced.  A row moves to the partition of its
    region; only partitions that lose or gain rows are rewritten.  Filling twice
    gives the same table.
    """
    keys = tables.STORED_PARTITIONS
    folder = tables.table_folder(spark, table)
    stored = tables.stored_swipes(spark, table, folder)
    profiles = users.select(F.col("user_id").alias("_id"), F.col("subscription_tier").alias("_tier"), F.col("region").alias("_region"))
    unknown = (F.col(tables.REGION_FOLDER) == "none") & F.col("region").isNull() & F.col("subscription_tier").isNull()
    matched = F.col("_tier").isNotNull() | F.col("_region").isNotNull()
    found = stored.where(unknown).join(profiles.where(matched), F.col("user_id") == F.col("_id"))
    moves = found.select("ingest_date", F.array(F.lit("none"), tables.region_folder(F.col("_region"))).alias("_both")).distinct()
    touched = moves.select("ingest_date", F.explode("_both").alias(tables.REGION_FOLDER)).distinct().checkpoint()
    if touched.isEmpty():
        return
    joined = stored.join(touched, keys, "left_semi").join(profiles, unknown & (F.col("user_id") == F.col("_id")), "left")
    filled = joined.withColumns({"subscription_tier": F.coalesce("subscription_tier", "_tier"),
                                 "region": F.coalesce("region", "_region")})
    tables.overwrite_partitions(folder, tables.with_region_folder(filled), touched, keys)


def erase_members(spark: SparkSession, table: str, members: DataFrame) -> None:
    """Erases every swipe by or on the members in ``user_id``, from all versions of the table.

    Only partitions that hold such rows are rewritten, in each folder that a
    rewrite of the table has left behind too, so that no old version can be read.
    The ingest's progress stays, so it doesn't bring the rows back.
    """
    ids = members.select(F.col("user_id").alias("_id")).where("_id IS NOT NULL").distinct()
    for folder in tables.all_versions(spark, table):
        stored = tables.stored_swipes(spark, table, folder)
        touched = (stored.join(ids, F.col("_id") == F.col("user_id"), "left_semi")
                   .unionAll(stored.join(ids, F.col("_id") == F.col("target_id"), "left_semi"))
                   .select(*tables.STORED_PARTITIONS).distinct().checkpoint())
        if touched.isEmpty():
            continue
        kept = (stored.join(touched, tables.STORED_PARTITIONS, "left_semi")
                .join(ids, F.col("_id") == F.col("user_id"), "left_anti")
                .join(ids, F.col("_id") == F.col("target_id"), "left_anti"))
        tables.overwrite_partitions(folder, kept.select(*tables.STORED_COLUMNS), touched, tables.STORED_PARTITIONS)


def swipes_between(table: DataFrame, user: str | None = None, target: str | None = None) -> DataFrame:
    """Rows from ``user``, to ``target``, or between both (exact ids).

    The equality filters reach the Parquet reader, which skips row groups
    whose id range cannot match; after Z-order clustering those ranges are
    narrow, so few row groups are read.
    """
    if user is None and target is None:
        raise ValueError("give user, target or both")
    df = table
    if user is not None:
        df = df.where(F.col("user_id") == F.lit(user))
    if target is not None:
        df = df.where(F.col("target_id") == F.lit(target))
    return df.select(*SWIPE_TABLE_COLUMNS)
