"""Paths in any store that Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _store(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def is_file(spark: SparkSession, path: str) -> bool:
    store, place = _store(spark, path)
    return store.exists(place) and store.getFileStatus(place).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; empty if there is no such folder."""
    store, place = _store(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(place)) if store.exists(place) else []
