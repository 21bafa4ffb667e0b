"""Session helpers: the shared work folder and unique run folders under it."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is the folder named by ``spark.checkpoint.dir`` (or the one set with
    ``SparkContext.setCheckpointDir``).  Jobs that cut lineage or write
    intermediate tables put them there, never in a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder every executor can reach"
    )


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/likewise/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk rather than in executor memory."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
