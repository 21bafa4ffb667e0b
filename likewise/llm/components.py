"""Connected components of a graph of numbered documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links(a: str, b: str, edges: DataFrame) -> DataFrame:
    return edges.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high")).where("low != high").distinct()


_HELD_LINKS = 1_000_000  # links that a task contracts together
_TASK_LINKS = 250_000  # a round of fewer links than this for each task is not worth more tasks
_LEAST_TASKS = 8


def lowest_connected(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a`` to ``b`` in order, and the lowest node that each is connected with."""
    nodes, numbers = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = numbers[:len(a)], numbers[len(a):]
    lowest = np.arange(len(nodes))
    while True:
        low, high = np.minimum(lowest[a], lowest[b]), np.maximum(lowest[a], lowest[b])
        if (low == high).all():
            return nodes, nodes[lowest]
        np.minimum.at(lowest, high, low)
        while (lowest[lowest] != lowest).any():
            lowest = lowest[lowest]


def _contracted(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Replaces the links of each task by at most one for each node, to the lowest that they connect it with."""
    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        count = 0

        def stars() -> pa.RecordBatch:
            links = pa.Table.from_batches(held)
            nodes, lowest = lowest_connected(links["low"].to_numpy(), links["high"].to_numpy())
            moved = nodes != lowest
            return pa.RecordBatch.from_arrays([pa.array(lowest[moved]), pa.array(nodes[moved])], ["low", "high"])

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= _HELD_LINKS:
                yield stars()
                held.clear()
                count = 0
        if held:
            yield stars()

    return edges.select(F.col(a).cast("long").alias("low"), F.col(b).cast("long").alias("high")).mapInArrow(
        contract, "low long, high long")


#: A node with more links than this, and than this part of all rows, is joined without a shuffle.
_HEAVY_LINKS, _HEAVY_PART = 1000, 1 / 1000


def _with_lowest(rows: DataFrame, lowest: DataFrame, size: int) -> DataFrame:
    """Adds ``m`` to each row's node ``u``; ``lowest`` has ``u``, ``m`` and the node's number of rows ``n``.

    Rows of a node with very many links stay where they are, so no task gets all
    of them.  Of ``size`` rows at most a thousand nodes can have so many, and
    only these nodes are broadcast.
    """
    heavy = F.broadcast(lowest.where(F.col("n") > max(_HEAVY_LINKS, size * _HEAVY_PART)).drop("n"))
    return rows.join(heavy, "u").unionByName(rows.join(heavy, "u", "left_anti").join(lowest.drop("n"), "u"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels each id in ``a`` or ``b`` with the smallest id it is connected with: ``id``, ``component``.

    Alternates large-star and small-star rounds (Kiveris et al., 2014) until
    every component is one star around its smallest id.  Each round is
    checkpointed; the driver sees only a checksum of it.  Tasks also contract the
    links they have, which saves rounds, and small rounds take few tasks.
    """
    edges = _links("low", "high", _contracted(edges, "a", "b")).checkpoint()  # the rounds read it several times
    before, size = None, edges.count()
    tasks = max(_LEAST_TASKS, size // _TASK_LINKS)
    edges = _contracted(edges.coalesce(tasks), "low", "high").checkpoint()
    while True:
        # Large star: neighbours above a node move to the lowest of its neighbours.
        both = edges.select(F.col("low").alias("u"), F.col("high").alias("v")).unionAll(
            edges.select(F.col("high").alias("u"), F.col("low").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
        edges = _links("m", "v", _with_lowest(both.where("v > u"), lowest, 2 * size)).coalesce(tasks)
        # Small star: a node and its lower neighbours move to the lowest of them.
        edges = edges.select("low", F.col("high").alias("u"))
        lowest = edges.groupBy("u").agg(F.min("low").alias("m"), F.count("*").alias("n"))
        moved = _with_lowest(edges, lowest, size).select("m", F.explode(F.array("low", "u")).alias("v"))
        edges = _contracted(_links("m", "v", moved).coalesce(tasks), "low", "high").checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == before or not now[0]:
            break
        before, size = now, now[0]
    return (edges.select(F.col("high").alias("id"), F.col("low").alias("component"))
            .unionAll(edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()))
