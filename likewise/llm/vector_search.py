"""Exact highest inner products by a dual-tree search over cover trees.

Queries and data are both indexed: each tree covers its vectors with balls
around chosen vectors, which lie at least a covering radius apart, and covers
each ball again with smaller ones.  The inner products between two balls are
bounded by their centres and radii, so a pair of nodes whose bound lies below
the worst k-th score in the query node is skipped with all vectors in it.

Spark deals the vectors into blocks of bounded size; each task searches one
block of queries in one block of data, and the blocks' best are merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FAN_OUT, _LEAF = 64, 96
_TIGHTER = 0.75  # a ball is split if the smaller balls bring its vectors so much closer to their centres
_TOGETHER, _QUERIES = 2048, 512  # vectors and queries in one matrix product, but for larger leaves


@dataclass
class Node:
    """A ball: its centre, covering radius and vectors; leaves have no children."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list["Node"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None, first: int | None = None) -> Node:
    """Covers the vectors with balls around vectors chosen farthest-first, again and again.

    A ball whose vectors have no nearer centres to go to stays a leaf, however
    large: no bound could tell its parts apart, and one matrix product is the
    quickest way through it.
    """
    rows = np.arange(len(vectors)) if rows is None else rows
    first = rows[0] if first is None else first
    own = vectors[rows]
    nearest = np.sqrt(((own - vectors[first]) ** 2).sum(1))
    node = Node(vectors[first], float(nearest.max()), rows)
    if len(rows) <= _LEAF or node.radius == 0:
        return node
    centres, ball, before = [first], np.zeros(len(rows), np.int64), nearest.mean()
    while len(centres) < _FAN_OUT and nearest.max() > 0:
        centres.append(rows[int(nearest.argmax())])
        distance = np.sqrt(((own - vectors[centres[-1]]) ** 2).sum(1))
        closer = distance < nearest
        ball[closer], nearest[closer] = len(centres) - 1, distance[closer]
    if nearest.mean() > _TIGHTER * before:
        return node
    node.children = [cover_tree(vectors, rows[ball == i], centre) for i, centre in enumerate(centres)]
    return node


class _Search:
    """Best ``k`` candidates of each query, by score and then smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.data, self.data_ids = queries, query_ids, data, data_ids
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        self.searched: set[tuple[int, int]] = set()

    @staticmethod
    def bounds(query: Node, nodes: list[Node]) -> np.ndarray:
        """Highest possible inner product with each node, with room for rounding."""
        centres, radii = np.stack([n.centre for n in nodes]), np.array([n.radius for n in nodes])
        length, lengths = np.linalg.norm(query.centre), np.linalg.norm(centres, axis=1)
        reach = length * radii + query.radius * (lengths + radii)
        bound = centres @ query.centre + reach
        return bound + 1e-9 * (length * lengths + reach)

    def worst(self, query: Node) -> float:
        return float(self.scores[query.rows, -1].min())

    def compare(self, query: Node, leaves: list[Node]) -> None:
        """Scores the vectors of a query leaf against those of several leaves with one matrix product."""
        leaves = [leaf for leaf in leaves if (id(query), id(leaf)) not in self.searched]
        if not leaves:
            return
        self.searched.update((id(query), id(leaf)) for leaf in leaves)
        columns = np.concatenate([leaf.rows for leaf in leaves])
        for low in range(0, len(query.rows), _QUERIES):
            self._rank(query.rows[low:low + _QUERIES], columns)

    def _rank(self, queries: np.ndarray, columns: np.ndarray) -> None:
        scores = self.queries[queries] @ self.data[columns].T
        scores[self.data_ids[columns] == self.query_ids[queries][:, None]] = -np.inf
        least, k = self.scores[queries, -1], self.scores.shape[1]
        if len(columns) > k:  # no more than k of these can matter, but for ties
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        touched = np.unique(row)
        if not len(touched):
            return
        # The few new ones and the best so far are ranked together.
        places = queries[touched]
        owner = np.concatenate((np.repeat(np.arange(len(touched)), k), np.searchsorted(touched, row)))
        value = np.concatenate((self.scores[places].ravel(), scores[row, column]))
        ids = np.concatenate((self.ids[places].ravel(), self.data_ids[columns[column]]))
        order = np.lexsort((ids, -value, owner))
        starts = np.searchsorted(owner[order], np.arange(len(touched)))
        best = order[starts[:, None] + np.arange(k)]
        self.scores[places], self.ids[places] = value[best], ids[best]

    def seed(self, query: Node, data: Node) -> None:
        """Gives each query first scores from the most promising leaf."""
        for child in query.children:
            self.seed(child, data)
        if not query.children:
            while data.children:
                data = data.children[int(self.bounds(query, data.children).argmax())]
            self.compare(query, [data])

    def descend(self, query: Node, nodes: list[Node]) -> None:
        """Searches the query node in all data nodes that can still hold a better score."""
        nodes = [x for node in nodes for x in node.children or [node]]
        keep = self.bounds(query, nodes) >= self.worst(query)
        nodes = [node for node, kept in zip(nodes, keep, strict=True) if kept]
        if query.children:
            for child in query.children:
                self.descend(child, nodes)
        elif any(node.children for node in nodes):
            self.descend(query, nodes)
        elif nodes:
            bounds = self.bounds(query, nodes)
            order = np.argsort(-bounds)
            sizes = np.cumsum([len(nodes[i].rows) for i in order])
            # The most promising leaves come first; each product raises what the next ones have to reach.
            for part in np.split(order, np.searchsorted(sizes, np.arange(_TOGETHER, sizes[-1], _TOGETHER))):
                worst = self.worst(query)
                self.compare(query, [nodes[i] for i in part if bounds[i] >= worst])


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of the best ``k`` of a block; missing ones have a score of minus infinity."""
    search = _Search(queries, query_ids, data, data_ids, k)
    query_tree, data_tree = cover_tree(queries), cover_tree(data)
    search.seed(query_tree, data_tree)
    search.descend(query_tree, [data_tree])
    return search.scores, search.ids


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks()
    values, offsets = column.flatten().to_numpy(), np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
    if (np.diff(offsets) == width).all():
        return values.reshape(-1, width).astype(np.float64)
    padded = np.zeros((len(column), width))
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        padded[i, :b - a] = values[a:b]
    return padded


def finite(vector: str) -> F.Column:
    """Whether a vector and all its components are there and finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~odd, F.lit(False))


def top_k(queries: DataFrame, data: DataFrame, k: int = 20, *, id_column: str = "vec_id",
          vector_column: str = "vector", block: int = 8192) -> DataFrame:
    """The ``k`` highest inner products of each query with all data vectors but its own id.

    Returns ``query_id``, ``rank`` (from 1), the data vector's id and ``score``; ties go to the
    smaller id, and a query has fewer rows if there are fewer vectors.  Vectors
    that are null or hold a null or non-finite component take no part; a shorter
    vector counts as filled up with zeros.  Scores are exact for whole numbers below 2**53.
    """
    queries, data = ([frame.where(finite(vector_column)).select(F.col(id_column).cast("long").alias("id"),
                                                                F.col(vector_column).cast("array<double>").alias("v"))
                      for frame in (queries, data)])
    data_blocks, query_blocks = (max(1, -(-frame.count() // block)) for frame in (data, queries))

    def dealt(frame: DataFrame, own: int, other: int, names: tuple[str, str]) -> DataFrame:
        return (frame.withColumn(names[0], F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))

    left = dealt(queries, query_blocks, data_blocks, ("query_block", "data_block"))
    right = dealt(data, data_blocks, query_blocks, ("data_block", "query_block"))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            none = pa.array([], pa.int64())
            return pa.table({"query_id": none, "id": none, "score": pa.array([], pa.float64())})
        width = max(max(t["v"].combine_chunks().value_lengths().to_pylist()) for t in (a, b))
        query_ids = a["id"].to_numpy()
        scores, ids = search_block(_matrix(a["v"], width), query_ids, _matrix(b["v"], width), b["id"].to_numpy(), k)
        real = scores > -np.inf
        return pa.table({"query_id": np.repeat(query_ids, real.sum(1)), "id": ids[real], "score": scores[real]})

    keys = ["query_block", "data_block"]
    # A stated number of partitions is kept: small in bytes, the pairs of blocks are much work.
    left, right = (side.repartition(query_blocks * data_blocks, *keys) for side in (left, right))
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(search, "query_id long, id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
