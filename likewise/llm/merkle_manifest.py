"""Merkle manifest of a dataset: proves which documents it holds, and finds changed ones.

The documents of a source are the leaves of a tree whose nodes have up to 16
children; the sources' roots are the leaves of one more tree.  A tree is cut
into aligned blocks of three levels.  A Spark task builds a block from its 4,096
leaves, and the blocks' roots are the leaves of the blocks above, until one is
left.  A block keeps its digests in one binary value in van Emde Boas order:
the tree is split at half its height, the upper half comes first, then each
lower subtree, and so on within them.  A node and the runs near it thus lie
close together however long a cache line or a page is, and arithmetic alone
gives a digest's place, both when a block is built and when siblings are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.functions.ranking import numbered

_BITS = 4
FANOUT = 1 << _BITS
BLOCK_LEVELS = 3
_BLOCK = FANOUT ** BLOCK_LEVELS
_HEX = 64


def _nodes(levels: int) -> int:
    return (FANOUT ** levels - 1) // (FANOUT - 1)


def places(levels: int, level: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of a level (0 is the root's) lie in a tree of ``levels`` levels of nodes."""
    if levels == 1:
        return np.zeros(len(index), np.int64)
    upper = levels // 2
    if level < upper:
        return places(upper, level, index)
    below = _BITS * (level - upper)
    inside = places(levels - upper, level - upper, index & ((1 << below) - 1))
    return _nodes(upper) + (index >> below) * _nodes(levels - upper) + inside


def digest(*parts: bytes) -> bytes:
    """SHA-256 of the parts one after the other, as lower-case hex."""
    found = hashlib.sha256()
    for part in parts:
        found.update(part)
    return found.hexdigest().encode()


def build_block(leaves: list[bytes], height: int) -> bytes:
    """Digests of a block over the given leaves in their stored order; every run of 16 gets a parent."""
    nodes = np.zeros(_nodes(height + 1), f"S{_HEX}")
    current, last = np.array(leaves, f"S{_HEX}"), 0
    for level in range(height, -1, -1):
        place = places(height + 1, level, np.arange(len(current)))
        nodes[place] = current
        last = max(last, int(place.max()))
        joined = current.tobytes()
        run = FANOUT * _HEX
        current = np.array([digest(joined[k:k + run]) for k in range(0, len(joined), run)], f"S{_HEX}")
    return nodes[:last + 1].tobytes()


class BlockReader:
    """Reads runs of siblings from a stored block that has ``count`` leaves."""

    def __init__(self, nodes: bytes, height: int, count: int):
        stored = np.frombuffer(nodes, f"S{_HEX}")
        self._levels = []  # digests of each level below the root, from the leaves up
        for level in range(height, 0, -1):
            self._levels.append(stored[places(height + 1, level, np.arange(count))].tobytes())
            count = -(-count // FANOUT)

    def siblings(self, leaf: int) -> list[tuple[bytes, bytes]]:
        """For each level from the leaf up, the digests left and right of the leaf's ancestor in its run."""
        found = []
        for joined in self._levels:
            run = (leaf >> _BITS) * FANOUT * _HEX
            own = leaf * _HEX
            found.append((joined[run:own], joined[own + _HEX:run + FANOUT * _HEX]))
            leaf >>= _BITS
        return found


def fold(leaf: bytes, siblings: list[tuple[bytes, bytes]]) -> bytes:
    """The root that a leaf and its siblings give."""
    for left, right in siblings:
        leaf = digest(left, leaf, right)
    return leaf


_BLOCKS = "tree string, position long, height int, leaves int, more int, nodes binary, digest string"


def _build(table: pa.Table) -> pa.Table:
    table = table.sort_by("position")
    position, depth = table["position"][0].as_py() // _BLOCK, table["depth"][0].as_py()
    height = min(BLOCK_LEVELS, depth)
    nodes = build_block([d.encode() for d in table["digest"].to_pylist()], height)
    return pa.table([[table["tree"][0].as_py()], [position], pa.array([height], pa.int32()),
                     pa.array([len(table)], pa.int32()), pa.array([depth - height], pa.int32()), [nodes],
                     [nodes[:_HEX].decode()]],
                    pa.schema([("tree", pa.string()), ("position", pa.int64()), ("height", pa.int32()),
                               ("leaves", pa.int32()), ("more", pa.int32()), ("nodes", pa.binary()),
                               ("digest", pa.string())]))


def tree_blocks(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of all trees, from the lowest up.

    ``leaves`` has ``tree``, ``position`` (from 0), ``size`` (leaves of the tree) and ``digest``.
    A block has its number in its row of blocks, the ``digest`` of its root, and how
    many levels there are above it (``more``).
    """
    depth = reduce(add, [(F.col("size") > FANOUT ** k).cast("int") for k in range(15)])
    rows, found = leaves.select("tree", "position", "digest", depth.alias("depth")), []
    while True:
        blocks = rows.groupBy("tree", F.floor(F.col("position") / _BLOCK).alias("block")).applyInArrow(_build, _BLOCKS)
        blocks = blocks.checkpoint()
        found.append(blocks)
        rows = blocks.where("more > 0").select("tree", "position", "digest", F.col("more").alias("depth"))
        if rows.isEmpty():
            return found


_PATH = "array<struct<left: binary, right: binary>>"


def _leaf_paths(blocks: DataFrame) -> DataFrame:
    """For each leaf of blocks with ``above`` and ``subroot``: all siblings up to the root."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("tree", pa.string()), ("position", pa.int64()), ("subroot", pa.string()),
                            ("above", pa.list_(pa.struct([("left", pa.binary()), ("right", pa.binary())])))])
        for batch in batches:
            for row in batch.to_pylist():
                reader = BlockReader(row["nodes"], row["height"], row["leaves"])
                for low in range(0, row["leaves"], 256):
                    yield pa.RecordBatch.from_pylist([
                        {"tree": row["tree"], "position": row["position"] * _BLOCK + leaf, "subroot": row["subroot"],
                         "above": [{"left": a, "right": b} for a, b in reader.siblings(leaf)] + row["above"]}
                        for leaf in range(low, min(low + 256, row["leaves"]))], schema=schema)

    return blocks.select("tree", "position", "height", "leaves", "nodes", "subroot", "above").mapInArrow(
        spread, f"tree string, position long, subroot string, above {_PATH}")


def _with_paths(levels: list[DataFrame], tops: DataFrame | None) -> DataFrame:
    """The lowest blocks with the siblings above them; ``tops`` has those above each tree's root."""
    above = None
    for blocks in reversed(levels):
        highest = blocks.where("more = 0").withColumn("subroot", F.col("digest"))
        if tops is None:
            highest = highest.withColumn("above", F.array().cast(_PATH))
        else:
            own = tops.select(F.col("tree").alias("_tree"), "above")
            highest = highest.join(own, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        if above is not None:
            own = above.select(F.col("tree").alias("_tree"), F.col("position").alias("_position"), "subroot", "above")
            lower = blocks.where("more > 0").join(
                own, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("position") == F.col("_position")))
            highest = highest.unionByName(lower.drop("_tree", "_position"))
        above, found = _leaf_paths(highest), highest
    return found


def leaf_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and its text, or a dash for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns.values()]), 256)


class Manifest(NamedTuple):
    """``leaves`` has a row per document with its place; ``sources`` and ``tops`` are blocks, lowest first."""

    leaves: DataFrame
    sources: list[DataFrame]
    tops: list[DataFrame]
    top_order: DataFrame  # source of each leaf of the top tree
    root: str | None


def build_manifest(docs: DataFrame, received: dict[str, Column] | None = None, *,
                   columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
                   id_column: str = "doc_id", source_column: str = "source") -> Manifest:
    """Builds the trees of all sources and the tree above them.

    ``received`` may give other values for some columns, such as those of a copy
    of the dataset; their digests are kept beside the true ones for a check.
    Leaves ascend by id; null ids come first, and repeated ids are ordered by
    their digests.  Null is a source of its own and comes first.  Without
    documents there is no root.
    """
    true = {c: F.col(c) for c in columns}
    rows = docs.select(F.col(source_column).cast("string").alias("tree"), F.col(id_column).alias("id"),
                       leaf_digest(true).alias("digest"), leaf_digest({**true, **(received or {})}).alias("received"))
    order = [F.asc_nulls_first("tree"), F.asc_nulls_first("id"), F.asc("digest")]
    leaves = numbered(rows, order, ["tree"])
    sources = tree_blocks(leaves)
    subroots = reduce(DataFrame.unionByName, [b.where("more = 0") for b in sources]).select("tree", "digest")
    ordered = numbered(subroots, [F.asc_nulls_first("tree")])
    tops = tree_blocks(ordered.withColumns({"tree": F.lit("")}))
    top = tops[-1].select("digest").first()
    return Manifest(leaves, sources, tops, ordered.select("tree", "position"), top and top[0])


_CHECKED = "id {id}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def check_documents(manifest: Manifest, id_column: str = "doc_id") -> DataFrame:
    """Folds every document as received with its stored siblings and compares the result with the root.

    Returns one row per document: its id, the true ``leaf``, ``subroot`` and ``root``,
    ``proof_sha256`` (digest of all its siblings), ``folded_root`` and ``verified``.
    """
    root = manifest.root
    above = _leaf_paths_of_sources(manifest)
    blocks = _with_paths(manifest.sources, above)

    def check(docs: pa.Table, block: pa.Table) -> pa.Table:
        own = block.to_pylist()[0]
        reader = BlockReader(own["nodes"], own["height"], own["leaves"])
        upper = [(level["left"], level["right"]) for level in own["above"]]
        upper_siblings = b"".join(left + right for left, right in upper)
        roots: dict[bytes, bytes] = {}  # what a root of this block leads to
        proofs, folded = [], []
        for position, received in zip(docs["position"].to_pylist(), docs["received"].to_pylist(), strict=True):
            siblings = reader.siblings(position % _BLOCK)
            proofs.append(digest(*[part for level in siblings for part in level], upper_siblings).decode())
            reached = fold(received.encode(), siblings)
            if reached not in roots:
                roots[reached] = fold(reached, upper)
            folded.append(roots[reached].decode())
        count = len(docs)
        return pa.table({"id": docs["id"], "leaf": docs["digest"], "subroot": [own["subroot"]] * count,
                         "root": [root] * count, "proof_sha256": proofs, "folded_root": folded,
                         "verified": [f == root for f in folded]})

    placed = manifest.leaves.select("id", "tree", "position", "digest", "received")
    number = F.floor(F.col("position") / _BLOCK)
    checked = (placed.groupBy("tree", number.alias("block"))
               .cogroup(blocks.groupBy("tree", F.col("position").alias("block")))
               .applyInArrow(check, _CHECKED.format(id=placed.schema["id"].dataType.simpleString())))
    return checked.withColumnRenamed("id", id_column)


def _leaf_paths_of_sources(manifest: Manifest) -> DataFrame:
    """Siblings above each source's root, by source."""
    paths = _leaf_paths(_with_paths(manifest.tops, None)).select("position", "above")
    return paths.join(manifest.top_order, "position").select("tree", "above")
