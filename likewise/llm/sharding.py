"""Shards of equal bytes by a k-d tree over document metadata.

The tree splits the corpus again and again at a weighted quantile along the
dimension in which the node's documents are spread widest, until each leaf
holds the target number of bytes.  Documents that are alike in source,
language and length thus lie together.  The quantiles come from histograms
that Spark adds up over all documents; the driver sees only the histograms,
whose size does not depend on the data.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.llm.running import running_total

#: Cells of the histogram along each dimension, and by a hash of the id for documents that are alike.
_SOURCES, _LANGUAGES, _LENGTHS, _TIES = 16, 4, 8, 512


def stored_bytes(text_column: str = "text") -> Column:
    """Bytes of a document on disk: its text in UTF-8 and 16 for its frame."""
    return (F.coalesce(F.octet_length(F.col(text_column)), F.lit(0)) + 16).cast("long")


def metadata_cells(text_column: str = "text") -> list[Column]:
    """Source, language and length of a document, each as the number of a cell; null is 0."""
    def code(name: str, cells: int) -> Column:
        return F.coalesce(F.crc32(F.col(name).cast("string")) % (cells - 1) + 1, F.lit(0)).cast("int")

    length = F.coalesce(F.octet_length(F.col(text_column)), F.lit(0))
    return [code("source", _SOURCES), code("lang", _LANGUAGES),
            F.least(F.log2(length / 256.0 + 1), F.lit(_LENGTHS - 1)).cast("int")]


_CELLS = (_SOURCES, _LANGUAGES, _LENGTHS)


def _split(cells: list[tuple[tuple[int, ...], int]], share: float) -> tuple[int, int]:
    """Dimension and cut at which the cells below hold about ``share`` of the bytes."""
    spread = [(max(p[i] for p, _ in cells) // _TIES - min(p[i] for p, _ in cells) // _TIES) / n
              for i, n in enumerate(_CELLS)]
    widest = spread.index(max(spread))
    sums: dict[int, int] = {}
    for place, size in cells:
        sums[place[widest]] = sums.get(place[widest], 0) + size
    want, below = share * sum(sums.values()), 0
    for place in sorted(sums):
        if below + sums[place] / 2 >= want:
            return widest, place
        below += sums[place]
    return widest, max(sums) + 1


def tree_shards(docs: DataFrame, shards: int = 40, *, size: Column | None = None, id_column: str = "doc_id",
                cells: list[Column] | None = None) -> Column:
    """Grows the tree over all documents; returns the shard (0 to ``shards - 1``) as an expression of a row.

    One pass adds up the bytes of all cells of the metadata space; from their
    sums, at most a few hundred thousand whatever the corpus, the weighted
    medians of all nodes follow.  An empty input puts everything in shard 0.
    """
    size = stored_bytes() if size is None else size
    tie = F.pmod(F.xxhash64(id_column), F.lit(_TIES)).cast("int")
    places = [cell * _TIES + tie for cell in (metadata_cells() if cells is None else cells)]
    names = [f"c{i}" for i in range(len(places))]
    sums = (docs.select(size.alias("size"), *[p.alias(n) for p, n in zip(places, names, strict=True)])
            .groupBy(*names).agg(F.sum("size")).collect())

    def grow(own: list[tuple[tuple[int, ...], int]], first: int, count: int) -> Column:
        if count == 1 or not own:
            return F.lit(first)
        dimension, cut = _split(own, (count // 2) / count)
        return (F.when(places[dimension] < cut, grow([c for c in own if c[0][dimension] < cut], first, count // 2))
                .otherwise(grow([c for c in own if c[0][dimension] >= cut], first + count // 2, count - count // 2)))

    return grow([(tuple(r[:-1]), r[-1]) for r in sums], 0, shards)


def shards_for(docs: DataFrame, target_bytes: int) -> int:
    """How many shards of about ``target_bytes`` the documents fill."""
    return max(1, math.ceil((docs.agg(F.sum(stored_bytes())).first()[0] or 0) / target_bytes))


def shard_documents(docs: DataFrame, shards: int = 40, *, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Places each document in a shard of near-equal bytes, with a gapless slot from 0 within it.

    Returns one row per input row: the id, ``size`` (bytes), ``text_crc32`` (of
    the UTF-8 text; null for a null text), ``shard`` and ``slot``.  Null
    metadata counts as a value of its own; repeated rows share a shard.
    """
    rows = docs.select(F.col(id_column), stored_bytes(text_column).alias("size"), F.crc32(text_column).alias("text_crc32"),
                       F.array(*metadata_cells(text_column)).alias("_cells"))
    rows = rows.checkpoint()  # small rows: the texts are read once
    shard = tree_shards(rows, shards, size=F.col("size"), id_column=id_column,
                        cells=[F.col("_cells")[i] for i in range(len(_CELLS))])
    placed = rows.select(id_column, "size", "text_crc32", shard.alias("shard"),
                         F.xxhash64(F.col(id_column)).alias("_order"))
    return (running_total(placed, ["shard"], "_order", F.lit(1), "slot")
            .select(id_column, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot")))
