"""Drawing the documents that look most like a target collection.

Documents and the target are described by how often hashed runs of one to
three words occur in them.  A bucket of the hash that is commoner in the target
than in the corpus gains a document weight.  Adding Gumbel noise and taking the
highest scores draws documents without replacement, in proportion to the
exponential of their weights.

The hash is the CRC-32 of a run's UTF-8 bytes.  CRC is linear: each byte adds a
value that depends only on the byte and its distance from the end, so one table
gives the values of all bytes of all runs of a batch, and one XOR reduction adds
them up.  No string is made for a run.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likewise.functions.ranking import numbered
from likewise.llm.words import LOWER, byte_class, column_bytes

_INSIDE = ~byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
_ONES = np.uint32(0xFFFFFFFF)
_SLICE = 1 << 15  # bytes of runs whose temporaries are alive at a time
_TEXT_BYTES = 4 << 20  # bytes of text whose words are held at a time


class SpanCrc:
    """CRC-32 of many byte spans at once.

    ``reach`` is the greatest distance from a span's end that the table holds.  A
    longer span is cut into blocks of that length, counted from its end, and the
    register is moved past a block with four small tables.
    """

    def __init__(self, reach: int = 64):
        self._reach = reach
        step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)

        def past_zero(register: np.ndarray) -> np.ndarray:
            return step[register & np.uint32(255)] ^ (register >> np.uint32(8))

        rows = [step]
        for _ in range(reach - 1):
            rows.append(past_zero(rows[-1]))
        self._table = np.concatenate(rows)
        self._lengths = np.array([zlib.crc32(bytes(n)) for n in range(reach + 1)], np.uint32)
        places = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
        for _ in range(reach):
            places = past_zero(places)
        self._past_block = places

    def _reduced(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """XOR of the table's values over each span, none longer than the reach."""
        lengths = ends - starts
        upto = np.cumsum(lengths)
        out = np.empty(len(starts), np.uint32)
        low = 0
        while low < len(starts):
            base = int(upto[low] - lengths[low])
            high = max(low + 1, int(np.searchsorted(upto, base + _SLICE, "right")))
            own = lengths[low:high]
            after = (upto[low:high] - base).astype(np.int32)
            place = np.arange(int(after[-1]), dtype=np.int32)
            first = int(starts[low:high].min())
            shift = (ends[low:high] - first).astype(np.int32) - after
            read = data[first:int(ends[low:high].max())][np.repeat(shift, own) + place]
            distance = np.repeat(after - 1, own) - place
            out[low:high] = np.bitwise_xor.reduceat(self._table[(distance << 8) + read], after - own.astype(np.int32))
            low = high
        return out

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """CRC-32 of ``data[start:end]`` for each span; no span may be empty."""
        lengths = ends - starts
        if not len(starts) or int(lengths.max()) <= self._reach:
            return self._reduced(data, starts, ends) ^ self._lengths[lengths]
        blocks = -(-lengths // self._reach)
        first = np.cumsum(blocks) - blocks
        number = np.arange(int(blocks.sum())) - np.repeat(first, blocks)
        block_ends = np.repeat(ends - (blocks - 1) * self._reach, blocks) + number * self._reach
        values = self._reduced(data, np.maximum(np.repeat(starts, blocks), block_ends - self._reach), block_ends)
        register = values[first] ^ self._lengths[lengths - (blocks - 1) * self._reach] ^ _ONES
        live, k = np.flatnonzero(blocks > 1), 1
        while len(live):
            old = register[live]
            moved = self._past_block[0][old & np.uint32(255)]
            for byte in range(1, 4):
                moved = moved ^ self._past_block[byte][(old >> np.uint32(8 * byte)) & np.uint32(255)]
            register[live] = moved ^ values[first[live] + k]
            k += 1
            live = live[blocks[live] > k]
        return register ^ _ONES


def _row_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _TEXT_BYTES, "right")) - 1)
        yield row, last
        row = last


def run_buckets(column: pa.Array, longest: int, buckets: int,
                crc: SpanCrc) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all runs of 1 to ``longest`` words, for some rows of a text column at a time.

    Yields the first row, the number of words of each row, and for each run its
    row (counted from the first) and bucket.
    """
    data, offsets = column_bytes(column)
    for row, last in _row_ranges(offsets):
        part = LOWER[data[offsets[row]:offsets[last]]]
        inside = _INSIDE[part]
        fresh = np.zeros(len(part) + 1, bool)
        fresh[offsets[row:last] - offsets[row]] = True
        after_word = np.concatenate(([False], inside[:-1])) & ~fresh[:-1]
        fresh[-1] = True
        begins = np.flatnonzero(inside & ~after_word)
        lengths = np.flatnonzero(inside & (fresh[1:] | ~np.append(inside[1:], False))) + 1 - begins
        owner = np.searchsorted(offsets[row:last + 1] - offsets[row], begins, "right") - 1
        # One space stays behind each word, so that neighbouring words of a row are joined by it.
        part[~inside] = 32
        text = part[inside | after_word]
        spaced = lengths + np.append(after_word, False)[begins + lengths]
        starts = np.cumsum(spaced) - spaced
        ends = starts + lengths
        rows, found = [], []
        for n in range(1, longest + 1):
            whole = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:]) if len(owner) >= n else owner[:0]
            rows.append(owner[whole])
            found.append(crc(text, starts[whole], ends[whole + n - 1]) % np.uint32(buckets))
        yield row, np.bincount(owner, minlength=last - row), np.concatenate(rows), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_column: str = "text", longest: int = 3, buckets: int = 10_000) -> np.ndarray:
    """How many runs of all texts fall into each bucket.  Each task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc, sums = SpanCrc(), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, found in run_buckets(batch.column(0), longest, buckets, crc):
                sums += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["bucket", "runs"])

    counted = texts.select(F.col(text_column).alias("text")).mapInArrow(count, "bucket long, runs long")
    total = np.zeros(buckets, np.int64)
    for bucket, runs in counted.groupBy("bucket").agg(F.sum("runs")).collect():
        total[bucket] = runs
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which a bucket is commoner in the target, each count raised by one."""
    own, wanted = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def gumbel_noise(id_column: Column, seed: int = 42) -> Column:
    """Noise in thousandths that depends on the id alone, so that reruns draw alike; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 5, *, least_words: int = 20, longest: int = 3,
                      buckets: int = 10_000, seed: int = 42, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Scores all documents by their likeness to ``target`` and ranks those drawn.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred are
    drawn: the highest scores, ties to the smaller id.  Returns one row per
    input row: the id, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if not
    drawn).  A null or empty text has no features and weight 0.  Repeated rows
    are drawn one by one.  Other columns of the input are not looked at.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, text_column, longest, buckets), bucket_counts(target, text_column, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        crc = SpanCrc()
        for batch in batches:
            words, features, weights = (np.zeros(len(batch), np.int64) for _ in range(3))
            for row, counts, rows, found in run_buckets(batch.column(1), longest, buckets, crc):
                own = slice(row, row + len(counts))
                words[own] = counts
                features[own] = np.bincount(rows, minlength=len(counts))
                # Sums of whole numbers far below 2 ** 53 are exact in doubles.
                weights[own] = np.bincount(rows, gains.value[found], len(counts)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weights))],
                                             ["id", "words", "n_features", "weight"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = rows.select("id").schema.add("words", "long").add("n_features", "long").add("weight", "long")
    scored = rows.mapInArrow(weigh, schema).select(
        "id", "n_features", "weight", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
        (F.col("words") >= least_words).alias("usable"))
    scored = scored.checkpoint()  # small rows: the texts are read once more, not for every step of the sort
    drawn = scored.where("usable").count() * percent // 100
    ranked = numbered(scored, [F.desc("usable"), F.desc("score"), F.asc("id")])
    rank = F.when(F.col("usable") & (F.col("position") < drawn), F.col("position") + 1)
    return ranked.select(F.col("id").alias(id_column), "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, percent: int = 5, *, id_column: str = "doc_id",
                    **settings) -> DataFrame:
    """The documents that :func:`importance_scores` draws, with all their columns; ids must be unique."""
    scores = importance_scores(docs, target, percent, id_column=id_column, **settings)
    return docs.join(scores.where(F.col("rank").isNotNull()).select(id_column), id_column, "left_semi")
