"""Benchmark passages in training texts, found through suffix arrays.

Each task turns its texts, a bounded number of words at a time, into a suffix
array: the places of all words, sorted by the words that follow.  Every suffix
of every test item is then looked up in it by binary search, which gives all
places where the test item's words occur verbatim.  Suffixes that are found one
word after the other belong to one match, so joining them gives the longest.  Tests are much smaller
than the corpus, so they travel to the texts and no text is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likewise.llm.words import LOWER, byte_class, split_words

#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))
#: Text that a task looks at in one go.  What is kept for each word takes many times as much memory.
SHARD_BYTES = 1 << 20


class TestSuffixes(NamedTuple):
    """Distinct windows of the test items, as numbers of words in a vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; word i + 1 has hash i, 0 is any other word
    windows: np.ndarray  # one row of word numbers per window, 0 behind the end of a short one
    lengths: np.ndarray
    holders: list[np.ndarray]  # for each window, the items that hold it and the places in them, as two columns
    items: list[str | None]  # ids


def test_suffixes(items: list[tuple[str, str | None]], window: int) -> TestSuffixes:
    """Windows of ``window`` consecutive words; an item of fewer words, but not none, is one window."""
    words = split_words(pa.array([text for _, text in items], pa.string()), SEPARATORS, LOWER)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    holders: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for item, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
        for start in range(a, max(a + (b > a), b - window + 1)):
            holders.setdefault(tuple(numbers[start:min(b, start + window)].tolist()), []).append((item, int(start - a)))
    windows = np.zeros((len(holders), window), np.int64)
    for i, own in enumerate(holders):
        windows[i, :len(own)] = own
    return TestSuffixes(vocabulary, windows, np.array([len(w) for w in holders], np.int64),
                        [np.array(own, np.int64) for own in holders.values()], [item_id for item_id, _ in items])


def longest_matches(places: np.ndarray, owners: np.ndarray, lengths: np.ndarray, items: np.ndarray,
                    positions: np.ndarray) -> np.ndarray:
    """The longest verbatim match of each text and item, from windows found at ``places``.

    Each window has its text, its length in words, and its item with the place in
    it.  Returns rows of text, item, first place and length; of equally long
    matches, the first.
    """
    line = places - positions  # the same for all windows of one match
    order = np.lexsort((places, line, items, owners))
    places, owners, lengths, items, line = (x[order] for x in (places, owners, lengths, items, line))
    begins = np.ones(len(places), bool)
    begins[1:] = (np.diff(owners) != 0) | (np.diff(items) != 0) | (np.diff(line) != 0) | (np.diff(places) > 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(places)) - 1
    size = places[last] + lengths[last] - places[first]
    order = np.lexsort((places[first], -size, items[first], owners[first]))
    found = np.stack((owners[first], items[first], places[first], size), 1)[order]
    fresh = np.ones(len(found), bool)
    fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(1)
    return found[fresh]


class SuffixArray:
    """Places of a shard's words, sorted by the next ``depth`` words.

    Words outside the tests' vocabulary end every match, so no place of such a
    word is kept.  Several words are packed into one 63-bit key.
    """

    def __init__(self, numbers: np.ndarray, vocabulary_size: int, depth: int):
        self.bits = max(1, int(vocabulary_size + 1).bit_length())
        self.per_key = min(depth, 63 // self.bits)
        self.depth = depth
        padded = np.concatenate((numbers, np.zeros(depth, numbers.dtype)))
        places = np.flatnonzero(numbers)
        keys = [self.pack([padded[places + k] for k in part]) for part in self._parts()]
        order = np.argsort(keys[0], kind="stable") if len(keys) == 1 else np.lexsort(keys[::-1])
        self.places, self.keys = places[order], [key[order] for key in keys]

    def _parts(self) -> list[range]:
        return [range(k, min(k + self.per_key, self.depth)) for k in range(0, self.depth, self.per_key)]

    def pack(self, columns: list[np.ndarray]) -> np.ndarray:
        key = np.zeros(len(columns[0]), np.int64)
        for column in columns:
            key = (key << self.bits) | column
        return key

    def find(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) rank of the suffixes that begin with each window."""
        highest = (1 << self.bits) - 1
        upper = np.where(np.arange(self.depth) < lengths[:, None], windows, highest)
        low, high = ([self.pack([side[:, k] for k in part]) for part in self._parts()] for side in (windows, upper))
        first = np.searchsorted(self.keys[0], low[0], "left")
        last = np.searchsorted(self.keys[0], high[0], "right")
        if len(self.keys) > 1:
            # Windows longer than one key go on within the suffixes that share it.
            for i in np.flatnonzero((last > first) & (lengths > self.per_key)):
                a, b = first[i], last[i]
                for key, low_key, high_key in zip(self.keys[1:], low[1:], high[1:], strict=True):
                    a, b = (a + np.searchsorted(key[a:b], low_key[i], "left"),
                            a + np.searchsorted(key[a:b], high_key[i], "right"))
                first[i], last[i] = a, b
        return first, last


def scan(column: pa.Array, tests: TestSuffixes, runs: list[list[int]], matches: list[list[dict]]) -> dict[str, list]:
    """Looks all tests up in one shard of texts.

    ``runs`` and ``matches`` are what earlier blocks of tests gave for each text: hit words as
    first and last (exclusive) places in turn, and the longest match of each item.  Both come back
    with this block's.
    """
    words = split_words(column, SEPARATORS, LOWER)
    count, depth = len(column), tests.windows.shape[1]
    # An unknown word between texts keeps matches inside one text.
    starts = words.rows[:-1] + np.arange(count)
    cover = np.zeros(len(words.hashes) + count + 1, np.int64)
    for start, own in zip(starts, runs, strict=True):
        cover[start + np.array(own[::2], np.int64)] += 1
        cover[start + np.array(own[1::2], np.int64)] -= 1
    held: list[dict[str, tuple[int, int]]] = [{m["item"]: (-m["words"], m["first"]) for m in own} for own in matches]
    if len(words.hashes) and len(tests.windows):
        at = np.minimum(np.searchsorted(tests.vocabulary, words.hashes), len(tests.vocabulary) - 1)
        numbers = np.zeros(len(cover) - 1, np.int64)
        numbers[np.arange(len(at)) + np.repeat(np.arange(count), np.diff(words.rows))] = \
            np.where(tests.vocabulary[at] == words.hashes, at + 1, 0)
        suffixes = SuffixArray(numbers, len(tests.vocabulary), depth)
        first, last = suffixes.find(tests.windows, tests.lengths)
        seen = []
        for i in np.flatnonzero(last > first):
            places, holders = suffixes.places[first[i]:last[i]], tests.holders[i]
            np.add.at(cover, places, 1)
            np.add.at(cover, places + tests.lengths[i], -1)
            seen.append(np.column_stack((np.repeat(places, len(holders)), np.full(len(places) * len(holders), tests.lengths[i]),
                                         np.tile(holders, (len(places), 1)))))
        if seen:
            places, lengths, items, positions = np.concatenate(seen).T
            owners = np.searchsorted(starts, places, "right") - 1
            for row, item, place, size in longest_matches(places, owners, lengths, items, positions).tolist():
                name, match = tests.items[item], (-size, place - int(starts[row]))
                if name is not None:
                    held[row][name] = min(match, held[row].get(name, match))
    hit = np.cumsum(cover[:-1]) > 0
    edges = np.diff(np.concatenate(([False], hit, [False])).astype(np.int8))
    begins, ends = np.flatnonzero(edges > 0), np.flatnonzero(edges < 0)
    owner = np.searchsorted(starts, begins, "right") - 1
    bounds = np.searchsorted(owner, np.arange(count + 1))
    n_hit, longest = np.zeros(count, np.int64), np.zeros(count, np.int64)
    np.add.at(n_hit, owner, ends - begins)
    np.maximum.at(longest, owner, ends - begins)
    both = np.stack((begins - starts[owner], ends - starts[owner]), 1) if len(begins) else np.zeros((0, 2), np.int64)
    return {"n_words": np.diff(words.rows).tolist(), "n_hit": n_hit.tolist(), "longest_hit": longest.tolist(),
            "runs": [both[a:b].ravel().tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
            "matches": [[{"item": item, "first": first, "words": -size} for item, (size, first) in sorted(own.items())]
                        for own in held]}


def _shards(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Cuts a column into runs of rows of a bounded number of words, but at least one row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        base = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, base + SHARD_BYTES, "right")))
        yield start, stop
        start = stop


_MATCHES = "array<struct<item: string, first: int, words: int>>"
_FOUND = {"n_words": pa.int64(), "n_hit": pa.int64(), "longest_hit": pa.int64(), "runs": pa.list_(pa.int32()),
          "matches": pa.list_(pa.struct([("item", pa.string()), ("first", pa.int32()), ("words", pa.int32())]))}


def find_contamination(docs: DataFrame, tests: DataFrame, window: int = 10, *, text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text",
                       returned: list[str] | None = None, block_bytes: int = 32 << 20) -> DataFrame:
    """Marks documents that hold passages of test items.

    A document word is hit if it lies in an occurrence of ``window`` consecutive
    words of an item, or of a whole shorter item.  Returns one row per input row
    with the columns ``returned`` (all by default), and ``n_words``, ``n_hit``,
    ``n_items``, ``items_sha256`` (of the sorted item ids, joined by commas),
    ``longest_hit`` (the longest run of hit words), ``contaminated`` (any hit) and
    ``matches``: for each item, the longest passage that the text shares with it, by
    its first word (from 0) and length.  Such columns of the input are replaced.
    Null texts have no words.  Items without an id make hits, but have no match.

    Tests go to the executors in blocks of about ``block_bytes`` of text; beyond one block
    the documents are written to the checkpoint folder between the passes.
    """
    added = ["n_words", "n_hit", "n_items", "items_sha256", "longest_hit", "contaminated", "matches"]
    kept = [c for c in (docs.columns if returned is None else returned) if c not in added]
    items = tests.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")).dropna(subset="text")
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes))
    # The input's own columns travel in one struct, where their names can't clash with others.
    # A text that is kept is not sent there again.
    others = [c for c in kept if c != text_column] or kept
    own = [F.col(f"kept.`{c}`") if c in others else F.col("text").alias(c) for c in kept]
    rows = docs.select(F.col(text_column).alias("text"), F.lit(None).cast("array<int>").alias("runs"),
                       F.lit(None).cast(_MATCHES).alias("matches"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("kept"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        rows = _scan_rows(rows if not block else rows.checkpoint(), test_suffixes([tuple(r) for r in part], window),
                          with_text=others != kept or block < blocks - 1)
    return rows.select(*own, "n_words", "n_hit", F.size("matches").cast("long").alias("n_items"),
                       F.sha2(F.array_join("matches.item", ","), 256).alias("items_sha256"), "longest_hit",
                       (F.col("n_hit") > 0).alias("contaminated"), "matches")


def _scan_rows(rows: DataFrame, tests: TestSuffixes, with_text: bool) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(tests)
    carried = ["text", "kept"] if with_text else ["kept"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _shards(batch.column("text")):
                part = batch.slice(start, stop - start)
                runs, matches = ([own or [] for own in part.column(c).to_pylist()] for c in ("runs", "matches"))
                found = scan(part.column("text"), shared.value, runs, matches)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in carried), *(pa.array(found[c], kind) for c, kind in _FOUND.items())],
                    [*carried, *_FOUND])

    added = StructType.fromDDL(f"n_words long, n_hit long, longest_hit long, runs array<int>, matches {_MATCHES}")
    return rows.mapInArrow(find, StructType([*rows.select(*carried).schema.fields, *added.fields]))
