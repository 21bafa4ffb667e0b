"""Vectorised word splitting over Arrow string columns.

Whole Arrow batches are split and hashed with numpy on the column's byte
buffer, so no Python string is made per word.  Work that depends on a word
alone is done once per distinct word (``WordMemo``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 21  # bytes whose 8-byte temporaries are alive at a time
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

WHITESPACE = b" \t\n\x0b\x0c\r"


def byte_class(members: bytes) -> np.ndarray:
    """Lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of a column: byte spans in ``data``, 64-bit hashes, and each row's range of words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray  # row i holds words rows[i]:rows[i + 1]

    def text(self, index: int) -> str:
        return self.data[self.starts[index]:self.ends[index]].tobytes().decode("utf-8", "replace")


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; null counts as empty."""
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width, len(column) + 1 + column.offset)[column.offset:]
    offsets = offsets.astype(np.int64)
    data = column.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``most`` bytes of text, or of one longer text.

    What is computed for each word takes many times the text's size, so a whole
    batch of long texts would need much memory.
    """
    offsets, row = column_bytes(batch.column(column))[1], 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield batch.slice(row, last - row)
        row = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    terms = values[data[np.repeat(starts, lengths) + place]] * powers[place]
    return mix(np.add.reduceat(terms, first))


def split_words(column: pa.Array, separators: np.ndarray, fold: np.ndarray | None = None,
                keep_separators: bool = False, borders: np.ndarray | None = None) -> Words:
    """Splits each row at bytes of the class ``separators``.

    ``borders[a, b]`` says that a word also ends between neighbouring bytes a and b.

    Hashes are taken after mapping bytes through ``fold``.  With
    ``keep_separators`` a word also takes the separators before it (and a last
    word may be separators alone), so that the words of a row join to its text.
    """
    data, offsets = column_bytes(column)
    rng = np.random.default_rng(20)
    values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if fold is not None:
        values = values[fold]
    starts, ends, hashes = [], [], []
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _SLICE_BYTES, "right")) - 1)
        low, high = offsets[row], offsets[last]
        part = data[low:high]
        if len(part):
            fresh = np.zeros(len(part) + 1, bool)  # places where a row, or the text after a border, begins
            fresh[offsets[row:last] - low] = True
            if borders is not None:
                fresh[1:-1] |= borders[part[:-1], part[1:]]
            inside = ~separators[part]
            after = np.concatenate(([False], inside[:-1]))
            if keep_separators:
                s = np.flatnonzero(~inside & after | fresh[:-1])
                e = np.append(s[1:], len(part))
            else:
                s = np.flatnonzero(inside & (~after | fresh[:-1]))
                fresh[-1] = True
                e = np.flatnonzero(inside & (fresh[1:] | ~np.append(inside[1:], False))) + 1
            if len(s):
                hashes.append(_hash_spans(part, s, e, values))
                starts.append(s + low)
                ends.append(e + low)
        row = last
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    begins = np.concatenate(starts)
    return Words(data, begins, np.concatenate(ends), np.concatenate(hashes), np.searchsorted(begins, offsets))


class WordMemo:
    """Results of a function of single words, kept for words seen before.

    ``compute`` takes a list of distinct words and returns a flat array of
    values and the number of values of each word.  When more than ``limit``
    words are held, the memo starts afresh, so its memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 2_000_000):
        self._compute, self._limit = compute, limit
        self._clear()

    def _clear(self) -> None:
        self._keys, self._slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.values: np.ndarray | None = None
        self.offsets = np.zeros(1, np.int64)

    def look_up(self, words: Words) -> np.ndarray:
        """Slot of each word: its values are ``values[offsets[slot]:offsets[slot + 1]]``."""
        distinct, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._clear()
        place = np.searchsorted(self._keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == distinct[inside]
        if not known.all() or self.values is None:
            new = first[~known]
            values, counts = self._compute([words.text(i) for i in new])
            slots = np.arange(len(new)) + len(self.offsets) - 1
            self.values = values if self.values is None else np.concatenate((self.values, values))
            self.offsets = np.concatenate((self.offsets, self.offsets[-1] + np.cumsum(counts, dtype=np.int64)))
            keys = np.concatenate((self._keys, distinct[~known]))
            order = np.argsort(keys, kind="stable")
            self._keys, self._slots = keys[order], np.concatenate((self._slots, slots))[order]
            place = np.searchsorted(self._keys, distinct)
        return self._slots[place][inverse]


def sum_by_row(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sums of consecutive ranges ``rows[i]:rows[i + 1]``; an empty range gives 0."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)))
    return total[rows[1:]] - total[rows[:-1]]


def take_ragged(values: np.ndarray, offsets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The values of all slots, one after the other."""
    counts = offsets[slots + 1] - offsets[slots]
    first = np.cumsum(counts) - counts
    return values[np.repeat(offsets[slots] - first, counts) + np.arange(int(counts.sum()))]
