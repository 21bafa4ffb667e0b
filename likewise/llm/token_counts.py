"""Exact token counts of every prefix of a text, by dynamic programming over prefixes.

For a byte-pair encoding the last token of a prefix's encoding is the one
token ``t`` that ends there and may follow the last token of the prefix that
``t`` leaves over; "may follow" means that encoding both tokens' text gives
back the two tokens.  So each prefix extends an earlier one by one token, and
one pass over a text stores the exact count at every prefix.  Questions such
as "how long is the text" or "where must it be cut to fit 4096 tokens" are
then read from the table instead of encoding cut texts again.

No piece of the vocabulary holds a space mark after another character, so no
token crosses into a word from the text before it: the table of a text is the
running sum of its words' tables, and each distinct word is worked out once.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.words import WordMemo, byte_class, split_words, sum_by_row, take_ragged

SPACE_MARK = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_NEVER = 1 << 40
_LONG_WORD = 200  # longer words are worked out one by one


def _codes(points: np.ndarray) -> np.ndarray:
    points = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return (points ^ (points >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceTable:
    """A SentencePiece BPE vocabulary prepared for prefix tables.

    Pieces are numbered in the order in which merging makes them: 0 stands for
    characters outside the vocabulary, then come single characters, then merged
    pieces by falling score.  ``made`` maps the two pieces of a piece's last
    merge to it.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        scores = {sp.id_to_piece(i): sp.get_score(i) for i in range(sp.get_piece_size())
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in scores):
            raise ValueError("pieces that cross word borders are not supported")
        #: Tokens of 1, 2, ... spaces alone; longer runs begin with the longest piece of spaces.
        self.spaces = [1, *(len(sp.encode(SPACE_MARK * k)) for k in range(1, 64))]
        self.longest_space = max((len(p) for p in scores if not p.strip(SPACE_MARK)), default=1)
        single = sorted(p for p in scores if len(p) == 1)
        merged = sorted((p for p in scores if len(p) > 1 and p.strip(SPACE_MARK)), key=lambda p: -scores[p])
        self.order = {p: i for i, p in enumerate(single, 1)}
        self.left, self.right = list(range(len(single) + 1)), list(range(len(single) + 1))
        self.made: dict[tuple[int, int], int] = {}
        for piece in merged:
            for k in range(1, len(piece)):
                a, b = self.order.get(piece[:k]), self.order.get(piece[k:])
                if a and b and self.may_follow_one(a, b):
                    number = self.order[piece] = len(self.left)
                    self.left.append(a)
                    self.right.append(b)
                    self.made[a, b] = number
                    break
        self.longest = max(map(len, self.order))
        self._size = len(self.left)
        self._lefts, self._rights = np.array(self.left), np.array(self.right)
        keys = np.array([a * self._size + b for a, b in self.made], np.int64)
        by = np.argsort(keys)
        self._pairs, self._pair_made = keys[by], np.array(list(self.made.values()), np.int64)[by]
        hashes = np.zeros(len(self.order), np.uint64)
        numbers = np.array(list(self.order.values()), np.int64)
        lengths = np.array([len(p) for p in self.order])
        codes = _codes(_points("".join(self.order)))
        starts = np.cumsum(lengths) - lengths
        for step in range(self.longest):
            some = lengths > step
            hashes[some] = hashes[some] * _BASE + codes[starts[some] + step]
        by = np.argsort(hashes)
        self._hashes, self._numbers = hashes[by], numbers[by]

    def may_follow_one(self, a: int, b: int) -> bool:
        """Whether the encoding of the joined text of pieces ``a`` and ``b`` is those two pieces.

        Undoes the merges inside both pieces from the last to the first; at no
        time may the two pieces at the border have had an earlier merge.
        """
        limit = _NEVER
        while True:
            if self.made.get((a, b), _NEVER) < limit:
                return False
            if a > b:
                limit, a, before = a, self.right[a], a
                if a == before:
                    return True
            else:
                limit, b, before = b + 1, self.left[b], b
                if b == before:
                    return True

    def may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """``may_follow_one`` for arrays of pieces."""
        result = np.ones(len(a), bool)
        open_, limit = np.arange(len(a)), np.full(len(a), _NEVER)
        while len(open_):
            keys = a * self._size + b
            at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
            good = np.where(self._pairs[at] == keys, self._pair_made[at], _NEVER) >= limit
            result[open_[~good]] = False
            last_in_a = a > b
            next_a = np.where(last_in_a, self._rights[a], a)
            next_b = np.where(last_in_a, b, self._lefts[b])
            limit = np.where(last_in_a, a, b + 1)
            go = good & ((next_a != a) | (next_b != b))
            a, b, limit, open_ = next_a[go], next_b[go], limit[go], open_[go]
        return result

    def _one_word(self, word: str, counts: np.ndarray, bare: np.ndarray) -> None:
        """Fills the table of one word; for words too long to step through together with others."""
        last = [0] * (len(word) + 1)
        total = [0] * (len(word) + 1)
        alone = [False] * (len(word) + 1)
        follows = functools.lru_cache(maxsize=100_000)(self.may_follow_one)
        for end in range(1, len(word) + 1):
            for size in range(min(end, self.longest), 0, -1):
                piece = self.order.get(word[end - size:end], 0)
                if size == 1 or piece and (size == end or follows(last[end - size], piece)):
                    last[end] = piece
                    total[end] = total[end - size] + (1 if piece else len(word[end - 1].encode("utf-8", "replace")))
                    alone[end] = end == 1 if size == end else alone[end - size]
                    break
        counts[:], bare[:] = total[1:], alone[1:]

    def word_tables(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token counts at every prefix of words that begin with one space mark.

        Returns the counts (from one character to the whole word) of all words
        one after the other, whether the space mark is a token of its own in
        each prefix's encoding, and the words' lengths.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        points = _points("".join(words))
        codes = _codes(points)
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)  # tokens of an unknown character
        last, counts = np.zeros(len(points), np.int64), np.zeros(len(points), np.int32)
        bare = np.zeros(len(points), bool)
        prefix = np.zeros(len(points), np.uint64)
        powers = np.cumprod(np.full(self.longest, _BASE))
        for i in np.flatnonzero(lengths > _LONG_WORD):
            span = slice(offsets[i], offsets[i + 1])
            self._one_word(words[i], counts[span], bare[span])
        rows = np.flatnonzero((lengths <= _LONG_WORD) & (lengths > 0))
        step = 0
        while len(rows := rows[lengths[rows] > step]):
            at = offsets[rows] + step
            prefix[at] = codes[at] if step == 0 else prefix[at - 1] * _BASE + codes[at]
            for size in range(min(step + 1, self.longest), 0, -1):
                text = prefix[at] if size == step + 1 else prefix[at] - prefix[at - size] * powers[size - 1]
                place = np.minimum(np.searchsorted(self._hashes, text), len(self._hashes) - 1)
                found = self._hashes[place] == text
                piece = np.where(found, self._numbers[place], 0)
                if size == 1:
                    found[:] = True
                elif size <= step:
                    some = np.flatnonzero(found)
                    keys, inverse = np.unique(last[at[some] - size] * self._size + piece[some], return_inverse=True)
                    found[some] = self.may_follow(keys // self._size, keys % self._size)[inverse]
                taken, piece = at[found], piece[found]
                last[taken] = piece
                counts[taken] = (counts[taken - size] if size <= step else 0) + np.where(piece > 0, 1, widths[taken])
                bare[taken] = bare[taken - size] if size <= step else step == 0
                at = at[~found]
                if not len(at):
                    break
            step += 1
        return counts, bare, lengths


@functools.lru_cache(maxsize=2)
def piece_table(model: bytes) -> PieceTable:
    return PieceTable(model)


class PrefixCounter:
    """Prefix tables of whole columns of texts; remembers the words' tables."""

    def __init__(self, table: PieceTable):
        self._table = table
        self._memo = WordMemo(self._words, limit=1_000_000)
        self._spaces = byte_class(b" ")

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tables of words that begin with one or more spaces.

        The last space may join the word; spaces that stay over are cut from
        the left into the longest pieces of spaces.
        """
        runs = np.array([len(w) - len(w.lstrip(" ")) for w in words], np.int64)
        counts, bare, lengths = self._table.word_tables(
            [SPACE_MARK + w.lstrip(" ") for w in words])
        if (runs <= 1).all():
            return counts, lengths
        spaces = list(self._table.spaces)
        while len(spaces) < runs.max():
            spaces.append(spaces[-self._table.longest_space] + 1)
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        tables = []
        for i, run in enumerate(runs):
            own = counts[offsets[i]:offsets[i + 1]]
            if run > 1:
                alone = bare[offsets[i] + 1:offsets[i + 1]]
                own = np.concatenate((spaces[:run], own[1:] + np.where(alone, spaces[run - 1] - 1, spaces[run - 2])))
            tables.append(own)
        return np.concatenate(tables).astype(np.int32), lengths + runs - 1

    def count(self, column: pa.Array, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """For texts with a space put before them: their tokens, and the longest prefix within ``limit``.

        The prefix is measured in characters of the text without that space.
        """
        words = split_words(column, self._spaces, keep_separators=True)
        if not len(words.hashes):
            none = np.zeros(len(column), np.int64)
            return none, none
        slots = self._memo.look_up(words)
        values, offsets = self._memo.values, self._memo.offsets
        ends = values[offsets[slots + 1] - 1].astype(np.int64)
        tokens = sum_by_row(ends, words.rows)
        fits = sum_by_row(offsets[slots + 1] - offsets[slots], words.rows) - 1
        for row in np.flatnonzero(tokens > limit):
            own = slice(words.rows[row], words.rows[row + 1])
            sizes = offsets[slots[own] + 1] - offsets[slots[own]]
            before = np.repeat(np.cumsum(ends[own]) - ends[own], sizes)
            table = before + take_ragged(values, offsets, slots[own])
            fits[row] = np.flatnonzero(table <= limit)[-1] if (table <= limit).any() else 0
        return tokens, np.maximum(fits, 0)


def count_tokens(docs: DataFrame, model: bytes, limit: int = 4096, *,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Exact token counts of whole texts under a SentencePiece BPE model.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens``
    (no begin or end token), ``over_limit`` (more than ``limit`` tokens) and
    ``fit_chars``, the length of the longest prefix that encodes to at most
    ``limit`` tokens.  Null counts as an empty text, which has no tokens.
    Repeated rows stay repeated; other columns are ignored.
    """
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(piece_table(model))
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE_MARK), F.lit(" ")))).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(table.value)
        for batch in batches:
            tokens, fits = counter.count(batch.column(2), limit)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens), pa.array(tokens > limit), pa.array(fits)],
                ["id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return rows.mapInArrow(count, f"id {id_type}, n_bytes long, n_tokens long, over_limit boolean, "
                                  "fit_chars long").withColumnRenamed("id", id_column)
