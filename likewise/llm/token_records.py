"""Token ids in length-delimited binary records, with an index for shuffled reads.

A record file is a sequence of frames, all numbers little-endian:

    length of the payload   8 bytes, unsigned
    masked checksum of it   4 bytes
    payload                 document id (8 bytes, signed), bytes per token id
                            (1 byte: 2 or 4), then the token ids
    masked checksum of it   4 bytes

A checksum is the CRC-32 of the bytes, rotated right by 15 bits plus a
constant, so that a checksum over data that holds checksums stays sound.  The
index file beside it has one entry a record: document id, place of the frame
and number of tokens.  Token ids take two bytes where the vocabulary allows.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.llm.words import LOWER, Words, WordMemo, split_words, take_ragged
from likewise.session import run_dir

INDEX_ENTRY = np.dtype([("id", "<i8"), ("place", "<u8"), ("tokens", "<u4")])
_WORDS_PER_CALL = 200


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """One record."""
    payload = struct.pack("<qB", doc_id, ids.dtype.itemsize) + ids.astype(ids.dtype.newbyteorder("<")).tobytes()
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_checksum(length)), payload,
                     struct.pack("<I", masked_checksum(payload))))


def read_frames(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Document id and token ids of each record; raises ValueError on a damaged one."""
    at = 0
    while at < len(data):
        length, check = struct.unpack_from("<QI", data, at)
        payload = data[at + 12:at + 12 + length]
        if masked_checksum(data[at:at + 8]) != check or len(payload) != length or \
                struct.unpack_from("<I", data, at + 12 + length)[0] != masked_checksum(payload):
            raise ValueError(f"damaged record at byte {at}")
        doc_id, width = struct.unpack_from("<qB", payload)
        yield doc_id, np.frombuffer(payload, f"<u{width}", offset=9)
        at += 16 + length


class Encoder:
    """Token ids of whole columns of texts.

    A tokenizer that lower-cases and cuts at white space, digits and between
    letters and punctuation gives a text the ids of its words, one after the
    other; then each distinct word is encoded once.  Any other tokenizer, and
    any text that holds one of the special tokens' strings, encodes whole texts.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._special = [t["content"] for t in config["added_tokens"]]
        normalizer, splitter = config["normalizer"] or {}, config["pre_tokenizer"] or {}
        splits = [p.get("pattern", {}).get("Regex") for p in splitter.get("pretokenizers", [])]
        self._by_word = ([n["type"] for n in normalizer.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
                         and splits == [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", None])
        self.dtype = np.uint16 if self._tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        suffix = config["model"].get("end_of_word_suffix") or ""
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        self._by_word = self._by_word and bool(suffix)
        self._memo = WordMemo(self._words)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, many of them in one call."""
        # A word of printable ASCII without an apostrophe is one piece and has one token that ends a word.
        # A control character beside a letter or digit is a piece of its own.
        plain = np.fromiter((w.isascii() and w.isprintable() and "'" not in w for w in words), bool, len(words))
        counts, parts = np.zeros(len(words), np.int64), []
        order = np.concatenate((np.flatnonzero(plain), np.flatnonzero(~plain)))
        for group, one_piece in ((np.flatnonzero(plain), True), (np.flatnonzero(~plain), False)):
            for i in range(0, len(group), _WORDS_PER_CALL):
                own = group[i:i + _WORDS_PER_CALL]
                part = [words[k] for k in own]
                encode = self._tokenizer.encode_batch_fast if one_piece else self._tokenizer.encode_batch
                encoding = encode([" ".join(part)], add_special_tokens=False)[0]
                ids = np.array(encoding.ids, self.dtype)
                if one_piece:
                    ends = np.flatnonzero(self._ends_word[ids]) + 1
                    counts[own] = np.diff(ends, prepend=0)
                else:
                    ends = np.cumsum([len(w) + 1 for w in part])
                    begins = np.array([a for a, _ in encoding.offsets], np.int64)
                    counts[own] = np.bincount(np.searchsorted(ends, begins, "right"), minlength=len(part))
                parts.append(ids)
        if not parts:
            return np.zeros(0, self.dtype), counts
        # Back into the words' own order.
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return take_ragged(np.concatenate(parts), np.concatenate(([0], np.cumsum(counts[order]))), place), counts

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text, without special tokens; null counts as empty."""
        column = pc.fill_null(column, "")
        if not self._by_word:
            return [np.array(e.ids, self.dtype)
                    for e in self._tokenizer.encode_batch(column.to_pylist(), add_special_tokens=False)]
        words = split_tokens(column)
        slots = self._memo.look_up(words) if len(words.hashes) else np.zeros(0, np.int64)
        values, offsets = self._memo.values, self._memo.offsets
        result = [take_ragged(values, offsets, slots[a:b]) if b > a else np.zeros(0, self.dtype)
                  for a, b in zip(words.rows[:-1], words.rows[1:], strict=True)]
        special = np.zeros(len(column), bool)
        for text in self._special:
            special |= pc.match_substring(column, text).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(special):
            result[i] = np.array(self._tokenizer.encode(column[i].as_py(), add_special_tokens=False).ids, self.dtype)
        return result


def _borders() -> np.ndarray:
    """Pairs of neighbouring bytes between which a token always ends."""
    kind = np.zeros(256, np.int8)  # 0: other bytes and the apostrophe, which may join its neighbours
    kind[33:127] = 3
    kind[48:58] = 2
    kind[65:91] = kind[97:123] = 1
    kind[39] = 0
    a, b = kind[:, None], kind[None, :]
    return (a > 0) & (b > 0) & ((a != b) | (a == 2))


_BORDERS = _borders()
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def split_tokens(column: pa.Array) -> Words:
    """Words cut at white space and at the borders that the tokenizer never crosses."""
    return split_words(column, _SPACES, LOWER, borders=_BORDERS)


def write_records(docs: DataFrame, definition: bytes, folder: str, end_id: int | None = None, *,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes whole texts and writes them in ascending id order to record files in ``folder``.

    ``folder`` must be reachable from every executor.  Each document gets
    ``end_id`` after its last token, if given.  A null text has no other
    tokens; a null id is not allowed.  Equal ids keep no particular order.
    Returns the written blocks, one row per run of records in a file: ``file``,
    ``place``, ``size`` (bytes), ``records``, ``tokens``, ``first_id`` and
    ``start`` (tokens in all blocks before it).  Files of failed or repeated
    task attempts have names of their own and are not in it.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if encoder is None:
                encoder = Encoder(shared.value)
                store, root = fs.FileSystem.from_uri(folder)
                name = f"{root}/{batch.column(0)[0].as_py():020d}-{uuid.uuid4().hex[:12]}"
                store.create_dir(root)
                out, index, place = store.open_output_stream(f"{name}.records"), [], 0
                blocks = []
            frames, entries, total = [], np.zeros(batch.num_rows, INDEX_ENTRY), 0
            for i, (doc_id, ids) in enumerate(zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1)),
                                                  strict=True)):
                if end_id is not None:
                    ids = np.append(ids, encoder.dtype(end_id))
                frames.append(frame(doc_id, ids))
                entries[i] = doc_id, place + total, len(ids)
                total += len(frames[-1])
            out.write(b"".join(frames))
            index.append(entries)
            blocks.append((f"{name}.records", place, total, len(entries), int(entries["tokens"].sum()),
                           int(entries["id"][0])))
            place += total
        if encoder is not None:
            out.close()
            with store.open_output_stream(f"{name}.index") as stream:
                stream.write(np.concatenate(index).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*blocks, strict=True)],
                                             ["file", "place", "size", "records", "tokens", "first_id"])

    manifest = f"{folder}/blocks"
    (rows.repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(write, "file string, place long, size long, records long, tokens long, first_id long")
     .write.parquet(manifest))
    # One row per block of thousands of documents: small enough to number in one task.
    before = Window.orderBy("first_id", "file", "place").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(manifest).withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_records(blocks: DataFrame, folder: str) -> DataFrame:
    """Documents of record files: ``doc_id``, ``start`` (tokens before it), ``n_tokens`` and ``ids_crc32``.

    ``blocks`` comes from ``write_records``.  The checksum is that of the ids
    as unsigned 32-bit little-endian integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for block in batch.to_pylist():
                with store.open_input_file(block["file"]) as stream:
                    data = stream.read_at(block["size"], block["place"])
                ids, counts, checks = [], [], []
                for doc_id, tokens in read_frames(data):
                    ids.append(doc_id)
                    counts.append(len(tokens))
                    checks.append(zlib.crc32(tokens.astype("<u4").tobytes()))
                counts = np.array(counts, np.int64)
                starts = block["start"] + np.cumsum(counts) - counts
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts), pa.array(counts), pa.array(checks, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    parts = max(1, blocks.sparkSession.sparkContext.defaultParallelism)
    return (blocks.select("file", "place", "size", "start").repartition(max(parts, blocks.count()), "file", "place")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def shuffled_read(store: fs.FileSystem, name: str, order: np.random.Generator) -> Iterator[tuple[int, np.ndarray]]:
    """Documents of one record file in random order, found through its index."""
    with store.open_input_file(f"{name}.index") as stream:
        index = np.frombuffer(stream.read(), INDEX_ENTRY)
    with store.open_input_file(f"{name}.records") as stream:
        for i in order.permutation(len(index)):
            place = int(index["place"][i])
            length = struct.unpack("<Q", stream.read_at(8, place))[0]
            yield from read_frames(stream.read_at(length + 16, place))


def token_files(docs: DataFrame, definition: bytes, end_id: int) -> DataFrame:
    """Writes the documents' record files under the shared folder and reads them back."""
    folder = run_dir(docs.sparkSession, "token-records")
    return read_records(write_records(docs, definition, folder, end_id), folder)
