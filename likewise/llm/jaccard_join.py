"""Groups of texts whose word shingles have a high Jaccard similarity, exactly.

**Families.**  Two sets that are similar enough differ in few shingles, so if
all shingles are dealt into more segments than that, some segments are equal.
Every set therefore emits hashes of its segments, and knows how many of them
a similar set must share: a set that shares fewer has no partner and leaves.
The others form families with those they share a segment with.  Similar sets
are always in one family, and other sets hardly ever.
(Sets differ in size by a bounded ratio, so the number of segments depends on
a class of sizes, and each set also emits the segments of the class below.
Small sets emit pairs of their lowest shingles instead, of which two similar
sets always share one.)

**The join.**  Inside a family an inverted index over the sets' lowest
shingles gives the candidates.  Its lists are ordered by the shingle's
position, and the block of entries whose position rules out enough overlap is
skipped whole.  Answers of a set also serve its likes: the overlaps of a set
with all others are derived from those of a similar set that is answered, by
going through the lists of the differing shingles only.  Candidates that are
linked already, through any chain, are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likewise.llm.components import connected_components
from likewise.llm.membership import part_by_membership
from likewise.llm.words import LOWER, WHITESPACE, byte_class, mix, split_words, take_ragged, text_slices

_SEPARATORS = byte_class(WHITESPACE)
_SMALL = 100  # sizes up to here emit pairs of shingles
_UNIT_SHINGLES = 1_000_000  # shingles that one join holds from each side
_C1, _C2 = np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles.

    A text with fewer words than a shingle has its whole sequence as one; a
    text without words, or null, has none.
    """
    found = split_words(column, _SEPARATORS, LOWER)
    hashes, count = found.hashes, len(found.hashes)
    shingles = hashes.copy()
    for k in range(1, min(words, count)):
        shingles[:count - k] = mix(shingles[:count - k] * _C1) + hashes[k:]
    shingles = mix(shingles * _C2)
    result = []
    for a, b in zip(found.rows[:-1], found.rows[1:], strict=True):
        if b - a >= words or a == b:
            result.append(np.unique(shingles[a:max(a, b - words + 1)]))
        else:
            whole = hashes[a:a + 1].copy()
            for k in range(a + 1, b):
                whole = mix(whole * _C1) + hashes[k:k + 1]
            result.append(mix(whole * _C2 + np.uint64(b - a)))
    return result


class Segments:
    """Hashes that two sets with a similarity of at least ``percent`` always share one of."""

    def __init__(self, percent: int):
        if not 50 < percent <= 100:
            raise ValueError("the similarity must be above 50 and at most 100 percent")
        self.percent = percent
        self._first = [1]  # smallest size of each class; a similar larger set is in the same class or the next

    def _class_of(self, size: int) -> int:
        while self._first[-1] <= size:
            self._first.append(self._first[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self._first, size, "right")) - 1

    def _pairs(self, own: np.ndarray) -> np.ndarray:
        common = -(-len(own) * self.percent // 100)  # least overlap with a similar set
        lowest = own[:len(own) - common + min(2, common)]
        if len(own) == 1:
            return mix(lowest * _C2)
        a, b = np.triu_indices(len(lowest), 1)
        return mix(mix(lowest[a] * _C1) + lowest[b])

    def _segments(self, own: np.ndarray, size_class: int) -> tuple[np.ndarray, int]:
        largest = self._first[size_class + 1] - 1
        differing = largest * (100 - self.percent) // self.percent  # most differing shingles of a similar pair
        count = differing + 1 + max(differing * 15 // 100, 7)
        segment = ((own >> np.uint64(7)) % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        sizes = np.bincount(segment, minlength=count)
        sums = np.zeros(count, np.uint64)
        full = sizes > 0
        sums[full] = np.add.reduceat(mix(own * _C1)[order], (np.cumsum(sizes) - sizes)[full])
        hashes = mix(sums + _C2 * (np.arange(count, dtype=np.uint64) + np.uint64(size_class << 32)))
        # ``count - differing`` segments are equal; those of them that are empty need not be told.
        equal = count - differing - int((~full).sum())
        return (hashes[full], equal) if equal > 0 else (hashes, 1)

    def of(self, own: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """Lists of hashes, each with the least number that a set shares with a similar one, if that shares the list."""
        if not len(own):
            return []
        size_class = self._class_of(len(own))
        result = []
        for k in (size_class - 1, size_class):
            if k >= 0 and self._first[k + 1] - 1 > _SMALL:
                result.append(self._segments(own, k))
            elif not result:
                result.append((self._pairs(own), 1))
        return result


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first set that it is linked with through similar pairs."""
    linked = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return linked
    owners = np.repeat(np.arange(len(sets)), sizes)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    shingles, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.cumsum(sizes) - sizes
    order = np.argsort(numbers, kind="stable")
    lists, list_starts = owners[order], np.searchsorted(numbers[order], np.arange(len(shingles) + 1))
    # Lists of the lowest shingles, ordered by position.
    low = places < np.repeat(sizes - -(-sizes * percent // 100) + 1, sizes)
    span = int(sizes.max()) + 1
    keys = numbers[low] * span + places[low]
    by_position = np.argsort(keys, kind="stable")
    keys, low_owners = keys[by_position], owners[low][by_position]
    answers: dict[int, np.ndarray] = {}  # overlaps of answered sets with all sets
    for x in np.argsort(sizes, kind="stable").tolist():
        size = int(sizes[x])
        if not size:
            continue
        own = numbers[first[x]:first[x] + size]
        probes = own[:size - -(-size * percent // 100) + 1] * span
        # A similar set has their first common shingle at a low position: the rest of each list is skipped.
        begin = np.searchsorted(keys, probes)
        end = np.searchsorted(keys, probes + size * (100 - percent) // percent, "right")
        total = int((end - begin).sum())
        if total <= len(begin):  # only its own entries
            continue
        steps = np.arange(total) - np.repeat(np.cumsum(end - begin) - (end - begin), end - begin)
        near = np.flatnonzero(np.bincount(low_owners[np.repeat(begin, end - begin) + steps], minlength=len(sets)))
        near = near[(linked[near] != linked[x]) & (sizes[near] * 100 >= size * percent) & (size * 100 >= sizes[near] * percent)]
        if not len(near):
            continue
        answered = np.intersect1d(near, list(answers)).tolist()
        overlaps = None
        if answered:
            like = max(answered, key=lambda y: answers[y][x])
            other = numbers[first[like]:first[like] + sizes[like]]
            if sizes[like] + size - 2 * answers[like][x] < size // 2:
                more, fewer = np.setdiff1d(own, other, True), np.setdiff1d(other, own, True)
                overlaps = (answers[like] + np.bincount(take_ragged(lists, list_starts, more), minlength=len(sets))
                            - np.bincount(take_ragged(lists, list_starts, fewer), minlength=len(sets)))
        if overlaps is None:
            overlaps = np.bincount(take_ragged(lists, list_starts, own), minlength=len(sets))
        if len(answers) >= 64:
            answers.pop(next(iter(answers)))
        answers[x] = overlaps
        similar = near[100 * overlaps[near] >= percent * (sizes[near] + size - overlaps[near])]
        if len(similar):
            groups = np.append(linked[similar], linked[x])
            linked[np.isin(linked, groups)] = groups.min()
    return linked


_NEED = (1 << 30) - 1  # part of a rule that holds the least number of shared segments; above it, the list's number
_PARTS = 4096  # ranges of segment hashes, told by their first 12 bits
_HELD_ENTRIES = 1 << 20  # entries that a task gathers before it sends them


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: bytes that hardly differ compress to nothing."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpacked(data: Sequence[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.concatenate([np.frombuffer(d, np.uint8).reshape(size, -1).T.ravel() for d in data]).view(kind)


def _segment_entries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Segment hashes with their documents and rules, packed into one row for many entries of a range of hashes.

    Rows with a negative ``part`` tell of each document a hash that equal sets
    share and the number of shingles instead, so texts are read once.  Of equal sets in a task, only the first emits its segments.  Hashes keep 44
    bits, since two segments that are taken for equal by chance only cost a comparison.
    """
    names = ["part", "segments", "ids", "rules"]

    def pack_documents(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.array([mix(mix(s).sum(keepdims=True) + np.uint64(len(s)))[0] for s in sets], np.uint64)
        columns = [keys, np.array(ids.to_pylist(), np.int64), np.array([len(s) for s in sets], np.int32)]
        part = -1 - int(mix(columns[1][:1].view(np.uint64))[0] >> np.uint64(52))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), *[pa.array([_packed(c)], pa.binary()) for c in columns]], names)

    def pack(hashes: list[np.ndarray], ids: list[int], rules: list[int]) -> pa.RecordBatch:
        counts = [len(h) for h in hashes]
        segments = np.concatenate(hashes)
        parts = (segments >> np.uint64(52)).astype(np.int16)
        order = np.argsort(parts, kind="stable")
        present, begins = np.unique(parts[order], return_index=True)
        columns = [(segments >> np.uint64(20)).astype(np.uint32), np.repeat(np.array(ids, np.int64), counts),
                   np.repeat(np.array(rules, np.int32), counts)]
        return pa.RecordBatch.from_arrays(
            [pa.array(present, pa.int32()), *[pa.array(map(_packed, np.split(c[order], begins[1:])), pa.binary()) for c in columns]],
            names)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments, seen = Segments(percent), set()
        hashes, ids, rules, held = [], [], [], 0
        for batch in batches:
            for part in text_slices(batch, 1):
                sets = shingle_sets(part.column(1), words)
                yield pack_documents(part.column(0), sets)
                for doc_id, own in zip(part.column(0).to_pylist(), sets, strict=True):
                    key = hash(own.tobytes())
                    if len(own) and key not in seen:
                        seen.add(key)
                        for number, (own_hashes, need) in enumerate(segments.of(own)):
                            hashes.append(own_hashes)
                            ids.append(doc_id)
                            rules.append((number << 30) + min(need, _NEED))
                            held += len(own_hashes)
                if held >= _HELD_ENTRIES:
                    yield pack(hashes, ids, rules)
                    hashes, ids, rules, held = [], [], [], 0
        if held:
            yield pack(hashes, ids, rules)

    return docs.mapInArrow(emit, "part int, segments binary, ids binary, rules binary")


def _shared_entries(entries: DataFrame) -> DataFrame:
    """Entries whose segment another document has too, as ``segment``, ``id`` and ``rule``.

    Each document also has a row with its ``n_shingles``, and ``segment`` is then the hash of its set.
    """
    names = ["segment", "id", "rule", "n_shingles"]

    def shared(part: int, rows: list[tuple[bytes, bytes, bytes]]) -> pa.RecordBatch:
        kinds = (np.uint32 if part >= 0 else np.int64, np.int64, np.int32)
        segments, ids, rules = (_unpacked(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True))
        if part < 0:
            return pa.RecordBatch.from_arrays([pa.array(segments), pa.array(ids), pa.nulls(len(ids), pa.int32()), pa.array(rules)], names)
        order = np.argsort(segments, kind="stable")
        same = segments[order[1:]] == segments[order[:-1]]
        kept = order[np.concatenate(([False], same)) | np.concatenate((same, [False]))]
        return pa.RecordBatch.from_arrays([pa.array(segments[kept].astype(np.int64) + (part << 32)), pa.array(ids[kept]),
                                           pa.array(rules[kept]), pa.nulls(len(kept), pa.int32())], names)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            for part, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part != current and rows:
                    yield shared(current, rows)
                    rows = []
                current = part
                rows.append(row)
        if rows:
            yield shared(current, rows)

    return entries.repartition("part").sortWithinPartitions("part").mapInArrow(
        keep, "segment long, id long, rule int, n_shingles int")


def _shared_segments(shared: DataFrame) -> DataFrame:
    """Links each document that can have a partner to the first on each list of a segment; ``a`` and ``b``."""
    lists = shared.where("rule IS NOT NULL").groupBy("id", "rule").agg(F.collect_list("segment").alias("segments"))
    able = lists.where(F.size("segments") >= F.col("rule").bitwiseAND(_NEED))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, leader = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            segments, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            begins = np.concatenate(([True], segments[1:] != segments[:-1]))
            leaders = ids[np.maximum.accumulate(np.where(begins, np.arange(len(ids)), 0))]
            if segments[0] == segment:  # the list began in the batch before
                leaders = np.where(np.cumsum(begins) == 1, leader, leaders)
            segment, leader = segments[-1], leaders[-1]
            pairs = np.unique(np.stack((leaders, ids), 1)[leaders != ids], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (able.select(F.explode("segments").alias("segment"), "id")
            .repartition("segment").sortWithinPartitions("segment", "id")
            .mapInArrow(link, "a long, b long").distinct())


def _family_links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links of similar documents within units, one star per group and unit; ``a`` and ``b``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[int] = []
        sets: list[np.ndarray] = []
        units: list[tuple] = []

        def links(upto: int) -> pa.RecordBatch:
            roots = link_sets(sets[:upto], percent)
            own = np.array(ids[:upto], np.int64)
            some = roots != np.arange(upto)
            return pa.RecordBatch.from_arrays([pa.array(own[roots[some]]), pa.array(own[some])], ["a", "b"])

        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            ids += batch.column("id").to_pylist()
            sets += shingle_sets(batch.column("text"), words)
            units += zip(*(batch.column(c).to_pylist() for c in ("family", "i", "j")), strict=True)
            # Whole units are joined, several small ones together; the last may go on in the next slice.
            upto = len(units)
            while upto and units[upto - 1] == units[-1]:
                upto -= 1
            if upto and sum(map(len, sets)) > _UNIT_SHINGLES:
                yield links(upto)
                del ids[:upto], sets[:upto], units[:upto]
        if ids:
            yield links(len(ids))

    # The shuffle of the few links ends the stage, so tasks need no second Python process for what is done with them.
    return members.mapInArrow(join, "a long, b long").distinct()


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Connected groups of documents with a Jaccard similarity of at least ``percent`` over shingles.

    A shingle is ``words`` consecutive words, after A-Z are lower-cased.
    Returns one row per input row: the id (a long), ``n_shingles`` (distinct
    shingles) and ``component_id``, the smallest id reachable through similar
    pairs.  Texts without words, or null, have no shingles and no links.  Ids
    must be unique; rows repeated with their id share their group.

    Shingles and equal sets are told apart by 64-bit hashes.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    shared = _shared_entries(_segment_entries(docs, words, percent)).checkpoint()
    measured = shared.where("rule IS NULL").select("id", F.col("n_shingles").cast("long").alias("n_shingles"),
                                                   F.when(F.col("n_shingles") > 0, F.col("segment")).alias("set_key"))
    families = connected_components(_shared_segments(shared)).withColumnRenamed("component", "family")
    families = families.join(measured.select("id", "n_shingles"), "id").checkpoint()
    # A family too large for one task is cut into blocks, and every two blocks are joined.
    blocks = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / _UNIT_SHINGLES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    units = (families.join(blocks, "family").withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", "family", F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")))
    possible, _ = part_by_membership(docs, "id", families.select("id"))
    members = (possible.join(units.hint("shuffle_hash"), "id").select("id", "text", "family", "i", "j")
               .repartition("family", "i", "j").sortWithinPartitions("family", "i", "j", "id"))
    groups = connected_components(_family_links(members, words, percent)).withColumnRenamed("component", "group")
    # Equal sets share a group, also those that emitted nothing.
    keyed = measured.join(groups, "id", "left").groupBy("set_key").agg(
        F.min("group").alias("group"), F.min("id").alias("lowest"))
    keyed = keyed.where(F.col("set_key").isNotNull()).withColumn("group", F.coalesce("group", "lowest"))
    lowest = keyed.groupBy("group").agg(F.min("lowest").alias("component_id"))
    labels = keyed.join(lowest, "group").select("set_key", "component_id")
    return (measured.join(labels, "set_key", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
