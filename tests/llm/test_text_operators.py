"""Text operators against brute-force versions, on small made-up rows and the odd tables."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from likewise.llm import (components, decontamination, jaccard_join, language_id, mixing, personal_data, queries, sharding,
                          token_counts, token_records, words)
from likewise.llm.components import connected_components
from likewise.llm.membership import part_by_membership

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Made up for the tests: odd white space, stray control characters, scripts without spaces, repeated and missing texts.
TEXTS = [None, "", "   ", "one", "one two three", "One  two\tTHREE four five six seven eight nine ten eleven",
         "été, naïve «words» — don't 12345", "日本語のテキスト", "<|endoftext|> and <s> </s>", "a" * 500 + " b", "\n\n x \x00 y",
         "é x≠y Don'T I'LL", "...---... !!!", "               pad", "one two three",
         "\x01a", "a\x7fb", "7\x1f \x08x1\x0e. plain"]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark, odd):
    return spark.read.parquet(f"{odd}/documents.parquet")


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_prefix_token_counts_equal_the_encoder(spark, made):
    model = queries.vocabulary_file("piece_bpe_32k.model")
    encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
    counter = token_counts.PrefixCounter(token_counts.piece_table(model))
    rng = random.Random(3)
    texts = [t for t in TEXTS if t] + ["".join(rng.choice("aeth rn.  is") for _ in range(80)) for _ in range(50)]
    for text in texts:
        prefixes = [text[:k] for k in range(1, len(text) + 1)]
        want = [len(ids) for ids in encoder.encode(prefixes)]
        got, fits = counter.count(pa.array([" " + p for p in prefixes]), 10)
        assert got.tolist() == want, text
        assert fits[-1] == max(k for k in range(len(text) + 1) if ([0, *want])[k] <= 10)
    got = by_id(token_counts.count_tokens(made, model, limit=5))
    for i, text in enumerate(TEXTS):
        count = len(encoder.encode(text or ""))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (count, len((text or "").encode()), count > 5)
    assert token_counts.count_tokens(empty(spark), model).count() == 0


def test_token_records_round_trip(spark, made, tmp_path):
    definition = queries.vocabulary_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(definition.decode())
    got = by_id(token_records.token_files(made.orderBy(F.desc("doc_id")), definition, end_id=2))
    start = 0
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids)), text
        assert got[i]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)), text
        start += len(ids)
    assert token_records.token_files(empty(spark), definition, end_id=2).count() == 0


def test_damaged_records_are_found():
    data = token_records.frame(7, np.arange(5, dtype=np.uint16)) + token_records.frame(8, np.zeros(0, np.uint16))
    assert [(i, ids.tolist()) for i, ids in token_records.read_frames(data)] == [(7, [0, 1, 2, 3, 4]), (8, [])]
    for place in range(len(data)):
        broken = bytearray(data)
        broken[place] ^= 1
        with pytest.raises((ValueError, struct.error)):
            list(token_records.read_frames(bytes(broken)))


def test_word_encoding_equals_whole_texts(odd_docs):
    definition = queries.vocabulary_file("word_bpe_49k.json")
    texts = [r[0] for r in odd_docs.select("text").limit(150).collect()]
    want = Tokenizer.from_str(definition.decode()).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = token_records.Encoder(definition).encode(pa.array(texts))
    assert all(a.tolist() == b.ids for a, b in zip(got, want, strict=True))


def brute_personal_data(text):
    """The base kinds by plain pattern search over the whole text."""
    def luhn(digits):
        double = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 * (d > 9) for d in double) % 10 == 0

    def digits(s):
        return re.sub("[^0-9]", "", s)

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (rule, good) in rules.items()
            for m in re.finditer(rule, text) if good(m[0])]


def test_personal_data_equals_pattern_search(spark, made, odd_docs):
    rng = random.Random(4)
    # Made-up strings of the characters that personal data consists of.
    texts = ["".join(rng.choice("ab.@@--+ 0123456789().%é") for _ in range(rng.randrange(120))) for _ in range(3000)]
    texts += ["a@b@c.com x@y.z@q.r", "1.2.3.4.5.6.7.8 999.1.1.1.1", "4111 1111-1111 1111 +1 (017) 555-7713"]
    texts += [r[0] or "" for r in odd_docs.select("text").collect()]
    for text in texts:
        base = [tuple(s) for s in personal_data.find_spans(text) if s.kind in personal_data.BASE_KINDS]
        assert base == brute_personal_data(text), text
    spans = personal_data.find_spans('see https://a.example/x and token = "0a1b2c3d4e5f" or TOKEN none')
    assert [(s.kind, s.start) for s in spans] == [("url", 4), ("account", 37)]
    got = by_id(personal_data.find_personal_data(made))
    assert got[0]["base_sha256"] == hashlib.sha256(b"").hexdigest() and len(got) == len(TEXTS)
    assert personal_data.find_personal_data(empty(spark)).count() == 0


def test_identifiers_of_any_length_and_grouped_ibans():
    # Made-up keys, and IBANs from public format examples; none is a real account.
    long_key, digest = "key_" + "a1B2c3" * 15, "0f" * 64
    for text, want in ((f"token: {long_key}.", long_key), (f"secret={digest}", digest),
                       ("IBAN DE89 3704 0044 0532 0130 00 is ours", "DE89 3704 0044 0532 0130 00"),
                       ("iban: GB82 WEST 1234 5698 7654 32, thanks", "GB82 WEST 1234 5698 7654 32"),
                       ("IBAN NO93 8601 1117 947", "NO93 8601 1117 947"),
                       ("IBAN DE89370400440532013000", "DE89370400440532013000"),
                       ("IBAN DE88 3704 0044 0532 0130 00", None), ("IBAN DE89 3704 0044", None)):
        found = [text[s.start:s.end] for s in personal_data.find_spans(text) if s.kind == "account"]
        assert found == ([want] if want else []), text


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_contamination(text, items, window=10):
    words, hit, held = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(window, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    held.add(str(item_id))
    return len(words), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit)


def brute_longest(text, item, window=10):
    """The longest common run of words, if it has ``window`` words or the whole item: first place and length."""
    words, own, best = words_of(text), words_of(item), (0, 0)
    for at in range(len(words)):
        for k in range(len(own)):
            size = 0
            while at + size < len(words) and k + size < len(own) and words[at + size] == own[k + size]:
                size += 1
            best = min(best, (-size, at))
    return (best[1], -best[0]) if -best[0] >= max(1, min(window, len(own))) else None


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_contamination_equals_brute_force(spark, made, block_bytes):
    rng = random.Random(5)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)] + TEXTS
    items = [(i, " ".join(rng.choice("ab") for _ in range(rng.choice([0, 1, 5, 12, 14])))) for i in range(20)]
    items += [(20, "One two; three"), (21, None), (22, items[3][1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(decontamination.find_contamination(docs, tests, block_bytes=block_bytes))
    for i, text in enumerate(texts):
        row = got[i]
        assert (row["n_words"], row["n_hit"], row["n_items"], row["items_sha256"], row["contaminated"]) == \
            brute_contamination(text, items), text
        assert row["text"] == text and row["longest_hit"] <= row["n_hit"]
        longest = {str(k): brute_longest(text, item) for k, item in items}
        assert {m["item"]: (m["first"], m["words"]) for m in row["matches"]} == {k: v for k, v in longest.items() if v}
    nameless = decontamination.find_contamination(docs, tests.select(F.lit(None).cast("long").alias("item_id"), "text"))
    assert {r["doc_id"]: r["n_hit"] for r in nameless.collect()} == {i: r["n_hit"] for i, r in got.items()}
    assert nameless.where("n_items > 0").count() == 0
    clashing = docs.select("*", *[F.lit(7).alias(c) for c in ("_text", "runs", "kept", "_items", "item")])
    found = decontamination.find_contamination(clashing, tests)
    assert found.columns[:7] == clashing.columns and found.where("kept = 7 and runs = 7").count() == len(texts)
    assert decontamination.find_contamination(made, tests.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_contamination(empty(spark), tests).count() == 0


def brute_groups(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    label = {i: i for i in sets}
    ids = sorted(sets)
    changed = True
    links = [(a, b) for n, a in enumerate(ids) for b in ids[n + 1:]
             if sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b]))
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {i: (len(sets[i]), label[i]) for i in ids}


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, sf001, words, percent):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = list(TEXTS)
    for size in (6, 9, 15, 30, 60, 120, 300, 700):  # near copies at all distances around the threshold
        for _ in range(3):
            base = [rng.choice(vocabulary) for _ in range(size)]
            for edits in range(0, 12):
                copy = list(base)
                for _ in range(edits * max(1, size // 150)):
                    copy[rng.randrange(size)] = rng.choice(vocabulary)
                texts.append(" ".join(copy if edits % 3 else copy[:-1]))
    texts += [r[0] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in
           jaccard_join.similar_groups(docs, words, percent).collect()}
    assert got == brute_groups(enumerate(texts), words, percent)


def test_large_families_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_UNIT_SHINGLES", 500)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:k], "x", *base[k:]]) for k in range(0, 120, 4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["component_id"] for r in jaccard_join.similar_groups(docs, 4, 85).collect()} == {0}
    assert jaccard_join.similar_groups(empty(spark)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(5, k) for k in range(100, 130)] + [(7, 7), (130, 131), (131, 130)]
    got = {r["id"]: r["component"] for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 10 for i in range(10, 61)} | {i: 5 for i in [5, *range(100, 130)]} | {130: 130, 131: 130}
    assert got == want


def fair_targets(sizes, weights, budget, most):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, total = set(), budget * sum(sizes.values())
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = [s for s in order if s not in capped]
        target = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if target[s] > most * sizes[s]}
        if not over:
            return target | {s: most * sizes[s] for s in capped}
        capped |= over


def test_mix_reaches_its_targets(spark, made, odd_docs):
    for docs in (made, odd_docs.dropDuplicates(["doc_id"])):
        rows = docs.select("doc_id", "text", "source").collect()
        size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
        sizes = {}
        for r in rows:
            sizes[r[2]] = sizes.get(r[2], 0) + size[r[0]]
        targets = fair_targets(sizes, (3, 1, 2), 1.5, 2)
        got = by_id(mixing.mix_sources(docs))
        assert len(got) == len(rows)
        taken = dict.fromkeys(sizes, 0)
        for r in rows:
            row = got[r[0]]
            assert row["size"] == size[r[0]] and row["source_size"] == sizes[r[2]]
            assert row["target"] == pytest.approx(targets[r[2]]) and 0 <= row["taken"] <= 2 * row["size"]
            taken[r[2]] += row["taken"]
        assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
        assert by_id(mixing.mix_sources(docs.repartition(3))) == got
        mixed = mixing.mixed_documents(docs)
        assert mixed.columns == docs.columns
        count = F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))
        assert {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(count)).collect() if r[1]} == \
            {s: n for s, n in taken.items() if n}
    assert mixing.mix_sources(empty(spark)).count() == 0


def test_shards_hold_near_equal_bytes(spark, made):
    rng = random.Random(7)
    rows = [(i, "x" * rng.randrange(2000), rng.choice(["en", None]), "hot" if i % 3 else f"s{i % 50}", None)
            for i in range(4000)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 40).collect()
    sums, slots = dict.fromkeys(range(40), 0), {}
    for r in got:
        assert (r["size"], r["text_crc32"]) == (len(rows[r["doc_id"]][1]) + 16, zlib.crc32(rows[r["doc_id"]][1].encode()))
        sums[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(sums.values()) - min(sums.values()) < 0.1 * sum(sums.values()) / 40
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sharding.shard_documents(made, 40).count() == len(TEXTS)
    assert sharding.shard_documents(empty(spark), 40).count() == 0
    assert "Python" not in sharding.shard_documents(made, 40)._jdf.queryExecution().toString()


def test_language_of_held_out_documents(spark, sf01, made):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = language_id.identify_languages(docs).collect()
    own = [r for r in rows if r["held_out"]]
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0) for r in rows)
    assert sum(r["lang"] == r["lang_pred"] for r in own) >= 0.95 * len(own) and len(own) > 100
    got = by_id(language_id.identify_languages(made))
    letterless = {i for i, t in enumerate(TEXTS) if not any(c.isalpha() for c in t or "")}
    assert {i for i, r in got.items() if r["lang_pred"] == "und"} == letterless
    assert {r["lang_pred"] for r in language_id.identify_languages(made.withColumn("lang", F.lit(None).cast("string")))
            .collect()} == {"und"}
    assert language_id.identify_languages(empty(spark)).count() == 0


def test_long_words_are_learned_whole():
    texts = ["a" * 30 + "b" * 30, "a" * 30 + "c" * 30]  # made up: alike in their first 30 bytes
    languages, model = language_id.train(list(zip(texts, ("x", "y"), strict=True)), steps=100)
    chances = language_id.LanguageReader(model).scores(pa.array(texts))
    assert languages == ["x", "y"] and chances[0, 0] > 0.9 and chances[1, 1] > 0.9


def test_network_gradients_equal_differences():
    model = language_id.ByteGru(3, hidden=4)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    data, labels = language_id.word_bytes([b"abc", b"de", b"fghij"], 5), np.array([0, 1, 2])
    _, gradients = model.gradients(data, labels)
    for name, place in (("f_h", (1, 2)), ("b_h", (0, 9)), ("f_in", (98, 5)), ("b_in", (101, 1)), ("out", (3, 1))):
        values = []
        for step in (1e-3, -1e-3):
            model.p[name][place] += step
            values.append(model.gradients(data, labels)[0])
            model.p[name][place] -= step
        assert gradients[name][place] == pytest.approx((values[0] - values[1]) / 2e-3, rel=0.05, abs=1e-5)


def test_vocabulary_folder_is_a_parameter(tmp_path):
    (tmp_path / "own.model").write_bytes(b"x")
    assert queries.vocabulary_file("own.model", str(tmp_path)) == b"x"
    assert io.BytesIO(queries.vocabulary_file("word_bpe_49k.json", os.environ["TOKENIZER_DIR"])).read(1) == b"{"


def test_own_columns_may_have_any_name(spark, made):
    """Columns with the names that the operators use inside come back as they went in."""
    names = ["_text", "_has_letter", "_mixed", "_size", "_taken", "_pass", "_rank", "_row", "_items", "_runs", "text_", "has_letter",
             "kept", "rank", "mixed", "size", "taken", "repeat", "doc", "runs", "item", "id", "a.b"]
    docs = made.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string")) for name in names})
    tests = spark.createDataFrame([("i", "no such passage")], "item_id string, text string")
    for frame in (language_id.identify_languages(docs), decontamination.find_contamination(docs, tests),
                  mixing.mixed_documents(docs)):
        rows = frame.collect()
        assert rows and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names)


def test_components_with_hot_nodes(spark):
    """Made up: two stars too large for one task, joined by a chain, and a pair of their own."""
    links = [(5, i) for i in range(100, 3100)] + [(i, 99_999) for i in range(5000, 7000)] + [(3000, 4000), (4000, 5500), (8, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {i: 8 if i in (8, 9) else 5 for link in links for i in link}
    assert len(found) == len({i for link in links for i in link})


def test_long_columns_are_read_in_slices():
    """A slice holds a bounded number of bytes or one text, and no row is lost."""
    texts = ["a b", None, "é" * 40, "", "c" * 9, "d", "e f g"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    for start in (0, 2):
        slices = [part.column(0).to_pylist() for part in words.text_slices(batch.slice(start), 0, 10)]
        assert sum(slices, []) == texts[start:]
        assert all(len(part) == 1 or sum(len((t or "").encode()) for t in part) <= 10 for part in slices)
        assert len(slices) > 2


def test_language_scores_of_long_texts_are_added_up_in_parts(monkeypatch):
    model = language_id.ByteGru(3)
    column = pa.array(["one two three four five", None, "", "six", "seven eight nine ten " * 5], pa.string())
    whole = language_id.LanguageReader(model).scores(column)
    monkeypatch.setattr(language_id, "_HELD_WORDS", 4)
    assert np.allclose(language_id.LanguageReader(model).scores(column), whole)


def test_segments_travel_packed(spark):
    """Many segments share a row, and one costs less than its hash, id and rule would as numbers of their own."""
    rng = random.Random(4)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(600)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    entries = jaccard_join._segment_entries(docs, 4, 85)
    segments = jaccard_join.Segments(85)
    count = sum(len(hashes) for own in jaccard_join.shingle_sets(pa.array(texts), 4) for hashes, _ in segments.of(own))
    rows = entries.where("part >= 0").agg(F.count("*"), F.sum(F.length("segments")), F.sum(F.length("ids"))).first()
    assert rows[0] <= 4096 < count / 8
    assert rows[1] == 4 * count and rows[2] == 8 * count


def test_components_of_long_chains_and_repeated_links_need_few_rounds(spark, monkeypatch):
    chain = [(i, i + 1) for i in range(0, 3000)]
    links = [*chain, *[(b, a) for a, b in chain[::7]], (5000, 5001), (5001, 5002), (7000, 7000)]
    rounds = []
    contracted = components._contracted
    monkeypatch.setattr(components, "_contracted", lambda *args: rounds.append(1) or contracted(*args))
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(16)).collect()
    assert sorted(map(tuple, found)) == [*((i, 0) for i in range(3001)), *((i, 5000) for i in range(5000, 5003))]
    assert len(rounds) <= 8  # links of neighbours alone would need a dozen


def test_rows_are_parted_by_possible_membership_without_losing_members(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "'text' AS text")
    possible, others = part_by_membership(rows, "id", spark.range(-5000, 5000, 10))
    some, rest = {r.id for r in possible.collect()}, {r.id for r in others.collect()}
    assert some >= set(range(-5000, 5000, 10))
    assert not some & rest and len(some) + len(rest) == 10_000
    assert len(some) < 2000  # a tenth are members, and few others are taken for some
    assert part_by_membership(rows, "id", spark.range(0))[0].count() == 0


def test_looking_for_passages_takes_little_memory():
    texts = pa.array(["some words of a text " * 200] * 1500)
    tests = decontamination.test_suffixes([("item", "words of a test")], 10)
    tracemalloc.start()
    for start, stop in decontamination._shards(texts):
        decontamination.scan(texts.slice(start, stop - start), tests, [[]] * (stop - start), [[]] * (stop - start))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20


def test_tasks_of_the_near_copy_join_need_one_python_process(spark, capsys):
    members = spark.createDataFrame([(1, "a text", 1, 0, 0)], "id long, text string, family long, i int, j int")
    components._contracted(jaccard_join._family_links(members, 5, 80), "a", "b").explain()
    steps = re.findall("MapInArrow|Exchange", capsys.readouterr().out)
    assert steps.count("MapInArrow") == 2
    assert steps[steps.index("MapInArrow") + 1] == "Exchange"


def test_texts_are_sent_to_python_once(spark, made, capsys):
    tests = spark.createDataFrame([("item", "words of a test")], "item_id string, text string")
    for find in (language_id.identify_languages, lambda docs: decontamination.find_contamination(docs, tests)):
        found = find(made)
        assert found.columns[:len(made.columns)] == made.columns
        found.explain()
        sent = re.search(r"struct\(([^()]*)\) AS kept", capsys.readouterr().out).group(1)
        assert "doc_id" in sent and "text" not in sent
        only = find(made.select("doc_id", "lang", "text")).select("doc_id", "text")
        assert sorted(only.collect(), key=str) == sorted(made.select("doc_id", "text").collect(), key=str)
