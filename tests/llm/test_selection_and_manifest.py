"""Importance resampling, address filters and Merkle manifests against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from likewise.llm import importance_resampling, merkle_manifest, queries, url_filter
from likewise.llm.url_filter import Rule

DOCS = "doc_id long, text string, lang string, source string, n_chars long, position long, tree string, _place string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: missing, empty, repeated, a word of 3,000 letters and other scripts; extra columns with inner names."""
    rng = random.Random(5)
    texts = [None, "", " .. ", "été Naïve X1", "日本語 のテキスト", "a" * 3000 + " B c", "same words here " * 9, "same words here " * 9]
    texts += [" ".join(rng.choice(["alpha", "Beta", "gamma7", "d"]) for _ in range(rng.randrange(1, 60))) for _ in range(120)]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{min(i % 4, 2)}", None if t is None else len(t), 0, "x", "y")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_span_checksums_equal_crc32():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    spans = [(0, 1), (7, 71), (7, 72), (3, 131), (9, 137), (0, 5000), (4999, 5000)]
    starts, ends = (np.array(side) for side in zip(*spans, strict=True))
    assert importance_resampling.SpanCrc()(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in spans]


def test_importance_scores_equal_brute_force(spark, docs):
    target = spark.createDataFrame([(1, "alpha alpha beta d"), (2, None), (3, "Gamma7 alpha")], "item_id long, text string")
    counts = [Counter(zlib.crc32(r.encode()) % 10_000 for row in side.collect() for r in runs(row["text"])[1])
              for side in (docs, target)]
    (own, wanted), want = [sum(c.values()) + 10_000 for c in counts], {}
    for row in docs.collect():
        words, features = runs(row["text"])
        gains = [math.floor(1000 * math.log((counts[1][b] + 1) * own / ((counts[0][b] + 1) * wanted)))
                 for b in (zlib.crc32(f.encode()) % 10_000 for f in features)]
        h = int(hashlib.sha256(f"42:{row['doc_id']}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[row["doc_id"]] = [len(features), sum(gains), sum(gains) + noise, len(words) >= 20]
    usable = sorted((-w[2], i) for i, w in want.items() if w[3])
    ranks = {i: k + 1 for k, (_, i) in enumerate(usable[:20 * len(usable) // 100])}
    got = importance_resampling.importance_scores(docs, target, percent=20).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: (*w[:3], ranks.get(i)) for i, w in want.items()}
    drawn = importance_resampling.drawn_documents(docs, target, percent=20)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == set(ranks)
    assert importance_resampling.importance_scores(docs.limit(0), target).count() == 0


def test_rules_and_wording_of_addresses(spark):
    cases = {
        "https://Example.ORG/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
        "http://www.example.org/en/12": ("www.example.org", "/en/12", "example.org/en/1", "block"),
        "http://www.example.org/en/2#top": ("www.example.org", "/en/2", "org/", "allow"),
        "http://notexample.org/es/1": ("notexample.org", "/es/1", "org/", "allow"),
        "http://casino-slots.com/fr/1": ("casino-slots.com", "/fr/1", "com/fr/", "allow"),
        "http://a.com?u=http://b.org/": ("a.com", "", None, "allow"),
        "http://online-casino-bets.net/win": ("online-casino-bets.net", "/win", None, "block"),
        "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://": ("", "", None, "allow"), "http://\n日本.jp/\n/x": ("\n日本.jp", "/\n/x", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "h", "p") for i, u in enumerate(cases)], "page_id long, url string, host string, chance string")
    weights = url_filter.train_filter(url_filter.labelled_urls())
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judge_urls(pages, queries.URL_RULES, weights).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0), [], weights).count() == 0
    assert url_filter.deciding_rule(F.lit("a"), F.lit("/"), [Rule("block", "b")]) is not None


def test_wording_is_learned(spark):
    labelled, right = url_filter.labelled_urls(), 0
    for fold in range(5):
        weights = url_filter.train_filter([row for i, row in enumerate(labelled) if i % 5 != fold])
        held_out = [row for i, row in enumerate(labelled) if i % 5 == fold]
        pages = spark.createDataFrame(held_out, "url string, unwanted boolean")
        judged = url_filter.judge_urls(pages, [], weights, id_column="unwanted")
        right += judged.where(F.col("unwanted") == (F.col("verdict") == "block")).count()
    assert right / len(labelled) > 0.85


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and the siblings of each, level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(owners):
            run = i // 16 * 16
            for leaf in own:
                paths[leaf].append((nodes[run:i], nodes[i + 1:run + 16]))
        owners = [sum(owners[k:k + 16], []) for k in range(0, len(owners), 16)]
        nodes = [sha(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def check_manifest(docs, got):
    encode = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    rows = sorted(docs.collect(), key=lambda r: r["doc_id"])
    groups = {}
    for r in rows:
        fields = [r[c] for c in ("doc_id", "source", "lang", "n_chars")]
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"]) if r["text"] is not None else None
        other = lower if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 else r["text"]
        groups.setdefault(r["source"], []).append(
            (r["doc_id"], sha(*map(encode, [*fields, r["text"]])), sha(*map(encode, [*fields, other]))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    own = {name: tree([leaf for _, leaf, _ in groups[name]]) for name in names}
    root, above = tree([own[name][0] for name in names])
    want = {}
    for name, upper in zip(names, above, strict=True):
        subroot, paths = own[name]
        for (doc_id, leaf, other), path in zip(groups[name], paths, strict=True):
            folded = other
            for left, right in path + upper:
                folded = sha(*left, folded, *right)
            proof = sha(*[d for left, right in path + upper for d in left + right])
            want[doc_id] = (leaf, subroot, root, proof, folded, folded == root)
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want
    assert {v[-1] for v in want.values()} == {True, False}


def test_manifest_equals_brute_force(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_manifest(docs, queries.checked_documents(spark, str(tmp_path)))


def test_manifest_of_several_blocks_and_many_sources(spark, tmp_path):
    """Made up: one source of 4,113 rows, which needs a second row of blocks, and 40 of one or two."""
    rows = [(i, f"T{i % 10}", None, "large" if i < 4113 else f"small{i % 40}", i) for i in range(4170)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    check_manifest(docs, queries.checked_documents(spark, str(tmp_path)))


def test_manifest_of_odd_ids(spark, docs):
    repeated = docs.where("doc_id < 9").unionAll(docs.where("doc_id < 9")).withColumn(
        "doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    checked = merkle_manifest.check_documents(merkle_manifest.build_manifest(repeated))
    assert checked.count() == 18 and checked.where("verified").count() == 18
    nothing = merkle_manifest.build_manifest(docs.limit(0))
    assert nothing.root is None and merkle_manifest.check_documents(nothing).count() == 0


def test_block_layout_has_a_place_for_every_node():
    for levels in range(1, 6):
        places = np.concatenate([merkle_manifest.places(levels, level, np.arange(16 ** level)) for level in range(levels)])
        assert sorted(places.tolist()) == list(range(len(places)))
