"""Vector search and archive conversion against brute force and exact round trips."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np
import pytest

from likewise.llm import arc_to_warc, vector_search


def brute_top(queries, data, k):
    result = {}
    for q, v in queries:
        scores = sorted((-float(np.dot(v, w)), i) for i, w in data if i != q)
        result[q] = [(i, -s) for s, i in scores[:k]]
    return result


@pytest.mark.parametrize("block", [8192, 90])
def test_top_k_equals_brute_force(spark, block):
    rng = np.random.default_rng(8)
    centres = rng.integers(-40, 40, (12, 16))
    data = [(i, (centres[i % 12] + rng.integers(-3, 4, 16)).astype(float).tolist()) for i in range(700)]
    data += [(700 + i, data[0][1]) for i in range(40)]  # ties
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 16), (903, [float("inf")] * 16)]
    vectors = spark.createDataFrame(data + odd, "vec_id long, vector array<double>")
    got = {}
    for r in vector_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7, block=block).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert got == brute_top([d for d in data if d[0] % 20 == 0], data, 7)
    assert vector_search.top_k(vectors.limit(0), vectors, 7).count() == 0
    few = vectors.where("vec_id < 3")
    assert vector_search.top_k(few, few, 7).count() == 6


def test_pruning_skips_nodes():
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(40, 8)) * 100
    data = np.repeat(centres, 100, 0) + rng.normal(size=(4000, 8))
    search = vector_search._Search(data[:400], np.arange(400), data, np.arange(4000), 5)
    queries, tree = vector_search.cover_tree(data[:400]), vector_search.cover_tree(data)
    search.seed(queries, tree)
    search.descend(queries, [tree])

    def leaves(node):
        return sum(map(leaves, node.children)) if node.children else 1

    assert len(search.searched) < 0.5 * leaves(queries) * leaves(tree)


V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def arc(version, records):
    """A made-up ARC file."""
    names = f"{version} 0 Test\n{V1 if version == 1 else V2}\n".encode()
    more = " " if version == 1 else " 200 - - 0 own.arc "
    data = f"filedesc://own.arc 0.0.0.0 20240101000000 text/plain{more}{len(names)}\n".encode() + names
    for url, body in records:
        data += f"\n{url} 192.0.2.7 20240102030405 text/html{more}{len(body)}\n".encode() + body
    return data


def test_archives_round_trip(spark):
    page = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + b"<p>" + bytes(range(256)) + b"\r\n\r\n"
    archives = [("b", 2, arc(2, [("http://x/1", page), ("http://x/2", b"HTTP/1.1 200 OK\r\n\r\n")])),
                ("a", 1, arc(1, [("dns:x", b"short"), ("http://x/3", page.replace(b"A: b", b"A: c")), ("http://x/4", page)])),
                ("c", 3, arc(1, [])), ("d", 4, None)]
    frame = spark.createDataFrame(archives, "archive string, number long, content binary")
    rows = {r["target_uri"]: r for r in arc_to_warc.archive_round_trip(frame).collect()}
    assert {u: (r["archive"], r["record_type"], r["refers_to_archive"]) for u, r in rows.items()} == {
        "http://x/1": ("b", "revisit", "a"), "http://x/2": ("b", "response", None), "dns:x": ("a", "resource", None),
        "http://x/3": ("a", "response", None), "http://x/4": ("a", "revisit", "a")}
    payload = page[page.index(b"\r\n\r\n") + 4:]
    assert {rows[f"http://x/{i}"]["payload_digest"] for i in (1, 3, 4)} == {hashlib.sha256(payload).hexdigest()}
    assert rows["http://x/1"]["payload_bytes"] == len(payload) and rows["http://x/2"]["payload_bytes"] == 0
    assert arc_to_warc.archive_round_trip(frame.limit(0)).count() == 0


def test_compressed_archives():
    records = [(f"http://x/{i}", b"HTTP/1.1 200 OK\r\n\r\n" + bytes([i % 256]) * i) for i in range(300)]
    plain = arc(2, records)
    want = list(arc_to_warc.read_arc(plain))
    places = [0, *(r.offset for r in want), len(plain)]
    by_record = b"".join(gzip.compress(plain[a:b]) for a, b in zip(places, places[1:]))
    assert len(want) == 300 and list(arc_to_warc.read_arc(gzip.compress(plain))) == want == list(arc_to_warc.read_arc(by_record))
    for bad in (by_record[:-9], by_record[:40] + b"xxxx" + by_record[44:]):
        with pytest.raises(ValueError):
            list(arc_to_warc.read_arc(bad))


def test_bad_archives_are_refused():
    good = arc(1, [("http://x/", b"abc")])
    assert [r.content for r in arc_to_warc.read_arc(good)] == [b"abc"]
    for bad in (good[:-1], good.replace(b"1 0 Test", b"7 0 Test"), good.replace(b" 3\n", b" x\n")):
        with pytest.raises(ValueError):
            list(arc_to_warc.read_arc(bad))


