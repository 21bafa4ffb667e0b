"""Swipe log validation, activity, graph and sketch jobs against brute force."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F
from likewise.operators import graph
from likewise.plans import jobs


def test_pagerank_sums_to_one(spark, sf001):
    ranks = jobs.like_rank(spark, sf001)
    assert abs(ranks.agg(F.sum("rank")).first()[0] - 1.0) < 1e-6


def test_pagerank_reads_its_edges_once(spark):
    """Ranks are right, and edges that cost a whole log's decoding aren't computed again for each use."""
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "a"), ("d", "e")]
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    edges = spark.createDataFrame(links, "src string, dst string").mapInArrow(count, "src string, dst string")
    got = {r.user_id: r["rank"] for r in graph.like_rank(edges).collect()}
    assert read.value == len(links)
    want = dict.fromkeys("abcde", 0.2)
    for _ in range(20):
        share = {v: want[v] / max(1, sum(s == v for s, _ in links)) for v in want}
        want = {v: 0.03 + 0.85 * (sum(share[s] for s, d in links if d == v) + want["e"] / 5) for v in want}
    assert got == pytest.approx(want)


def test_communities_brute_force(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "c"), ("d", "e"), ("f", "f"), ("c", "a")],
                                  "a string, b string")
    got = {r.user_id: r.community_id for r in graph.connected_components(links).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f"}
