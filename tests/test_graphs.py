"""Graph jobs against brute-force Python: union-find, breadth-first search, dense PageRank."""

from collections import defaultdict

import numpy as np
import pytest

from docpulse import jobs
from docpulse.operators import graph
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def events(spark):
    return jobs.Sources(spark, data_dir("odd")).report_events().cache()


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_size_estimates_do_not_grow_with_the_rounds(spark):
    chain = spark.range(30).selectExpr("printf('%03d', id) AS src", "printf('%03d', id + 1) AS dst")
    for found in (graph.connected_components(chain), graph.pagerank(chain, tol=0.01)):
        assert found.count() == 31
        assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 80


def test_a_hub_takes_few_rounds(spark, monkeypatch):
    tables, stored = [], graph._stored
    monkeypatch.setattr(graph, "_stored", lambda df: tables.append(stored(df)) or tables[-1])
    hub = spark.range(1, 2000).selectExpr("0L AS src", "id AS dst")
    assert {r["component"] for r in graph.connected_components(hub).collect()} == {0}
    assert len(tables) <= 8


@pytest.mark.parametrize("few", [0, 40, 100_000])
def test_components_with_labels_sent_or_met(spark, monkeypatch, few):
    monkeypatch.setattr(graph, "FEW_NODES", few)
    pairs = [(i, i + 1) for i in range(60) if i % 20] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = graph.connected_components(spark.createDataFrame(pairs, "src bigint, dst bigint"))
    want = {x: c for x, (c, _) in components([p for p in pairs if p[0] != p[1]]).items()}
    assert {r["node"]: r["component"] for r in found.collect()} == want
