"""Connected components against union-find on hand-built and random graphs."""

from __future__ import annotations

import random

from civlink.operators.graph import connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def _components(spark, edges):
    df = spark.createDataFrame(edges, "src string, dst string")
    return {r["node"]: r["component"] for r in connected_components(df).collect()}


def test_chain_and_star_and_self_loop(spark):
    edges = [("05", "04"), ("04", "03"), ("03", "02"), ("02", "01"), ("10", "11"), ("10", "12"), ("20", "20")]
    assert _components(spark, edges) == union_find(edges)


def test_random_graph(spark):
    rng = random.Random(3)
    nodes = [f"{i:04d}" for i in range(400)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]
    assert _components(spark, edges) == union_find(edges)


def test_long_path_with_shuffled_names(spark):
    # Two arms of 200 nodes whose names fall towards the ends, so no label travels far at once.
    names = [f"{i:03d}" for i in range(200)] + ["999"] + [f"{500 - i:03d}" for i in range(200)]
    edges = list(zip(names, names[1:]))
    assert set(_components(spark, edges).values()) == {"000"}
