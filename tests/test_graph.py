"""Connected components against a union-find over small graphs."""

from __future__ import annotations

import random

from lakeprobe.operators.graph import connected_components


def _components(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {x: find(x) for x in root}


def test_chain_star_and_random_links(spark):
    rng = random.Random(5)
    order = list(range(100, 190))
    rng.shuffle(order)
    edges = [(i, i + 1) for i in range(60)]  # a long chain
    edges += list(zip(order, order[1:]))  # a chain in random order
    edges += [(500, i) for i in range(501, 560)]  # a hub
    edges += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(70)]
    edges += [(7, 7), (None, 3), (3, None), (2, 1), (1, 2)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == _components(edges)
    assert got.count() == len(_components(edges))


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
