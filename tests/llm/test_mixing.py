"""Water-filling targets, and words taken against them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from lakeprobe.llm import mixing


def test_water_fill():
    assert mixing.water_fill([100, 100], [1, 1], 200) == [100, 100]
    assert mixing.water_fill([10, 100, 890], [1, 1, 1], 1000) == pytest.approx([30, 300, 670])
    assert mixing.water_fill([0, 50], [3, 1], 50) == [0, 50]
    assert mixing.water_fill([], [], 0) == []
    for seed in range(50):
        rng = random.Random(seed)
        sizes = [rng.choice([0, 1, 10, 1000, 10**6]) for _ in range(8)]
        weights = [rng.choice([1, 2, 3]) for _ in sizes]
        targets = mixing.water_fill(sizes, weights, sum(sizes))
        assert sum(targets) == pytest.approx(sum(sizes))
        level = max(t / w for t, w in zip(targets, weights))
        assert all(t == pytest.approx(min(3 * s, level * w)) for t, s, w in zip(targets, sizes, weights))


def test_words_taken(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([1, 5, 40, 300]), rng.choice(["a"] * 8 + ["b", "c", None]), i) for i in range(900)]
    rows += [(1000, None, "a", 0), (1001, "", "empty", 0), (1002, "x" * 9, "one", 0), (None, "no id", "a", 0)] + [(1003, "twice the same", "b", 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long")
    got = mixing.with_repeats(docs).collect()
    assert len(got) == len(rows) and {r.id: r.size for r in got} == {i: len((t or "").split()) for i, t, _, _ in rows}
    source = {i: s for i, _, s, _ in rows}
    taken, target = Counter(), {}
    for r in got:
        assert 0 <= r.repeats <= 3
        taken[source[r.id]] += r.repeats * r.size
        target[source[r.id]] = r.target
    assert sum(target.values()) == pytest.approx(sum(len((t or "").split()) for _, t, _, _ in rows))
    for s, t in target.items():
        assert abs(taken[s] - t) <= 300, (s, taken[s], t)
    again = mixing.with_repeats(docs.repartition(5)).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    counts = Counter(r.doc_id for r in mixed.collect())
    want = Counter()
    for r in got:
        want[r.id] += r.repeats
    assert counts == +want


def test_empty(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.with_repeats(empty).count() == mixing.mix(empty).count() == 0
