"""Top-k search against scores of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from lakeprobe.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score string"


def _slow(rows, queries, k):
    out = []
    ints = {i: [int(np.floor(256 * float(np.float32(x)))) for x in v] for i, v in rows}
    for q in queries:
        scored = [(-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q and len(v) == len(ints[q])]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return out


@pytest.mark.parametrize("block_rows", [7, 400])
def test_matches_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(topk, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=6).round(2).tolist()) for i in range(250)]
    rows += [(i, rows[3][1]) for i in range(250, 290)]  # copies: ties
    rows += [(300, [0.0] * 6), (301, [1.0, 2.0]), (302, [2.0, 1.0]), (303, [0.5] * 3)]
    odd = [(400, None, "x"), (401, [1.0, None] * 3, "x"), (402, [float("nan")] * 6, "x"), (None, [0.1] * 6, "x"), (403, [float("inf")] * 6, "x")]
    df = spark.createDataFrame([(i, v, "s") for i, v in rows] + odd, SCHEMA)
    queries = [i for i, _ in rows if i % 10 == 0 or i > 300]
    got = topk.top_k(df, df.where(df.vec_id.isin(queries + [400, 401])), 5).collect()
    assert sorted(map(tuple, got)) == sorted(_slow(rows, queries, 5))


def test_stops_early():
    """Lists with one clear winner: the walk must end before it has met every row."""
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(5000, 3)) * 50)
    vectors[17] = 10_000
    lists = topk.SortedLists(np.arange(5000), vectors)
    scored = []
    lists.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, i: scored.append(np.size(i)) or np.ndarray.__getitem__(self, i)})(vectors.shape, buffer=vectors.copy())
    ids, _ = lists.search(-1, np.array([1.0, 1.0, 1.0]), 1)
    assert ids.tolist() == [17] and sum(scored) < 1000


def test_empty(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert topk.top_k(empty, empty).count() == 0
