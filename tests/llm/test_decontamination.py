"""Benchmark items planted in texts, whole and changed; items and texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeprobe.llm import decontamination as dec

COMMON = "the of and in to a is that it was for on are with as".split()


def _words(rng, n):
    return [rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choice("aeinorstl") for _ in range(7)) for _ in range(n)]


@pytest.mark.parametrize("indexed", [7, 20_000])
def test_finds_planted_items(spark, monkeypatch, indexed):
    monkeypatch.setattr(dec, "INDEXED_ITEMS", indexed)
    rng = random.Random(3)
    items = [(i, " ".join(_words(rng, rng.randrange(15, 60))) + "? " + " ".join(_words(rng, 6)) + ".") for i in range(40)]
    items += [(50, None), (51, ""), (None, "no id"), (52, "two words")]
    docs, want = [], set()
    for d in range(120):
        words = _words(rng, rng.choice([0, 30, 400, 3000]))
        if d % 3 == 0:
            i, text = items[d % 40]
            at = rng.randrange(len(words) + 1)
            copy = text.upper().replace(" ", "\n ")  # case and spacing do not matter
            words[at:at] = [copy]
            want.add((d, i))
        elif d % 3 == 1:
            words[:0] = items[d % 40][1].split()[:8]  # a few words of an item are no leak
        docs.append((d, " ".join(words), 1))
    docs += [(500, None, 1), (501, "", 1), (502, items[5][1], 1), (502, items[5][1], 1), (None, "two words", 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.id, r.item_id) for r in dec.find_items(docs, bench).collect()]
    assert sorted(got, key=str) == sorted([*want, (502, 5), (502, 5), (None, 52)], key=str)
    kept = dec.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({d for d in range(120)} - {d for d, _ in want} | {500, 501})


def test_bounds_lose_no_candidate(monkeypatch):
    monkeypatch.setattr(dec, "THRESHOLD", 0.3)
    rng = random.Random(9)
    index = dec.ItemIndex([(i, " ".join(_words(rng, 12))) for i in range(90)])
    passage, word = [], []
    for p in range(200):
        words = np.concatenate([dec._hashes(" ".join(_words(rng, 30))), rng.choice(index.words)[:6]])
        passage += [p] * len(words)
        word += words.tolist()
    passages, items = index.candidates(np.array(passage), np.array(word, np.uint64))
    want = set()
    for p in range(200):
        terms = {w for q, w in zip(passage, word) if q == p}
        for i in range(90):
            score = sum(v for t, j, v in zip(index.term, index.item, index.impact) if j == i and int(index.terms[t]) in terms) if terms & set(index.words[i].tolist()) else 0
            if score >= 0.3:
                want.add((p, i))
    assert set(zip(passages.tolist(), items.tolist())) == want and want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert dec.find_items(docs, none).count() == 0 and dec.drop_contaminated(docs, none).count() == 1
    one = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert dec.find_items(docs.where("false"), one).count() == 0
