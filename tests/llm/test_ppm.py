"""Language-model scores against direct counts, and the laws of probability; the texts are made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprobe.llm import ppm


def _grams(texts):
    return np.concatenate([gram for _, gram in ppm.grams_of(texts)])


def _trie(texts):
    return ppm.Trie(*np.unique(_grams(texts), return_counts=True))


def _table(texts):
    """What follows each context of up to ORDER bytes, counted one by one."""
    table = {}
    for words in texts:
        text = ppm.END * ppm.ORDER + b" ".join(words)
        for at in range(ppm.ORDER, len(text)):
            for n in range(ppm.ORDER + 1):
                table.setdefault(text[at - n : at], Counter())[text[at]] += 1
    return table


def _one(table, context, symbol):
    """The cost of one byte, by the rules of the method, step by step."""
    cost, excluded = 0.0, set()
    while True:
        seen = {b: k for b, k in table.get(context, {}).items() if b not in excluded}
        whole = sum(seen.values()) + len(seen)
        if symbol in seen:
            return cost + math.log10(seen[symbol] / whole)
        if seen:
            cost += math.log10(len(seen) / whole)
        excluded |= set(table.get(context, {}))
        if not context:
            return cost - math.log10(256 - len(excluded))
        context = context[1:]


def _slow(table, words):
    text = ppm.END * ppm.ORDER + b" ".join(words)
    return sum(_one(table, text[at - ppm.ORDER : at], text[at]) for at in range(ppm.ORDER, len(text)))


def test_probabilities_of_all_successors_add_up_to_one():
    trie = _trie([ppm.words_of(t) for t in ("the then that", "hat", "", "été the")])
    for context in (b"\n\n\n\n\n", b"\n\n\n\nt", b" then", b"e tha", b"xxxth", b"zzzzz"):
        grams = (1 << 40 | int.from_bytes(context, "big")) << 8 | np.arange(256)
        assert (10 ** trie.costs(grams)).sum() == pytest.approx(1), context


def test_trie_scores_follow_the_method():
    rng = random.Random(4)
    texts = [[*("".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 9))).encode() for _ in range(30)), ppm.END] for _ in range(12)]
    trie, table = _trie(texts), _table(texts)
    for words in [*texts[:4], [b"zebra", b"abz", b"\xff", ppm.END], [ppm.END]]:
        assert trie.costs(_grams([words])).sum() == pytest.approx(_slow(table, words))


def test_long_texts_are_cut_without_loss(monkeypatch):
    texts = [ppm.words_of(t) for t in ("one two three four", "", "five")]
    whole = _grams(texts).tolist()
    monkeypatch.setattr(ppm, "CHUNK_BYTES", 4)
    assert _grams(texts).tolist() == whole and len(whole) == 20 + 1 + 6


def test_order_of_words_matters(spark):
    docs = spark.createDataFrame([(i, "red cat sat down") for i in range(20)] + [(20, "down sat cat red")], "doc_id long, text string")
    scores = {r.id: r.score for r in ppm.score(docs, F.col("doc_id") < 19).collect()}
    assert scores[19] > scores[20] + 1


@pytest.mark.parametrize("common", [3, 10_000])
def test_scores(spark, monkeypatch, common):
    """Scores do not depend on how many words and successors are broadcast."""
    monkeypatch.setattr(ppm, "COMMON_WORDS", common)
    monkeypatch.setattr(ppm, "SUCCESSORS", common)
    monkeypatch.setattr(ppm, "_TRIE_GRAMS", common)
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 8))) for _ in range(200)]
    texts = [" ".join(rng.choices(vocabulary, range(200, 0, -1), k=rng.randrange(80))) for _ in range(120)]
    texts += [None, "", "  \n", "New\x1fWORD word\x85x É É", "long " * 20_000, texts[0]]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    got = {r.id: r for r in ppm.score(docs, F.col("doc_id") % 7 != 2).collect()}
    tokens = {i: ppm.words_of(t or "") for i, t in enumerate(texts)}
    counts = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    total, different = sum(counts.values()), len(counts)
    assert len(got) == len(texts)
    for i, ws in tokens.items():
        r = got[i]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 != 2, len(ws), sum(w in counts for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in ws))
    table = _table([ws for i, ws in tokens.items() if i % 7 != 2])
    for i, ws in tokens.items():
        assert got[i].score == pytest.approx(_slow(table, ws))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words"), (None, None)], "doc_id long, text string")
    got = ppm.score(docs, F.lit(False)).orderBy("n_tokens").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == [(1, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert got[1].score == pytest.approx(-11 * math.log10(256) - math.log10(256))
    assert ppm.score(docs.where("false"), F.lit(True)).count() == 0
