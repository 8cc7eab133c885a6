"""SimHash groups against a brute-force comparison of all pairs; the texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lakeprobe.llm import simhash

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan spruce willow yew".split()


def _slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _slow_groups(prints):
    """Smallest id reachable for each id, over all pairs."""
    ids = sorted(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_anchors_cover_the_distance():
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.integers(0, 1 << 32, 400, np.uint64), np.arange(64, dtype=np.uint64)])
    home = simhash.homes(x)
    assert np.bitwise_count(home ^ x).max() <= 1
    for place in range(-1, 32):
        near = x if place < 0 else x ^ np.uint64(1 << place)
        index, anchor = simhash.visits(near)
        assert np.bitwise_count(near[index] ^ anchor).max() <= 2
        visited = {(int(i), int(a)) for i, a in zip(index, anchor)}
        assert len(visited) == len(index)
        assert all((i, int(h)) in visited for i, h in enumerate(home))


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", "  \t\n", "one", "Two Words", "two words", "É é", "a  b\tc", "A b c", "long " * 30_000]
    for _ in range(12):
        base = [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(220)]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(base).upper())
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, fingerprint long")
    got = {r.id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = {i: _slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _slow_groups(prints)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(_slow_groups(prints).values()))


def test_dense_links_need_no_pairs(spark, monkeypatch):
    """A crowd of close fingerprints: few links, the same groups, also when its anchors are dealt out."""
    monkeypatch.setattr(simhash, "ANCHOR_HOMES", 16)
    rng = random.Random(1)
    base = rng.getrandbits(64)
    prints = {base ^ sum(1 << b for b in rng.sample(range(0, 64, 5), rng.randrange(4))) for _ in range(300)}
    prints |= {rng.getrandbits(64) for _ in range(50)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    assert len(links) < len(prints) * 60
    mask = (1 << 64) - 1
    group = {p: p for p in prints}
    for _ in range(20):
        for r in links:
            assert (r.a & mask) in prints and (r.b & mask) in prints
            low = min(group[r.a & mask], group[r.b & mask])
            group[r.a & mask] = group[r.b & mask] = low
    want = _slow_groups({p: p for p in prints})
    assert group == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "same text here now"), (1, "same text here now"), (None, "another text"), (None, "third text, quite different"), (2, None)], schema)
    assert simhash.near_duplicate_groups(docs).count() == 5
    assert simhash.drop_near_duplicates(docs).count() == 4
    assert simhash.drop_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        simhash.near_links(docs, 4)
