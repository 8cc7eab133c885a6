"""Filters applied one after another, against the survivor counts of the Gray-code walk."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np
import pytest

from lakeprobe.llm import filter_audit, jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(text: str) -> dict[str, bool]:
    words = WORDS.findall(text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def step_by_step(rows: list[tuple], marks: dict) -> set[tuple]:
    """Apply the filters of every order to the rows themselves."""
    docs = []
    for i, text, lang in rows:
        failed = fails(text or "")
        failed["E"] = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in rows)
        docs.append((lang or "", failed, *marks.get(i, (False, False))))
    found, removals = [], {}
    for part in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                redundant = sum(d[1][f] for d in mine) - len(gone)
                alone = sum(d[1][f] and sum(d[1].values()) == 1 for d in mine)
                removals[part, f] = removals.get((part, f), 0) + len(gone)
                found.append((part, "".join(order), step, len(left), len(gone), redundant, alone, sum(d[2] for d in gone), sum(d[3] for d in gone), f))
    return {(*row[:-1], removals[row[0], row[-1]]) for row in found}


def test_all_orders(spark, tmp_path):
    rng = random.Random(5)
    long = [" ".join(f"{rng.choice(['w', 'É', 'X'])}{rng.randrange(n)}" for _ in range(120)) for n in (5, 2000, 2000)]
    texts = [*long, long[1] + " #", "short", "SHORT", "a|b", "", None, " \t\x0b\n", " x", "same same", "w " * 30000]
    rows = [(i, rng.choice(texts), rng.choice(["en", "fr", "", None])) for i in range(150)]
    rows += [(None, "short", "en"), (None, "no id", "de"), (7, "twice", "en"), (7, "twice", "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1), (4, 0, 1), (4, 1, 0)]
    docs = spark.createDataFrame([(*r, True, 1) for r in rows], "doc_id long, text string, lang string, good boolean, same int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    marks: dict = {}
    for i, quality, toxic in labels:
        if i is not None:
            good, bad = marks.get(i, (False, False))
            marks[i] = (good or quality == 1, bad or toxic == 1)
    got = jobs.filter_interactions(spark, str(tmp_path))
    assert got.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == 4 * 120 * 5
    assert set(found) == step_by_step(rows, marks)


def test_survivors_of_every_subset():
    rng = np.random.default_rng(2)
    masks, counts = np.arange(16), rng.integers(0, 50, (16, 2))
    got = filter_audit.gray_code_survivors(masks, counts, 4)
    assert (got == [counts[masks & s == 0].sum(axis=0) for s in range(16)]).all()


def test_empty_and_invalid(spark):
    flags = spark.createDataFrame([], "part string, A boolean, good boolean, toxic boolean")
    assert filter_audit.audit_orders(flags, ["A"]).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_orders(flags, ["A", "A"])
