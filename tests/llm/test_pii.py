"""Personal-data spans against Python's own regular expressions; every address and number here is made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lakeprobe.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(int(d) * 2, 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _slow(text):
    out = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 14 <= len(digits) <= 19 and _luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]
            if ok:
                out.append((m.start(), place, m.end()))
    return sorted(out)


def test_rule_spans(spark):
    rng = random.Random(7)
    parts = ["a.b@c.de", "x@y", "@", "1.2.3.4", "300.1.1.1", "1.2.3.4.5.6.7.8", "+1 (988) 555-2485", "4111 1111 1111 1111", "4111111111111112", "é", "𝒳", " ", "_", "-", ".", "12", "+", "+44", "()", "word", "a@b.c_d@e.f", "0001.2.3.4", "10.0.0.1", "0.0.0.0", "1.2.3.000"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 14))) for _ in range(700)]
    texts += [None, "", "9" * 50_000, "a" * 200_000 + "@", "1 " * 30_000, "word " * 50_000 + "a@b.cd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.id: r for r in pii.find_spans(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [tuple(s) for s in got[i].rule_spans] == _slow(text), text[:200]
        assert set(got[i].rule_spans) <= set(got[i].spans)


def test_trees_add_undecided_spans(spark):
    rng = random.Random(2)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rules = [f"please call me at +1 {number()} now" for _ in range(300)] + [f"write to a{i}@example.org" for i in range(100)]
    others = [f"order {rng.randrange(10**7, 10**8)} x{rng.randrange(10**10, 10**11)}" for _ in range(300)]
    open_ones = [f"please call me at 1 {number()} now" for _ in range(5)] + ["write to jo (at) example (dot) org"]
    texts = rules + others + open_ones + ["no numbers here"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = pii.find_spans(docs).withColumnRenamed("id", "doc_id")
    got = {r.doc_id: r for r in docs.select("doc_id", "text").join(found, "doc_id").withColumn("clean", pii.redact(F.col("text"), F.col("spans"))).collect()}
    assert got[0].clean == "please call me at <phone> now"
    assert all(got[i].spans == [] for i in range(400, 700)) and got[706].spans == []
    assert all(got[i].rule_spans == [] for i in range(700, 706))
    assert {got[i].clean for i in range(700, 705)} == {"please call me at <phone> now"}
    assert got[705].clean == "write to <email>"


def test_trees_learn_from_every_candidate(spark):
    """A dozen phone numbers among 300,000 other numbers are enough to find one more."""
    rng = random.Random(3)
    number = lambda: f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    rules = [f"please call me at +1 {number()} now" for _ in range(12)]
    others = [" ".join(f"x{rng.randrange(10**7, 10**8)}" for _ in range(1000)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate([f"please call me at 1 {number()} now"] + rules + others)), "doc_id long, text string")
    got = {r.id: r for r in pii.find_spans(docs.repartition(8)).collect()}
    assert [tuple(s) for s in got[0].spans] == [(18, 3, 34)] and got[0].rule_spans == []
    assert all(got[i].spans == [] for i in range(13, 313))


def test_time_grows_with_the_text(spark):
    """A text of very many numbers; an array copied for each of them would take hours."""
    texts = ["12,1234567,+12025550143;" * 20_000]
    row = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).selectExpr("size(rule_spans) as n", "rule_spans[19999] as last").first()
    assert row.n == 20_000 and tuple(row.last) == (24 * 19_999 + 11, 3, 24 * 20_000 - 1)


def test_empty(spark):
    assert pii.find_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0
