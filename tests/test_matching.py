"""Join-based lexicon matching equals a brute-force check over all pairs."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from lakeprobe.functions.similarity import partial_ratio
from lakeprobe.operators import matching as M


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def american_soundex(word: str) -> str:
    codes = {c: d for d, letters in {"1": "bfpv", "2": "cgjkqsxz", "3": "dt", "4": "l", "5": "mn", "6": "r"}.items() for c in letters}
    word = word.lower()
    out, last = word[0].upper(), codes.get(word[0], "")
    for c in word[1:]:
        code = codes.get(c, "")
        if code and code != last:
            out += code
        if c not in "hw":
            last = code
    return (out + "000")[:4]


PROBES = ["maria", "mari", "marian", "jon", "john", "joanna", "", "x", "abcdefgh", "Ana", "café", "cafe", "bob"]
TERMS = ["maria", "john", "ana", "bo", "caffe", "abcdefghij"]


def test_edit_pairs_match_brute_force(spark):
    probes = spark.createDataFrame([(p,) for p in PROBES], "probe string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    for k in (1, 2, 3):
        expected = {(p, t, levenshtein(p, t)) for p, t in itertools.product(PROBES, TERMS) if levenshtein(p, t) <= k}
        got = {tuple(r) for r in M.edit_pairs(probes, "probe", terms, k).collect()}
        assert got == expected, k


def test_edit_pairs_by_shuffle_equal_broadcast(spark):
    probes = spark.createDataFrame([(p,) for p in PROBES], "probe string")
    terms = spark.createDataFrame([(t,) for t in TERMS], "term string")
    small = {tuple(r) for r in M.edit_pairs(probes, "probe", terms, 2).collect()}
    original = M.MAX_BROADCAST_TERMS
    M.MAX_BROADCAST_TERMS = 0
    try:
        assert M.bounded_broadcast(terms)[1] is False
        shuffled = {tuple(r) for r in M.edit_pairs(probes, "probe", terms, 2).collect()}
    finally:
        M.MAX_BROADCAST_TERMS = original
    assert small == shuffled


def test_pieces_find_every_near_term(spark):
    """Random strings of a small alphabet, so that pieces repeat and move, against all pairs."""
    rng = random.Random(8)
    words = lambda n, longest: sorted({"".join(rng.choices("abé😀", k=rng.randrange(longest + 1))) for _ in range(n)})
    probes, terms = words(150, 12), words(120, 9)
    near = {(p, t): levenshtein(p, t) for p in probes for t in terms}
    p, t = spark.createDataFrame([(x,) for x in probes], "probe string"), spark.createDataFrame([(x,) for x in terms], "term string")
    for k in (0, 1, 2, 3):
        got = [tuple(r) for r in M.edit_pairs(p, "probe", t, k).collect()]
        assert len(got) == len(set(got)) and set(got) == {(*pair, d) for pair, d in near.items() if d <= k}, k
        in_place = {r.probe for r in p.where(M.near_any(F.col("probe"), terms, k)).collect()}
        assert in_place == {x for (x, _), d in near.items() if d <= k}, k


def test_texts_of_other_characters_are_not_compared(spark, monkeypatch):
    terms = ["anna", "bob", ""]
    df = spark.createDataFrame([(p,) for p in ("ann4", "an99", "9", "99", "", "bo", "ANNA", None)], "probe string")
    assert [r.probe for r in df.where(M.near_any(F.col("probe"), terms, 1)).collect()] == ["ann4", "9", "", "bo"]
    monkeypatch.setattr(M.F, "levenshtein", lambda *_: F.raise_error(F.lit("compared")).cast("int"))
    numbers = spark.createDataFrame([("1234",), ("987",), ("12-4",)], "probe string")
    assert numbers.where(M.near_any(F.col("probe"), terms, 2)).count() == 0


def test_pieces_spare_comparisons(spark):
    """At two edits, names meet far fewer terms than those of a near length."""
    rng = random.Random(9)
    names = sorted({"".join(rng.choices("aeinorstlmdk", k=rng.randrange(5, 9))) for _ in range(800)})
    df = spark.createDataFrame([(n,) for n in names], "name string")
    met = M.edit_candidates(df.select(F.col("name").alias("probe")), df.select(F.col("name").alias("term")), 2).distinct().count()
    by_length = sum(abs(len(a) - len(b)) <= 2 for a in names for b in names)
    assert len(names) <= met < by_length / 8


def test_containing_pairs_match_brute_force(spark):
    texts = ["12 astoria blvd", "harlem", "east harlem river", "no match here", "a", "ab", "xaby"]
    terms = ["astoria", "harlem", "east harlem", "a", "ab", "ria b"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    lex = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {tuple(r) for r in M.containing_pairs(df, F.col("text"), lex).select("text", "term").collect()}
    assert got == {(x, t) for x in texts for t in terms if t in x}


def test_token_in_term_pairs_match_brute_force(spark):
    values = ["math class", "", "a b", "studies", "xyz"]
    terms = ["math", "social studies"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    lex = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {r[0] for r in M.token_in_term_pairs(df, F.split("value", " ", -1), lex).select("value").distinct().collect()}
    assert got == {v for v in values if any(tok in t for tok in v.split(" ") for t in terms)}


def test_soundex_pairs_match_brute_force(spark):
    streets = ["ASHCRAFT ROAD", "TYMCZAK AVE", "PFISTER STREET", "12 MAIN", "HONEYMAN"]
    words = ["road", "avenue", "street", "ashcroft", "honeymoon"]
    df = spark.createDataFrame([(s,) for s in streets], "s string")
    lex = spark.createDataFrame([(w,) for w in words], "term string")
    got = {r[0] for r in M.soundex_pairs(df, F.split("s", " ", -1), lex).select("s").distinct().collect()}
    codes = {american_soundex(w) for w in words}
    expected = {s for s in streets if any(tok[:1].isalpha() and american_soundex(tok) in codes for tok in s.split(" "))}
    assert got == expected


def brute_partial_ratio(a: str, b: str) -> float:
    s, t = (a, b) if len(a) <= len(b) else (b, a)
    best = min(levenshtein(s, t[i:i + len(s)]) for i in range(len(t) - len(s) + 1))
    return 100.0 * (1 - best / len(s))


def test_partial_ratio_matches_brute_force(spark):
    pairs = [("website", "web"), ("schoolname", "school_name"), ("boro", "borough"), ("x", "color"), ("abc", "abc")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(partial_ratio(F.col("a"), F.col("b"))).collect()]
    for (a, b), g in zip(pairs, got):
        assert abs(g - brute_partial_ratio(a, b)) < 1e-9, (a, b)


def test_a_rewritten_lexicon_is_read_again(spark, tmp_path):
    path = f"{tmp_path}/lexicon"
    probes = spark.createDataFrame([("zebra",), ("cat",)], "probe string")
    for term in ("cat", "zebra"):
        spark.createDataFrame([(term,)], "term string").coalesce(1).write.mode("overwrite").parquet(path)
        got = M.edit_pairs(probes, "probe", spark.read.parquet(path), 0).collect()
        assert [(r.probe, r.distance) for r in got] == [(term, 0)]


def test_terms_are_found_anywhere_in_long_texts(spark):
    from lakeprobe.operators.matching import PIECE, containing_pairs

    terms = ["needle in hay", "ab", "\u00e9t\u00e9", ""]
    texts = ["x" * (PIECE - shift) + term + "y" * PIECE for shift in range(15) for term in terms] + ["", "needle in ha", "a", None]
    lexicon, df = spark.createDataFrame([(t,) for t in terms], "term string"), spark.createDataFrame([(t,) for t in texts], "text string")
    expected = {(text, term) for text in texts for term in terms if term and text and term in text}
    assert {tuple(r) for r in containing_pairs(df, F.col("text"), lexicon).collect()} == expected
    assert containing_pairs(df, F.col("text"), lexicon.limit(0)).columns == ["text", "term"]
