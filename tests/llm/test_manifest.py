"""The manifest of small corpora against one built leaf by leaf."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakeprobe.llm import jobs, manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(i, text, lang, source, n_chars) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)])


def climb(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[list, list]]]]:
    """(root, per leaf the siblings to its left and right on each level)."""
    paths, owners = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + fanout, len(nodes))) for k in range(0, len(nodes), fanout)]
        for run in runs:
            for place in run:
                for k in owners[place]:
                    paths[k].append(([nodes[j] for j in run if j < place], [nodes[j] for j in run if j > place]))
        owners = [[k for j in run for k in owners[j]] for run in runs]
        nodes = [digest(*[nodes[j] for j in run]) for run in runs]
    return nodes[0], paths


def plain_manifest(rows: list[tuple], fanout: int = 16) -> list[tuple]:
    changed = lambda t: t if t is None else "".join(c.lower() if "A" <= c <= "Z" else c for c in t)
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for s in sources:
        mine = sorted((r for r in rows if r[3] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append((mine, *climb([leaf(*r) for r in mine], fanout)))
    root, upper = climb([t[1] for t in trees], fanout)
    out = []
    for (mine, subroot, paths), above in zip(trees, upper):
        for r, path in zip(mine, paths):
            tampered = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 5 == 0
            node = leaf(r[0], changed(r[1]), *r[2:]) if tampered else leaf(*r)
            for left, right in path + above:
                node = digest(*left, node, *right)
            proof = digest(*[x for left, right in path + above for x in left + right])
            out.append((r[0], leaf(*r), subroot, root, proof, node, node == root))
    return out


def check(spark, tmp_path, rows):
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows], "doc_id long, text string, lang string, source string, n_chars long, i int, tree int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.corpus_manifest(spark, str(tmp_path))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_manifest(rows), key=repr)


def test_hot_source_and_odd_rows(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for i in range(700):
        source = rng.choice(["big"] * 8 + ["é", "z", "", None, "Z"])
        rows.append((i * 3, rng.choice(["Abc ÄÖ", "plain", None, "", "1:2-", "Long " * 500]), rng.choice(["en", None]), source, rng.choice([None, 7])))
    rows += [(9, "Twice", "en", "big", 1)] * 2 + [(9, "other", "en", "big", 1), (None, "No id", "en", "z", 1), (10_000, "Lone", None, "lone", 4)]
    check(spark, tmp_path, rows)


def test_many_sources(spark, tmp_path):
    check(spark, tmp_path, [(i, f"Text {i}", "en", f"site-{i // 2}", i) for i in range(70)])


def test_one_document(spark, tmp_path):
    check(spark, tmp_path, [(5, "One", "en", "s", 3)])


def test_binary_tree(spark):
    rows = [(i, f"Text {i}", "en", "ab"[i % 2], i) for i in range(23)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    text = manifest.leaf_text([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    got = {r["id"]: (r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in manifest.manifest(docs, text, text, fanout=2).collect()}
    assert got == {r[0]: (*r[2:5], True) for r in plain_manifest(rows, 2)}


def test_empty_and_invalid(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert manifest.manifest(docs, F.col("text"), F.col("text")).count() == 0
    with pytest.raises(ValueError):
        manifest.manifest(docs, F.col("text"), F.col("text"), fanout=1)
