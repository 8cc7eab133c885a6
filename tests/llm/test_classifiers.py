"""Held-out accuracy of the toxicity and quality scores on small tables; all texts and labels are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lakeprobe.llm import quality, toxicity

ODD = [(900, None), (901, ""), (902, "a"), (903, "word " * 60_000), (None, "no id"), (904, "twice"), (904, "twice")]


def _tables(spark, mark):
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 8))) for _ in range(60)]
        label = int(i % 4 == 0)
        texts.append((i, mark(words, rng) if label else " ".join(words)))
        labels.append((i, label))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts + ODD], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([*labels, (None, 1), (901, None)], "doc_id long, label int"), dict(labels)


def _insult(words, rng):
    for _ in range(3):
        words[rng.randrange(len(words))] = rng.choice(["Blockhead,", "blockheads", "nitwit."])
    return " ".join(words)


def test_toxicity(spark):
    docs, labels, truth = _tables(spark, _insult)
    model = toxicity.train(docs, labels, F.col("doc_id") % 5 != 0, label_column="label")
    rows = toxicity.score(docs, model).collect()
    assert len(rows) == 407 and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.3) == truth[r.id] for r in rows if r.id is not None and r.id < 400 and r.id % 5 == 0]
    assert sum(right) >= 0.95 * len(right)
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(r.score < 0.3 for r in rows)


def test_quality(spark):
    docs, labels, truth = _tables(spark, lambda words, rng: " ".join(w.upper() + "!!" for w in words))
    model = quality.train(docs, labels, F.col("doc_id") % 5 != 0, label_column="label")
    rows = quality.score(docs, model).collect()
    assert len(rows) == 407 and all(0 <= r.score <= 1 for r in rows)
    right = [(r.score >= 0.3) == truth[r.id] for r in rows if r.id is not None and r.id < 400 and r.id % 5 == 0]
    assert sum(right) >= 0.95 * len(right)


def test_nothing_to_learn_from(spark):
    docs, labels, _ = _tables(spark, _insult)
    for operator in (toxicity, quality):
        model = operator.train(docs, labels.where("false"), F.lit(True), label_column="label")
        assert len({r.score for r in operator.score(docs, model).collect()}) == 1
        assert operator.score(docs.where("false"), operator.train(docs.where("false"), labels, F.lit(True), label_column="label")).count() == 0
