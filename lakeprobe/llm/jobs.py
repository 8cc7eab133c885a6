"""Corpus jobs over the tables of a folder; each has the signature ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprobe.llm import decontamination, filter_audit, manifest, mixing, pages, pii, ppm, quality, records, simhash, topk, toxicity
from lakeprobe.session import checkpoint_root
from lakeprobe.sources.store import new_run_folder
from lakeprobe.sources.tables import read_table


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products for every fiftieth embedding, over all others."""
    vectors = read_table(spark, folder, "embeddings")
    return topk.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def _in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id puts it into one fold; never for documents without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    scores = scores.withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learned from the labels of four fifths of the ids."""
    docs, held_out = read_table(spark, folder, "documents"), _in_fold(5, 0)
    model = quality.train(docs, read_table(spark, folder, "labels"), ~held_out)
    return _with_prediction(quality.score(docs, model), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the toxic marks of three quarters of the ids."""
    docs, held_out = read_table(spark, folder, "documents"), _in_fold(4, 2)
    model = toxicity.train(docs, read_table(spark, folder, "labels"), ~held_out)
    return _with_prediction(toxicity.score(docs, model), held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, one row per document and item."""
    found = decontamination.find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    rows = pii.find_spans(read_table(spark, folder, "documents"))
    found = F.transform("rule_spans", lambda s: s["kind"])
    counts = [F.size(F.array_remove(F.transform(found, lambda k: F.when(k != place, -1).otherwise(k)), -1)) for place in range(len(pii.KINDS))]
    counts = [n.cast("long").alias(f"n_{kind}") for n, kind in zip(counts, pii.KINDS)]
    digest = F.sha2(pii.span_text(F.col("rule_spans")), 256)
    return rows.select(F.col("id").alias("doc_id"), *counts, digest.alias("base_sha256"), pii.span_text(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under a model learned from six sevenths of the ids."""
    held_out = _in_fold(7, 2)
    scores = ppm.score(read_table(spark, folder, "documents"), ~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a weighted mix of the sources takes from it."""
    rows = mixing.with_repeats(read_table(spark, folder, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as binary records, and describe what the files hold."""
    target = new_run_folder(f"{checkpoint_root(spark)}/llm/records")
    index = records.write_records(read_table(spark, folder, "documents"), target, tokenizer_file())
    return records.read_records(index, target).withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in every order."""
    flags = filter_audit.failed_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.audit_orders(flags, ["A", "B", "C", "D", "E"])


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The Merkle manifest of all documents, checked against a copy in which every fifth one has lost its capitals."""
    text = F.when(_in_fold(5, 0), manifest.lower_ascii(F.col("text"))).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf, altered = (manifest.leaf_text([*others, t]) for t in (F.col("text"), text))
    return manifest.manifest(read_table(spark, folder, "documents"), leaf, altered).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    texts = read_table(spark, folder, "pages").select("page_id", "url", pages.extract_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
