"""Quality scores by a vote of the nearest labelled texts in a latent-semantic space.

The terms of a text are its hashed three-byte sequences, which tell prose from shouting, tables and symbol noise, and repeated
words.  Term weights use how many texts of the whole corpus hold each term.  The strongest directions of the weighted terms of a
bounded set of labelled texts span the latent space; their vectors are broadcast, and every document is compared with all of
them, block by block, by exact cosine.  The closest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.llm.common import Words, text_chunks
from lakeprobe.session import checkpointed

#: Labelled texts that vote, at most, for each label.
MAX_PER_LABEL = 2000
DIRECTIONS = 64
NEIGHBOURS = 15
SLOTS = 2048
#: Terms that count words: met before in the text, and the same as the word before.
_AGAIN, _SAME = SLOTS, SLOTS + 1
TERMS = SLOTS + 2


def term_shares(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Root of each term's share, with a row for each text; rows of texts under three bytes are zero but for their words."""
    n = len(offsets) - 1
    row = np.repeat(np.arange(n), np.diff(offsets))
    code = data.astype(np.uint32)
    slot = (code[:-2] * 0x9E3779B1 + code[1:-1] * 0x85EBCA6B + code[2:] * 0xC2B2AE35) if len(data) > 2 else np.empty(0, np.uint32)
    slot = ((slot ^ slot >> 15) * np.uint32(0x2C1B3C6D)) >> 21
    inside = row[:-2] == row[2:] if len(data) > 2 else np.empty(0, bool)
    counts = np.bincount(row[: len(slot)][inside] * TERMS + slot[inside], minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words = Words(data, offsets)
    word = words.hashes() >> np.uint64(24)
    in_text = np.maximum(np.bincount(words.row, minlength=n), 1)
    different = np.bincount(np.unique(words.row.astype(np.uint64) << np.uint64(40) | word).astype(np.int64) >> 40, minlength=n) if len(word) else np.zeros(n)
    same = words.row[1:][(word[1:] == word[:-1]) & (words.row[1:] == words.row[:-1])]
    counts[:, _AGAIN] = 1 - different / in_text
    counts[:, _SAME] = np.bincount(same, minlength=n) / in_text
    return np.sqrt(counts)


@dataclass
class QualityModel:
    """Term weights, the latent directions, and the labelled vectors with their labels and weights in a vote."""

    term_weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: np.ndarray
    prior: float

    def latent(self, shares: np.ndarray) -> np.ndarray:
        x = shares * self.term_weights @ self.directions
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text has label 1.  A text without terms gets the share of label 1."""
        out = np.full(len(texts), self.prior)
        if not len(self.vectors):
            return out
        k = min(NEIGHBOURS, len(self.vectors))
        for start, end, data, offsets in text_chunks(texts):
            latent = self.latent(term_shares(data, offsets))
            for at in range(0, end - start, 512):  # blocks of documents against all labelled vectors
                block = latent[at : at + 512]
                cosine = block @ self.vectors.T
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                vote = np.maximum(np.take_along_axis(cosine, near, 1), 0) ** 4 * self.votes[near]
                total = vote.sum(axis=1)
                good = (vote * self.labels[near]).sum(axis=1)
                out[start + at : start + at + len(block)] = np.where(total > 1e-12, good / np.maximum(total, 1e-12), self.prior)
        return np.clip(out, 0, 1)


def _spread_of_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of one task hold each term."""
    holding, texts = np.zeros(TERMS, np.int64), 0
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(0)):
            holding += (term_shares(data, offsets) > 0).sum(axis=0)
            texts += end - start
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, TERMS)), pa.array(np.append(texts, holding))], ["term", "texts"])


def _labelled_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1)):
            shares = [x.tobytes() for x in term_shares(data, offsets).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(shares, pa.binary())], ["label", "shares"])


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> QualityModel:
    """Build the latent space and the voters from at most MAX_PER_LABEL texts of each label.

    ``may_learn`` is a condition on the id that keeps test rows out.  Term weights count all texts of ``docs``.  Votes are weighted so
    that each label has the part in them that it has among all labelled rows.  Without labels every score is 0.5.
    """
    held = docs.select(text_column).mapInArrow(_spread_of_terms, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    texts_with = {r["term"]: r["texts"] for r in held.collect()}
    holding = np.array([texts_with.get(t, 0) for t in range(TERMS)])
    term_weights = np.log((1 + texts_with.get(-1, 0)) / (1 + holding)).astype(np.float32) + 0.5

    marked = labels.where(may_learn & F.col(id_column).isNotNull() & F.col(label_column).isin(0, 1))
    counts = {r[label_column]: r["count"] for r in marked.groupBy(label_column).count().collect()}
    prior = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    by_chance = F.xxhash64(F.col(id_column), F.lit(label_column))
    voters = [marked.where(F.col(label_column) == v).orderBy(by_chance).limit(MAX_PER_LABEL).select(F.col(id_column).alias("chosen_id"), F.lit(v).alias("label")) for v in (0, 1)]
    chosen = checkpointed(voters[0].unionByName(voters[1]))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("chosen_id"))
    found = texts.select("label", "text").mapInArrow(_labelled_shares, "label int, shares binary").toArrow()
    label = np.asarray(found["label"].combine_chunks(), np.float32)
    shares = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float16).reshape(-1, TERMS).astype(np.float32)
    if not len(label):
        return QualityModel(term_weights, np.zeros((TERMS, 1), np.float32), np.empty((0, 1), np.float32), label, label, prior)
    weighted = shares * term_weights
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    part = np.array([1 - prior, prior], np.float32) / np.maximum(np.bincount(label.astype(int), minlength=2), 1)
    model = QualityModel(term_weights, directions[:, -DIRECTIONS:].astype(np.float32), np.empty(0), label, part[label.astype(int)], prior)
    model.vectors = model.latent(shares).astype(np.float32)
    return model


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per row: how likely its text has label 1.  NULL is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)).astype(np.float64))], ["id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {id_type}, score double")
