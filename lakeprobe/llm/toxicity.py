"""Toxicity scores from confirmed toxic examples and unlabelled text.

Nobody marks every toxic text, so texts without a mark are not clean examples.  The classifier minimises the non-negative
positive-unlabelled risk: the loss of the confirmed examples counts by the share of toxic text (the class prior), and the loss of the
unlabelled texts taken as clean is corrected by what the toxic ones among them add to it.  Where the correction turns
negative, the model has begun to memorise the examples, and the step goes the other way.

Features are the words of a text and the beginnings of words, which catch inflected and compound forms.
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

#: Texts that the classifier is fitted on, at most.
MAX_TOXIC, MAX_UNLABELLED = 2000, 4000
#: Features with a weight, at most, and by how many standard errors toxic texts must hold them more often than others do.
FEATURES, MIN_EXCESS = 2048, 3.0
PREFIXES = (4, 5)
THRESHOLD = 0.3
_SLOTS = np.uint64((1 << 21) - 1)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, slot) of every word and word beginning, repeats included."""
    words = Words(data, offsets)
    kinds = [words.hashes(), *(words.hashes(n) ^ np.uint64(n) for n in PREFIXES)]
    return np.tile(words.row, len(kinds)), (np.concatenate(kinds) & _SLOTS).astype(np.int64)


def _presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct features of each text: (toxic, features)."""
    for batch in batches:
        for start, end, data, offsets in text_chunks(batch.column(1)):
            row, slot = _features(data, offsets)
            pairs = np.unique(row << 21 | slot)
            ends = np.searchsorted(pairs, np.arange(end - start + 1) << 21)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((pairs & int(_SLOTS)).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), lists], ["toxic", "features"])


@dataclass
class ToxicityModel:
    """A weight for each chosen feature slot, and the bias."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.place = np.zeros(int(_SLOTS) + 1, np.int16)
        self.place[self.slots] = np.arange(1, len(self.slots) + 1)

    def __getstate__(self):
        return self.slots, self.weights, self.bias

    def __setstate__(self, state):
        self.__init__(*state)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is toxic; an empty text has that of the bias alone."""
        total = np.full(len(texts), self.bias)
        for start, end, data, offsets in text_chunks(texts):
            row, slot = _features(data, offsets)
            place = self.place[slot]
            found = place > 0
            pairs = np.unique(row[found] << 16 | place[found])  # a feature counts once in a text
            total[start:end] += np.bincount(pairs >> 16, self.weights[(pairs & 0xFFFF) - 1], end - start)
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear model with the least non-negative positive-unlabelled logistic risk.

    The inputs are feature matrices (texts in rows).  ``prior`` is the share of toxic texts among the unlabelled.
    """
    both = np.concatenate([toxic, unlabelled]).astype(np.float32)
    n = len(toxic)
    w, bias = np.zeros(both.shape[1], np.float32), np.log(prior / (1 - prior))
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = both @ w + bias
        p = 1 / (1 + np.exp(-z))
        as_clean = np.logaddexp(0, z)  # the loss if a text counts as clean
        clean_risk = as_clean[n:].mean() - prior * as_clean[:n].mean()
        pull = np.empty(len(both), np.float32)
        if clean_risk >= 0:
            pull[:n] = prior * ((p[:n] - 1) - p[:n]) / n
            pull[n:] = p[n:] / (len(both) - n)
        else:
            pull[:n] = prior * p[:n] / n
            pull[n:] = -p[n:] / (len(both) - n)
        slope = np.append(pull @ both + decay * w, pull.sum())
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w -= move[:-1].astype(np.float32)
        bias -= move[-1]
    return w, float(bias)


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Fit on at most MAX_TOXIC texts marked toxic and MAX_UNLABELLED texts taken without a look at their labels.

    ``may_learn`` is a condition on the id that keeps test rows out.  The class prior is the share of toxic rows among
    all labelled rows that may be learned from.  Without toxic examples, every text gets the same low score.
    """
    marked = labels.where(may_learn & F.col(id_column).isNotNull())
    shares = marked.agg(F.avg(F.col(label_column).cast("double")).alias("prior")).first()
    prior = min(max(shares["prior"] or 0.0, 1e-3), 0.5)
    by_chance = F.xxhash64(F.col(id_column), F.lit(label_column))
    toxic = marked.where(F.col(label_column) == 1).select(id_column).distinct().orderBy(by_chance).limit(MAX_TOXIC).withColumn("toxic", F.lit(1))
    others = docs.where(may_learn & F.col(id_column).isNotNull()).select(id_column).distinct().orderBy(by_chance).limit(MAX_UNLABELLED).withColumn("toxic", F.lit(0))
    chosen = checkpointed(toxic.unionByName(others).withColumnRenamed(id_column, "chosen_id"))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(chosen), F.col("id") == F.col("chosen_id"))
    found = texts.select("toxic", "text").mapInArrow(_presence, "toxic int, features array<int>").toArrow()
    is_toxic = np.asarray(found["toxic"].combine_chunks(), bool)
    features = found["features"].combine_chunks()
    slots = np.asarray(features.flatten())
    row = np.repeat(np.arange(len(features)), np.asarray(features.value_lengths()))
    if not is_toxic.any() or is_toxic.all():
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    in_toxic = np.bincount(slots[is_toxic[row]], minlength=int(_SLOTS) + 1) / is_toxic.sum()
    in_others = np.bincount(slots[~is_toxic[row]], minlength=int(_SLOTS) + 1) / (~is_toxic).sum()
    # by how many standard errors toxic texts hold a feature more often than the others do
    excess = (in_toxic - in_others) / np.sqrt((in_others + 3 / is_toxic.sum()) / is_toxic.sum())
    chosen_slots = np.sort(np.argsort(-excess, kind="stable")[:FEATURES])
    chosen_slots = chosen_slots[excess[chosen_slots] >= MIN_EXCESS]
    column = np.full(int(_SLOTS) + 1, -1, np.int32)
    column[chosen_slots] = np.arange(len(chosen_slots))
    table = np.zeros((len(features), len(chosen_slots)), np.float32)
    known = column[slots] >= 0
    table[row[known], column[slots[known]]] = 1
    weights, bias = fit(table[is_toxic], table[~is_toxic], prior)
    return ToxicityModel(chosen_slots, weights.astype(np.float64), bias)


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, score) per row: the probability that its text is toxic.  NULL is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1)))], ["id", "score"])

    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, f"id {id_type}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_column: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.scores(batch.column(at)) < threshold))

    return docs.mapInArrow(run, docs.schema)
