"""Find benchmark items in training texts: BM25 retrieval over an index of the items, then a check of what was found.

Every text is cut into overlapping passages, each long enough to hold any item whole, and every passage is a query.  The index
keeps, for each term, its largest contribution to any item and to any item of each block of items, as block-max WAND does.  A
passage whose terms cannot reach the threshold is skipped, then blocks of items that they cannot reach; only the
rest is scored item by item.  This runs for all passages of a slice of texts at once.  Scores are shares of what the
item scores against itself, so one threshold suits items of any length.

A hit counts if the passage repeats the item's five-word shingles and holds the words of both its question and its answer.  The last sentence of
an item is taken as its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprobe.llm.common import Words, text_chunks

THRESHOLD = 0.7
SHINGLE_WORDS = 5
OVERLAP = 0.8
#: Items in one index; it is broadcast.  More items get several indexes, and each text meets them all.
INDEXED_ITEMS = 20_000
BLOCKS = 32
PASSAGE_WORDS = 64
_K1, _B = 1.2, 0.75
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ANSWER = re.compile(r"(.*[.!?\n])\s*(?=\w)(.*)", re.S)


def _hashes(text: str) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *(Words(data, offsets).hashes() for _, _, data, offsets in text_chunks(pa.array([text])))])


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for i in range(n):
        out = out * _STEP + words[i : i + len(out)]
    return out


class ItemIndex:
    """BM25 contributions of every term to every item, with their largest values over blocks of items."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(i, text, _ANSWER.fullmatch(text)) for i, text in items]
        parts = [(i, _hashes(t), _hashes(m[1] if m else t), _hashes(m[2] if m else "")) for i, t, m in split]
        parts = [p for p in parts if len(p[1])]
        self.ids = np.array([p[0] for p in parts], np.int64)
        self.words, self.questions, self.answers = ([p[k] for p in parts] for k in (1, 2, 3))
        lengths = np.array([len(w) for w in self.words])
        self.passage_words = max(PASSAGE_WORDS, int(lengths.max(initial=0)))
        item = np.repeat(np.arange(len(parts)), lengths)
        self.terms, term = np.unique(np.concatenate([np.empty(0, np.uint64), *self.words]), return_inverse=True)
        pairs, count = np.unique(term * max(1, len(parts)) + item, return_counts=True)
        self.term, self.item = np.divmod(pairs, max(1, len(parts)))  # postings, by term and item
        holding = np.bincount(self.term, minlength=len(self.terms))
        rarity = np.log(1 + (len(parts) - holding + 0.5) / (holding + 0.5))
        length = lengths[self.item] / max(1.0, lengths.mean() if len(parts) else 1.0)
        impact = rarity[self.term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * length))
        self.impact = impact / np.bincount(self.item, impact, len(parts))[self.item]
        self.first = np.concatenate([[0], np.cumsum(holding)])
        self.block_size = -(-max(1, len(parts)) // BLOCKS)
        self.block_most = np.zeros((len(self.terms), BLOCKS), np.float32)
        np.maximum.at(self.block_most, (self.term, self.item // self.block_size), self.impact)
        self.most = self.block_most.max(axis=1, initial=0)

    def candidates(self, passage: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(passage, item) wherever the BM25 score reaches the threshold; the inputs are words with the number of their passage."""
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.terms) or not len(word):
            return none
        term = np.minimum(np.searchsorted(self.terms, word), len(self.terms) - 1)
        known = self.terms[term] == word
        passage, term = np.divmod(np.unique(passage[known] * len(self.terms) + term[known]), len(self.terms))
        if not len(term):
            return none
        bound = np.bincount(passage, self.most[term])
        keep = bound[passage] >= THRESHOLD
        passage, term = passage[keep], term[keep]
        if not len(term):
            return none
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        open_blocks = np.add.reduceat(self.block_most[term], starts, axis=0) >= THRESHOLD - 1e-4
        sizes = np.diff(np.append(starts, len(term)))
        keep = np.repeat(open_blocks.any(axis=1), sizes)
        group = np.repeat(np.arange(len(starts)), sizes)[keep]
        term = term[keep]
        # the postings of all terms left, but for closed blocks
        many = self.first[term + 1] - self.first[term]
        group = np.repeat(group, many)
        at = np.arange(len(group)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(self.first[term], many)
        keep = open_blocks[group, self.item[at] // self.block_size]
        pairs, where = np.unique(group[keep] * len(self.ids) + self.item[at[keep]], return_inverse=True)
        hits = pairs[np.bincount(where, self.impact[at[keep]], len(pairs)) >= THRESHOLD]
        return passage[starts[hits // len(self.ids)]], hits % len(self.ids)

    def overlap(self, item: int, words: np.ndarray) -> float:
        """The share of the item that the words repeat; 0 if they lack much of its question or its answer."""
        n = min(SHINGLE_WORDS, len(self.words[item]))
        for part in (self.questions[item], self.answers[item]):
            if len(part) and np.isin(part, words).mean() < OVERLAP:
                return 0.0
        return float(np.isin(_shingles(self.words[item], n), _shingles(words, n)).mean())

    def search(self, texts: pa.Array) -> dict[tuple[int, int], float]:
        """The overlap of each (row, item) found."""
        found: dict[tuple[int, int], float] = {}
        for first_row, _, data, offsets in text_chunks(texts):
            words = Words(data, offsets)
            hashes = words.hashes()
            begin = np.searchsorted(words.row, words.row)  # of each word's text
            part = (np.arange(len(hashes)) - begin) // self.passage_words
            # parts are numbered through; a passage is a part and the one after it in the same text
            number = np.cumsum((np.diff(part, prepend=-1) != 0) | (np.diff(words.row, prepend=-1) != 0))
            later = part > 0
            passages, items = self.candidates(np.concatenate([number, number[later] - 1]), np.concatenate([hashes, hashes[later]]))
            for passage, item in zip(passages.tolist(), items.tolist()):
                start = int(np.searchsorted(number, passage))
                end = int(np.searchsorted(number, passage + 1, "right"))
                end = min(end, int(np.searchsorted(words.row, words.row[start], "right")))
                share = self.overlap(item, hashes[start:end])
                if share >= OVERLAP:
                    key = first_row + int(words.row[start]), item
                    found[key] = max(found.get(key, 0.0), share)
        return found


def indexes(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> Iterator[ItemIndex]:
    """Indexes of at most about INDEXED_ITEMS items each; rows without a text or an id are left out."""
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null").distinct()
    groups = -(-rows.count() // INDEXED_ITEMS)
    for g in range(groups):
        yield ItemIndex(sorted(map(tuple, rows.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == g).collect())))


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, item_id, overlap) for every benchmark item that a text of ``docs`` repeats; texts without one have no row.

    ``overlap`` is the share of the item's five-word shingles in one passage, 0.8 or more.  Items shorter than that are
    one shingle.  NULL and empty texts and items match nothing.  Repeated rows are each reported.
    """
    spark, id_type = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, item_id long, overlap double"
    out = spark.createDataFrame([], schema)
    for index in indexes(items):
        shared = spark.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = shared.value.search(batch.column(1))
                rows, items = pa.array([r for r, _ in found], pa.int64()), np.array([i for _, i in found], np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), pa.array(shared.value.ids[items]), pa.array(list(found.values()), pa.float64())], ["id", "item_id", "overlap"])

        out = out.unionByName(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(run, schema))
    return out


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark item; columns stay as they are."""
    at = docs.columns.index(text_column)
    for index in indexes(items):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[np.array([row for row, _ in shared.value.search(batch.column(at))], np.int64)] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
