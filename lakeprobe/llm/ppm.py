"""Language-model scores by prediction by partial matching over the bytes of texts.

A text is its words, each followed by a space, and one end mark.  The model predicts each byte from the five bytes before it, across
words; end marks stand before the first one.  It is a trie of byte contexts with counts from all training texts.  Where a context has
never been followed by the byte, the model pays for an escape, as likely as the context has different successors, and tries the
next shorter context without the bytes that the longer one has ruled out.

A corpus has too many different words and contexts for one machine.  They are counted by a shuffle.  What the model pays for a byte
depends only on contexts that end alike, so successors are dealt by the last bytes of their context, and each task builds its part of the
trie.  The most frequent words and successors, a bounded number that makes up most of any text, are broadcast with their counts and
costs; the others are joined to the texts that hold them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.llm.common import CHUNK_BYTES, written

ORDER = 5
#: Contexts up to this length are known to every task that builds a part of the trie: at most 2**24 successors.
SHARED_ORDER = 2
#: The most frequent words and context successors that are broadcast, at most; rarer ones are joined.
COMMON_WORDS, SUCCESSORS = 200_000, 2_000_000
END = b"\n"  # no word holds white space, so this can stand for the end of a text
_COUNTED_WORDS, _COUNTED_GRAMS, _TRIE_GRAMS = 300_000, 3_000_000, 500_000


def words_of(text: str) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space, then the end mark."""
    return [*text.encode("utf-8").lower().split(), END]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "count"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(words_of(text.as_py() or ""))
            if len(counts) > _COUNTED_WORDS:
                yield rows()
                counts.clear()
    yield rows()


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows whose ``count`` is at least the smallest power of two that no more than ``limit`` rows reach."""
    powers = counts.groupBy(F.floor(F.log2("count")).alias("power")).agg(F.count("*").alias("rows")).collect()
    power, rows = 64, 0
    for r in sorted(powers, reverse=True):
        rows += r["rows"]
        if rows > limit:
            break
        power = r["power"]
    return counts.where(F.log2("count") >= float(power))


def grams_of(texts: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every byte to predict, as arrays of (place of the text, gram): a gram is a 1 bit, the ORDER bytes before, and the byte."""
    pieces, rows, size = [], [], 0

    def joined() -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(pieces), np.uint8)
        gram = np.ones(len(data) - ORDER, np.int64)
        for at in range(ORDER + 1):
            gram <<= 8
            gram |= data[at : len(gram) + at]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        keep = np.ones(len(gram), bool)
        keep[(np.cumsum(lengths)[:-1, None] + np.arange(-ORDER, 0)).ravel()] = False  # the first bytes of a piece are context only
        return np.repeat(rows, lengths - ORDER), gram[keep]

    for row, words in enumerate(texts):
        text = END * ORDER + b" ".join(words)
        for start in range(0, len(text) - ORDER, CHUNK_BYTES):
            pieces.append(text[start : start + CHUNK_BYTES + ORDER])
            rows.append(row)
            size += len(pieces[-1])
            if size >= CHUNK_BYTES:
                yield joined()
                pieces, rows, size = [], [], 0
    if pieces:
        yield joined()


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Different keys, sorted, and the sums of their counts, or how often they occur."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.diff(np.append(first, len(keys))) if counts is None else np.add.reduceat(counts, first) if len(first) else counts


def _successors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(gram, learned, count): how often training texts and all texts hold each gram, summed up within the task."""

    def summed() -> tuple[np.ndarray, np.ndarray]:
        return _summed(*(np.concatenate(x) for x in zip(*parts)))

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys >> 1), pa.array(counts * (keys & 1)), pa.array(counts)], ["gram", "learned", "count"])

    parts, size = [], 0
    for batch in batches:
        learned = np.asarray(batch.column(0).cast(pa.int8())).astype(np.int64)
        for row, gram in grams_of(words_of(t.as_py() or "") for t in batch.column(1)):
            parts.append(_summed(gram << 1 | learned[row]))
            size += len(parts[-1][0])
            if size > _COUNTED_GRAMS:
                parts = [summed()]
                size = len(parts[0][0])
                if size > _COUNTED_GRAMS // 2:
                    yield rows(*parts[0])
                    parts, size = [], 0
    if parts:
        yield rows(*summed())


class Trie:
    """Context successors and what the model pays for them and for escapes, in sorted arrays; logarithms to base 10."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, shared: tuple[np.ndarray, np.ndarray] | None = None):
        """``grams`` are contexts of ORDER bytes, each with a leading 1 bit, followed by the byte after them.

        With ``shared``, the grams and counts of all contexts of SHARED_ORDER bytes, ``grams`` can be a part of the model: all those whose
        contexts end in the same SHARED_ORDER + 1 bytes, for any number of such endings.
        """
        levels = []
        for length in range(ORDER, -1, -1):
            if shared and length == SHARED_ORDER:
                grams, counts = shared
            level, level_counts = _summed(grams, counts)
            levels.append((level, level_counts))
            grams, counts = level & (1 << 8 * length) - 1 | 1 << 8 * length, level_counts
        self.grams = np.concatenate([g for g, _ in reversed(levels)])  # shorter contexts have smaller numbers
        count = np.concatenate([c for _, c in reversed(levels)])
        self.contexts, of = np.unique(self.grams >> 8, return_inverse=True)
        total, different = np.bincount(of, count, len(self.contexts)), np.bincount(of, minlength=len(self.contexts))
        self.log_count = np.log10(count)
        self.first = np.log10(total + different)  # divides the counts of a text's longest known context
        self.first_escape = np.log10(np.maximum(different, 1)) - self.first
        # the next shorter context, without the bytes that this one knows
        size = np.zeros(len(self.contexts), np.int64)
        for length in range(1, ORDER + 1):
            size[self.contexts >> 8 * length == 1] = length
        shorter = np.searchsorted(self.contexts, self._shorten(self.contexts, size))
        ruled_out = np.bincount(of, count[np.searchsorted(self.grams, self.contexts[shorter[of]] << 8 | self.grams & 255)], len(self.contexts))
        left, left_different = total[shorter] - ruled_out, different[shorter] - different
        self.then = np.log10(np.maximum(left + left_different, 1))
        self.then_escape = np.where(left + left_different > 0, np.log10(np.maximum(left_different, 1)) - self.then, 0)
        self.unseen = -np.log10(max(1, 256 - (different[0] if len(different) else 0)))

    @staticmethod
    def _shorten(context: np.ndarray, length: np.ndarray) -> np.ndarray:
        keep = 8 * np.maximum(length - 1, 0)
        return context & (1 << keep) - 1 | 1 << keep

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The place of each key, or -1."""
        if not len(table):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, at, -1)

    def costs(self, grams: np.ndarray) -> np.ndarray:
        """log10 of the probability of each gram's last byte after the others."""
        context, byte = grams >> 8, grams & 255
        out = np.zeros(len(grams))
        todo, last = np.arange(len(grams)), np.full(len(grams), -1)
        for length in range(ORDER, -1, -1):
            here, node = self._find(self.grams, context << 8 | byte), self._find(self.contexts, context)
            hit, fresh = here >= 0, last < 0
            out[todo[hit]] += self.log_count[here[hit]] - np.where(fresh, self.first[node] if len(self.first) else 0, self.then[last] if len(self.then) else 0)[hit]
            miss = ~hit & (node >= 0)
            out[todo[miss]] += np.where(fresh[miss], self.first_escape[node[miss]], self.then_escape[last[miss]])
            last = np.where(miss, node, last)
            if length == 0:
                out[todo[~hit]] += self.unseen
            context = self._shorten(context, np.int64(length))[~hit]
            todo, last, byte = todo[~hit], last[~hit], byte[~hit]
        return out


def gram_costs(grams: DataFrame) -> DataFrame:
    """(gram, count, cost) for rows of (gram, learned, count): what the model learned from all of them pays for each."""
    short = (1 << 8 * (SHARED_ORDER + 1)) - 1
    shared = grams.where("learned > 0").groupBy((F.col("gram").bitwiseAND(short) + (short + 1)).alias("gram")).agg(F.sum("learned").alias("learned")).toArrow()
    shared = grams.sparkSession.sparkContext.broadcast(tuple(np.asarray(shared[c].combine_chunks()) for c in ("gram", "learned")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def priced(ending: np.ndarray, gram: np.ndarray, learned: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
            known = learned > 0
            costs = Trie(gram[known], learned[known], shared.value).costs(gram)
            return pa.RecordBatch.from_arrays([pa.array(gram), pa.array(count), pa.array(costs)], ["gram", "count", "cost"])

        parts, size = [], 0
        for batch in batches:
            parts.append([np.asarray(c) for c in batch.columns])
            size += batch.num_rows
            if size > _TRIE_GRAMS:
                rows = [np.concatenate(c) for c in zip(*parts)]
                cut = int(np.searchsorted(rows[0], rows[0][-1]))  # the last ending may go on in the next batch
                if cut:
                    yield priced(*(r[:cut] for r in rows))
                parts, size = [[r[cut:] for r in rows]], len(rows[0]) - cut
        if size:
            yield priced(*(np.concatenate(c) for c in zip(*parts)))

    ending = F.shiftright("gram", 8).bitwiseAND(short).alias("ending")
    dealt = grams.select(ending, "gram", "learned", "count").repartition("ending").sortWithinPartitions("ending")
    return dealt.mapInArrow(run, "gram long, count long, cost double")


class _Costs:
    """Costs by gram in a hash table, for many grams at once."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.shift = np.uint64(63 - max(len(grams), 1).bit_length())
        slot = self._slot(grams)
        order = np.argsort(slot)
        place = np.maximum.accumulate(slot[order] - np.arange(len(order))) + np.arange(len(order))  # the next free one
        self.grams = np.zeros(max(1 << 64 - int(self.shift), place[-1] + 1 if len(place) else 0) + 1, np.int64)
        self.costs = np.zeros(len(self.grams))
        self.grams[place], self.costs[place] = grams[order], costs[order]

    def _slot(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)

    def find(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cost of each gram or 0, places of the grams that are not in the table)."""
        at = self._slot(grams)
        todo = np.flatnonzero(self.grams[at] != grams)
        while len(todo):
            todo = todo[self.grams[at[todo]] != 0]
            at[todo] += 1
            todo = todo[self.grams[at[todo]] != grams[todo]]
        return self.costs[at], np.flatnonzero(self.grams[at] == 0)


def score(docs: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, learned, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model learns from the rows for which ``may_learn``, a condition on the columns of ``docs``, is true.  ``score`` is
    the log10 probability of the text.  ``base_score`` is that of a word model with add-one smoothing, and ``n_known`` the number of
    tokens that were met in training.  The end mark is a token.  NULL is an empty text.  Repeated rows stay repeated.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    learned = F.coalesce(may_learn, F.lit(False))
    counts = docs.where(learned).select(text_column).mapInArrow(_count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))
    counts = written(counts, "word-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    texts = docs.select(learned.alias("learned"), F.col(text_column).alias("text"))
    grams = texts.mapInArrow(_successors, "gram long, learned long, count long").groupBy("gram").agg(F.sum("learned").alias("learned"), F.sum("count").alias("count"))
    grams = written(gram_costs(written(grams, "successors")), "successor-costs")
    common_grams = most_frequent(grams, SUCCESSORS).select("gram", "cost").toArrow()
    common = most_frequent(counts, COMMON_WORDS).toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            common["word"].to_pylist(),
            np.log10(np.append(np.asarray(common["count"].combine_chunks()), 0) + 1),
            _Costs(*(np.asarray(common_grams[c].combine_chunks()) for c in ("gram", "cost"))),
        )
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, log_count, costs = shared.value
        place = dict(zip(known, range(len(known))))
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                rows = batch.slice(start, 512)
                out, rare, ends = [], [], [0]

                def texts() -> Iterator[list[bytes]]:
                    for text in rows.column(2):
                        words = words_of(text.as_py() or "")
                        at = np.fromiter(map(place.get, words, repeat(-1)), np.int64, len(words))
                        unknown = np.flatnonzero(at < 0)
                        rare.extend(words[i] for i in unknown.tolist())
                        ends.append(len(rare))
                        out.append((len(words), len(words) - len(unknown), log_count[at].sum()))
                        yield words

                score, rare_grams, gram_rows = np.zeros(rows.num_rows), [], []
                for row, gram in grams_of(texts()):
                    cost, missing = costs.find(gram)
                    score += np.bincount(row, cost, rows.num_rows)
                    rare_grams.append(gram[missing])
                    gram_rows.append(row[missing])
                gram_ends = np.searchsorted(np.concatenate(gram_rows), np.arange(rows.num_rows + 1))
                tokens, met, logs = (np.array(c) for c in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows.column(0), rows.column(1), pa.array(tokens), pa.array(met), pa.array(logs), pa.array(score)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rare, pa.binary())),
                        pa.ListArray.from_arrays(pa.array(gram_ends, pa.int32()), pa.array(np.concatenate(rare_grams))),
                    ],
                    ["id", "learned", "n_tokens", "met", "logs", "score", "rare", "rare_grams"],
                )

    rows = docs.select(F.col(id_column).alias("id"), learned.alias("learned"), F.col(text_column).alias("text"))
    rows = rows.mapInArrow(run, f"id {id_type}, learned boolean, n_tokens long, met long, logs double, score double, rare array<binary>, rare_grams array<long>")
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.count("*").alias("rare_met"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    rare_costs = rows.select("row", F.explode("rare_grams").alias("gram")).join(grams, "gram").groupBy("row").agg(F.sum("cost").alias("rare_score"))
    divisor = float(np.log10(totals["tokens"] + totals["words"] + 1))
    return rows.drop("rare", "rare_grams").join(rare, "row", "left").join(rare_costs, "row", "left").select(
        "id",
        "learned",
        "n_tokens",
        (F.col("met") + F.coalesce("rare_met", F.lit(0))).alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * divisor).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
