"""Exact top-k inner-product search with Fagin's threshold algorithm.

Vectors are dealt out in blocks of bounded size.  Each block keeps one sorted list per dimension.  A query walks
all lists from their best end (the high end where its component is positive, the low end where it is negative) and
scores whatever it meets.  The components at the current depth bound the score of everything not met yet; the walk
stops as soon as that bound cannot beat the k-th best score.  Every block sees every query; the few best per block are then
ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.session import checkpointed

#: Vectors in one block; their sorted lists take 12 bytes a component.
BLOCK_ROWS = 8192
#: Whole numbers up to here are exact in the double-precision products.
_EXACT = 2.0**53


class SortedLists:
    """One block of vectors, with the order of its rows along every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.astype(np.int32)
        self.largest = float(np.abs(vectors).max(initial=0))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(row ids, scores) of the k best rows other than the query's own, ties to the smaller id."""
        n = len(self.ids)
        if self.largest * float(np.abs(query).max(initial=0)) * max(1, len(query)) >= _EXACT:
            raise OverflowError("components are too large for exact scores")
        used = np.flatnonzero(query)
        rising, falling = self.order[used[query[used] > 0]], self.order[used[query[used] < 0]]
        weights = np.concatenate([query[query > 0], query[query < 0]])
        dimension = np.concatenate([np.flatnonzero(query > 0), np.flatnonzero(query < 0)])
        met = self.ids == query_id  # never a candidate
        best, scores = np.empty(0, np.int64), np.empty(0)
        done, depth = 0, min(n, max(64, 2 * k))
        while True:
            if len(used):
                fresh = np.zeros(n, bool)
                fresh[rising[:, n - depth : n - done]] = True
                fresh[falling[:, done:depth]] = True
                new = np.flatnonzero(fresh & ~met)
                met |= fresh
                bound = float(weights @ self.vectors[np.concatenate([rising[:, n - depth], falling[:, depth - 1]]), dimension])
            else:
                new, bound, depth = np.flatnonzero(~met), 0.0, n
            best, scores = np.concatenate([best, new]), np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((best, -scores))[:k]
            best, scores = best[top], scores[top]
            if depth == n or len(best) == k and bound < scores[-1]:  # an equal score could have a smaller id
                return self.ids[best], scores
            done, depth = depth, min(n, depth * 4)


def _blocks(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows sorted by block, with its vectors before the queries: search each block for each query."""
    block, ids, vectors, lists = None, [], [], None
    for batch in batches:
        at = np.asarray(batch.column(0))
        query = np.asarray(batch.column(1))
        names = np.asarray(batch.column(2))
        flat = batch.column(3)
        values = np.floor(np.asarray(flat.flatten(), np.float64) * 256)
        ends = np.cumsum(np.asarray(flat.value_lengths()))
        found: list[tuple] = []
        for i in range(batch.num_rows):
            vector = values[(ends[i - 1] if i else 0) : ends[i]]
            if at[i] != block:
                block, ids, vectors, lists = at[i], [], [], None
            if not query[i]:
                ids.append(names[i])
                vectors.append(vector.copy())
            elif ids:
                if lists is None:
                    lists = SortedLists(np.array(ids), np.array(vectors))
                    vectors = []
                rows, scores = lists.search(names[i], vector, k)
                found.append((np.full(len(rows), names[i]), rows, scores.astype(np.int64)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for each query.

    Components x count as floor(256 * x), so scores are whole numbers and exact.  A query never finds rows with its
    own id; ties go to the smaller id; queries with fewer than ``k`` candidates return them all.  Vectors that are NULL or hold a
    NULL or non-finite component, and rows without an id, take no part; vectors of different lengths are not compared.
    A repeated query is answered once; repeated vectors are separate candidates.
    """

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite).withColumn("length", F.size("vector"))

    candidates = usable(vectors)
    # how many blocks the vectors of each length fill; they are numbered through
    lengths = candidates.groupBy("length").count().collect()
    blocks, first = {}, 0
    for row in sorted(lengths):
        blocks[row["length"]] = (first, first := first + -(-row["count"] // BLOCK_ROWS))
    if not blocks:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    spans = F.create_map(*[F.lit(x) for length, (a, b) in blocks.items() for x in (length, f"{a},{b}")])
    span = F.split(spans[F.col("length")], ",")
    start, end = span[0].cast("long"), span[1].cast("long")
    dealt = candidates.select((start + F.pmod(F.xxhash64("id"), end - start)).alias("block"), F.lit(0).alias("query"), "id", "vector")
    asked = (
        usable(queries)
        .dropDuplicates(["id"])
        .where(F.col("length").isin(*blocks))
        .select(F.explode(F.sequence(start, end - 1)).alias("block"), F.lit(1).alias("query"), "id", "vector")
    )
    found = (
        dealt.unionByName(asked)
        .withColumn("block", F.col("block").cast("int"))
        .repartitionById(first, "block")
        .sortWithinPartitions("block", "query")
        .mapInArrow(lambda x: _blocks(x, k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return checkpointed(found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
