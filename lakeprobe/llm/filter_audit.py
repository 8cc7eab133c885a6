"""How quality filters overlap: what each one removes in every order in which they can be applied.

Each document becomes a mask of the filters it fails.  Only the number of documents per part and mask matters after
that: at most 2**n cells a part, whatever the size of the corpus.  A walk in Gray-code order then visits every subset of
the filters by toggling one at a time.  Each cell counts the active filters that it fails; a cell whose counter leaves or
reaches zero changes the running number of survivors.  The survivors of all subsets are stored, and what a
filter removes at any step of any order is the difference of two of them.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.llm.common import written

#: Orders grow with the factorial of the filters; this many give 5,040.
MAX_FILTERS = 7

_SPACE = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Named failure conditions of one text: too short, repetitive, upper-case, or holding marks of code and prices.

    Words are runs of anything but ASCII white space, told apart by case.
    """
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 100,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 80,
        "C": capitals * 100 > F.length(text) * 10,
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """(id, part, A..E, good, toxic) per row of ``docs``: the filters it fails, and what ``labels`` says of it.

    A to D are those of ``text_filters``; E fails a text that a smaller id of the whole table has too.  A NULL text is
    empty and a NULL part is the empty string.  A row without an id never fails E, makes no other row fail it, and has no label.  Repeated
    rows stay repeated and don't fail each other; of several labels of an id, a mark in any of them counts.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    part = F.coalesce(F.col(part_column).cast("string"), F.lit(""))
    filters = [F.coalesce(failed, F.lit(False)).alias(name) for name, failed in text_filters(F.col("text")).items()]
    texts = docs.select(F.col(id_column).alias("id"), part.alias("part"), text.alias("text"))
    rows = written(texts.select("id", "part", *filters, F.unhex(F.sha2("text", 256)).alias("same")), "filter-flags")
    # The id is part of the join key, so that the copies of one text are spread over all tasks.
    first = rows.groupBy("same").agg(F.min("id").alias("id")).where(F.col("id").isNotNull()).withColumn("first", F.lit(True))
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id"))
    marks = marks.agg(*[F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    marked = [F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("good", "toxic")]
    return rows.join(first, ["same", "id"], "left").join(marks, "id", "left").select("id", "part", "A", "B", "C", "D", copy.alias("E"), *marked)


def gray_code_survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Survivors of every subset of the filters: row s sums the counts of the cells that fail none of the filters in s.

    ``masks`` has a bit per failed filter and ``counts`` a row per mask.
    """
    survivors = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failures = np.zeros(len(masks), np.int64)
    running, active = counts.sum(axis=0), 0
    survivors[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step  # consecutive Gray codes differ in the lowest set bit of the step
        active ^= toggled
        hit = masks & toggled != 0
        if active & toggled:
            running = running - counts[hit & (failures == 0)].sum(axis=0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + counts[hit & (failures == 0)].sum(axis=0)
        survivors[active] = running
    return survivors


def _orders(cells: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """All steps of all orders for the cells of one part."""
    masks = cells["mask"].to_numpy(np.int64)
    counts = cells[["docs", "good", "toxic"]].to_numpy(np.int64)
    survivors = gray_code_survivors(masks, counts, len(names))
    docs = counts[:, 0]
    failing = [int(docs[masks >> f & 1 == 1].sum()) for f in range(len(names))]
    alone = [int(docs[masks == 1 << f].sum()) for f in range(len(names))]
    rows, total = [], [0] * len(names)
    for order in permutations(range(len(names))):
        active = 0
        for step, f in enumerate(order, 1):
            before, active = active, active | 1 << f
            removed, good, toxic = (int(x) for x in survivors[before] - survivors[active])
            total[f] += removed
            rows.append(("".join(names[i] for i in order), step, int(survivors[active][0]), removed, failing[f] - removed, alone[f], good, toxic, f))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"])
    out["shapley"] = out["shapley"].map(lambda f: total[f])
    out.insert(0, "part", cells["part"].iloc[0])
    return out


def audit_orders(flags: DataFrame, names: list[str], part_column: str = "part") -> DataFrame:
    """What every filter removes at every step of every order, per part.

    ``flags`` has a boolean column for each one-letter name, true where the row fails that filter, and booleans ``good`` and
    ``toxic``; NULL counts as false.  Every part gets all orders and steps: rows ``kept`` after the step, ``removed`` by it,
    ``redundant`` (failing its filter, gone before), ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost``
    among the removed, and ``shapley``, the filter's removals summed over all orders.  An empty table gives an empty result.
    """
    if not 1 <= len(names) <= MAX_FILTERS or any(len(n) != 1 for n in names) or len(set(names)) < len(names):
        raise ValueError(f"one to {MAX_FILTERS} filters with different one-letter names are needed")
    mask = sum((F.when(F.col(name), 1 << bit).otherwise(0) for bit, name in enumerate(names)), F.lit(0))
    cells = flags.groupBy(F.coalesce(F.col(part_column), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("docs"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    counted = ", ".join(f"{c} long" for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))
    return cells.groupBy("part").applyInPandas(lambda part: _orders(part, names), f"part string, filter_order string, step int, {counted}")
