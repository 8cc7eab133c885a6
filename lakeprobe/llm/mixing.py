"""Mix sources to target weights by capped water-filling.

Sources share the corpus size by weight.  A source cannot be repeated more than a few times, so its target is clamped
there and the excess is dealt out again by weight among the others, until no target is above its cap.  Each source is then taken
whole as many times as its target allows, and once more in part: its documents stand in a seeded random order and those
before the point where the rest of the target is reached are taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.llm.common import written

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_EPOCHS = 3.0
SEED = 17
#: Steps in which the random order of one source is measured; the last step is cut in proportion.
STEPS = 4096


def water_fill(sizes: list[float], weights: list[float], total: float, max_epochs: float = MAX_EPOCHS) -> list[float]:
    """Targets that share ``total`` by weight, none above ``max_epochs`` times its source's size."""
    targets = [0.0] * len(sizes)
    open_, left = list(range(len(sizes))), total
    while open_:
        level = left / (sum(weights[i] for i in open_) or 1.0)
        full = [i for i in open_ if level * weights[i] > max_epochs * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = level * weights[i]
            break
        for i in full:
            targets[i] = max_epochs * sizes[i]
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> list[tuple]:
    """(source, size, target) per source; ``weights`` repeat over the sources in code-point order, NULL last."""
    rows = sorted(sources.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [float(r["source_size"]) for r in rows]
    targets = water_fill(sizes, [weights[i % len(weights)] for i in range(len(rows))], sum(sizes), max_epochs)
    return [(r["source"], r["source_size"], t) for r, t in zip(rows, targets)]


def with_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(id, text_key, size, source_size, target, repeats) per row: how often the mix takes it.

    Size is the number of words; a NULL text has none.  ``target`` is that of the row's source in words, and the words taken from a source come
    within one document of it.  Rows that share an id and a text are taken alike, so the choice does not depend on
    how the table is stored, and a rerun agrees.  Sources are few: their sizes are collected.
    """
    key = F.xxhash64(text_column)
    order = F.pmod(F.xxhash64(F.lit(seed), id_column, key), F.lit(1 << 52))
    rows = written(
        docs.select(
            F.col(id_column).alias("id"),
            key.alias("text_key"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            order.alias("place"),
        ),
        "sizes",
    )
    totals = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    if not totals:
        return rows.select("id", "text_key", "size", F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).alias("repeats"))
    spark = docs.sparkSession
    plan = []
    for source, size, target in totals:
        whole = int(target // size) if size else 0
        plan.append((source, size, target, whole, target - whole * size))
    plan = F.broadcast(spark.createDataFrame(plan, "s string, source_size long, target double, whole int, part double"))
    rows = rows.join(plan, rows["source"].cast("string").eqNullSafe(plan["s"])).drop("s")

    # Find the place in the random order where the partial repetition of each source ends: first the step, then the
    # step within it, each from sums over at most STEPS groups of a source.
    width, cut = 1 << 52, None
    within: Column = F.lit(True)
    for _ in range(3):
        width //= STEPS
        step = F.floor(F.col("place") / width)
        sums = rows if cut is None else rows.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("cut_source"))).where(within)
        need = F.col("part") if cut is None else F.col("rest")
        running = F.sum("words").over(Window.partitionBy("source").orderBy("step"))
        sums = (
            sums.groupBy("source", need.alias("need"), step.alias("step"))
            .agg(F.sum("size").alias("words"))
            .withColumn("before", running - F.col("words"))
            .where((F.col("before") <= F.col("need")) & (F.col("before") + F.col("words") > F.col("need")))
            .select(F.col("source").alias("cut_source"), F.col("step").alias("cut_step"), (F.col("need") - F.col("before")).alias("rest"), (F.col("words") / 2).alias("half"))
        )
        cut = spark.createDataFrame(sums.collect(), "cut_source string, cut_step long, rest double, half double")
        within = F.floor(F.col("place") / width) == F.col("cut_step")
    taken = F.when(F.col("cut_step").isNull(), F.col("part") > 0).otherwise(
        (F.floor(F.col("place") / width) < F.col("cut_step")) | (within & (F.col("rest") >= F.col("half")))
    )
    return rows.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        "id", "text_key", "size", "source_size", "target", (F.col("whole") + taken.cast("int")).alias("repeats")
    )


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; rows it takes no time are left out.  Columns stay as they are."""
    repeats = with_repeats(docs, id_column, text_column, source_column, weights, max_epochs, seed)
    repeats = repeats.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.col("repeats").alias("_repeats")).distinct()
    joined = docs.join(repeats, docs[id_column].eqNullSafe(repeats["_id"]) & (F.xxhash64(docs[text_column]) == repeats["_key"]))
    copies = joined.where("_repeats > 0").select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.explode(F.sequence(F.lit(1), "_repeats")))
    return copies.select("row.*")
