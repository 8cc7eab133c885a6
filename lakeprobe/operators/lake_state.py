"""Per-file statistics that can be merged, so that totals of the whole lake need no second look at unchanged files.

The state has one row per file, column and cell type: counts, extremes, mean and squared deviations, and a sketch of the distinct
values.  Rows of any number of files and columns merge into the statistics of all their cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import TEXT
from lakeprobe.operators.profiling import typed_values
from lakeprobe.sources.lake import COLUMN_KEY, single_cells

#: Binary logarithm of the sketch's buckets; estimates of distinct values are within about two hundredths.
SKETCH_BUCKETS = 12


def file_statistics(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """The mergeable state of every column and cell type of the readable files, in one pass and without a shuffle of values."""
    typed = typed_values(single_cells(datasets, rows))
    number = F.coalesce(F.col("int_value").cast("double"), "real_value")
    return typed.select(*COLUMN_KEY, "cell_type", "value", "time_value", number.alias("number")).groupBy(*COLUMN_KEY, "cell_type").agg(
        F.count("*").alias("cells"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.avg("number").alias("mean"),
        (F.var_pop("number") * F.count("number")).alias("squares"),
        F.min("time_value").alias("min_time"),
        F.max("time_value").alias("max_time"),
        F.sum(F.when(F.col("cell_type") == TEXT, F.length("value"))).alias("characters"),
        F.hll_sketch_agg("value", SKETCH_BUCKETS).alias("sketch"),
    )


def merged_statistics(state: DataFrame, *keys: str) -> DataFrame:
    """Statistics of all cells that share ``keys``, from the state alone.

    Squared deviations are moved from each row's own mean to the common one, which stays accurate for large, closely spaced numbers.
    """
    keys = list(keys)
    weighted = lambda c: F.sum(F.col("cells") * F.col(c)) / F.sum("cells")
    merged = state.groupBy(*keys).agg(
        F.count_distinct("dataset_name").alias("files"),
        F.count_distinct(*COLUMN_KEY).alias("columns"),
        F.sum("cells").alias("cells"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
        weighted("mean").alias("mean"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
        (F.sum("characters") / F.sum("cells")).alias("average_length"),
    )
    centre = merged.select(*keys, F.col("mean").alias("centre"))
    moved: Column = F.col("squares") + F.col("cells") * F.pow(F.col("mean") - F.col("centre"), 2)
    spread = state.join(F.broadcast(centre) if keys == ["cell_type"] else centre, keys).groupBy(*keys).agg(F.sum(moved).alias("squares"))
    deviation = F.when(F.col("cells") > 1, F.sqrt(F.col("squares") / (F.col("cells") - 1)))
    return merged.join(spread, keys).withColumn("std_dev", deviation).drop("squares")
