"""Assemble the nested per-file profile report from the profiling frames.

One report row per readable file:

    dataset_name, row_count, col_count, key_column_candidates,
    columns: [ {column_name, number_non_empty_cells, number_empty_cells,
                number_distinct_values, frequent_values,
                dataTypes: [ {type, count, max_val, min_val, mean, std_dev,
                              longest_values, shortest_values, average_length,
                              max_value, min_value} ]} ]

Columns appear in header order and types in the order Integer, Real, Text,
Date/Time.  Numbers kept as text (``max_val``/``min_val``) so Integer values
of any width survive.  Every collection step groups a bounded set (the
columns of one file, the types of one column, five values), never the cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import DATETIME, INTEGER, REAL, REPORT_TYPE_ORDER, TEXT
from lakeprobe.operators import profiling as P
from lakeprobe.session import materialize
from lakeprobe.sources.lake import COLUMN_KEY, lake_catalogue, lake_row_counts, lake_values

def _null(type_name: str):
    return F.lit(None).cast(type_name)


def _entry(type_name: str, count, max_val=None, min_val=None, mean=None, std_dev=None,
           longest=None, shortest=None, average_length=None, max_value=None, min_value=None):
    text, number, texts = "string", "double", "array<string>"
    max_val = _null(text) if max_val is None else max_val
    min_val = _null(text) if min_val is None else min_val
    mean = _null(number) if mean is None else mean
    std_dev = _null(number) if std_dev is None else std_dev
    longest = _null(texts) if longest is None else longest
    shortest = _null(texts) if shortest is None else shortest
    average_length = _null(number) if average_length is None else average_length
    max_value = _null(text) if max_value is None else max_value
    min_value = _null(text) if min_value is None else min_value
    return F.struct(
        F.lit(REPORT_TYPE_ORDER.index(type_name)).alias("o"),
        F.lit(type_name).alias("type"),
        count.alias("count"),
        max_val.alias("max_val"),
        min_val.alias("min_val"),
        mean.alias("mean"),
        std_dev.alias("std_dev"),
        longest.alias("longest_values"),
        shortest.alias("shortest_values"),
        average_length.alias("average_length"),
        max_value.alias("max_value"),
        min_value.alias("min_value"),
    )


def _ordered_values(extremes: DataFrame, end: str) -> DataFrame:
    return (
        extremes.where(F.col("end") == end)
        .groupBy(*COLUMN_KEY)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]).alias(end))
    )


def profile_reports_frame(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """One nested profile report per readable file."""
    typed = materialize(P.typed_values(lake_values(datasets, rows)))
    catalogue = lake_catalogue(datasets, rows)
    counts = lake_row_counts(datasets, rows)
    summary = P.column_summary(typed)
    parsed = P.distinct_parsed_from(typed)
    extremes = P.text_extremes_from(typed)
    frequent = (
        P.top_values_from(typed)
        .groupBy(*COLUMN_KEY)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]).alias("frequent_values"))
    )
    per_column = (
        catalogue.join(summary, COLUMN_KEY, "left")
        .join(parsed, COLUMN_KEY, "left")
        .join(frequent, COLUMN_KEY, "left")
        .join(_ordered_values(extremes, "longest"), COLUMN_KEY, "left")
        .join(_ordered_values(extremes, "shortest"), COLUMN_KEY, "left")
        .withColumn("non_empty", F.coalesce("non_empty", F.lit(0)).cast("bigint"))
        .withColumn("distinct_parsed", F.coalesce("distinct_parsed", F.lit(0)).cast("bigint"))
    )
    entries = F.array(
        F.when(
            F.col("int_count") > 0,
            _entry(INTEGER, F.col("int_count"), F.col("int_max").cast("string"), F.col("int_min").cast("string"), F.col("int_mean"), F.col("int_std_dev")),
        ),
        F.when(
            F.col("real_count") > 0,
            _entry(REAL, F.col("real_count"), F.col("real_max").cast("string"), F.col("real_min").cast("string"), F.col("real_mean"), F.col("real_std_dev")),
        ),
        F.when(
            F.col("text_count") > 0,
            _entry(TEXT, F.col("text_count"), longest=F.col("longest"), shortest=F.col("shortest"), average_length=F.col("text_average_length")),
        ),
        F.when(
            F.col("time_count") > 0,
            _entry(
                DATETIME,
                F.col("time_count"),
                max_value=F.date_format("time_max", "yyyy-MM-dd HH:mm:ss"),
                min_value=F.date_format("time_min", "yyyy-MM-dd HH:mm:ss"),
            ),
        ),
    )
    gap = F.col("row_count") - F.col("distinct_parsed")
    columns = per_column.select(
        "dataset_name",
        "column_index",
        "column_name",
        gap.alias("gap"),
        F.struct(
            F.col("column_name"),
            F.col("non_empty").alias("number_non_empty_cells"),
            (F.col("row_count") - F.col("non_empty")).alias("number_empty_cells"),
            F.col("distinct_parsed").alias("number_distinct_values"),
            F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"),
            F.transform(F.array_compact(entries), lambda e: e.dropFields("o")).alias("dataTypes"),
        ).alias("c"),
    )
    per_file = columns.groupBy("dataset_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("column_index", "c"))), lambda s: s["c"]).alias("columns"),
        F.min("gap").alias("best_gap"),
        F.array_sort(F.collect_list(F.struct("column_index", "column_name", "gap"))).alias("gaps"),
    )
    return counts.join(per_file, "dataset_name", "left").select(
        "dataset_name",
        "row_count",
        "col_count",
        F.coalesce(
            F.transform(F.filter("gaps", lambda g: g["gap"] == F.col("best_gap")), lambda g: g["column_name"]),
            F.array().cast("array<string>"),
        ).alias("key_column_candidates"),
        F.coalesce("columns", F.array().cast(per_file.schema["columns"].dataType)).alias("columns"),
    )
