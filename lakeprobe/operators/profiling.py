"""Generic profiling of lake columns.

Everything here starts from ``lake_values`` (distinct non-empty values with
their counts) so typing, parsing and measuring run once per distinct value
and every statistic is a weighted aggregate.  Statistics that only add cells up
leave columns whose values hardly repeat ungrouped (``weighted_cells``).  Aggregates are partial
(map-side) first, which keeps hot values and hot columns cheap; per-column
top-k uses ranking windows that Spark turns into a partial
``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import DATETIME, INTEGER, LAKE_DATE_SHAPES, REAL, REPORT_TYPE_ORDER, TEXT, with_cell_type
from lakeprobe.functions.text import WHITE_SPACE_CLASS, safe_name
from lakeprobe.session import materialize
from lakeprobe.sources.lake import (
    COLUMN_KEY,
    lake_catalogue,
    lake_columns,
    lake_row_counts,
    lake_values,
    readable_datasets,
    single_cells,
    weighted_cells,
)


def typed_values(values: DataFrame, shapes=LAKE_DATE_SHAPES) -> DataFrame:
    """Add cell type and parsed value columns to a values frame."""
    return with_cell_type(values, "value", shapes)


def table_shape(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Row and column count of every readable file (the true header width)."""
    return lake_row_counts(datasets, rows)


def lake_column_catalogue(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    return lake_catalogue(datasets, rows).select("dataset_name", "column_index", "column_name", "row_count")


def completeness_from(values: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Empty and non-empty counts per column from values and the catalogue."""
    non_empty = values.groupBy(*COLUMN_KEY).agg(F.sum("n").alias("non_empty"))
    return catalogue.join(non_empty, COLUMN_KEY, "left").select(
        "dataset_name",
        "column_index",
        "column_name",
        F.coalesce("non_empty", F.lit(0)).cast("bigint").alias("non_empty_cells"),
        (F.col("row_count") - F.coalesce("non_empty", F.lit(0))).cast("bigint").alias("empty_cells"),
    )


def column_completeness(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Empty (NULL) and non-empty cell counts of every lake column."""
    filled = (
        rows.select("dataset_name", F.posexplode("cells").alias("pos", "value"))
        .groupBy("dataset_name", (F.col("pos") + 1).alias("column_index"))
        .agg(F.count("value").alias("n"))
    )
    return completeness_from(filled, lake_catalogue(datasets, rows))


def cell_type_counts_from(typed: DataFrame) -> DataFrame:
    return typed.groupBy(*COLUMN_KEY, "cell_type").agg(F.sum("n").cast("bigint").alias("cells"))


def infer_cell_types(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Non-empty cells per column and cell type."""
    return cell_type_counts_from(typed_values(weighted_cells(datasets, rows)))


def _parsed_key() -> F.Column:
    """The parsed value of a typed cell: number, instant or exact text."""
    return F.struct(
        "cell_type",
        "int_value",
        "real_value",
        "time_value",
        F.when(F.col("cell_type") == TEXT, F.col("value")).alias("text_value"),
    )


def distinct_counts_from(typed: DataFrame, catalogue: DataFrame) -> DataFrame:
    raw = typed.groupBy(*COLUMN_KEY).agg(F.count(F.lit(1)).alias("distinct_raw"))
    parsed = (
        typed.select(*COLUMN_KEY, _parsed_key().alias("parsed"))
        .distinct()
        .groupBy(*COLUMN_KEY)
        .agg(F.count(F.lit(1)).alias("distinct_parsed"))
    )
    return (
        catalogue.select(*COLUMN_KEY)
        .join(raw, COLUMN_KEY, "left")
        .join(parsed, COLUMN_KEY, "left")
        .select(
            *COLUMN_KEY,
            F.coalesce("distinct_raw", F.lit(0)).cast("bigint").alias("distinct_raw"),
            F.coalesce("distinct_parsed", F.lit(0)).cast("bigint").alias("distinct_parsed"),
        )
    )


def distinct_counts(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Exact distinct values per column: raw strings and parsed values per type."""
    return distinct_counts_from(typed_values(lake_values(datasets, rows)), lake_catalogue(datasets, rows))


def approx_distinct_counts(datasets: DataFrame, rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw values per column.

    Runs straight on the exploded cells: each task keeps one sketch per
    column, so no value-level shuffle happens at all.
    """
    sketches = (
        rows.select("dataset_name", F.posexplode("cells").alias("pos", "value"))
        .groupBy("dataset_name", (F.col("pos") + 1).cast("int").alias("column_index"))
        .agg(F.approx_count_distinct("value", rsd).alias("approx"))
    )
    return (
        lake_columns(datasets)
        .select(*COLUMN_KEY)
        .join(sketches, COLUMN_KEY, "left")
        .select(*COLUMN_KEY, F.coalesce("approx", F.lit(0)).cast("double").alias("approx_distinct"))
    )


def top_values_from(values: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value ascending."""
    w = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("n").desc(), F.col("value").asc())
    return (
        values.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*COLUMN_KEY, F.col("rank").cast("int"), "value", F.col("n").cast("bigint").alias("occurrences"))
    )


def frequent_values(datasets: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    """The five most frequent raw values of every column."""
    return top_values_from(lake_values(datasets, rows), k)


def heavy_hitters_from(values: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of their column's non-empty cells.

    Counts are exact, which satisfies any error bound an approximate
    summary would promise; the filter is a join against per-column totals.
    """
    totals = values.groupBy(*COLUMN_KEY).agg(F.sum("n").alias("total"))
    return (
        values.join(totals, COLUMN_KEY)
        .where(F.col("n") >= F.lit(min_share) * F.col("total"))
        .select(*COLUMN_KEY, "value", F.col("n").cast("bigint").alias("est_occurrences"))
    )


def approx_frequent_values(datasets: DataFrame, rows: DataFrame, min_share: float = 0.01) -> DataFrame:
    return heavy_hitters_from(lake_values(datasets, rows), min_share)


def _weighted_moments(typed: DataFrame, cell_type: str, x: str, weight: str = "n") -> DataFrame:
    """count, min, max, mean and sample standard deviation of ``x`` per column.

    Two passes keep the deviation accurate for large, closely spaced numbers:
    the mean first, then the weighted squared deviations from it.  The
    per-column means are one row per column and join back to the values.
    """
    part = typed.where(F.col("cell_type") == cell_type).select(*COLUMN_KEY, F.col(x).alias("x"), F.col(weight).alias("w"))
    first = part.groupBy(*COLUMN_KEY).agg(
        F.sum("w").cast("bigint").alias("count"),
        F.min("x").alias("min_val"),
        F.max("x").alias("max_val"),
        (F.sum(F.col("w") * F.col("x").cast("double")) / F.sum("w")).alias("mean"),
    )
    second = (
        part.join(first.select(*COLUMN_KEY, "mean"), COLUMN_KEY)
        .groupBy(*COLUMN_KEY)
        .agg(F.sum(F.col("w") * F.pow(F.col("x").cast("double") - F.col("mean"), 2)).alias("ss"))
    )
    return first.join(second, COLUMN_KEY).select(
        *COLUMN_KEY,
        "count",
        "min_val",
        "max_val",
        "mean",
        F.when(F.col("count") > 1, F.sqrt(F.col("ss") / (F.col("count") - 1))).alias("std_dev"),
    )


def _number_stats(datasets: DataFrame, rows: DataFrame, cell_type: str, x: str) -> DataFrame:
    """The same from single cells, in one pass and without a shuffle of values.

    Spark's own deviation is accurate but takes no weights, and the second pass over grouped values costs more than typing repeated cells.
    """
    part = typed_values(single_cells(datasets, rows)).where(F.col("cell_type") == cell_type).select(*COLUMN_KEY, F.col(x).alias("x"))
    number = F.col("x").cast("double")
    return part.groupBy(*COLUMN_KEY).agg(
        F.count("*").alias("count"), F.min("x").alias("min_val"), F.max("x").alias("max_val"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("std_dev")
    )


def integer_stats(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """count, min, max, mean and sample deviation of Integer cells per column."""
    return _number_stats(datasets, rows, INTEGER, "int_value")


def real_stats(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """The same for Real cells; Integer cells are not included."""
    return _number_stats(datasets, rows, REAL, "real_value")


def datetime_stats_from(typed: DataFrame) -> DataFrame:
    return (
        typed.where(F.col("cell_type") == DATETIME)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("count"),
            F.min("time_value").alias("min_value"),
            F.max("time_value").alias("max_value"),
        )
    )


def datetime_stats(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count, earliest and latest Date/Time cell per column."""
    return datetime_stats_from(typed_values(weighted_cells(datasets, rows)))


def text_stats_from(typed: DataFrame) -> DataFrame:
    return (
        typed.where(F.col("cell_type") == TEXT)
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("n").cast("bigint").alias("count"),
            (F.sum(F.col("n") * F.length("value")) / F.sum("n")).alias("average_length"),
        )
    )


def text_stats(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Count and mean character length of Text cells per column."""
    return text_stats_from(typed_values(weighted_cells(datasets, rows)))


def text_extremes_from(typed: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest and shortest distinct Text values; ties to the smaller string."""
    texts = typed.where(F.col("cell_type") == TEXT).select(*COLUMN_KEY, "value", F.length("value").alias("len"))
    longest = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("len").desc(), F.col("value").asc())
    shortest = Window.partitionBy(*COLUMN_KEY).orderBy(F.col("len").asc(), F.col("value").asc())
    top = (
        texts.withColumn("rank", F.row_number().over(longest))
        .where(F.col("rank") <= k)
        .select(*COLUMN_KEY, F.lit("longest").alias("end"), F.col("rank").cast("int"), "value")
    )
    bottom = (
        texts.withColumn("rank", F.row_number().over(shortest))
        .where(F.col("rank") <= k)
        .select(*COLUMN_KEY, F.lit("shortest").alias("end"), F.col("rank").cast("int"), "value")
    )
    return top.unionByName(bottom)


def text_extremes(datasets: DataFrame, rows: DataFrame, k: int = 5) -> DataFrame:
    return text_extremes_from(typed_values(lake_values(datasets, rows)), k)


def key_candidates_from(distinct: DataFrame, completeness: DataFrame, counts: DataFrame) -> DataFrame:
    """Columns tied for the smallest gap between row count and distinct values."""
    per_column = (
        completeness.join(distinct.select(*COLUMN_KEY, "distinct_parsed"), COLUMN_KEY)
        .join(counts.select("dataset_name", "row_count"), "dataset_name")
        .withColumn("gap", (F.col("row_count") - F.col("distinct_parsed")).cast("bigint"))
    )
    best = per_column.groupBy("dataset_name").agg(F.min("gap").alias("best_gap"))
    return (
        per_column.join(best, "dataset_name")
        .where(F.col("gap") == F.col("best_gap"))
        .select(
            *COLUMN_KEY,
            "column_name",
            "gap",
            F.when(F.col("row_count") > 0, F.col("distinct_parsed") / F.col("row_count")).alias("uniqueness"),
            ((F.col("gap") == 0) & (F.col("empty_cells") == 0)).alias("is_unique"),
        )
    )


def key_candidates(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    values = materialize(typed_values(lake_values(datasets, rows)))
    catalogue = lake_catalogue(datasets, rows)
    return key_candidates_from(
        distinct_counts_from(values, catalogue),
        completeness_from(values, catalogue),
        lake_row_counts(datasets, rows),
    )


def distinct_domain_stats_from(typed: DataFrame) -> DataFrame:
    """Per-type statistics where each distinct raw string counts once."""
    once = typed.withColumn("one", F.lit(1))
    ints = _weighted_moments(once, INTEGER, "int_value", "one").select(
        *COLUMN_KEY, F.lit(INTEGER).alias("cell_type"), "count", "mean", "std_dev", F.lit(None).cast("double").alias("average_length")
    )
    reals = _weighted_moments(once, REAL, "real_value", "one").select(
        *COLUMN_KEY, F.lit(REAL).alias("cell_type"), "count", "mean", "std_dev", F.lit(None).cast("double").alias("average_length")
    )
    texts = (
        typed.where(F.col("cell_type") == TEXT)
        .groupBy(*COLUMN_KEY)
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"), F.avg(F.length("value")).alias("average_length"))
        .select(
            *COLUMN_KEY,
            F.lit(TEXT).alias("cell_type"),
            "count",
            F.lit(None).cast("double").alias("mean"),
            F.lit(None).cast("double").alias("std_dev"),
            "average_length",
        )
    )
    return ints.unionByName(reals).unionByName(texts)


def distinct_domain_stats(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    return distinct_domain_stats_from(materialize(typed_values(lake_values(datasets, rows))))


# Row-count bounds (lo, hi) of the usual size classes: tables profiled in one
# pass, very large tables, and tables small enough for semantic typing.
SIZE_PRESETS = {
    "small": (None, 7_000_000),
    "large": (6_999_999, None),
    "semantic": (None, 100_000),
}


def select_by_size(datasets: DataFrame, rows: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Readable files whose row count lies in [lo, hi]; None leaves a side open.

    ``SIZE_PRESETS`` holds the usual bounds, e.g. ``select_by_size(d, r, *SIZE_PRESETS["small"])``.
    """
    counts = lake_row_counts(datasets, rows)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("row_count") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("row_count") <= F.lit(hi))
    return counts.where(cond).select("dataset_name", "row_count")


def validate_lake_rows(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Check rows against headers: short and long lines, repeated or empty names."""
    widths = readable_datasets(datasets).select("dataset_name", F.size("header").alias("width"))
    row_checks = (
        rows.select("dataset_name", F.size("cells").alias("ncells"))
        .join(widths, "dataset_name")
        .groupBy("dataset_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("ncells") < F.col("width")).alias("short_rows"),
            F.count_if(F.col("ncells") > F.col("width")).alias("long_rows"),
        )
    )
    header = F.col("header")
    duplicate_names = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.size(header), F.lit(1))),
            lambda i: (i <= F.size(header))
            & F.array_contains(F.slice(header, 1, F.greatest(i - 1, F.lit(0))), F.get(header, i - 1)),
        )
    )
    empty_names = F.size(
        F.filter(header, lambda h: F.regexp_replace(h, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "") == "")
    )
    readable = header.isNotNull()
    return datasets.select("dataset_name", readable.alias("readable"), duplicate_names.alias("dup"), empty_names.alias("empt")).join(
        row_checks, "dataset_name", "left"
    ).select(
        "dataset_name",
        "readable",
        F.when(F.col("readable"), F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows"),
        F.when(F.col("readable"), F.coalesce("short_rows", F.lit(0))).cast("bigint").alias("short_rows"),
        F.when(F.col("readable"), F.coalesce("long_rows", F.lit(0))).cast("bigint").alias("long_rows"),
        F.when(F.col("readable"), F.col("dup")).cast("int").alias("duplicate_names"),
        F.when(F.col("readable"), F.col("empt")).cast("int").alias("empty_names"),
    )


def _unique_names(names: Column) -> Column:
    """The names in order; one that an earlier column has taken gets the first free of '_2', '_3', ..."""

    def add(taken: Column, name: Column) -> Column:
        numbered = F.transform(F.sequence(F.lit(2), F.size(taken) + 2), lambda k: F.concat(name, F.lit("_"), k.cast("string")))
        free = F.filter(numbered, lambda n: ~F.array_contains(taken, n))
        return F.concat(taken, F.array(F.when(F.array_contains(taken, name), free[0]).otherwise(name)))

    return F.aggregate(names, F.array().cast("array<string>"), add)


def normalize_column_names(datasets: DataFrame) -> DataFrame:
    """Safe column names, each used once per file; later repeats of a name get '_2', '_3', ... in order."""
    headers = readable_datasets(datasets).withColumn("safe", _unique_names(F.transform("header", safe_name)))
    return headers.select("dataset_name", F.posexplode(F.arrays_zip("header", "safe")).alias("at", "c")).select(
        "dataset_name", (F.col("at") + 1).cast("int").alias("column_index"), F.col("c.header").alias("column_name"), F.col("c.safe").alias("safe_name")
    )


def type_counts_array(type_counts: DataFrame) -> DataFrame:
    """Per column, (cell_type, cells) structs in report order."""
    order = F.array_position(F.array(*[F.lit(t) for t in REPORT_TYPE_ORDER]), F.col("cell_type"))
    return type_counts.groupBy(*COLUMN_KEY).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(order.alias("o"), "cell_type", "cells"))),
            lambda s: F.struct(s["cell_type"].alias("cell_type"), s["cells"].alias("cells")),
        ).alias("type_counts")
    )


def column_summary(typed: DataFrame) -> DataFrame:
    """All per-column statistics of a typed values frame in two aggregates.

    The first aggregate computes completeness, raw distinct count and, per
    cell type, count, extremes and sums; the second joins the means back and
    sums squared deviations for Integer and Real together.  Profiling a whole
    lake therefore shuffles the values twice for statistics instead of once
    per statistic.
    """
    is_int = F.col("cell_type") == INTEGER
    is_real = F.col("cell_type") == REAL
    is_text = F.col("cell_type") == TEXT
    is_time = F.col("cell_type") == DATETIME
    n = F.col("n")

    def weighted(cond, x):
        return F.sum(F.when(cond, n * x))

    first = typed.groupBy(*COLUMN_KEY).agg(
        F.sum(n).alias("non_empty"),
        F.count(F.lit(1)).alias("distinct_raw"),
        F.sum(F.when(is_int, n)).alias("int_count"),
        F.min("int_value").alias("int_min"),
        F.max("int_value").alias("int_max"),
        (weighted(is_int, F.col("int_value").cast("double")) / F.sum(F.when(is_int, n))).alias("int_mean"),
        F.sum(F.when(is_real, n)).alias("real_count"),
        F.min("real_value").alias("real_min"),
        F.max("real_value").alias("real_max"),
        (weighted(is_real, F.col("real_value")) / F.sum(F.when(is_real, n))).alias("real_mean"),
        F.sum(F.when(is_text, n)).alias("text_count"),
        (weighted(is_text, F.length("value")) / F.sum(F.when(is_text, n))).alias("text_average_length"),
        F.sum(F.when(is_time, n)).alias("time_count"),
        F.min("time_value").alias("time_min"),
        F.max("time_value").alias("time_max"),
    )
    means = first.select(*COLUMN_KEY, "int_mean", "real_mean").where(F.col("int_mean").isNotNull() | F.col("real_mean").isNotNull())
    second = (
        typed.where(is_int | is_real)
        .join(means, COLUMN_KEY)
        .groupBy(*COLUMN_KEY)
        .agg(
            weighted(is_int, F.pow(F.col("int_value").cast("double") - F.col("int_mean"), 2)).alias("int_ss"),
            weighted(is_real, F.pow(F.col("real_value") - F.col("real_mean"), 2)).alias("real_ss"),
        )
    )
    return first.join(second, COLUMN_KEY, "left").select(
        "*",
        F.when(F.col("int_count") > 1, F.sqrt(F.col("int_ss") / (F.col("int_count") - 1))).alias("int_std_dev"),
        F.when(F.col("real_count") > 1, F.sqrt(F.col("real_ss") / (F.col("real_count") - 1))).alias("real_std_dev"),
    ).drop("int_ss", "real_ss")


def distinct_parsed_from(typed: DataFrame) -> DataFrame:
    """Distinct (type, parsed value) pairs per column."""
    return (
        typed.select(*COLUMN_KEY, _parsed_key().alias("parsed"))
        .distinct()
        .groupBy(*COLUMN_KEY)
        .agg(F.count(F.lit(1)).alias("distinct_parsed"))
    )


def lake_type_summary(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Per cell type across the lake: files and columns holding it, and its cells."""
    counts = infer_cell_types(datasets, rows)
    return counts.groupBy("cell_type").agg(
        F.count_distinct("dataset_name").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("columns"),
        F.sum("cells").cast("bigint").alias("cells"),
    )
