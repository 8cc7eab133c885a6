"""Jobs that profile the lake tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import REPORT_TYPE_ORDER
from lakeprobe.operators import profiling as P
from lakeprobe.operators.tables import profile_table, profile_typed_tables
from lakeprobe.session import materialize
from lakeprobe.sources.lake import (
    COLUMN_KEY,
    discover_datasets as _discover,
    lake_catalogue,
    lake_row_counts,
    lake_values,
    read_lake,
)
from lakeprobe.sources.tables import read_table


def discover_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """List the lake: one entry per file with its name and size."""
    return _discover(read_table(spark, folder, "lake_datasets"))


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of every readable lake file."""
    return P.table_shape(*read_lake(spark, folder))


def lake_column_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake column with its file, position, raw name and row count."""
    return P.lake_column_catalogue(*read_lake(spark, folder))


def column_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Empty and non-empty cell counts for every column of every lake file."""
    return P.column_completeness(*read_lake(spark, folder))


def infer_cell_types(spark: SparkSession, folder: str) -> DataFrame:
    """Non-empty cells per column and cell type (Integer, Real, Date/Time, Text)."""
    return P.infer_cell_types(*read_lake(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values per column, as raw strings and as parsed values."""
    return P.distinct_counts(*read_lake(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct count per column, without a value-level shuffle."""
    return P.approx_distinct_counts(*read_lake(spark, folder))


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent raw values of every column."""
    return P.frequent_values(*read_lake(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values filling at least 1% of their column's non-empty cells."""
    return P.approx_frequent_values(*read_lake(spark, folder))


def integer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the Integer cells of every column."""
    return P.integer_stats(*read_lake(spark, folder))


def real_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the Real cells of every column."""
    return P.real_stats(*read_lake(spark, folder))


def datetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, earliest and latest Date/Time cell of every column."""
    return P.datetime_stats(*read_lake(spark, folder))


def text_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count and mean length of the Text cells of every column."""
    return P.text_stats(*read_lake(spark, folder))


def text_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Five longest and five shortest distinct Text values of every column."""
    return P.text_extremes(*read_lake(spark, folder))


def key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of each file closest to identifying a row."""
    return P.key_candidates(*read_lake(spark, folder))


def distinct_domain_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-type statistics over distinct values instead of cells."""
    return P.distinct_domain_stats(*read_lake(spark, folder))


def select_by_size(spark: SparkSession, folder: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Readable files whose row count lies within [lo, hi]."""
    return P.select_by_size(*read_lake(spark, folder), lo=lo, hi=hi)


def validate_lake_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Short and long lines, repeated or empty header names, unreadable files."""
    return P.validate_lake_rows(*read_lake(spark, folder))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """A safe column name for every lake header entry."""
    datasets, _ = read_lake(spark, folder)
    return P.normalize_column_names(datasets)


def largest_dataset(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """One row: the readable file with the most rows, ties by name."""
    return lake_row_counts(datasets, rows).orderBy(F.col("row_count").desc(), "dataset_name").limit(1).select("dataset_name")


def profile_dataset(spark: SparkSession, folder: str, dataset_name: str | None = None) -> DataFrame:
    """Full profile of one lake file, one row per column in header order.

    Without a name the file with the most rows is profiled.
    """
    datasets, rows = read_lake(spark, folder)
    if dataset_name is None:
        chosen = largest_dataset(datasets, rows)
        datasets = datasets.join(chosen, "dataset_name", "left_semi")
        rows = rows.join(chosen, "dataset_name", "left_semi")
    else:
        datasets = datasets.where(F.col("dataset_name") == dataset_name)
        rows = rows.where(F.col("dataset_name") == dataset_name)
    values = materialize(P.typed_values(lake_values(datasets, rows)))
    catalogue = lake_catalogue(datasets, rows)
    summary = P.column_summary(values)
    parsed = P.distinct_parsed_from(values)
    top = (
        P.top_values_from(values)
        .groupBy(*COLUMN_KEY)
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"]).alias("frequent_values"))
    )
    per = (
        catalogue.join(summary, COLUMN_KEY, "left")
        .join(parsed, COLUMN_KEY, "left")
        .join(top, COLUMN_KEY, "left")
        .withColumn("non_empty", F.coalesce("non_empty", F.lit(0)).cast("bigint"))
        .withColumn("distinct_parsed", F.coalesce("distinct_parsed", F.lit(0)).cast("bigint"))
    )
    counts = {"Integer": "int_count", "Real": "real_count", "Text": "text_count", "Date/Time": "time_count"}
    type_counts = F.array_compact(
        F.array(
            *[
                F.when(F.col(counts[t]) > 0, F.struct(F.lit(t).alias("cell_type"), F.col(counts[t]).cast("bigint").alias("cells")))
                for t in REPORT_TYPE_ORDER
            ]
        )
    )
    gap = F.col("row_count") - F.col("distinct_parsed")
    return per.select(
        "column_index",
        "column_name",
        F.col("non_empty").alias("non_empty_cells"),
        (F.col("row_count") - F.col("non_empty")).cast("bigint").alias("empty_cells"),
        F.col("distinct_parsed").alias("distinct_values"),
        F.coalesce("frequent_values", F.array().cast("array<string>")).alias("frequent_values"),
        type_counts.alias("type_counts"),
        (gap == F.min(gap).over(Window.partitionBy("dataset_name"))).alias("is_key_candidate"),
    ).orderBy("column_index")


def profile_orders_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the orders table read as text: completeness, distinctness, types, key candidacy."""
    return profile_table(read_table(spark, folder, "orders"), "orders")


def lake_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell type across the whole lake: files, columns and cells holding it."""
    return P.lake_type_summary(*read_lake(spark, folder))


TYPED_TABLES = ("customer", "supplier", "part", "orders", "lineitem", "events", "nation", "region")


def profile_tables(spark: SparkSession, folder: str, names: tuple[str, ...] = TYPED_TABLES) -> DataFrame:
    """Profile typed tables of a folder: completeness, distinct values, cell types, statistics and key candidates."""
    return profile_typed_tables({name: read_table(spark, folder, name) for name in names})
