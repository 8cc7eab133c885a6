"""Profiling of an ordinary typed table by reading every column as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprobe.functions.celltypes import DATETIME, INTEGER, ISO_TIMESTAMP_SHAPE, LAKE_DATE_SHAPES, REAL, REPORT_TYPE_ORDER, TEXT
from lakeprobe.operators import profiling as P
from lakeprobe.session import materialize, spread
from lakeprobe.sources.lake import COLUMN_KEY


def table_values(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Unpivot a table into the lake shape.

    Returns ``(values, catalogue)``: distinct non-empty text values per column
    with counts, and one catalogue row per column with the table's row count.
    Timestamps are rendered as ``yyyy-MM-dd HH:mm:ss`` by the cast to string.
    """
    cells = F.array(
        *[
            F.struct(F.lit(i + 1).alias("column_index"), F.col(f"`{c}`").cast("string").alias("value"))
            for i, c in enumerate(df.columns)
        ]
    )
    values = (
        spread(df).select(F.explode(cells).alias("c"))
        .select("c.column_index", "c.value")
        .where(F.col("value").isNotNull())
        .groupBy("column_index", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("dataset_name"), "column_index", "value", "n")
    )
    names = F.array(*[F.struct(F.lit(i + 1).alias("column_index"), F.lit(c).alias("column_name")) for i, c in enumerate(df.columns)])
    catalogue = (
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset_name"), F.explode(names).alias("c"), "row_count")
        .select("dataset_name", "c.column_index", "c.column_name", "row_count")
    )
    return values, catalogue


def profile_table(df: DataFrame, name: str = "table", shapes=LAKE_DATE_SHAPES + (ISO_TIMESTAMP_SHAPE,)) -> DataFrame:
    """Per column: completeness, distinct values, cell types present and key candidacy.

    Two aggregates over the typed values (the fused column summary and the
    parsed distinct count) give everything; key candidacy compares the
    table's own columns in a window of one row per column.
    """
    values, catalogue = table_values(df, name)
    typed = materialize(P.typed_values(values, shapes))
    summary = P.column_summary(typed)
    parsed = P.distinct_parsed_from(typed)
    per = (
        catalogue.join(summary, COLUMN_KEY, "left")
        .join(parsed, COLUMN_KEY, "left")
        .withColumn("non_empty", F.coalesce("non_empty", F.lit(0)).cast("bigint"))
        .withColumn("distinct_parsed", F.coalesce("distinct_parsed", F.lit(0)).cast("bigint"))
    )
    counts = {INTEGER: "int_count", REAL: "real_count", TEXT: "text_count", DATETIME: "time_count"}
    types = F.array_compact(F.array(*[F.when(F.col(counts[t]) > 0, F.lit(t)) for t in REPORT_TYPE_ORDER]))
    gap = F.col("row_count") - F.col("distinct_parsed")
    best = F.min(gap).over(Window.partitionBy("dataset_name"))
    return per.select(
        "column_name",
        F.col("non_empty").alias("non_empty_cells"),
        (F.col("row_count") - F.col("non_empty")).cast("bigint").alias("empty_cells"),
        F.col("distinct_parsed").alias("distinct_values"),
        types.alias("types"),
        (gap == best).alias("is_key_candidate"),
    )


#: Types that cells of a typed column are read as; cells of other columns are typed by their text.
NATIVE = {"bigint": T.IntegralType, "double": T.NumericType, "timestamp_ntz": (T.TimestampType, T.TimestampNTZType, T.DateType)}

#: The columns of a summary; each kind of column fills some of them.
SUMMARY = (
    "dataset_name string, column_index int, non_empty bigint, distinct_parsed bigint, "
    "int_count bigint, int_min double, int_max double, int_mean double, int_std_dev double, "
    "real_count bigint, real_min double, real_max double, real_mean double, real_std_dev double, "
    "text_count bigint, text_average_length double, time_count bigint, time_min timestamp_ntz, time_max timestamp_ntz"
)


def _read_as(field: T.StructField) -> str:
    return next((kind for kind, types in NATIVE.items() if isinstance(field.dataType, types)), "string")


def _cells(tables: dict[str, DataFrame], kind: str) -> tuple[DataFrame | None, Column]:
    """Every non-empty cell of the columns read as ``kind``: (place, value), and the table and position that ``place`` stands for.

    A place is a number, so that cells of numbers and times have a fixed width and are grouped without comparing names.
    """
    columns, parts = [], []
    for name, df in tables.items():
        chosen = [(i, f.name) for i, f in enumerate(df.schema.fields, 1) if _read_as(f) == kind]
        if chosen:
            packed = F.array(*[F.struct(F.lit(len(columns) + k).alias("place"), F.col(f"`{c}`").cast(kind).alias("value")) for k, (_, c) in enumerate(chosen)])
            parts.append(spread(df.select(*[f"`{c}`" for _, c in chosen])).select(F.inline(packed)))
            columns += [F.struct(F.lit(name).alias("dataset_name"), F.lit(i).alias("column_index")) for i, _ in chosen]
    cells = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()) if parts else None
    return cells, F.get(F.array(*columns), F.col("place")) if columns else F.lit(None)


def _native_summary(tables: dict[str, DataFrame], kind: str) -> DataFrame | None:
    """Statistics and distinct values of the columns read as ``kind``, one row per column.

    Statistics are added up where the cells are read; only the distinct values themselves are shuffled.
    """
    cells, column = _cells(tables, kind)
    if cells is None:
        return None
    value = F.col("value")
    if kind == "timestamp_ntz":
        found = [F.count("*").alias("time_count"), F.min(value).alias("time_min"), F.max(value).alias("time_max")]
    else:
        finite = F.lit(True) if kind == "bigint" else ~F.isnan(value) & (F.abs(value) != float("inf"))
        number, name = F.when(finite, value), "int" if kind == "bigint" else "real"
        constant = (F.count(number) > 1) & (F.min(number) == F.max(number))  # partial sums could leave a trace of a deviation
        found = [
            F.count(number).alias(f"{name}_count"),
            F.min(number).alias(f"{name}_min"),
            F.max(number).alias(f"{name}_max"),
            F.avg(number.cast("double")).alias(f"{name}_mean"),
            F.when(constant, 0.0).otherwise(F.stddev_samp(number.cast("double"))).alias(f"{name}_std_dev"),
            F.count_if(~finite).alias("text_count"),
            F.avg(F.when(~finite, F.length(value.cast("string")))).alias("text_average_length"),
        ]
    summary = cells.groupBy("place").agg(F.count("*").alias("non_empty"), *found)
    distinct = cells.distinct().groupBy("place").agg(F.count("*").alias("distinct_parsed"))
    return summary.join(distinct, "place").withColumn("column", column).select("column.*", "*").drop("column", "place")


def _text_summary(tables: dict[str, DataFrame]) -> DataFrame | None:
    """The same for all other columns, whose distinct texts are typed."""
    cells, column = _cells(tables, "string")
    if cells is None:
        return None
    values = cells.groupBy("place", "value").agg(F.count("*").alias("n")).select(column.alias("column"), "value", "n").select("column.*", "value", "n")
    typed = materialize(P.typed_values(values, LAKE_DATE_SHAPES + (ISO_TIMESTAMP_SHAPE,)))
    return P.column_summary(typed).join(P.distinct_parsed_from(typed), COLUMN_KEY)


def profile_typed_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, column and cell type present, with the type's statistics and the column's own counts.

    NULL is an empty cell.  Numbers and timestamps keep their type, NaN and infinities are Text, and strings are typed by
    their text.  A column with only empty cells has one row of type 'Empty'.
    """
    catalogue = []
    for name, df in tables.items():
        columns = F.array(*[F.struct(F.lit(i + 1).alias("column_index"), F.lit(c).alias("column_name")) for i, c in enumerate(df.columns)])
        counted = df.agg(F.count(F.lit(1)).alias("row_count"))
        catalogue.append(counted.select(F.lit(name).alias("dataset_name"), F.inline(columns), "row_count"))
    found = [s for s in (*(_native_summary(tables, kind) for kind in NATIVE), _text_summary(tables)) if s is not None]
    names = reduce(DataFrame.unionByName, catalogue)
    summary = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found, names.sparkSession.createDataFrame([], SUMMARY))
    per = names.join(summary, COLUMN_KEY, "left")
    per = per.fillna(0, ["non_empty", "distinct_parsed"])

    def entry(cell_type: str, cells: str | None = None, low=None, high=None, mean=None, deviation=None, length=None, first=None, last=None) -> Column:
        def of(name: str | None, kind: str) -> Column:
            return (F.col(name) if name else F.lit(None)).cast(kind)

        return F.struct(
            F.lit(cell_type).alias("cell_type"),
            (F.col(cells) if cells else F.col("row_count")).cast("bigint").alias("cells"),
            of(low, "double").alias("min_number"),
            of(high, "double").alias("max_number"),
            of(mean, "double").alias("mean"),
            of(deviation, "double").alias("std_dev"),
            of(length, "double").alias("average_length"),
            of(first, "timestamp_ntz").alias("min_time"),
            of(last, "timestamp_ntz").alias("max_time"),
        )

    entries = F.array(
        F.when(F.col("int_count") > 0, entry(INTEGER, "int_count", "int_min", "int_max", "int_mean", "int_std_dev")),
        F.when(F.col("real_count") > 0, entry(REAL, "real_count", "real_min", "real_max", "real_mean", "real_std_dev")),
        F.when(F.col("text_count") > 0, entry(TEXT, "text_count", length="text_average_length")),
        F.when(F.col("time_count") > 0, entry(DATETIME, "time_count", first="time_min", last="time_max")),
        F.when(F.col("non_empty") == 0, entry("Empty")),
    )
    most = F.max("distinct_parsed").over(Window.partitionBy("dataset_name"))
    return per.select(
        F.col("dataset_name").alias("table_name"),
        "column_name",
        F.col("non_empty").cast("bigint").alias("non_empty_cells"),
        (F.col("row_count") - F.col("non_empty")).cast("bigint").alias("empty_cells"),
        F.col("distinct_parsed").cast("bigint").alias("distinct_values"),
        (F.col("distinct_parsed") == most).alias("is_key_candidate"),
        F.explode(F.array_compact(entries)).alias("e"),
    ).select(
        "table_name", "column_name", "e.cell_type", "e.cells", "non_empty_cells", "empty_cells", "distinct_values", "is_key_candidate",
        "e.min_number", "e.max_number", "e.mean", "e.std_dev", "e.average_length", "e.min_time", "e.max_time",
    )
