"""The lake: one catalogue row per file and one row per data line.

``lake_datasets(dataset_name, path, size_bytes, modified_at, header, compression)``
lists the files; ``header`` is NULL for a file that could not be read.
``lake_rows(dataset_name, row_no, cells)`` holds every data line as an array of
strings in header order.

A *lake column* is a 1-based position in a readable file's header.  Its cell
in a row is ``cells[i]``; a short row gives NULL and cells past the header are
ignored.  Empty means NULL only.

Most profiling questions only need the distinct non-empty values of each
column with their counts, so ``lake_values`` builds that frame straight from
``posexplode(cells)`` with a map-side partial aggregate: one pass over the
rows, no per-cell join, and a hot value costs one row per task.  The header
width is applied after the aggregate, on the much smaller frame.

Where values hardly repeat, that aggregate shuffles nearly every cell and saves
nothing.  Jobs that only add cells up (by type, say) therefore use ``weighted_cells``: it measures
how often values repeat and groups the columns where they do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprobe.functions.text import split_fields
from lakeprobe.session import checkpointed, spread
from lakeprobe.sources.tables import read_table

COLUMN_KEY = ["dataset_name", "column_index"]
#: Cells per distinct value from which a column's values are grouped before they are worked on.
MIN_REPEATS = 3.0
#: Files or columns up to which their list is broadcast; a longer one is joined by a shuffle.
BROADCAST_COLUMNS = 1_000_000


def read_lake(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The ``lake_datasets`` and ``lake_rows`` tables of a folder (rows spread over the cores)."""
    return read_table(spark, folder, "lake_datasets"), spread(read_table(spark, folder, "lake_rows"))


def readable_datasets(datasets: DataFrame) -> DataFrame:
    return datasets.where(F.col("header").isNotNull())


def discover_datasets(datasets: DataFrame) -> DataFrame:
    """One entry per file: its name (the last path segment), path and size."""
    return datasets.select(
        F.substring_index(F.col("path"), "/", -1).alias("dataset_name"),
        "path",
        "size_bytes",
    )


def list_lake_files(spark: SparkSession, folder: str, pattern: str = "*.tsv.gz") -> DataFrame:
    """List a directory of lake files without reading their content.

    Uses the binary-file source but selects only ``path`` and ``length``, so
    file bodies are never loaded.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("length").alias("size_bytes"))
    )
    return files.select(F.substring_index("path", "/", -1).alias("dataset_name"), "path", "size_bytes")


def read_delimited(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read one delimited text file with a header; every column stays a string.

    Gzipped files are decompressed transparently.  Each file must be read on
    its own: one read over many files applies the first header to all of them.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def lake_columns(datasets: DataFrame) -> DataFrame:
    """One row per header entry of a readable file: (dataset_name, column_index, column_name)."""
    return readable_datasets(datasets).select(
        "dataset_name",
        F.posexplode("header").alias("pos", "column_name"),
    ).select(
        "dataset_name",
        (F.col("pos") + 1).cast("int").alias("column_index"),
        "column_name",
    )


def lake_row_counts(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """(dataset_name, row_count, col_count) for every readable file, zero-row files included."""
    counts = rows.groupBy("dataset_name").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        readable_datasets(datasets)
        .select("dataset_name", F.size("header").cast("int").alias("col_count"))
        .join(counts, "dataset_name", "left")
        .select("dataset_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "col_count")
    )


def lake_catalogue(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Every lake column with its file's row count."""
    return lake_columns(datasets).join(
        lake_row_counts(datasets, rows).select("dataset_name", "row_count"), "dataset_name"
    )


def lake_values(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct non-empty values per lake column with their cell counts.

    Columns: dataset_name, column_index, value, n.
    """
    counted = (
        rows.select("dataset_name", F.posexplode("cells").alias("pos", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("dataset_name", (F.col("pos") + 1).cast("int").alias("column_index"), "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    widths = readable_datasets(datasets).select("dataset_name", F.size("header").alias("width"))
    return (
        counted.join(widths, "dataset_name")
        .where(F.col("column_index") <= F.col("width"))
        .select("dataset_name", "column_index", "value", "n")
    )


def single_cells(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """(dataset_name, column_index, value) per non-empty cell of a readable file; past the header there are none."""
    widths = readable_datasets(datasets).select("dataset_name", F.size("header").alias("width"))
    if widths.count() <= BROADCAST_COLUMNS:
        widths = F.broadcast(widths)
    cells = rows.join(widths, "dataset_name").select("dataset_name", "width", F.posexplode("cells").alias("pos", "value"))
    inside = F.col("value").isNotNull() & (F.col("pos") < F.col("width"))
    return cells.where(inside).select("dataset_name", (F.col("pos") + 1).cast("int").alias("column_index"), "value")


def column_repetition(rows: DataFrame) -> DataFrame:
    """(dataset_name, column_index, cells, distinct_values): non-empty cells and a sketch of their distinct values.

    Each task keeps one small sketch per column, so no value is shuffled.  Estimates are within about a tenth.
    """
    return (
        rows.select("dataset_name", F.posexplode("cells").alias("pos", "value"))
        .where(F.col("value").isNotNull())
        .groupBy("dataset_name", (F.col("pos") + 1).cast("int").alias("column_index"))
        .agg(F.count("*").alias("cells"), F.approx_count_distinct("value", 0.1).alias("distinct_values"))
    )


def split_by_repetition(datasets: DataFrame, rows: DataFrame, min_repeats: float = MIN_REPEATS) -> tuple[DataFrame | None, DataFrame | None]:
    """The non-empty cells of readable files as (values with their counts, single cells); a side without columns is None.

    Both have the columns dataset_name, column_index, value, n.  Columns whose values occur ``min_repeats`` times or more on average are
    on the left, with one row per distinct value; those of the others are on the right, with one row per cell and n = 1.
    """
    once = F.col("cells") < min_repeats * F.col("distinct_values")
    columns = checkpointed(
        column_repetition(rows).groupBy("dataset_name").agg(F.collect_list(F.when(once, F.col("column_index") - 1)).alias("once"), F.count("*").alias("columns"))
    )
    kinds = columns.agg(F.sum(F.size("once")).alias("once"), F.sum("columns").alias("columns")).first()
    if not kinds["once"]:
        return lake_values(datasets, rows), None
    widths = readable_datasets(datasets).select("dataset_name", F.size("header").alias("width")).join(columns.drop("columns"), "dataset_name")
    if kinds["columns"] <= BROADCAST_COLUMNS:
        widths = F.broadcast(widths)
    at = F.posexplode("cells").alias("pos", "value")
    column = (F.col("pos") + 1).cast("int").alias("column_index")
    inside = F.col("value").isNotNull() & (F.col("pos") < F.col("width"))
    cells = rows.join(widths, "dataset_name").select("dataset_name", "width", "once", at).where(inside)
    single = cells.where(F.array_contains("once", F.col("pos"))).select("dataset_name", column, "value", F.lit(1).cast("bigint").alias("n"))
    if kinds["once"] == kinds["columns"]:
        return None, single
    grouped = cells.where(~F.array_contains("once", F.col("pos"))).groupBy("dataset_name", column, "value").agg(F.count("*").alias("n"))
    return grouped, single


def weighted_cells(datasets: DataFrame, rows: DataFrame, min_repeats: float = MIN_REPEATS) -> DataFrame:
    """(dataset_name, column_index, value, n) rows whose n add up to the cells holding each value.

    A value of a column can have several rows, unlike in ``lake_values``: enough for sums, not for distinct counts.
    """
    grouped, single = split_by_repetition(datasets, rows, min_repeats)
    if grouped is None or single is None:
        return single if grouped is None else grouped
    return grouped.unionByName(single)


def lake_cells(datasets: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per cell: every row of a readable file times every header position.

    Columns: dataset_name, row_no, column_index, value (NULL for empty cells).
    Only jobs whose answer is per cell use this frame.
    """
    widths = readable_datasets(datasets).select("dataset_name", F.size("header").alias("width"))
    return rows.join(widths, "dataset_name").select(
        "dataset_name",
        "row_no",
        F.posexplode(
            F.when(
                F.col("width") > 0,
                F.transform(F.sequence(F.lit(1), F.col("width")), lambda i: F.get(F.col("cells"), i - 1)),
            )
        ).alias("pos", "value"),
    ).select("dataset_name", "row_no", (F.col("pos") + 1).cast("int").alias("column_index"), "value")


def lake_tables_from_files(
    spark: SparkSession, folder: str, pattern: str = "*.tsv.gz", sep: str = "\t"
) -> tuple[DataFrame, DataFrame]:
    """Build ``(lake_datasets, lake_rows)`` from a directory of delimited text files.

    Each file's first line is its header; the other lines are its rows, split
    on ``sep`` outside double quotes, with empty fields as NULL.  Line
    numbers come from per-split line counts and offsets, so a large file is
    numbered by many tasks, never read whole into one.  Files that cannot be
    decompressed are skipped by the reader and listed with a NULL header.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path", F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    )
    lines = (
        spark.read.option("pathGlobFilter", pattern)
        .option("ignoreCorruptFiles", True)
        .text(folder)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("seq"),
        )
    )
    splits = lines.groupBy("path", "block_start").agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = lines.join(offsets.select("path", "block_start", "first_seq", "offset"), ["path", "block_start"]).select(
        "path", "value", (F.col("offset") + F.col("seq") - F.col("first_seq") + 1).alias("line_no")
    )
    split_line = split_fields("value", sep)
    headers = numbered.where(F.col("line_no") == 1).select("path", split_line.alias("header"))
    name = F.substring_index(F.col("path"), "/", -1)
    datasets = listing.join(headers, "path", "left").select(
        name.alias("dataset_name"),
        "path",
        "size_bytes",
        F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        "header",
        F.when(F.col("path").endswith(".gz"), F.lit("gzip")).otherwise(F.lit("none")).alias("compression"),
    )
    rows = numbered.where(F.col("line_no") > 1).select(
        name.alias("dataset_name"),
        (F.col("line_no") - 1).alias("row_no"),
        F.transform(split_line, lambda c: F.when(c != "", c)).alias("cells"),
    )
    return datasets, rows
