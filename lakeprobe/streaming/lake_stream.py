"""Profile lake files as their rows arrive.

``lake_rows`` is a stream: each arriving row is counted, and its cells are
typed and counted by position.  ``lake_datasets`` is only looked up when the
counts are read, so rows may arrive before their file's header.  A column's
'Empty' cells are the rows of its file less its other cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprobe.functions.celltypes import with_cell_type
from lakeprobe.session import job_folder
from lakeprobe.sources.lake import COLUMN_KEY, lake_columns
from lakeprobe.sources.tables import read_table
from lakeprobe.streaming.common import run_to_table, table_stream

EMPTY = "Empty"

LAKE_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("row_no", T.LongType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("column_index", T.IntegerType()),
        T.StructField("cell_type", T.StringType()),
        T.StructField("cells", T.LongType()),
    ]
)


def column_type_counts_stream(rows: DataFrame) -> DataFrame:
    """Streaming counts of non-empty cells per file, position and cell type; position 0 counts the file's rows."""
    cells = F.concat(F.array(F.lit("")), F.coalesce("cells", F.array().cast("array<string>")))
    filled = rows.select("dataset_name", F.posexplode(cells).alias("column_index", "value")).where(F.col("value").isNotNull())
    return (
        with_cell_type(filled)
        .groupBy("dataset_name", "column_index", F.when(F.col("column_index") > 0, F.col("cell_type")).alias("cell_type"))
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def under_headers(counts: DataFrame, datasets: DataFrame) -> DataFrame:
    """Counts of the columns that the headers name, 'Empty' cells included."""
    columns = lake_columns(datasets).select(*COLUMN_KEY)
    filled = counts.where(F.col("column_index") > 0).join(columns, COLUMN_KEY).select(*COLUMN_KEY, "cell_type", "cells")
    row_counts = counts.where(F.col("column_index") == 0).select("dataset_name", F.col("cells").alias("row_count"))
    empty = (
        columns.join(row_counts, "dataset_name")
        .join(filled.groupBy(*COLUMN_KEY).agg(F.sum("cells").alias("filled")), COLUMN_KEY, "left")
        .select(*COLUMN_KEY, F.lit(EMPTY).alias("cell_type"), (F.col("row_count") - F.coalesce("filled", F.lit(0))).alias("cells"))
    )
    return filled.unionByName(empty.where(F.col("cells") > 0))


def stream_profile_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Keep per-column completeness and type counts current as lake rows arrive.

    Processes everything available now and returns the current counts; a
    rerun resumes from the checkpoint and counts each row once.
    """
    rows = table_stream(spark, folder, "lake_rows", LAKE_ROWS_SCHEMA, files_per_trigger=1000)
    datasets = read_table(spark, folder, "lake_datasets")
    out = job_folder(spark, "stream_profile_new_files", folder)
    counts = run_to_table(spark, column_type_counts_stream(rows), out, "lake_profile_stream", RESULT_SCHEMA)
    return under_headers(counts, datasets)
