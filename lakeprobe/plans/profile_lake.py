"""Profile a whole lake end to end, writing one JSON report per file.

All files still to do are profiled together in one Spark job: their values
share one aggregation plan, so a lake of many small files costs one set of
stages rather than a job per file.  Reports are written as JSON partitioned
by file name (``reports/file=<name>/``), one report per file, in the same
layout as archived profile reports, so the report analytics read them too.

Reports keep the size and modification time of their file, and when its profiling began and ended.  A rerun only
profiles files without a report for their present state, so a stopped run
resumes without profiling a file twice, and a changed file is profiled
again.  If the shared job fails, the files are split in two by a hash of their
name and each half is retried, recursively, so the others carry on and a file
that still fails on its own gets the status 'failed'.  If no file of several
can be profiled, the fault is not theirs, and the error is raised.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprobe.functions.celltypes import DATETIME, INTEGER, REAL, TEXT
from lakeprobe.operators.profile_report import profile_reports_frame
from lakeprobe.session import checkpointed, job_folder
from lakeprobe.sources.gzip_files import lake_tables_from_gzip
from lakeprobe.sources.lake import BROADCAST_COLUMNS, lake_tables_from_files, read_lake, readable_datasets
from lakeprobe.sources.store import path_exists
from lakeprobe.sources.tables import read_table

log = logging.getLogger(__name__)

_DONE_SCHEMA = T.StructType(
    [
        T.StructField("dataset_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("col_count", T.IntegerType()),
        T.StructField("key_column_candidates", T.ArrayType(T.StringType())),
        T.StructField("file_state", T.StringType()),
    ]
)


def with_file_state(datasets: DataFrame) -> DataFrame:
    """``file_state`` changes whenever a file's size or modification time does."""
    return datasets.withColumn("file_state", F.concat_ws(" ", F.col("size_bytes").cast("string"), F.col("modified_at").cast("string")))


def _written(spark: SparkSession, reports: str) -> DataFrame:
    if not path_exists(spark, reports):
        return spark.createDataFrame([], _DONE_SCHEMA)
    return (
        spark.read.schema(_DONE_SCHEMA)
        .json(reports)
        .select("dataset_name", "row_count", F.col("col_count").cast("int"), "key_column_candidates", "file_state")
        .dropDuplicates(["dataset_name", "file_state"])
    )


def _write_reports(frame: DataFrame, reports: str) -> None:
    """Append one JSON report per file under ``reports/file=<name>/``; the body keeps ``dataset_name``."""
    (
        frame.withColumn("file", F.col("dataset_name"))
        .repartition("file")
        .write.mode("append")
        .partitionBy("file")
        .json(reports)
    )


def _clock() -> Column:
    """The UTC time at which a row is computed (``current_timestamp`` is the start of its query)."""
    now = F.timestamp_millis(F.java_method(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint"))
    return F.date_format(F.convert_timezone(F.current_timezone(), F.lit("UTC"), now.cast("timestamp_ntz")), "yyyy-MM-dd HH:mm:ss.SSSSSS")


def _profile_group(todo: DataFrame, rows: DataFrame, reports: str, depth: int = 0) -> list[tuple[str, Exception]]:
    """Profile a group of files in one job; on failure, split it in two by hash and retry.

    A bad file is isolated after about log2(files) rounds; the other files of
    its group are written as usual.  Returns the name and error of every file that failed alone.
    """
    started = F.lit(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f"))
    try:
        frame = profile_reports_frame(todo, rows.join(todo.select("dataset_name"), "dataset_name", "left_semi"))
        frame = frame.withColumn("start time", started).withColumn("end time", _clock())
        _write_reports(frame.join(todo.select("dataset_name", "file_state"), "dataset_name"), reports)
        return []
    except Exception as error:
        names = [r["dataset_name"] for r in todo.select("dataset_name").distinct().limit(2).collect()]
        if len(names) <= 1:
            return [(name, error) for name in names]
    failed = []
    for half in (0, 1):
        part = todo.where(F.pmod(F.xxhash64("dataset_name", F.lit(depth)), F.lit(2)) == half)
        if part.limit(1).count():
            failed += _profile_group(part, rows, reports, depth + 1)
    return failed


def profile_lake_to(spark: SparkSession, datasets: DataFrame, rows: DataFrame, out: str) -> DataFrame:
    """Profile every readable file without a report for its present state under ``out``; one status row per file."""
    # Every step asks for the files and their headers, and for raw files the headers are found among all lines: so they are kept.
    reports, datasets = f"{out}/reports", checkpointed(with_file_state(datasets))
    done = _written(spark, reports).select("dataset_name", "file_state")
    todo = checkpointed(readable_datasets(datasets).join(done, ["dataset_name", "file_state"], "left_anti"))
    if (todo.agg(F.sum(F.size("header") + 1)).first()[0] or 0) <= BROADCAST_COLUMNS:
        todo = F.broadcast(todo)
    failed = _profile_group(todo, rows, reports)
    for name, error in failed:
        log.warning("%s could not be profiled: %s", name, str(error).splitlines()[0] if str(error) else type(error).__name__)
    if len(failed) > 1 and len(failed) == todo.select("dataset_name").distinct().count():
        raise failed[0][1]
    written = _written(spark, reports)
    status = (
        F.when(F.col("header").isNull(), F.lit("unreadable"))
        .when(F.col("row_count").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return datasets.select("dataset_name", "file_state", "header").join(written, ["dataset_name", "file_state"], "left").select(
        "dataset_name",
        status.alias("status"),
        "row_count",
        "col_count",
        "key_column_candidates",
    )


def profile_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every lake file: one status row per file and one written report per readable file."""
    datasets, rows = read_lake(spark, folder)
    return profile_lake_to(spark, datasets, rows, job_folder(spark, "profile_lake", folder))


def profile_lake_directory(spark: SparkSession, folder: str, pattern: str = "*.tsv.gz", sep: str = "\t") -> DataFrame:
    """Profile a directory of raw delimited files (for example ``*.tsv.gz``) end to end.

    The files become the lake tables with ``lake_tables_from_files``; then the
    same resumable, failure-isolating profiler writes one report per file.
    """
    datasets, rows = lake_tables_from_files(spark, folder, pattern, sep)
    return profile_lake_to(spark, datasets, rows, job_folder(spark, "profile_lake_directory", folder))


_COLUMNS_SCHEMA = """dataset_name string, file_state string, row_count bigint, columns array<struct<column_name: string,
    number_non_empty_cells: bigint, number_empty_cells: bigint, number_distinct_values: bigint,
    dataTypes: array<struct<type: string, count: bigint>>>>"""


def profile_gzip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the gzipped files of ``lake_files``, each under its own header, and write one report per readable file.

    One row per path and column, as its report states it; an unreadable file has one row with column_index 0.
    """
    files = read_table(spark, folder, "lake_files")
    out = job_folder(spark, "profile_gzip_files", folder)
    datasets, rows = lake_tables_from_gzip(files)
    status = profile_lake_to(spark, datasets, rows, out).select(F.col("dataset_name").alias("path"), "status")
    reports = (
        spark.createDataFrame([], _COLUMNS_SCHEMA)
        if not path_exists(spark, f"{out}/reports")
        else spark.read.schema(_COLUMNS_SCHEMA).json(f"{out}/reports").dropDuplicates(["dataset_name", "file_state"])
    )
    current = with_file_state(files).select("path", "file_state")
    distinct = F.transform("columns", lambda c: c["number_distinct_values"])
    columns = (
        reports.withColumnRenamed("dataset_name", "path")
        .join(current, ["path", "file_state"])
        .select("path", F.array_max(distinct).alias("most_distinct"), F.posexplode("columns").alias("at", "c"))
    )

    def cells(cell_type: str) -> Column:
        found = F.filter("c.dataTypes", lambda t: t["type"] == cell_type)
        return F.when(F.col("c").isNotNull(), F.coalesce(F.get(found, F.lit(0))["count"], F.lit(0)))

    return status.join(columns, "path", "left").select(
        "path",
        F.substring_index("path", "/", -1).alias("dataset_name"),
        "status",
        F.coalesce(F.col("at") + 1, F.lit(0)).alias("column_index"),
        "c.column_name",
        F.col("c.number_non_empty_cells").alias("non_empty_cells"),
        F.col("c.number_empty_cells").alias("empty_cells"),
        F.col("c.number_distinct_values").alias("distinct_values"),
        cells(INTEGER).alias("integer_cells"),
        cells(REAL).alias("real_cells"),
        cells(TEXT).alias("text_cells"),
        cells(DATETIME).alias("datetime_cells"),
        (F.col("c.number_distinct_values") == F.col("most_distinct")).alias("is_key_candidate"),
    )


def compare_gzip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the gzipped files of ``lake_files`` with the lake tables: headers, and rows as lists of cells."""
    name = F.substring_index("path", "/", -1)
    file_headers, file_rows = lake_tables_from_gzip(read_table(spark, folder, "lake_files"))
    file_headers = file_headers.withColumn("name", name)
    table_headers, table_rows = read_lake(spark, folder)
    table_headers = table_headers.withColumn("name", F.col("dataset_name"))

    def counted(headers: DataFrame, rows: DataFrame, side: str) -> DataFrame:
        """Every row once, as its cells under the header; ``side`` is 1."""
        width = F.size("header")
        padded = F.concat(F.slice("cells", F.lit(1), width), F.array_repeat(F.lit(None).cast("string"), F.greatest(width - F.size("cells"), F.lit(0))))
        sides = [F.lit(int(s == side)).alias(s) for s in ("in_files", "in_table")]
        return readable_datasets(headers).select("dataset_name", "name", "header").join(rows, "dataset_name").select("name", padded.alias("cells"), *sides)

    surplus = F.col("in_files") - F.col("in_table")
    rows = (
        counted(file_headers, file_rows, "in_files")
        .unionByName(counted(table_headers, table_rows, "in_table"))
        .groupBy("name", "cells")
        .agg(F.sum("in_files").alias("in_files"), F.sum("in_table").alias("in_table"))
        .groupBy("name")
        .agg(
            F.sum("in_files").alias("file_rows"),
            F.sum("in_table").alias("table_rows"),
            F.sum(F.greatest(surplus, F.lit(0))).alias("only_in_files"),
            F.sum(F.greatest(-surplus, F.lit(0))).alias("only_in_table"),
        )
    )
    tables = table_headers.select("name", F.lit(True).alias("has_table"), F.col("header").alias("expected"))
    headers = (
        file_headers.select("name", "header", F.lit(True).alias("has_file"))
        .join(tables, "name", "full")
        .groupBy("name")
        .agg(
            F.max("has_file").alias("has_file"),
            F.max("has_table").alias("has_table"),
            F.bool_and(F.col("header").isNotNull() & F.col("expected").isNotNull()).alias("readable"),
            F.bool_and(F.col("header").eqNullSafe(F.col("expected"))).alias("same_header"),
        )
    )
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("file_rows", "table_rows", "only_in_files", "only_in_table")}
    status = (
        F.when(F.col("has_file").isNull(), "no_file")
        .when(F.col("has_table").isNull(), "no_table")
        .when(~F.col("readable"), "unreadable")
        .when(F.col("same_header") & (counts["only_in_files"] + counts["only_in_table"] == 0), "same")
        .otherwise("different")
    )
    return headers.join(rows, "name", "left").select(F.col("name").alias("dataset_name"), status.alias("status"), *[v.alias(c) for c, v in counts.items()])
