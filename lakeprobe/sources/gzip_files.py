"""A lake kept as a table of gzipped files: ``lake_files(path, size_bytes, modified_at, content)``, content in base64.

A file is readable if its content is complete, undamaged gzip data of UTF-8 text with at least one line.  Lines
without characters are skipped; the first other line is the header and each later one a row.  Gzip data cannot be split,
so one task unpacks a file, line by line; everything after that is spread by rows.
"""

from __future__ import annotations

import base64
import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.text import split_fields
from lakeprobe.session import checkpoint_root, spread
from lakeprobe.sources.store import new_run_folder, write_table

#: Characters of text handed back to Spark at once.
BATCH_CHARACTERS = 4_000_000

_LINES = pa.schema([("path", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])


def unpacked_lines(content: str) -> Iterator[str]:
    """The lines of a gzipped text that hold any character."""
    data = io.BytesIO(base64.b64decode(content, validate=True))
    with io.TextIOWrapper(gzip.GzipFile(fileobj=data), encoding="utf-8") as text:
        for line in text:
            if line != "\n":
                yield line.removesuffix("\n")


def is_readable(content: str | None) -> bool:
    """Whether the whole content can be unpacked and has a line."""
    try:
        return content is not None and sum(1 for _ in unpacked_lines(content)) > 0
    except (OSError, EOFError, ValueError, zlib.error):
        return False


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Numbered lines of every readable file; a file is unpacked once to test it and once more to hand out its lines."""
    paths, numbers, lines, held = [], [], [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            path, content = path.as_py(), content.as_py()
            if not is_readable(content):
                continue
            for number, line in enumerate(unpacked_lines(content)):
                paths.append(path)
                numbers.append(number)
                lines.append(line)
                held += len(line) + len(path)
                if held >= BATCH_CHARACTERS:
                    yield pa.RecordBatch.from_arrays([paths, numbers, lines], schema=_LINES)
                    paths, numbers, lines, held = [], [], [], 0
    if paths:
        yield pa.RecordBatch.from_arrays([paths, numbers, lines], schema=_LINES)


def lake_tables_from_gzip(files: DataFrame, sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """``(lake_datasets, lake_rows)`` of gzipped files, with the whole path as ``dataset_name``.

    The header of an unreadable file is NULL and it has no rows.  Empty cells, quoted or not, are NULL; empty header
    names stay ''.  The unpacked rows are written once to the shared checkpoint folder, as every later step reads them.
    """
    spark = files.sparkSession
    lines = spread(files.select("path", "content")).mapInArrow(_unpack, "path string, line_no bigint, line string")
    folder = new_run_folder(f"{checkpoint_root(spark)}/unpacked-lake")
    write_table(lines.select("path", "line_no", split_fields("line", sep).alias("fields")), folder)
    unpacked = spark.read.parquet(folder)
    headers = unpacked.where(F.col("line_no") == 0).select("path", F.col("fields").alias("header"))
    datasets = files.join(headers, "path", "left").select(
        F.col("path").alias("dataset_name"), "path", "size_bytes", "modified_at", "header", F.lit("gzip").alias("compression")
    )
    rows = unpacked.where(F.col("line_no") > 0).select(
        F.col("path").alias("dataset_name"),
        F.col("line_no").alias("row_no"),
        F.transform("fields", lambda c: F.when(c != "", c)).alias("cells"),
    )
    return datasets, rows
