"""Lakes kept as gzipped files in a table, split lines and typed table profiles."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import json
import math
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from lakeprobe.functions.text import split_fields
from lakeprobe.operators import tables as typed_tables
from lakeprobe.operators.tables import profile_typed_tables
from lakeprobe.plans import profile_lake
from lakeprobe.plans.profile_lake import compare_gzip_files, profile_gzip_files
from lakeprobe.session import job_folder
from tests.helpers import make_lake


def packed(text: str) -> bytes:
    return gzip.compress(text.encode())


def lake_folder(spark, files: dict[str, bytes], tables: dict) -> str:
    folder = tempfile.mkdtemp(prefix="gzip-lake-")
    stamp = dt.datetime(2020, 1, 1)
    rows = [(path, len(data), stamp, base64.b64encode(data).decode()) for path, data in files.items()]
    spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp_ntz, content string").write.parquet(f"{folder}/lake_files.parquet")
    datasets, lines = make_lake(spark, tables)
    datasets.write.parquet(f"{folder}/lake_datasets.parquet")
    lines.write.parquet(f"{folder}/lake_rows.parquet")
    return folder


def test_fields_in_quotes_hold_separators_and_quotes(spark):
    lines = {
        '"a\tb"\t""\tc': ["a\tb", "", "c"],
        '"say \\"hi\\""\t x \t': ['say "hi"', " x ", ""],
        'a"b\t"open\tend': ['a"b', '"open', "end"],
        "\\\t\"": ["\\", '"'],
        '"' + "x" * 100_000 + '"': ["x" * 100_000],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0]: r[1] for r in df.select("line", split_fields("line", "\t")).collect()} == lines
    piped = spark.range(1).select(split_fields(F.lit('1|"2|3"|4'), "|")).first()[0]
    assert piped == ["1", "2|3", "4"]


def test_profile_and_compare_gzipped_files(spark):
    # all files are made up for the test, some of them damaged on purpose
    good = packed('ID\t"Na\tme"\n\n1\t"Ana"\n2\t""\n\t\n2\n3\tBo\textra\n')
    files = {
        "/x/good": good,
        "/y/cut": good[:-6],
        "/y/plain": b"ID\n1\n",
        "/y/latin": gzip.compress("Stra\xdfe\n1\n".encode("latin-1")),
        "/y/empty": packed("\n\n"),
        "/y/head": packed("A\t\n"),
        "/y/other": packed("A\n1\n1\n1\n"),
    }
    rows = [["1", "Ana"], ["2", None], [], ["2", None], ["3", "Bo"]]
    tables = {"good": (["ID", "Na\tme"], rows), "head": (["A", ""], []), "other": (["A"], [["1"], ["2"]]), "gone": (["A"], [["1"]]), "cut": (["ID"], [])}
    folder = lake_folder(spark, files, tables)
    got = {(r["path"], r["column_index"]): r for r in profile_gzip_files(spark, folder).collect()}
    assert {k for k in got if got[k]["status"] == "unreadable"} == {(f"/y/{n}", 0) for n in ("cut", "plain", "latin", "empty")}
    assert tuple(got["/x/good", 1])[4:] == ("ID", 4, 1, 3, 4, 0, 0, 0, True)
    assert tuple(got["/x/good", 2])[4:] == ("Na\tme", 2, 3, 2, 0, 0, 2, 0, False)
    assert tuple(got["/y/head", 2])[4:] == ("", 0, 0, 0, 0, 0, 0, 0, True)
    assert tuple(got["/y/cut", 0])[4:] == (None,) * 9 and len(got) == 9
    reports = Path(job_folder(spark, "profile_gzip_files", folder)) / "reports"
    written = [json.loads(line) for p in reports.rglob("*.json") for line in p.read_text().splitlines()]
    assert sorted(r["dataset_name"] for r in written) == ["/x/good", "/y/head", "/y/other"]
    assert all(r["start time"] < r["end time"] for r in written)
    assert len(profile_gzip_files(spark, folder).collect()) == 9

    same = {r["dataset_name"]: tuple(r)[1:] for r in compare_gzip_files(spark, folder).collect()}
    assert same["good"] == ("same", 5, 5, 0, 0) and same["head"] == ("same", 0, 0, 0, 0)
    assert same["other"] == ("different", 3, 2, 2, 1)
    assert same["gone"] == ("no_file", 0, 1, 0, 1)
    assert same["cut"] == ("unreadable", 0, 0, 0, 0) and same["latin"][0] == "no_table"


def test_lines_are_searched_for_headers_once_and_not_dealt_by_file(spark, monkeypatch):
    plans, frame = [], profile_lake.profile_reports_frame

    def planned(datasets, rows):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (datasets, rows))
        return frame(datasets, rows)

    monkeypatch.setattr(profile_lake, "profile_reports_frame", planned)
    folder = lake_folder(spark, {"/x/a": packed("A\tB\n1\tx\n"), "/x/b": packed("A\n1\n2\n")}, {"a": (["A"], [])})
    assert len(profile_gzip_files(spark, folder).collect()) == 3
    files, rows = plans
    assert "FileScan" not in files
    assert rows.count("FileScan") == 1 and "BroadcastHashJoin" in rows and "hashpartitioning" not in rows


def test_files_listed_twice_or_without_a_path_or_content(spark, tmp_path):
    # made up for the test: a repeated row, and rows with missing values
    good, stamp = base64.b64encode(packed("A\tB\n1\tx\n2\t\n")).decode(), dt.datetime(2020, 1, 1)
    rows = [("/x/twice", 9, stamp, good)] * 2 + [(None, 9, stamp, None), ("/x/none", 9, stamp, None), ("/x/new", None, None, good)]
    spark.createDataFrame(rows, "path string, size_bytes bigint, modified_at timestamp_ntz, content string").write.parquet(f"{tmp_path}/lake_files.parquet")
    got = profile_gzip_files(spark, str(tmp_path)).collect()
    once = sorted(tuple(r)[2:9] for r in got if r["path"] == "/x/new")
    assert once == [("ok", 1, "A", 2, 0, 2, 2), ("ok", 2, "B", 1, 1, 1, 0)]
    assert sorted(str(r["path"]) for r in got if r["status"] == "unreadable") == ["/x/none", "None"]
    # each of the two rows meets the other's lines
    twice = [tuple(r)[4:] for r in got if r["path"] == "/x/twice"]
    assert len(twice) == 256 and set(twice) == {("A", 16, -12, 2, 16, 0, 0, 0, True), ("B", 8, -4, 1, 0, 0, 8, 0, False)}


def test_typed_tables_keep_the_types_of_their_columns(spark):
    moment = dt.datetime(2020, 1, 2, 3, 4, 5, 600_000)
    rows = [(1, 1.0, moment, "04", None), (2, math.nan, None, "4", None), (2, 3.0, moment, "2020-01-02 03:04:05", None)]
    df = spark.createDataFrame(rows, "i int, d double, t timestamp_ntz, s string, e string")
    empty = spark.createDataFrame([], "x int")
    got = {(r["table_name"], r["column_name"], r["cell_type"]): tuple(r)[3:] for r in profile_typed_tables({"a": df, "b": empty}).collect()}
    nothing = (None,) * 7
    assert got["a", "i", "Integer"][:7] == (3, 3, 0, 2, False, 1.0, 2.0)
    assert got["a", "d", "Real"] == (2, 3, 0, 3, True, 1.0, 3.0, 2.0, math.sqrt(2), None, None, None)
    assert got["a", "d", "Text"] == (1, 3, 0, 3, True, None, None, None, None, 3.0, None, None)
    assert got["a", "t", "Date/Time"] == (2, 2, 1, 1, False, None, None, None, None, None, moment, moment)
    assert got["a", "s", "Integer"][:5] == (2, 3, 0, 2, False) and got["a", "s", "Date/Time"][0] == 1
    assert got["a", "e", "Empty"] == (3, 0, 3, 0, False, *nothing)
    assert got["b", "x", "Empty"] == (0, 0, 0, 0, True, *nothing) and len(got) == 8


def test_only_texts_of_typed_tables_are_kept_for_typing(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(typed_tables, "materialize", lambda df: kept.append(df.count()) or df)
    df = spark.range(1000).selectExpr("id", "id / 7D as d", "if(id % 4 = 0, double('-Infinity'), 1.5D) as f", "cast(id % 50 as decimal(9, 2)) as m", "id % 3 = 0 as b", "timestamp_seconds(id div 2) as t", "concat('n', id % 5) as s")
    got = {(r["column_name"], r["cell_type"]): r for r in profile_typed_tables({"a": df}).collect()}
    assert kept == [2 + 5]
    assert {k: (r["cells"], r["distinct_values"]) for k, r in got.items()} == {
        ("id", "Integer"): (1000, 1000), ("d", "Real"): (1000, 1000), ("f", "Real"): (750, 2), ("f", "Text"): (250, 2),
        ("m", "Real"): (1000, 50), ("b", "Text"): (1000, 2), ("t", "Date/Time"): (1000, 500), ("s", "Text"): (1000, 5),
    }
    assert got["f", "Text"]["average_length"] == 9.0 and got["f", "Real"]["std_dev"] == 0.0
    assert math.isclose(got["id", "Integer"]["std_dev"], math.sqrt(1000 * 1001 / 12))
