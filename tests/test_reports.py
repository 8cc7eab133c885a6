"""Report parsing and report analytics on hand-written report bodies."""

from __future__ import annotations

import json

import pytest

from lakeprobe.operators import report_analytics as RA


def body(columns, **extra):
    doc = {"start time": "2019-12-04 10:00:00.5", "end time": "2019-12-04 10:00:02", "dataset_name": "x.tsv.gz", "row_count": 4, "columns": columns}
    if "end_time" in extra:
        doc.pop("end time")
    doc.update(extra)
    return json.dumps(doc)


def col(name, *types):
    return {"column_name": name, "number_non_empty_cells": 4, "number_distinct_values": 2,
            "dataTypes": [{"type": t, "count": 1, "stddev": "Cannot compute variance with only one datapoint"} for t in types]}


@pytest.fixture(scope="module")
def reports(spark):
    rows = [
        ("r/1.json", body([col("a", "Text"), col("b", "Text"), col("c", "Text"), col("d", "Integer", "Text", "Date/Time")])),
        ("r/2.json", body("No value exist")),
        ("r/3.json", '{"start time": "2019'),
        ("r/4.json", body([col("a", "Integer"), col("a", "Real"), col("e")], **{"end_time": "2019-12-04 10:00:03"})),
    ]
    return spark.createDataFrame(rows, "report_path string, body string")


def test_itemsets_example(spark):
    rows = [("r/1.json", body([col("a", "Text"), col("b", "Text"), col("c", "Text"), col("d", "Integer", "Text", "Date/Time")]))]
    got = {tuple(r["items"]): (r["baskets"], r["support"]) for r in RA.frequent_type_itemsets(spark.createDataFrame(rows, "report_path string, body string")).collect()}
    assert got == {
        ("Date/Time", "Integer"): (1, 0.25),
        ("Date/Time", "Text"): (1, 0.25),
        ("Integer", "Text"): (1, 0.25),
        ("Date/Time", "Integer", "Text"): (1, 0.25),
    }


def test_first_entry_of_a_repeated_name_wins(reports):
    got = {(r["report_path"], r["column_name"]) for r in RA.non_empty_by_column(reports).collect()}
    assert ("r/4.json", "a") in got and len([k for k in got if k[0] == "r/4.json"]) == 2


def test_run_summary(reports):
    got = {r["report_path"]: r for r in RA.profile_run_summary(reports).collect()}
    assert got["r/1.json"]["elapsed_seconds"] == 1.5 and got["r/1.json"]["columns"] == 4
    assert got["r/2.json"]["columns"] == 0 and "r/3.json" not in got


def test_run_changes_and_type_sets_of_each_report(spark):
    def report(start, rows, columns):
        entries = [{"column_name": n, "dataTypes": [{"type": t, "count": 1} for t in types]} for n, types in columns]
        return json.dumps({"dataset_name": "trees", "start time": start, "row_count": rows, "columns": entries})

    # made up for the test: three runs of one dataset, and bodies that must be left out
    bodies = [
        ("b", report("2019-02-01 10:00:00.5", 12, [("id", ["Integer"]), ("Kind", ["Text", "Integer"]), (None, [])])),
        ("a", report("2019-02-01 10:00:00", 10, [("id", ["Integer"]), ("kind", ["Text"])])),
        ("c", json.dumps({"dataset_name": "trees", "start time": "2019-03-01 10:00:00", "columns": "none"})),
        ("d", report("yesterday", 10, [])),
        ("e", "{broken"),
    ]
    df = spark.createDataFrame(bodies, "report_path string, body string")
    changes = {r["report_path"]: tuple(r)[2:] for r in RA.report_run_changes(df).collect()}
    assert changes == {"b": ("a", 2, ["Kind"], ["kind"]), "c": ("b", None, [], ["Kind", "id"])}
    sets = [tuple(r) for r in RA.type_itemsets_by_report(df).collect()]
    assert sets == [("b", ["Integer", "Text"], 1, 1 / 3)]
