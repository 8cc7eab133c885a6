"""Linking, order, argument checks and canonical JSON; all conversations and calls are made up for the test."""

from __future__ import annotations

import json

from lakeprobe.llm import toolcalls

CALLS = "conv_id long, call_id string, turn long, name string, arguments string, status string"
RESULTS = "conv_id long, call_id string, turn long, content string"
SEARCH = json.dumps({"type": "object", "properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]})


def test_links_levels_errors_and_json(spark):
    calls = [
        (1, "c", 1, "search", '{"q": {"$result": "b"}, "n": 2}', ""),
        (1, "b", 2, "search", '{ "q" : {"$result":"a"} }', ""),
        (1, "a", 3, "search", '{"z": [1, {"b": 1, "a": "é \\" x"}], "q": "hi"}', ""),
        (1, "d", 4, "search", '{"n": "two"}', ""),
        (1, "e", 5, "other", "{}", ""),
        (1, "f", 6, "search", "not json", ""),
        (2, "a", 0, "search", '{"q": {"$result": "b"}}', ""),
        (2, "b", 0, "search", '{"q": {"$result": "a"}}', ""),
        (3, "a", 0, "search", '{"q": {"$result": "gone"}}', ""),
        (3, "a", 0, "search", '{"q": {"$result": "gone"}}', ""),
        (4, None, 0, None, None, None),
    ]
    results = [(1, "a", 0, "found"), (1, "c", 9, None), (1, "x", 7, "lost"), (3, "a", 1, "late"), (3, "a", 1, "late"), (None, "a", 1, "?")]
    got = toolcalls.link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame([("search", SEARCH), (None, None)], "name string, parameters string")).collect()
    rows = {(r.conv_id, r.call_id, r.part): r for r in got if r.status != "repeated"}
    assert len(got) == len(calls) + len(results) and len(rows) == 15
    assert {k[1]: r.level for k, r in rows.items() if k[0] == 1 and k[2] == 0} == {"a": 0, "b": 1, "c": 2, "d": 0, "e": 0, "f": 0}
    assert {k[1]: r.errors for k, r in rows.items() if k[0] == 1 and k[2] == 0} == {
        "a": [], "b": [], "c": [], "d": ["missing q", "type of n"], "e": ["unknown tool"], "f": ["arguments are no JSON object"],
    }
    assert rows[1, "a", 0].json == '{"arguments":{"q":"hi","z":[1,{"a":"é \\" x","b":1}]},"id":"a","name":"search","type":"call"}'
    assert rows[1, "a", 1].json == '{"content":"found","id":"a","type":"result"}' and rows[1, "a", 1].turn == 3
    assert {k: r.status for k, r in rows.items() if k[0] != 1 or k[1] in "abx"} == {
        (1, "a", 0): "linked", (1, "a", 1): "linked", (1, "b", 0): "no result", (1, "x", 1): "no call", (2, "a", 0): "circle", (2, "b", 0): "circle",
        (3, "a", 0): "linked", (3, "a", 1): "linked", (4, None, 0): "no result", (None, "a", 1): "no call",
    }


def test_repeated_identifiers_keep_their_rows(spark):
    calls = [(1, "a", 5, "search", '{"q": "again"}', ""), (1, "a", 2, "search", '{"q": "first"}', ""), (1, "a", None, "search", "{}", ""), (1, "b", None, "search", '{"q": "x"}', "")]
    results = [(1, "a", 3, "part one"), (1, "a", 4, "part two"), (1, "b", None, "found")]
    got = toolcalls.link_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame([("search", SEARCH)], "name string, parameters string")).collect()
    assert sorted(((r.call_id, r.part, r.turn, r.level, r.status, r.errors) for r in got), key=str) == sorted(
        [
            ("a", 0, 2, 0, "linked", []), ("a", 0, 5, None, "repeated", []), ("a", 0, None, None, "repeated", ["missing q"]), ("b", 0, None, 0, "linked", []),
            ("a", 1, 2, 0, "linked", []), ("a", 1, 4, None, "repeated", []), ("b", 1, None, 0, "linked", []),
        ],
        key=str,
    )


def test_empty(spark):
    calls, results = spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS)
    assert toolcalls.link_calls(calls, results, spark.createDataFrame([], "name string, parameters string")).count() == 0
