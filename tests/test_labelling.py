"""Counts, labels and their evaluation on a small lake whose results are written by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from lakeprobe.operators import detectors as D
from lakeprobe.operators import evaluation as E
from lakeprobe.operators import labelling as L
from lakeprobe.sources.lexicons import Lexicons
from tests.helpers import make_gazetteer, make_lake, make_neighborhoods, make_word_lists
from tests.test_detectors import WORD_LISTS
from tests.test_matching import brute_partial_ratio

# The voting types of each value of the lake below.
TAGS = {
    "www.example.org": ["website"],
    "Bronx": ["borough"],
    "R4-Condo": ["building_classification"],
    "212-555-0143": ["address", "phone_number"],
    "zzzzzzzzzz": [],
    None: [],
}
SITES = [["www.example.org", "Bronx"], ["www.example.org", "212-555-0143"], ["Bronx", "212-555-0143", "beyond the header"], ["zzzzzzzzzz"], [None, "R4-Condo"]]


@pytest.fixture(scope="module")
def lexicons(spark):
    return Lexicons(make_word_lists(spark, WORD_LISTS), make_gazetteer(spark, [("Albany", "NY")]), make_neighborhoods(spark, ["Astoria"]))


@pytest.fixture(scope="module")
def lake(spark):
    return make_lake(spark, {"a.tsv.gz": (["web_site", "boro"], SITES), "empty.tsv.gz": (["x"], []), "broken.tsv.gz": (None, [["Bronx"]])})


def rows(df) -> set[tuple]:
    found = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_every_cell_is_tagged(lake, lexicons):
    want = {("a.tsv.gz", i, at + 1, tuple(TAGS[(cells + [None])[at]])) for i, cells in enumerate(SITES, 1) for at in (0, 1)}
    assert rows(L.tag_cells(*lake, lexicons)) == want


def test_hot_values_are_tagged_apart(spark, lexicons):
    cells = [["Bronx"]] * 2000 + [[f"zzzzzzzz{i}"] for i in range(900)] + [["www.example.org"]] * 2 + [[None]] * 50
    lake = make_lake(spark, {"hot.tsv.gz": (["c"], cells)})
    assert [r.value for r in L.hot_values(L.lake_values(*lake)).collect()] == ["Bronx"]
    known = {"Bronx": ("borough",), "www.example.org": ("website",)}
    assert rows(L.tag_cells(*lake, lexicons)) == {("hot.tsv.gz", i, 1, known.get(c[0], ())) for i, c in enumerate(cells, 1)}


def test_counts_and_labels_per_column(lake, lexicons):
    counts = {
        ("a.tsv.gz", 1): {"website": 2, "borough": 1},
        ("a.tsv.gz", 2): {"borough": 1, "address": 2, "phone_number": 2, "building_classification": 1},
        ("empty.tsv.gz", 1): {},
    }
    assert rows(L.semantic_type_counts(*lake, lexicons)) == {(*column, t, n.get(t, 0)) for column, n in counts.items() for t in D.VOTING_TYPES}
    assert rows(L.unmatched_cell_counts(*lake, lexicons)) == {("a.tsv.gz", 1, 2), ("a.tsv.gz", 2, 1), ("empty.tsv.gz", 1, 0)}
    labels = {("a.tsv.gz", 1, "web_site", "website", 2), ("a.tsv.gz", 2, "boro", "address", 2), ("empty.tsv.gz", 1, "x", "other", 0)}
    assert rows(L.predict_column_labels(*lake, lexicons)) == labels


def test_one_detector_beside_the_header(lake, lexicons):
    got = {r[:4]: r[4] for r in rows(L.validate_column(*lake, D.detector("borough"), lexicons))}
    assert set(got) == {("a.tsv.gz", 1, 1, 4), ("a.tsv.gz", 2, 1, 4), ("empty.tsv.gz", 1, 0, 0)}
    assert got["a.tsv.gz", 1, 1, 4] == "website" and got["a.tsv.gz", 2, 1, 4] == "borough"


def test_rows_by_borough(spark, lexicons):
    mixed = [["Bronx", "Queens"], [" BRONX ", "Queens"], ["bx", None], ["Bronx", None], ["Harlemish", "Queens"], [None, None], []]
    lake = make_lake(spark, {"a": (["x", "y"], mixed), "tie": (["x", "y"], [["Queens", "Bronx"], ["K", "b"]]), "none": (["x"], [["www.example.org"]]), "empty": (["x"], [])})
    # Only plain names vote for the column: two in "x" of the first file, three in "y".
    want = {("a", "QUEENS", 2, 3), ("a", None, 2, 4), ("tie", "QUEENS", 1, 1), ("tie", None, 1, 1)}
    assert rows(L.rows_by_borough(*lake, lexicons)) == want
    renamed = rows(L.rows_by_borough(*lake, lexicons, {" k ": "Brooklyn"}))
    assert renamed == want - {("tie", None, 1, 1)} | {("tie", "BROOKLYN", 1, 1)}


def test_labels_of_headers(spark):
    keys = {"SCHOOL_NAME_2": "schoolname", " Car_Make ": "carmake", "boro": "boro", "1_2.5": "", "": "", "zip": "zip", "e": "e", "x1_y": "x1y"}
    got = {r.column_name: (r.label, r.score) for r in L.header_labels(spark.createDataFrame([(k,) for k in keys], "column_name string")).collect()}
    for name, key in keys.items():
        score, label = max((brute_partial_ratio(key, label), label) for label in L.HEADER_LABELS) if key else (0.0, "other")
        assert got[name] == (label, pytest.approx(score)), name


def test_evaluation_against_hand_labels(spark):
    day = lambda n: dt.datetime(2019, 1, n)
    hand = [
        ("f", "a", ["city", "color"], "x", day(1)),
        ("f", "b", ["color"], "x", day(1)),
        ("f", "b", ["city"], "y", day(2)),  # the later label counts
        ("f", "c", ["zip_code"], "x", day(1)),
        ("f", "c", ["color"], "y", day(1)),  # at the same time: the smaller one
        ("f", "d", [], "x", day(3)),
        ("g", "a", ["other"], "x", day(1)),
        ("g", "gone", ["website"], "x", day(1)),
    ]
    truth = E.read_label_sets(spark.createDataFrame(hand, "dataset_name string, column_name string, manual_labels array<string>, annotator string, labelled_at timestamp_ntz"))
    assert rows(truth) == {("f", "a", "city"), ("f", "b", "city"), ("f", "c", "color"), ("g", "a", "other"), ("g", "gone", "website")}
    predicted = [("f", 1, "a", "city"), ("f", 2, "b", "color"), ("f", 3, "c", "color"), ("f", 4, "c", "city"), ("f", 5, "d", "city"), ("g", 1, "a", "city")]
    predictions = spark.createDataFrame(predicted, "dataset_name string, column_index int, column_name string, label string")
    assert rows(E.label_distribution(truth, predictions)) == {("city", 2, 4), ("color", 1, 2), ("other", 1, 0), ("website", 1, 0)}
    assert rows(E.columns_by_label(predictions)) == {("city", ("f/a", "f/c", "f/d", "g/a")), ("color", ("f/b", "f/c"))}
    want = {("city", 1, 2, 2, 0.5, 0.5), ("color", 1, 2, 1, 0.5, 1.0), ("other", 0, 0, 1, None, 0.0)}
    assert rows(E.label_precision_recall(truth, predictions)) == want
