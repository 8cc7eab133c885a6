"""Each detector accepts the values its rule describes and rejects the others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprobe.operators import detectors as D
from lakeprobe.operators.labelling import detector_flags
from lakeprobe.sources.lexicons import Lexicons
from tests.helpers import make_gazetteer, make_neighborhoods, make_word_lists

# Small lexicons holding the obvious term for each case below.
WORD_LISTS = {
    "building_codes": ["R4", " c6\t"],
    "colors": ["blk", "grey", "Black "],
    "street_words": ["avenue", "east"],
    "subjects": ["math", "social studies"],
    "agencies": ["nypd", "311", "law"],
    "park_words": ["park", "playground"],
    "business_terms": ["llc", "inc"],
    "car_makes": ["toyota", "honda"],
    "majors": ["music", "dance", "computer science"],
    "body_types": ["sedan", "wagon"],
    "given_names_first": ["Maria"],
    "given_names_second": ["john", ""],
}

CASES = {
    "website": (["www.example.org", "net", "a/gov/b"], ["EXAMPLE.COM", "http://example.io", None]),
    "borough": (["QUEENS", "Staten Island", "bronx"], ["The Bronx", "BX", " QUEENS", None]),
    "phone_number": (["212-555-0100", "212.555.0100", " 2125550100 "], ["(212) 555-0100", "212 555 0100", "21255501", None]),
    "building_classification": (["R4-CONDOMINIUM", "c6-walk-up"], ["R4", "R4 -CONDO", "X1-OTHER", None]),
    "city": (["ALBANY", " new york "], ["Boston", "Springfield", None]),
    "school_level": (["K-8", "High School", " middle "], ["K-12", "college", None]),
    "school_name": (["P.S. 15", "Hill Academy", "Williams"], ["I.S. 61", "Library", None]),
    "color": (["BLK", "grey", "blak"], ["-", "maroon", "null", None]),
    "address": (["12 Main St", "40.7", "212-555-0100"], ["12345", "Main St", "1-5 Main St", None]),
    "street_name": (["5th Avenue", "Middle East"], ["5 Avenue", "Main St", None]),
    "subject_in_school": (["Math", "Social Studies", "a"], ["Mathematics", "null math", None]),
    "city_agency": (["NYPD", "311", " law "], ["N.Y.P.D.", "FBI", None]),
    "park_playground": (["Central Park", "a"], ["Library", None]),
    "zip_code": (["11209", "11209-1234", " 10001 "], ["90210", "11209.0", "1120", None]),
    "lat_lon_cord": (["(40.7, -73.9)", "(999, 10)", "7", "1e1", "(4e1, -7.39E1)", " 7 "], ["181", "(95, 200)", "(40.7, x)", "nan", "2e2", None]),
    "business_name": (["Acme LLC", "Joe's", "Sandy", "The Shop", "Made by Hand", "Burger Place"], ["Acme", "by Hand", None]),
    "neighborhood": (["Astoria", "Harlem-Central", "north astoria, queens"], ["Central-Harlem", "Co-op City", None]),
    "car_make": (["TOYOT", "Honda", "Hnda"], ["-", "Lamborghini", None]),
    "area_of_study": (["Music/Dance", "music and art"], ["Computer Science", "Biology", None]),
    "college_name": (["City College", "University High School", "Hunter college, ny"], ["College Prep School", "Library", None]),
    "vehicle_type": (["SEDAN", "Station Wagon", "sedna"], ["Helicopter", None]),
    "location_type": (["RESIDENCE-HOUSE", "Bar/Night Club"], ["Airport", None]),
    "person_name": (["Smith, Maria", "J", "Jon, Doe"], ["-", "Maria Richardson", "null", None]),
    "latitude": (["40.7", "-90", " 12 "], ["90.1", "1e1", "-", None]),
    "longitude": (["-180", "73.5"], ["180.5", "73W", None]),
}


@pytest.fixture(scope="module")
def lexicons(spark):
    return Lexicons(
        make_word_lists(spark, WORD_LISTS),
        make_gazetteer(spark, [("Albany", "NY"), ("New York ", "NY"), ("Boston", "MA"), ("Springfield", None)]),
        make_neighborhoods(spark, ["Astoria", "Harlem", "Co-op City", None]),
    )


def verdicts(spark, det, lex, values):
    frame = spark.createDataFrame([("f", 1, v, 1) for v in values], "dataset_name string, column_index int, value string, n bigint")
    flagged = detector_flags(frame, det, lex).select("value", F.coalesce("accepted", F.lit(False)).alias("ok")).collect()
    return {r["value"]: r["ok"] for r in flagged}


@pytest.mark.parametrize("name", sorted(CASES))
def test_detector_rule(spark, lexicons, name):
    accept, reject = CASES[name]
    got = verdicts(spark, D.detector(name), lexicons, accept + reject)
    for v in accept:
        assert got[v], f"{name} should accept {v!r}"
    for v in reject:
        assert not got[v], f"{name} should reject {v!r}"


def test_every_detector_is_covered():
    assert set(CASES) == set(D.BY_NAME)
    assert len(D.VOTING) == 23


def test_tag_strings_agrees_with_single_detectors(spark, lexicons):
    values = sorted({v for a, r in CASES.values() for v in a + r if v is not None})
    strings = spark.createDataFrame([(v,) for v in values], "value string")
    tags = {r["value"]: set(r["tags"]) for r in D.tag_strings(strings, lexicons).collect()}
    for det in D.VOTING:
        accepted = {r["value"] for r in D.matched_strings(strings, det, lexicons).collect()}
        for v in values:
            assert (det.name in tags[v]) == (v in accepted), (det.name, v)


def test_large_lexicon_paths_agree_with_small_ones(spark, lexicons, monkeypatch):
    from lakeprobe.operators import matching as M

    values = sorted({v for a, r in CASES.values() for v in a + r if v is not None})
    strings = spark.createDataFrame([(v,) for v in values], "value string")
    tags = lambda: {r["value"]: tuple(r["tags"]) for r in D.tag_strings(strings, lexicons).collect()}
    compared_in_place = tags()
    monkeypatch.setattr(M, "FEW_TERMS", 0)
    assert tags() == compared_in_place
    monkeypatch.setattr(M, "MAX_BROADCAST_TERMS", 0)
    assert tags() == compared_in_place
