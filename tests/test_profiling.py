"""Profiling edge cases: cell typing, distinct counts, statistics, extremes and keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import parse_datetime, type_cell, with_cell_type
from lakeprobe.operators import profiling as P
from lakeprobe.operators.tables import profile_table
from lakeprobe.plans.profile_lake import profile_lake_to
from lakeprobe.sources.lake import MIN_REPEATS, lake_values, split_by_repetition, weighted_cells
from tests.helpers import make_lake


def cell_types(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    typed = type_cell(F.col("v"))
    columns = ["cell_type", "int_value", "real_value", "time_value"]
    found = df.select("v", *[getattr(typed, c).alias(c) for c in columns]).collect()
    assert found == with_cell_type(df, "v").select("v", *columns).collect()
    return {r["v"]: r["cell_type"] for r in found}


def test_cell_typing(spark):
    types = cell_types(
        spark,
        ["04", "-7", " 12 ", "1.5", "20000.00", "1e3", ".5", "1" * 40,
         "12/06/2018", "04/01/2019 12:00:00 AM", "September 11, 2001", "December-2010", "2010 / 01", "Tuesday, 01/27/2015", "2019-01-05",
         "$1,723", "66.0%", "2F", "nan", "inf", "1_000", "09-12", "March", "02/30/2019", "\xa0"],
    )
    for v in ["04", "-7", " 12 "]:
        assert types[v] == "Integer", v
    for v in ["1.5", "20000.00", "1e3", ".5", "1" * 40]:
        assert types[v] == "Real", v
    for v in ["12/06/2018", "04/01/2019 12:00:00 AM", "September 11, 2001", "December-2010", "2010 / 01", "Tuesday, 01/27/2015", "2019-01-05"]:
        assert types[v] == "Date/Time", v
    for v in ["$1,723", "66.0%", "2F", "nan", "inf", "1_000", "09-12", "March", "02/30/2019", "\xa0"]:
        assert types[v] == "Text", v


def test_distinct_counts_parse_by_type(spark):
    datasets, rows = make_lake(spark, {"a.tsv.gz": (["x"], [["4"], ["04"], ["4.0"], [None]])})
    row = P.distinct_counts(datasets, rows).collect()[0]
    assert (row["distinct_raw"], row["distinct_parsed"]) == (3, 2)


def test_integer_stats_weighted_and_single(spark):
    datasets, rows = make_lake(spark, {"a.tsv.gz": (["x", "y"], [["1", "5"], ["1", "a"], ["4", None]])})
    stats = {r["column_index"]: r for r in P.integer_stats(datasets, rows).collect()}
    assert stats[1]["count"] == 3 and stats[1]["mean"] == 2.0
    assert math.isclose(stats[1]["std_dev"], math.sqrt(3))
    assert stats[2]["count"] == 1 and stats[2]["std_dev"] is None


def test_distinct_domain_stats_counts_each_string_once(spark):
    datasets, rows = make_lake(spark, {"a.tsv.gz": (["x"], [["1"], ["1"], ["4"]])})
    row = P.distinct_domain_stats(datasets, rows).collect()[0]
    assert row["count"] == 2 and row["mean"] == 2.5


def test_text_extremes_ties_to_smaller_string(spark):
    datasets, rows = make_lake(spark, {"a.tsv.gz": (["x"], [["bb"], ["aa"], ["aa"], ["c"]])})
    got = P.text_extremes(datasets, rows).collect()
    longest = [r["value"] for r in sorted(got, key=lambda r: r["rank"]) if r["end"] == "longest"]
    shortest = [r["value"] for r in sorted(got, key=lambda r: r["rank"]) if r["end"] == "shortest"]
    assert longest == ["aa", "bb", "c"] and shortest == ["c", "aa", "bb"]


def test_header_only_file_makes_every_column_a_candidate(spark):
    datasets, rows = make_lake(spark, {"e.tsv.gz": (["ZIP Code", "Borough", "Total"], [])})
    keys = P.key_candidates(datasets, rows).collect()
    assert sorted(r["column_name"] for r in keys) == ["Borough", "Total", "ZIP Code"]
    assert all(r["uniqueness"] is None for r in keys)
    completeness = P.column_completeness(datasets, rows).collect()
    assert all(r["non_empty_cells"] == 0 and r["empty_cells"] == 0 for r in completeness)


def test_short_rows_count_as_empty_and_long_cells_are_ignored(spark):
    datasets, rows = make_lake(spark, {"s.tsv.gz": (["a", "b"], [["1"], ["1", "2", "3"], [" ", "N/A"]])})
    got = {r["column_index"]: (r["non_empty_cells"], r["empty_cells"]) for r in P.column_completeness(datasets, rows).collect()}
    assert got == {1: (3, 0), 2: (2, 1)}
    checks = P.validate_lake_rows(datasets, rows).collect()[0]
    assert (checks["short_rows"], checks["long_rows"]) == (1, 1)


def test_unreadable_file_has_no_columns_but_a_status(spark):
    datasets, rows = make_lake(spark, {"bad.tsv.gz": (None, []), "ok.tsv.gz": (["a", "a", " "], [["x", "y", "z"]])})
    assert P.table_shape(datasets, rows).count() == 1
    checks = {r["dataset_name"]: r for r in P.validate_lake_rows(datasets, rows).collect()}
    assert checks["bad.tsv.gz"]["readable"] is False and checks["bad.tsv.gz"]["rows"] is None
    assert checks["ok.tsv.gz"]["duplicate_names"] == 1 and checks["ok.tsv.gz"]["empty_names"] == 1


def test_normalized_names_are_unique_per_file(spark):
    datasets, _ = make_lake(spark, {"n.tsv.gz": (["Grade (9-12)", "A B", "A.B", "A-B"], [])})
    got = {r["column_index"]: r["safe_name"] for r in P.normalize_column_names(datasets).collect()}
    assert got == {1: "Grade__9_12_", 2: "A_B", 3: "A_B_2", 4: "A_B_3"}


def test_frequent_values_rank_ties_by_value(spark):
    datasets, rows = make_lake(spark, {"f.tsv.gz": (["x"], [["b"], ["a"], ["b"], ["a"], ["c"], [None]])})
    got = [(r["rank"], r["value"], r["occurrences"]) for r in P.frequent_values(datasets, rows).orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]


def test_profile_table_marks_the_key(spark):
    df = spark.createDataFrame([(1, "x", 1.5), (2, "x", 1.5), (3, None, 2.0)], "id bigint, s string, d double")
    got = {r["column_name"]: r for r in profile_table(df, "t").collect()}
    assert got["id"]["is_key_candidate"] and not got["s"]["is_key_candidate"]
    assert got["s"]["empty_cells"] == 1 and got["d"]["types"] == ["Real"] and got["id"]["types"] == ["Integer"]


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from lakeprobe.sources.lake import read_lake

    datasets, rows = read_lake(spark, sf001)
    one = sorted(P.infer_cell_types(datasets, rows.coalesce(1)).collect())
    many = sorted(P.infer_cell_types(datasets, rows.repartition(13)).collect())
    assert one == many


def test_approx_distinct_within_five_percent(spark, sf001):
    from lakeprobe.sources.lake import read_lake

    datasets, rows = read_lake(spark, sf001)
    exact = {(r["dataset_name"], r["column_index"]): r["distinct_raw"] for r in P.distinct_counts(datasets, rows).collect()}
    approx = {(r["dataset_name"], r["column_index"]): r["approx_distinct"] for r in P.approx_distinct_counts(datasets, rows).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, key


def test_heavy_hitters_cover_every_one_percent_value(spark, sf001):
    from lakeprobe.sources.lake import lake_values, read_lake

    datasets, rows = read_lake(spark, sf001)
    values = lake_values(datasets, rows).toPandas()
    totals = values.groupby(["dataset_name", "column_index"])["n"].transform("sum")
    expected = values[values["n"] >= 0.01 * totals]
    got = P.approx_frequent_values(datasets, rows).toPandas()
    assert len(got) == len(expected)
    merged = got.merge(expected, on=["dataset_name", "column_index", "value"])
    assert (merged["est_occurrences"] == merged["n"]).all()


def test_safe_names_are_unique_per_file(spark):
    datasets, _ = make_lake(spark, {"f": (["A B", "A.B", "A_B_2", "A B", "é"], []), "g": (["x"], []), "h": (None, [])})
    got = {(r.dataset_name, r.column_index): r.safe_name for r in P.normalize_column_names(datasets).collect()}
    assert got == {("f", 1): "A_B", ("f", 2): "A_B_2", ("f", 3): "A_B_2_2", ("f", 4): "A_B_3", ("f", 5): "é", ("g", 1): "x"}


def test_a_changed_file_is_profiled_again(spark, tmp_path):
    first = make_lake(spark, {"f": (["a"], [["1"], ["2"]]), "g": (["a"], [["1"]])})
    later = make_lake(spark, {"f": (["a", "b"], [["1", "x"], ["2", "y"], ["3", "z"]]), "g": (["a"], [["1"]])})
    later = later[0].withColumn("size_bytes", F.when(F.col("dataset_name") == "f", 200).otherwise(F.col("size_bytes")).cast("long")), later[1]
    for (datasets, rows), shape in ((first, (2, 1)), (later, (3, 2))):
        got = {r.dataset_name: (r.status, r.row_count, r.col_count) for r in profile_lake_to(spark, datasets, rows, f"{tmp_path}/out").collect()}
        assert got == {"f": ("ok", *shape), "g": ("ok", 1, 1)}
    (tmp_path / "file").write_text("no folder can be made below a file")
    with pytest.raises(Exception):
        profile_lake_to(spark, *first, f"{tmp_path}/file/out")


def test_dates_do_not_depend_on_the_session_zone(spark):
    """Neither the hour that a zone skips in spring nor the one it repeats in autumn changes a parsed time."""
    texts = ["3/10/2019 2:30:00 AM", "3/10/2019 3:30:00 AM", "11/3/2019 1:30:00 AM", "2019-03-10", "March-2019", "2/30/2019", "12/31/9999", "1/1/0001"]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for name in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append([r[0] for r in df.select(parse_datetime("value").cast("string")).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = ["2019-03-10 02:30:00", "2019-03-10 03:30:00", "2019-11-03 01:30:00", "2019-03-10 00:00:00", "2019-03-01 00:00:00"]
    assert found == [[*times, None, "9999-12-31 00:00:00", "0001-01-01 00:00:00"]] * 3


def test_repetition_decides_the_plan_and_not_the_result(spark):
    """Columns of repeated, unique and mixed values give the same statistics however they are grouped."""
    cells = [[str(i % 3), f"{i}.5", str(10**12 + i) if i % 4 else "7", f"text {i}", "1/2/2019" if i % 2 else None, "beyond the header"] for i in range(400)]
    header = ["repeated", "unique", "mixed", "texts", "dates"]
    datasets, rows = make_lake(spark, {"a.tsv.gz": (header, cells), "b.tsv.gz": (["short"], [[], ["x"], [None]]), "broken.tsv.gz": (None, [["1"]])})
    found = {}
    for repeats in (0.0, MIN_REPEATS, 1e9):  # all values grouped, as measured, all cells single
        grouped, single = split_by_repetition(datasets, rows, repeats)
        assert (grouped is None, single is None) == (repeats == 1e9, repeats == 0.0)
        typed = P.typed_values(weighted_cells(datasets, rows, repeats))
        found[repeats] = [sorted(map(tuple, f(typed).collect())) for f in (P.cell_type_counts_from, P.text_stats_from, P.datetime_stats_from)]
    assert found[0.0] == found[MIN_REPEATS] == found[1e9]
    assert single.count() == 400 * 4 + 200 + 1
    for stats, kind, x in ((P.integer_stats, "Integer", "int_value"), (P.real_stats, "Real", "real_value")):
        got = {(r.dataset_name, r.column_index): r for r in stats(datasets, rows).collect()}
        want = {(r.dataset_name, r.column_index): r for r in P._weighted_moments(P.typed_values(lake_values(datasets, rows)), kind, x).collect()}
        assert got.keys() == want.keys() and got
        for key, r in got.items():
            assert (r["count"], r.min_val, r.max_val) == (want[key]["count"], want[key].min_val, want[key].max_val)
            assert math.isclose(r.mean, want[key].mean) and math.isclose(r.std_dev, want[key].std_dev)
