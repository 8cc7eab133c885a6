"""Service-request cleaning rules and analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeprobe.operators import requests as R


def test_clean_zip(spark):
    cases = {"11209.0": "11209", "11209-1234": "11209", "90210": None, "N/A": None, " 10001 ": "10001",
             "019999": "19999", "-11209": None, "10000.9": "10000", "1e4": None, "": None}
    df = spark.createDataFrame([(k,) for k in cases], "z string")
    got = {r["z"]: r["zip"] for r in df.select("z", R.clean_zip("z").alias("zip")).collect()}
    assert got == cases


def test_request_days_are_strict(spark):
    cases = {"04/01/2019 12:00:00 AM": dt.date(2019, 4, 1), "2019-04-01T10:00:00": None, "4/1/2019": None,
             "02/30/2019": None, "01/01/1900 12:00:00 AM": dt.date(1900, 1, 1)}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["day"] for r in df.select("d", R.request_day("d").alias("day")).collect()}
    assert got == cases


def test_month_and_season(spark):
    df = spark.createDataFrame([("12/01/2019",), ("03/01/2019",), ("2019-04-01T10:00:00",), ("13/01/2019",)], "d string")
    got = {r["d"]: (r["m"], r["s"]) for r in df.select("d", R.opening_month("d").alias("m"), R.season_of(R.opening_month("d")).alias("s")).collect()}
    assert got == {"12/01/2019": (12, "winter"), "03/01/2019": (3, "spring"), "2019-04-01T10:00:00": (None, None), "13/01/2019": (13, None)}


def test_latest_versions_is_order_free_and_idempotent(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/service_requests.parquet").select(*R.UPSERT_COLUMNS)
    once = sorted(R.latest_versions(exports).collect())
    shuffled = sorted(R.latest_versions(exports.orderBy(F.rand(3)).repartition(7)).collect())
    twice = sorted(R.latest_versions(R.latest_versions(exports).unionByName(exports)).collect())
    assert once == shuffled == twice
    assert len(once) == exports.select("unique_key").distinct().count()


def test_one_copy_of_a_row_is_shuffled_to_find_the_latest(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    texts = len(R.UPSERT_COLUMNS) - 2
    row = lambda key, exported, *first: (key, *first, *["x"] * (texts - len(first)), exported)
    rows = {
        1: [row(1, early, "z"), row(1, late, "a", None, "c"), row(1, late, "a", None, "b"), row(1, late, None, "z")],
        2: [row(2, None, "z"), row(2, early, "a")],
        3: [row(3, None, "a"), row(3, None, "b"), row(3, None, "b")],
        None: [row(None, early), row(None, late)],
    }
    schema = ", ".join(f"{c} {t}" for c, t in zip(R.UPSERT_COLUMNS, ["bigint", *["string"] * texts, "timestamp_ntz"]))
    latest = R.latest_versions(spark.createDataFrame([r for some in rows.values() for r in some], schema))
    assert {r[0]: tuple(r) for r in latest.collect()} == {1: rows[1][1], 2: rows[2][1], 3: rows[3][1], None: rows[None][1]}
    node = latest._jdf.queryExecution().executedPlan().initialPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert node.output().size() == 2  # the key and one row


def test_requests_are_summed_once_per_place_for_the_map(spark, tmp_path):
    areas = spark.createDataFrame([(1, "North", "A", 41.0, -74.0), (2, "South", "B", 40.0, -74.0), (3, "Nowhere", "C", None, None)], "feature_id int, neighborhood string, borough string, center_lat double, center_lon double")
    north, south = ("40.9", "-74.0"), (" 40.1 ", "-74")
    rows = [
        ("Noise", "01/01/2020 x", "01/03/2020", *north), ("Noise", "01/01/2020", "01/01/2019", *north), ("Heat", None, None, *north),
        (None, "01/01/2020", "01/02/2020", *south), (None, None, None, *south), ("Heat", None, None, "0", "0.0"), ("Heat", None, None, None, "-74"), ("Heat", None, None, "91", "1"),
    ]
    spark.createDataFrame(rows, "complaint_type string, created_date string, closed_date string, latitude string, longitude string").write.parquet(f"{tmp_path}/requests")
    found = R.requests_by_nearest_area(spark.read.parquet(f"{tmp_path}/requests"), areas)
    assert "FileScan" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, "North", "A", 3, 2.0, "Noise"), (2, "South", "B", 2, 1.0, None), (3, "Nowhere", "C", 0, None, None)]


def test_quantiles_within_one_percent_of_rank(spark, sf001):
    clean = R.clean_service_requests(spark.read.parquet(f"{sf001}/service_requests.parquet"))
    got = {r["borough"]: r for r in R.resolution_quantiles(clean).collect()}
    pdf = clean.where("days is not null and days >= 0").select("borough", "days").toPandas()
    for borough, group in pdf.groupby("borough"):
        days = sorted(group["days"])
        n = len(days)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            value = got[borough][col]
            ranks = [i for i, d in enumerate(days, 1) if d == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (borough, col)


def test_location_clusters_join_touching_dense_cells(spark):
    from pyspark.sql import functions as F

    # made up for the test: three touching dense cells, one distant dense cell, one sparse cell
    points = []
    for lon, lat, n in [(-73.995, 40.705, 5), (-73.985, 40.705, 5), (-73.985, 40.715, 6), (-73.805, 40.905, 7), (-73.605, 40.505, 2)]:
        points += [("Noise", f"{lat}", f"{lon}")] * n
    df = spark.createDataFrame(points, "complaint_type string, latitude string, longitude string")
    got = sorted((r["cells"], r["points"]) for r in R.location_clusters(df, cell_degrees=0.01, min_points=3).collect())
    assert got == [(1, 7), (3, 16)]


def test_location_clusters_cover_dense_cells(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/service_requests.parquet")
    clusters = R.location_clusters(requests, cell_degrees=0.05, min_points=3).collect()
    assert clusters and all(r["points"] >= 3 * r["cells"] for r in clusters)
    per_type = {}
    for r in clusters:
        per_type.setdefault(r["complaint_type"], []).append((r["cluster_rank"], r["points"]))
    for ranks in per_type.values():
        ranks.sort()
        assert [p for _, p in ranks] == sorted((p for _, p in ranks), reverse=True)


def test_merging_export_batches_in_any_order(spark, sf001):
    import tempfile

    from lakeprobe.plans.requests import merge_exports
    from tests.conftest import rows_of

    exports = spark.read.parquet(f"{sf001}/service_requests.parquet")
    early = exports.where("exported_at < timestamp_ntz'2015-01-01 00:00:00'")
    late = exports.where("exported_at >= timestamp_ntz'2015-01-01 00:00:00'")
    at_once = rows_of(merge_exports(spark, tempfile.mkdtemp(prefix="merge-a-"), exports))
    path = tempfile.mkdtemp(prefix="merge-b-")
    merge_exports(spark, path, late)
    merge_exports(spark, path, early)
    reversed_order = rows_of(merge_exports(spark, path, early))
    assert reversed_order == at_once


def test_location_clusters_follow_a_long_line_of_cells(spark):
    # made up for the test: 60 touching dense cells in a row
    points = [("Noise", "40.705", f"{-74.995 + i / 100:.3f}") for i in range(60) for _ in range(3)]
    df = spark.createDataFrame(points, "complaint_type string, latitude string, longitude string")
    assert [(r["cells"], r["points"]) for r in R.location_clusters(df, cell_degrees=0.01, min_points=3).collect()] == [(60, 180)]
