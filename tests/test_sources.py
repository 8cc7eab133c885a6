"""Round trips through files: delimited lake files, listings, GeoJSON and label files."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from lakeprobe.sources.lake import list_lake_files, read_delimited
from lakeprobe.sources.lexicons import lexicon_from_geojson


def test_delimited_round_trip_keeps_strings_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="lake-")
    df = spark.createDataFrame([("04", "a b", None), ("1.50", None, "x")], "`Item #` string, `Name (Last, First)` string, `BORO ` string")
    target = f"{folder}/abcd-1234"
    (
        df.coalesce(1)
        .write.option("header", True)
        .option("sep", "\t")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )
    back = read_delimited(spark, target)
    assert back.columns == ["Item #", "Name (Last, First)", "BORO "]
    assert sorted(back.collect()) == sorted(df.collect())
    listed = list_lake_files(spark, target, "*.csv.gz").collect()
    assert len(listed) == 1 and listed[0]["size_bytes"] > 0 and listed[0]["dataset_name"].endswith(".csv.gz")


def test_geojson_lexicon(spark):
    path = Path(tempfile.mkdtemp(prefix="geo-")) / "nbhd.geojson"
    features = [{"type": "Feature", "properties": {"neighborhood": n}, "geometry": None} for n in ["Astoria", "ASTORIA", "Co-op City", None]]
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}))
    got = sorted(r[0] for r in lexicon_from_geojson(spark, str(path)).collect())
    assert got == ["astoria", "co-op city"]


def test_lake_tables_from_files_round_trip(spark, data_root):
    import gzip

    from lakeprobe.sources.lake import lake_tables_from_files

    folder = Path(tempfile.mkdtemp(prefix="tsv-lake-"))
    source = str(data_root / "sf0.001")
    datasets = spark.read.parquet(f"{source}/lake_datasets.parquet").where("header is not null").collect()
    rows = spark.read.parquet(f"{source}/lake_rows.parquet").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["dataset_name"], []).append(r)
    usable = [d for d in datasets if all("\t" not in h and "\n" not in h for h in d["header"])]
    expected_rows = {}
    for d in usable:
        lines = ["\t".join(d["header"])]
        kept = []
        for r in sorted(by_file.get(d["dataset_name"], []), key=lambda r: r["row_no"]):
            cells = [c if c is not None else "" for c in r["cells"]]
            if any("\t" in c or "\n" in c or "\r" in c for c in cells) or any(c == "" for c in r["cells"] if c is not None):
                continue
            lines.append("\t".join(cells))
            kept.append(tuple(r["cells"]))
        expected_rows[d["dataset_name"]] = kept
        with gzip.open(folder / d["dataset_name"], "wt", encoding="utf-8", newline="") as f:
            f.write("\n".join(lines) + "\n")
    # made up for the test: a file that is not valid gzip
    (folder / "zzzz-0000.tsv.gz").write_bytes(b"this is not gzip data")
    got_datasets, got_rows = lake_tables_from_files(spark, str(folder))
    headers = {r["dataset_name"]: r["header"] for r in got_datasets.collect()}
    assert headers["zzzz-0000.tsv.gz"] is None
    for d in usable:
        assert headers[d["dataset_name"]] == list(d["header"])
    got = {}
    for r in got_rows.orderBy("dataset_name", "row_no").collect():
        got.setdefault(r["dataset_name"], []).append(tuple(r["cells"]))
    for name, kept in expected_rows.items():
        assert got.get(name, []) == kept, name


def test_profile_a_directory_of_raw_files(spark):
    import gzip

    from lakeprobe.plans.profile_lake import profile_lake_directory

    folder = Path(tempfile.mkdtemp(prefix="raw-lake-"))
    # made up for the test: two small tab-separated files, one header-only file, one corrupt file
    with gzip.open(folder / "aaaa-1111.tsv.gz", "wt") as f:
        f.write("ID\tName\n1\tAna\n2\t\n3\tBo\n")
    with gzip.open(folder / "bbbb-2222.tsv.gz", "wt") as f:
        f.write("ZIP Code\tBorough\tTotal\n")
    (folder / "cccc-3333.tsv.gz").write_bytes(b"not gzip")
    status = {r["dataset_name"]: r for r in profile_lake_directory(spark, str(folder)).collect()}
    assert status["aaaa-1111.tsv.gz"]["status"] == "ok" and status["aaaa-1111.tsv.gz"]["row_count"] == 3
    assert status["aaaa-1111.tsv.gz"]["key_column_candidates"] == ["ID"]
    assert status["bbbb-2222.tsv.gz"]["row_count"] == 0 and status["bbbb-2222.tsv.gz"]["col_count"] == 3
    assert status["cccc-3333.tsv.gz"]["status"] == "unreadable"


def test_split_files_are_numbered_in_line_order(spark):
    from lakeprobe.sources.lake import lake_tables_from_files

    folder = Path(tempfile.mkdtemp(prefix="split-lake-"))
    lines = ["n\tpadding"] + [f"{i}\t{'x' * 40}" for i in range(1, 60001)]
    (folder / "big.tsv").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        datasets, rows = lake_tables_from_files(spark, str(folder), "*.tsv")
        assert rows.rdd.getNumPartitions() > 1
        got = rows.select("row_no", F.get("cells", 0).alias("n")).collect()
        header = datasets.collect()[0]["header"]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert header == ["n", "padding"]
    assert len(got) == 60000 and all(int(r["n"]) == r["row_no"] for r in got)
