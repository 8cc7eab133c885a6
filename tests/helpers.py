"""Builders for small lake, lexicon and request tables used by unit tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LAKE_DATASETS_SCHEMA = "dataset_name string, path string, size_bytes bigint, modified_at timestamp_ntz, header array<string>, compression string"
LAKE_ROWS_SCHEMA = "dataset_name string, row_no bigint, cells array<string>"
WORD_LISTS_SCHEMA = "list_name string, line_no int, line string"


def make_lake(spark: SparkSession, files: dict[str, tuple[list[str] | None, list[list[str | None]]]]) -> tuple[DataFrame, DataFrame]:
    """(lake_datasets, lake_rows) from {name: (header, rows)}; a None header marks an unreadable file."""
    stamp = dt.datetime(2019, 1, 1)
    datasets = [(name, f"/lake/{name}", 100, stamp, header, "tsv.gz") for name, (header, _) in files.items()]
    rows = [(name, i + 1, cells) for name, (_, data) in files.items() for i, cells in enumerate(data)]
    return (
        spark.createDataFrame(datasets, LAKE_DATASETS_SCHEMA),
        spark.createDataFrame(rows, LAKE_ROWS_SCHEMA),
    )


def make_word_lists(spark: SparkSession, lists: dict[str, list[str]]) -> DataFrame:
    rows = [(name, i, line) for name, lines in lists.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, WORD_LISTS_SCHEMA)


def make_gazetteer(spark: SparkSession, cities: list[tuple[str, str | None]]) -> DataFrame:
    rows = [(city, state, "State", "County", None) for city, state in cities]
    return spark.createDataFrame(rows, "city string, state_short string, state_full string, county string, city_alias string")


def make_neighborhoods(spark: SparkSession, names: list[str | None]) -> DataFrame:
    rows = [(1000 + i, name, "Queens", 4, 40.7, -73.9) for i, name in enumerate(names)]
    return spark.createDataFrame(
        rows, "feature_id int, neighborhood string, borough string, boro_code int, center_lat double, center_lon double"
    )
