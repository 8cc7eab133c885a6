"""Shared fixtures: a local session, the test-data folder and DuckDB connections for expected results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeprobe.session import local_session

TABLES = (
    "lake_datasets",
    "lake_rows",
    "column_manifest",
    "column_labels",
    "profile_reports",
    "service_requests",
    "gazetteer",
    "word_lists",
    "neighborhoods",
    "orders",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session("lakeprobe-tests", cores="4", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="lakeprobe-tests-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return str(data_root / "sf0.01")


def duck_connection(folder: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    con = duck_connection(sf001)
    yield con
    con.close()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def scale(request, data_root):
    """A data folder and a DuckDB connection over it: the regular scale and the odd rows."""
    folder = str(data_root / request.param)
    con = duck_connection(folder)
    yield folder, con
    con.close()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
