"""Versioned result tables ignore half-written attempts and never delete anything."""

from __future__ import annotations

import tempfile
from pathlib import Path

from lakeprobe.sources.store import VersionedTable


def test_partial_attempts_are_ignored(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    table = VersionedTable(spark, root)
    assert table.current() is None
    table.commit(spark.range(3))
    partial = Path(root) / "v=1-deadbeef"
    partial.mkdir()
    (partial / "part-00000.parquet").write_bytes(b"not parquet")
    assert table.versions() == [0]
    latest = table.commit(spark.range(5))
    assert table.versions() == [0, 1] and latest.count() == 5
    assert table.current().count() == 5
    assert partial.exists()
    assert table.has_version(1) and not table.has_version(2)
