"""Result tables written under the shared job folder.

Writes never delete: each run writes a fresh folder, and a table that is
updated in place (``VersionedTable``) gets a new numbered version per update,
with the newest committed version being the current one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def new_run_folder(base: str) -> str:
    return f"{base}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


class VersionedTable:
    """A table kept as numbered, immutable versions: ``<path>/v=<n>-<attempt>``.

    Every write attempt gets its own folder, and a version counts only once
    its ``_SUCCESS`` marker exists, so an attempt that died half-way is simply
    ignored (never deleted) and a retry writes beside it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _committed(self) -> dict[int, str]:
        out: dict[int, str] = {}
        for name in list_children(self.spark, self.path):
            if not name.startswith("v="):
                continue
            number = name[2:].split("-", 1)[0]
            if number.isdigit() and path_exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                out.setdefault(int(number), name)
        return out

    def versions(self) -> list[int]:
        return sorted(self._committed())

    def has_version(self, number: int) -> bool:
        return number in self._committed()

    def current(self) -> DataFrame | None:
        committed = self._committed()
        if not committed:
            return None
        return self.spark.read.parquet(f"{self.path}/{committed[max(committed)]}")

    def write_version(self, df: DataFrame, number: int) -> str:
        target = f"{self.path}/v={number}-{uuid.uuid4().hex[:8]}"
        write_table(df, target)
        return target

    def commit(self, df: DataFrame) -> DataFrame:
        versions = self.versions()
        target = self.write_version(df, (versions[-1] + 1) if versions else 0)
        return self.spark.read.parquet(target)
