"""Totals of the whole lake, kept current by profiling only the files that are new or have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprobe.operators.lake_state import file_statistics, merged_statistics
from lakeprobe.plans.profile_lake import with_file_state
from lakeprobe.session import job_folder
from lakeprobe.sources.lake import read_lake, readable_datasets
from lakeprobe.sources.store import VersionedTable

#: Changed files up to which their names are given to the scan, which then skips row groups without them.
NAMED_FILES = 1_000


def update_file_statistics(datasets: DataFrame, rows: DataFrame, table: VersionedTable) -> DataFrame:
    """The mergeable state of every readable file, after profiling those whose size or modification time is new.

    The state is a new version of ``table`` each time something has changed; files that are gone leave it.  A file without cells has a row without a column.
    """
    present = with_file_state(readable_datasets(datasets)).select("dataset_name", "file_state", "header").dropDuplicates(["dataset_name"])
    known = table.current()
    stale = present
    if known is not None:
        done = known.select("dataset_name", "file_state").distinct()
        stale = present.join(done, ["dataset_name", "file_state"], "left_anti")
        gone = done.join(present, ["dataset_name", "file_state"], "left_anti")
        if not stale.limit(1).count() and not gone.limit(1).count():
            return known
    names = [r[0] for r in stale.select("dataset_name").limit(NAMED_FILES + 1).collect()]
    changed = rows.where(F.col("dataset_name").isin(names)) if len(names) <= NAMED_FILES else rows.join(stale.select("dataset_name"), "dataset_name", "left_semi")
    fresh = stale.drop("header").join(file_statistics(stale, changed), "dataset_name", "left")
    if known is not None:
        kept = known.join(present.select("dataset_name", "file_state"), ["dataset_name", "file_state"], "left_semi")
        fresh = kept.unionByName(fresh)
    return table.commit(fresh)


def lake_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell type, the files, columns and cells of the whole lake holding it, their distinct values (estimated), extremes, means and deviation.

    The state of each file is kept under the job folder, so a rerun reads only files that are new or have changed.
    """
    state = update_file_statistics(*read_lake(spark, folder), VersionedTable(spark, f"{job_folder(spark, 'lake_totals', folder)}/state"))
    return merged_statistics(state.where(F.col("cell_type").isNotNull()), "cell_type")
