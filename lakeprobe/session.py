"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from lakeprobe import __version__

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    app_name: str = "lakeprobe", cores: str = "*", shuffle_partitions: int = 8, checkpoint_dir: str | None = None
) -> SparkSession:
    """Build a local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` sets ``spark.checkpoint.dir`` for this session; leave it
    out to keep the value the deployment configures.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Keep small shuffles spread over the cores: several steps after them
        # (typing, fuzzy and substring matching) are CPU-bound, not I/O-bound.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming state or write result tables put
    them under this folder, which on a cluster must be shared storage and has
    to be set.  A local session without the setting gets a temporary folder,
    so its jobs do not resume in the next session.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeprobe-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a shared folder before running jobs that write state or reports"
        )
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job's outputs over one input folder.

    The input folder and the library version are part of the key, so a job
    rerun over the same input finds its earlier state, while runs over other
    inputs or by another release of the library never mix.
    """
    digest = hashlib.sha1(os.path.abspath(source).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/lakeprobe-{__version__}/{job}/{digest}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint goes to the session's checkpoint folder (shared storage on a cluster), so a
    lost executor does not force recomputation from the scan.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession) + "/rdd")
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has cores.

    A lake of many files already scans in parallel and is returned as is; a
    table stored as one large row group would otherwise explode all its cells
    in a single task.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def materialize(df: DataFrame) -> DataFrame:
    """A checkpointed frame that feeds CPU-heavy steps.

    Adaptive execution packs a small shuffle output into very few partitions; the frames
    materialised here feed typing, fuzzy and substring matching, so they are spread back over
    the cores.
    """
    return spread(checkpointed(df))
