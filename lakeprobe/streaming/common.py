"""Shared plumbing for streams that maintain a small result table.

Each job aggregates in ``complete`` mode and hands every micro-batch to
``foreachBatch``, which writes the whole current result as the table version
numbered by the batch id.  A batch replayed after a failure finds its version
already committed and skips it, and a write that died half-way is ignored, so
the sink is idempotent; the checkpoint keeps the source offsets and the
aggregation state, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeprobe.sources.store import VersionedTable


def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of one table in ``folder``.

    The table is ``<name>.parquet`` plus any later arrivals named
    ``<name>-*.parquet`` (for example ``<name>-0001.parquet``), each one file
    or a folder of part files; every file is read once, in order of arrival.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}{{,-*}}.parquet")


def run_to_table(spark: SparkSession, aggregated: DataFrame, out: str, query_name: str, schema: T.StructType) -> DataFrame:
    """Run ``aggregated`` on everything available and return the latest result table."""
    table = VersionedTable(spark, f"{out}/result")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if not table.has_version(batch_id):
            table.write_version(batch, batch_id)

    query = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out}/checkpoint")
        .queryName(query_name)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    current = table.current()
    if current is None:
        return spark.createDataFrame([], schema)
    return current
