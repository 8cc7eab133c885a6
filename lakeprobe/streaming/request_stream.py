"""Running distinct request counts per opening month and complaint type.

A request is exported several times (open, then closed), some exports are
repeated and some arrive months late.  Deduplication on
(month, complaint_type, unique_key) keeps every key in state with no
watermark, so no late row is ever dropped and each request counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeprobe.operators.requests import request_day
from lakeprobe.session import job_folder
from lakeprobe.streaming.common import run_to_table, table_stream

REQUEST_STREAM_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType()),
        T.StructField("created_date", T.StringType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
    ]
)

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("complaint_type", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def request_counts_stream(exports: DataFrame) -> DataFrame:
    keyed = (
        exports.select("unique_key", "complaint_type", request_day("created_date").alias("day"))
        .where(F.col("day").isNotNull())
        .select(F.trunc("day", "month").alias("month"), "complaint_type", "unique_key")
    )
    return (
        keyed.dropDuplicates(["month", "complaint_type", "unique_key"])
        .groupBy("month", "complaint_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )


def stream_request_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests per opening month and complaint type over the export stream."""
    exports = table_stream(spark, folder, "service_requests", REQUEST_STREAM_SCHEMA, files_per_trigger=1000)
    out = job_folder(spark, "stream_request_counts", folder)
    return run_to_table(spark, request_counts_stream(exports), out, "request_count_stream", RESULT_SCHEMA)
