"""Jobs over the service-request export of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprobe.operators import requests as R
from lakeprobe.session import job_folder
from lakeprobe.sources.store import VersionedTable, new_run_folder, write_table
from lakeprobe.sources.tables import read_table


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "service_requests")


def clean_zip_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw incident ZIP mapped to a clean five-digit local ZIP or NULL."""
    return R.clean_zip_codes(_requests(spark, folder))


def nullify_placeholders(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw borough with the 'Unspecified' placeholder turned into NULL."""
    return R.nullify_placeholders(_requests(spark, folder))


def parse_request_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Opening and closing day of every row (strict MM/dd/yyyy, time dropped)."""
    return R.parse_request_dates(_requests(spark, folder))


def derive_month_season(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per opening month and season."""
    return R.derive_month_season(_requests(spark, folder))


def drop_incomplete_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that have a borough, coordinates, an opening month and a closing date."""
    return R.drop_incomplete_requests(_requests(spark, folder)).select("unique_key", "exported_at")


def filter_valid_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows closed on or after the day they were opened."""
    return R.filter_valid_intervals(_requests(spark, folder))


def resolution_days(spark: SparkSession, folder: str) -> DataFrame:
    """Whole days from opening to closing of every row with both days."""
    return R.resolution_days(_requests(spark, folder))


def geo_points(spark: SparkSession, folder: str) -> DataFrame:
    """All rows with numeric coordinates as points with WKT text."""
    return R.geo_points(_requests(spark, folder))


def request_points_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Mappable requests per borough and complaint type."""
    return R.request_points_by_area(_requests(spark, folder))


def dimension_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of agency, complaint type, city, status and borough."""
    return R.dimension_value_counts(_requests(spark, folder))


def fill_nulls(spark: SparkSession, folder: str, marker: str = "null") -> DataFrame:
    """The export with NULL strings replaced by a marker."""
    return R.fill_nulls(_requests(spark, folder), marker)


def write_clean_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export and write it under the job folder; returns the written table.

    Later analytics read the written table, which also cuts the lineage of
    the cleaning plan.
    """
    target = new_run_folder(job_folder(spark, "clean_service_requests", folder)) + "/cleaned"
    write_table(R.clean_service_requests(_requests(spark, folder)), target)
    return spark.read.parquet(target)


def clean_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, typed request table, written for the request analytics."""
    return write_clean_requests(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_service_requests(_requests(spark, folder))


def top_categories_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent complaint types per borough."""
    return R.top_categories_by_area(_clean(spark, folder))


def seasonal_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Five most frequent complaint types per borough and season."""
    return R.seasonal_top_categories(_clean(spark, folder))


def resolution_by_area(spark: SparkSession, folder: str, keep_negative: bool = False) -> DataFrame:
    """Mean days to close and request count per borough."""
    return R.resolution_by(_clean(spark, folder), "borough", keep_negative)


def resolution_by_agency(spark: SparkSession, folder: str, keep_negative: bool = False) -> DataFrame:
    """Mean days to close and request count per agency."""
    return R.resolution_by(_clean(spark, folder), "agency", keep_negative)


def approx_resolution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of days to close per borough."""
    return R.resolution_quantiles(_clean(spark, folder))


def complaint_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Dense grid cells of request locations per complaint type (hot spots)."""
    return R.location_clusters(_requests(spark, folder))


def service_request_report(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the export, write the analytics tables, and report per borough.

    Writes the cleaned table plus per-borough, per-agency and per-season
    tables into a fresh run folder; the returned report is read back from
    the written tables.
    """
    run = new_run_folder(job_folder(spark, "service_request_report", folder))
    write_table(R.clean_service_requests(_requests(spark, folder)), f"{run}/cleaned")
    clean = spark.read.parquet(f"{run}/cleaned")
    volume = clean.groupBy("borough").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    by_area = R.resolution_by(clean, "borough")
    top = (
        R.top_categories_by_area(clean)
        .groupBy("borough")
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "complaint_type"))), lambda s: s["complaint_type"]).alias("top_complaints"))
    )
    report = volume.join(by_area, "borough", "left").join(top, "borough", "left").select(
        "borough",
        "rows",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        "mean_days",
        F.coalesce("top_complaints", F.array().cast("array<string>")).alias("top_complaints"),
    )
    write_table(report, f"{run}/by_borough")
    write_table(R.resolution_by(clean, "agency"), f"{run}/by_agency")
    write_table(R.seasonal_top_categories(clean), f"{run}/by_season")
    return spark.read.parquet(f"{run}/by_borough")


def upsert_service_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the exports into one current row per request, the latest export winning.

    The merged table is versioned under the job folder: each run unions the
    current version with the exports and commits the result as a new
    version.  The merge is order-free and idempotent, so rerunning it on the
    same exports gives the same table.
    """
    table_path = job_folder(spark, "upsert_service_requests", folder) + "/current"
    return merge_exports(spark, table_path, _requests(spark, folder))


def merge_exports(spark: SparkSession, table_path: str, exports: DataFrame) -> DataFrame:
    """Merge a batch of exports into the versioned request table at ``table_path``.

    The current version and the batch are unioned and reduced to the latest
    export per request, then committed as the next version.  Because the
    reduction is order-free and idempotent, batches may arrive in any order
    or twice.
    """
    table = VersionedTable(spark, table_path)
    batch = exports.select(*R.UPSERT_COLUMNS)
    previous = table.current()
    merged_input = batch if previous is None else previous.select(*R.UPSERT_COLUMNS).unionByName(batch)
    return table.commit(R.latest_versions(merged_input))


def _current_requests(spark: SparkSession, folder: str) -> DataFrame:
    """One row per request: that of its latest export."""
    return R.latest_versions(_requests(spark, folder))


def open_requests_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog per agency and month: requests opened, closed and still open at the month's end."""
    return R.open_by_month(_current_requests(spark, folder))


def neighborhood_request_map(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, mean days to close and top complaint of every neighbourhood, by the nearest centre."""
    return R.requests_by_nearest_area(_current_requests(spark, folder), read_table(spark, folder, "neighborhoods"))
