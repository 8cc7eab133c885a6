"""Analytics over an archive of profile reports: type histograms, per-column
counts, run times and frequent type combinations.

All of them work on the flattened column entries of every parsed report, so
the archive of a whole lake is one grouped job rather than a loop over files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.sources.reports import parse_reports, report_columns


def _type_entries(reports: DataFrame) -> DataFrame:
    cols = report_columns(reports)
    return cols.select("report_path", "column_pos", F.explode(F.col("c.dataTypes")).alias("dt")).select(
        "report_path", "column_pos", F.col("dt.type").alias("cell_type"), F.col("dt.count").alias("type_count")
    ).where(F.col("cell_type").isNotNull())


def type_column_histogram(reports: DataFrame) -> DataFrame:
    """Per report and type, the number of columns holding the type."""
    return (
        _type_entries(reports)
        .select("report_path", "cell_type", "column_pos")
        .distinct()
        .groupBy("report_path", "cell_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("columns"))
    )


def type_cell_histogram(reports: DataFrame) -> DataFrame:
    """Per report and type, the number of cells of the type."""
    return _type_entries(reports).groupBy("report_path", "cell_type").agg(F.sum("type_count").cast("bigint").alias("cells"))


def _first_by_name(reports: DataFrame, field: str, alias: str) -> DataFrame:
    cols = report_columns(reports).select("report_path", "column_pos", F.col("c.column_name").alias("column_name"), F.col(f"c.{field}").alias("v"))
    return cols.groupBy("report_path", "column_name").agg(F.min_by("v", "column_pos").cast("bigint").alias(alias))


def non_empty_by_column(reports: DataFrame) -> DataFrame:
    """Per report and column name, the non-empty count of its first entry."""
    return _first_by_name(reports, "number_non_empty_cells", "non_empty_cells")


def distinct_by_column(reports: DataFrame) -> DataFrame:
    """Per report and column name, the distinct count of its first entry."""
    return _first_by_name(reports, "number_distinct_values", "distinct_values")


def _report_time(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?$"), c.try_cast("timestamp_ntz"))


def profile_run_summary(reports: DataFrame) -> DataFrame:
    """Rows, column entries and elapsed seconds of each parsed report."""
    p = parse_reports(reports).where("parsed")
    start = _report_time(F.col("r.`start time`"))
    end = _report_time(F.coalesce(F.col("r.`end time`"), F.col("r.end_time")))
    return p.select(
        "report_path",
        F.col("r.dataset_name").alias("dataset_name"),
        F.col("r.row_count").alias("row_count"),
        F.coalesce(F.size(F.col("r.columns")), F.lit(0)).cast("int").alias("columns"),
        (F.timestamp_diff("MICROSECOND", start, end) / 1e6).cast("double").alias("elapsed_seconds"),
    ).select(
        "report_path",
        "dataset_name",
        "row_count",
        F.when(F.col("columns") < 0, 0).otherwise(F.col("columns")).alias("columns"),
        "elapsed_seconds",
    )


def _subsets(items: Column, size: int) -> Column:
    """All ``size``-element subsets (2 or 3) of a sorted distinct array, in order."""
    n = F.size(items)
    if size == 2:
        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                lambda i: F.transform(
                    F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: (j > i) & (j <= n)),
                    lambda j: F.array(F.get(items, i - 1), F.get(items, j - 1)),
                ),
            )
        )
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.flatten(
                F.transform(
                    F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda j: (j > i) & (j <= n)),
                    lambda j: F.transform(
                        F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda k: (k > j) & (k <= n)),
                        lambda k: F.array(F.get(items, i - 1), F.get(items, j - 1), F.get(items, k - 1)),
                    ),
                )
            ),
        )
    )


def type_baskets(reports: DataFrame) -> DataFrame:
    """One basket per column entry: its sorted distinct cell types (possibly empty)."""
    cols = report_columns(reports)
    types = F.coalesce(F.transform(F.col("c.dataTypes"), lambda d: d["type"]), F.array().cast("array<string>"))
    return cols.select("report_path", "column_pos", F.array_sort(F.array_distinct(F.array_compact(types))).alias("items"))


def frequent_type_itemsets(reports: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sets of 2 or 3 cell types held together by at least ``min_support`` of all baskets.

    Each basket emits its own subsets (a column holds at most a handful of
    types), one aggregate counts them, and the basket total joins in on a
    constant key.
    """
    baskets = type_baskets(reports)
    total = baskets.agg(F.count(F.lit(1)).alias("total")).withColumn("_k", F.lit(1))
    sets = baskets.select(F.explode(F.concat(_subsets(F.col("items"), 2), _subsets(F.col("items"), 3))).alias("items"))
    counted = sets.groupBy("items").agg(F.count(F.lit(1)).cast("bigint").alias("baskets")).withColumn("_k", F.lit(1))
    return (
        counted.join(F.broadcast(total), "_k")
        .select("items", "baskets", (F.col("baskets") / F.col("total")).alias("support"))
        .where(F.col("support") >= F.lit(min_support))
    )


def report_archive_summary(reports: DataFrame) -> DataFrame:
    """Per cell type: reports and column entries holding it, and its cells."""
    entries = _type_entries(reports)
    return entries.groupBy("cell_type").agg(
        F.count_distinct("report_path").cast("bigint").alias("reports"),
        F.count_distinct("report_path", "column_pos").cast("bigint").alias("columns"),
        F.sum("type_count").cast("bigint").alias("cells"),
    )


def type_itemsets_by_report(reports: DataFrame, min_support: float = 0.1) -> DataFrame:
    """Sets of 2 or 3 cell types held together by at least ``min_support`` of a report's own columns."""
    baskets = type_baskets(reports)
    totals = baskets.groupBy("report_path").agg(F.count(F.lit(1)).alias("total"))
    sets = baskets.select("report_path", F.explode(F.concat(_subsets(F.col("items"), 2), _subsets(F.col("items"), 3))).alias("items"))
    return (
        sets.groupBy("report_path", "items")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .join(totals, "report_path")
        .select("report_path", "items", "baskets", (F.col("baskets") / F.col("total")).alias("support"))
        .where(F.col("support") >= F.lit(min_support))
    )


def report_run_changes(reports: DataFrame) -> DataFrame:
    """Each report beside the previous one of its dataset: rows gained or lost, column names added and removed.

    Runs are ordered by start time, then path; reports without a dataset name or a readable start time are left out.
    """
    names = F.array_sort(F.array_distinct(F.array_compact(F.transform("r.columns", lambda c: c["column_name"]))))
    runs = (
        parse_reports(reports)
        .where("parsed")
        .select(
            "report_path",
            F.col("r.dataset_name").alias("dataset_name"),
            _report_time(F.col("r.`start time`")).alias("started"),
            F.struct("report_path", F.col("r.row_count").alias("row_count"), F.coalesce(names, F.array().cast("array<string>")).alias("names")).alias("run"),
        )
        .where(F.col("dataset_name").isNotNull() & F.col("started").isNotNull())
    )
    before = F.lag("run").over(Window.partitionBy("dataset_name").orderBy("started", "report_path"))
    return runs.withColumn("previous", before).where(F.col("previous").isNotNull()).select(
        "report_path",
        "dataset_name",
        F.col("previous.report_path").alias("previous_path"),
        (F.col("run.row_count") - F.col("previous.row_count")).alias("row_change"),
        F.array_except("run.names", "previous.names").alias("added_columns"),
        F.array_except("previous.names", "run.names").alias("removed_columns"),
    )
