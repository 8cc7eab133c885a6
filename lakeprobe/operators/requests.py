"""Cleaning and analysis of exported service-request records.

Column names are parameters with defaults for the standard export, so the
same operators apply to any table of opened and closed tickets.  Everything
is a projection, a filter or a grouped aggregate; per-group top-k uses a
ranking window that Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import REAL_CELL
from lakeprobe.functions.text import DECIMAL_PATTERN, col_of, strip_ws
from lakeprobe.operators.graph import connected_components
from lakeprobe.session import checkpointed

PLACEHOLDER_BOROUGH = "Unspecified"
SEASONS = (("winter", (12, 1, 2)), ("spring", (3, 4, 5)), ("summer", (6, 7, 8)), ("fall", (9, 10, 11)))
ZIP_RANGE = (10000, 19999)


def clean_zip(c: Column | str, lo: int = ZIP_RANGE[0], hi: int = ZIP_RANGE[1]) -> Column:
    """Five-digit ZIP in [lo, hi] from raw text, else NULL.

    The trimmed text is read as a decimal number and truncated toward zero;
    when that fails, the text before the first '-' is read the same way.
    """

    def truncated(text: Column) -> Column:
        t = strip_ws(text)
        sign = F.regexp_extract(t, "^([+-]?)", 1)
        digits = F.regexp_extract(t, "^[+-]?([0-9]*)", 1)
        whole = F.when(digits == "", F.lit("0")).otherwise(digits).try_cast("decimal(38,0)")
        return F.when(t.rlike(DECIMAL_PATTERN), F.when(sign == "-", -whole).otherwise(whole))

    c = col_of(c)
    number = F.coalesce(truncated(c), truncated(F.substring_index(c, "-", 1)))
    return F.when(number.between(lo, hi), number.cast("bigint").cast("string"))


def nullify(c: Column | str, placeholder: str = PLACEHOLDER_BOROUGH) -> Column:
    """NULL when the text equals the placeholder exactly."""
    c = col_of(c)
    return F.when(c != F.lit(placeholder), c)


def request_day(c: Column | str) -> Column:
    """The date before the first space, read strictly as MM/dd/yyyy."""
    head = F.substring_index(col_of(c), " ", 1)
    return F.when(
        head.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.to_date(F.try_to_timestamp(head, F.lit("MM/dd/yyyy")))
    )


def opening_month(c: Column | str) -> Column:
    """The text before the first '/' read as an integer, else NULL."""
    head = strip_ws(F.substring_index(col_of(c), "/", 1))
    return F.when(head.rlike("^[+-]?[0-9]{1,9}$"), head.try_cast("int"))


def season_of(month: Column | str) -> Column:
    m = col_of(month)
    expr = None
    for name, months in SEASONS:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def coordinate(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a number, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(REAL_CELL), t.try_cast("double"))


def decimal_coordinate(c: Column | str) -> Column:
    """Trimmed text read as a double when it is a plain decimal number."""
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def clean_zip_codes(requests: DataFrame, zip_col: str = "incident_zip") -> DataFrame:
    """Each distinct raw ZIP with its clean five-digit form."""
    return requests.where(F.col(zip_col).isNotNull()).select(zip_col).distinct().select(
        zip_col, clean_zip(zip_col).alias("zip")
    )


def nullify_placeholders(requests: DataFrame, col: str = "borough") -> DataFrame:
    """Rows per raw borough beside its cleaned form."""
    return requests.groupBy(col).agg(F.count(F.lit(1)).alias("rows")).select(
        col, nullify(col).alias(f"clean_{col}"), "rows"
    )


def with_request_days(requests: DataFrame, created: str = "created_date", closed: str = "closed_date") -> DataFrame:
    return requests.withColumn("created_day", request_day(created)).withColumn("closed_day", request_day(closed))


def parse_request_dates(requests: DataFrame) -> DataFrame:
    return with_request_days(requests).select("unique_key", "exported_at", "created_day", "closed_day")


def derive_month_season(requests: DataFrame, created: str = "created_date") -> DataFrame:
    """Rows per opening month and season."""
    return (
        requests.select(opening_month(created).alias("created_month"))
        .groupBy("created_month")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("created_month", season_of("created_month").alias("season"), "rows")
    )


def _complete(requests: DataFrame) -> Column:
    return (
        nullify("borough").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & opening_month("created_date").isNotNull()
        & F.col("closed_date").isNotNull()
    )


def drop_incomplete_requests(requests: DataFrame) -> DataFrame:
    """Rows with a borough, coordinates, an opening month and a closing date."""
    return requests.where(_complete(requests))


def filter_valid_intervals(requests: DataFrame) -> DataFrame:
    """Rows closed on or after the day they were opened."""
    return (
        with_request_days(requests)
        .where(F.col("created_day").isNotNull() & F.col("closed_day").isNotNull() & (F.col("closed_day") >= F.col("created_day")))
        .select("unique_key", "exported_at", "created_day", "closed_day")
    )


def resolution_days(requests: DataFrame) -> DataFrame:
    """Whole days from opening to closing, negative values kept."""
    return (
        with_request_days(requests)
        .where(F.col("created_day").isNotNull() & F.col("closed_day").isNotNull())
        .select("unique_key", "exported_at", F.datediff("closed_day", "created_day").cast("int").alias("days"))
    )


def clean_service_requests(requests: DataFrame) -> DataFrame:
    """The typed table the request analytics read; exact repeats are kept."""
    month = opening_month("created_date")
    created = request_day("created_date")
    closed = request_day("closed_date")
    return drop_incomplete_requests(requests).select(
        "unique_key",
        "exported_at",
        "complaint_type",
        "agency",
        nullify("borough").alias("borough"),
        clean_zip("incident_zip").alias("zip"),
        coordinate("latitude").alias("lat"),
        coordinate("longitude").alias("lon"),
        created.alias("created_day"),
        closed.alias("closed_day"),
        month.alias("created_month"),
        season_of(month).alias("season"),
        F.datediff(closed, created).cast("int").alias("days"),
    )


def top_categories(clean: DataFrame, by: list[str], k: int = 5, category: str = "complaint_type") -> DataFrame:
    """The ``k`` most frequent categories per group, ties by category ascending."""
    counts = clean.groupBy(*by, category).agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy(*by).orderBy(F.col("requests").desc(), F.col(category).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, F.col("rank").cast("int"), category, F.col("requests").cast("bigint"))
    )


def top_categories_by_area(clean: DataFrame, k: int = 5) -> DataFrame:
    return top_categories(clean, ["borough"], k)


def seasonal_top_categories(clean: DataFrame, k: int = 5) -> DataFrame:
    """Top complaint types per borough and season; the borough applies to every month."""
    return top_categories(clean.where(F.col("season").isNotNull()), ["borough", "season"], k)


def resolution_by(clean: DataFrame, key: str, keep_negative: bool = False) -> DataFrame:
    """Mean days to close and request count per ``key`` over validly closed rows."""
    counted = clean.where(F.col("days").isNotNull())
    if not keep_negative:
        counted = counted.where(F.col("days") >= 0)
    return counted.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"), F.avg("days").alias("mean_days")
    )


def resolution_quantiles(clean: DataFrame, key: str = "borough", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of days to close per ``key``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so the
    rank error is at most rows / accuracy and no group is sorted in one task.
    """
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (
        clean.where(F.col("days").isNotNull() & (F.col("days") >= 0))
        .groupBy(key)
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"), q.alias("q"))
        .select(key, "requests", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


DIMENSIONS = ("agency", "complaint_type", "city", "status", "borough")


def dimension_value_counts(requests: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Rows per value of each main dimension; NULL is a value of its own."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])
    return (
        requests.select(F.explode(pairs).alias("p"))
        .groupBy("p.dimension", "p.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _mappable(requests: DataFrame) -> DataFrame:
    return requests.withColumn("lon", decimal_coordinate("longitude")).withColumn("lat", decimal_coordinate("latitude")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )


def geo_points(requests: DataFrame) -> DataFrame:
    """Every row with numeric coordinates as a point with WKT text."""
    return _mappable(requests).select(
        "complaint_type",
        "lon",
        "lat",
        F.concat(F.lit("POINT ("), strip_ws("longitude"), F.lit(" "), strip_ws("latitude"), F.lit(")")).alias("wkt"),
    )


def request_points_by_area(requests: DataFrame) -> DataFrame:
    """Mappable rows per raw borough and complaint type."""
    return _mappable(requests).groupBy("borough", "complaint_type").agg(F.count(F.lit(1)).cast("bigint").alias("points"))


def _dense_cells(requests: DataFrame, cell_degrees: float, min_points: int, category: str) -> DataFrame:
    pts = _mappable(requests).where(~((F.col("lat") == 0) & (F.col("lon") == 0)))
    return (
        pts.withColumn("gx", F.floor(F.col("lon") / cell_degrees).cast("bigint"))
        .withColumn("gy", F.floor(F.col("lat") / cell_degrees).cast("bigint"))
        .groupBy(category, "gx", "gy")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("points"),
            F.sum("lat").alias("sum_lat"),
            F.sum("lon").alias("sum_lon"),
            F.min("lat").alias("min_lat"),
            F.max("lat").alias("max_lat"),
            F.min("lon").alias("min_lon"),
            F.max("lon").alias("max_lon"),
        )
        .where(F.col("points") >= min_points)
        .withColumn("label", F.struct("gx", "gy"))
    )


def location_clusters(
    requests: DataFrame,
    cell_degrees: float = 0.01,
    min_points: int = 5,
    category: str = "complaint_type",
) -> DataFrame:
    """Spatial hot spots per category: connected regions of dense grid cells.

    Points snap to a grid of ``cell_degrees``; a cell with at least
    ``min_points`` requests of one category is dense.  Dense cells that touch
    (the 8 neighbours) form one cluster, however far it reaches.  Clusters report their
    cells, points, centroid and bounding box, ranked by points within the
    category.  Points at (0, 0) are treated as missing coordinates.
    """
    cells = checkpointed(_dense_cells(requests, cell_degrees, min_points, category).withColumn("node", F.struct(category, "gx", "gy")))
    # half of the eight neighbours is enough, as every touching pair is then met once
    ahead = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))])
    beside = cells.select(F.col("node").alias("a"), F.explode(ahead).alias("o")).select(
        "a", F.struct(F.col(f"a.{category}"), (F.col("a.gx") + F.col("o.dx")).alias("gx"), (F.col("a.gy") + F.col("o.dy")).alias("gy")).alias("node")
    )
    regions = connected_components(beside.join(cells.select("node"), "node").select("a", F.col("node").alias("b")))
    first = F.coalesce("component", "node")
    cells = cells.join(regions, "node", "left").withColumn("label", F.struct(first["gx"].alias("gx"), first["gy"].alias("gy")))
    clusters = cells.groupBy(category, "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("cells"),
        F.sum("points").cast("bigint").alias("points"),
        (F.sum("sum_lat") / F.sum("points")).alias("center_lat"),
        (F.sum("sum_lon") / F.sum("points")).alias("center_lon"),
        F.min("min_lat").alias("min_lat"),
        F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"),
        F.max("max_lon").alias("max_lon"),
    )
    w = Window.partitionBy(category).orderBy(F.col("points").desc(), "label")
    return clusters.withColumn("cluster_rank", F.row_number().over(w).cast("int")).select(
        category,
        "cluster_rank",
        F.concat_ws(":", F.col("label.gx").cast("string"), F.col("label.gy").cast("string")).alias("cluster_id"),
        "cells",
        "points",
        "center_lat",
        "center_lon",
        "min_lat",
        "max_lat",
        "min_lon",
        "max_lon",
    )


def fill_nulls(requests: DataFrame, marker: str = "null") -> DataFrame:
    """Replace NULL in every string column by ``marker``."""
    string_cols = [f.name for f in requests.schema.fields if f.dataType.simpleString() == "string"]
    return requests.na.fill(marker, subset=string_cols)


UPSERT_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "borough",
    "status",
    "incident_zip",
    "latitude",
    "longitude",
    "exported_at",
)


def latest_versions(exports: DataFrame, key: str = "unique_key", version: str = "exported_at", columns=UPSERT_COLUMNS) -> DataFrame:
    """One row per key: the row with the greatest version; exact repeats collapse.

    Rows of the same version are ordered by their other columns.  ``max`` over a struct
    is a partial aggregate, so a key exported many times costs one row per task
    before the shuffle.
    """
    row = F.struct(version, *[c for c in columns if c not in (key, version)])
    return (
        exports.groupBy(key)
        .agg(F.max(row).alias("latest"))
        .select(key, "latest.*")
        .select(*columns)
    )


def open_by_month(requests: DataFrame, by: str = "agency") -> DataFrame:
    """Requests opened, closed and still open at the month's end, per group and month with a change.

    Needs one row per request.  Left out are requests without an opening day, and those whose closing date cannot be
    read or precedes the opening; without a closing date a request stays open.
    """
    valid = with_request_days(requests).where(
        F.col("created_day").isNotNull() & (F.col("closed_date").isNull() | (F.col("closed_day") >= F.col("created_day")))
    )
    changes = F.array(
        F.struct(F.col("created_day").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.col("closed_day").alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    months = (
        valid.select(by, F.explode(changes).alias("c"))
        .where(F.col("c.day").isNotNull())
        .groupBy(by, F.trunc("c.day", "month").alias("month"))
        .agg(F.sum("c.opened").alias("opened"), F.sum("c.closed").alias("closed"))
    )
    so_far = Window.partitionBy(by).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn("still_open", F.sum(F.col("opened") - F.col("closed")).over(so_far))


#: Areas compared with a place at once, and the number of such blocks up to which they are broadcast.
AREA_BLOCK, BROADCAST_BLOCKS = 10_000, 100


def _on_sphere(lat: str, lon: str) -> list[Column]:
    """The point of the unit sphere at a latitude and longitude, as x, y and z."""
    up, along = F.radians(lat), F.radians(lon)
    return [(F.cos(up) * F.cos(along)).alias("x"), (F.cos(up) * F.sin(along)).alias("y"), F.sin(up).alias("z")]


def nearest_areas(places: DataFrame, areas: DataFrame) -> DataFrame:
    """(lat, lon, feature_id): the area whose centre is nearest to each distinct place, ties to the smaller id.

    The chord between two points of the sphere orders them as the great circle does.  Areas are compared block by block,
    so no row holds more than about AREA_BLOCK of them; a few blocks are broadcast, many are joined by block.
    """
    blocks = areas.count() // AREA_BLOCK + 1
    centres = (
        areas.where(F.col("center_lat").isNotNull() & F.col("center_lon").isNotNull())
        .select(F.pmod(F.xxhash64("feature_id"), F.lit(blocks)).cast("int").alias("block"), F.struct("feature_id", *_on_sphere("center_lat", "center_lon")).alias("centre"))
        .groupBy("block")
        .agg(F.collect_list("centre").alias("centres"))
    )
    if blocks <= BROADCAST_BLOCKS:
        centres = F.broadcast(centres)
    asked = places.select("lat", "lon").distinct().select("lat", "lon", *_on_sphere("lat", "lon"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))

    def gap(c: Column) -> Column:
        chord = sum(((c[axis] - F.col(axis)) * (c[axis] - F.col(axis)) for axis in "xyz"), F.lit(0.0))
        return F.struct(chord.alias("chord"), c["feature_id"].alias("feature_id"))

    best = asked.join(centres, "block").select("lat", "lon", F.array_min(F.transform("centres", gap)).alias("best"))
    return best.groupBy("lat", "lon").agg(F.min("best").alias("best")).select("lat", "lon", "best.feature_id")


def requests_by_nearest_area(requests: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: its requests, their mean days to close and their most frequent complaint type.

    Needs one row per request.  A request counts with plain decimal coordinates on the globe other than (0, 0).  Requests
    are summed per place before they meet an area, so a busy address is one row.
    """
    days = F.datediff("closed_day", "created_day")
    valid_days = F.when(days >= 0, days)
    by_place = checkpointed(
        with_request_days(_mappable(requests))
        .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180) & ~((F.col("lat") == 0) & (F.col("lon") == 0)))
        .groupBy("lat", "lon", "complaint_type")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(valid_days).alias("days"), F.count(valid_days).alias("closed"))
    )
    by_type = (
        by_place.join(nearest_areas(by_place, areas), ["lat", "lon"])
        .groupBy("feature_id", "complaint_type")
        .agg(F.sum("n").alias("n"), F.sum("days").alias("days"), F.sum("closed").alias("closed"))
    )
    named = F.when(F.col("complaint_type").isNotNull(), F.struct((-F.col("n")).alias("less"), "complaint_type"))
    by_area = by_type.groupBy("feature_id").agg(
        F.sum("n").alias("requests"), (F.sum("days") / F.sum("closed")).alias("mean_days"), F.min(named)["complaint_type"].alias("top_complaint")
    )
    return areas.select("feature_id", "neighborhood", "borough").join(by_area, "feature_id", "left").select(
        "feature_id", "neighborhood", "borough", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"), "mean_days", "top_complaint"
    )
