"""Jobs that detect semantic types in lake columns and label the columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprobe.operators import detectors as D
from lakeprobe.operators import labelling as L
from lakeprobe.operators import matching as M
from lakeprobe.operators.evaluation import columns_by_label as _columns_by_label
from lakeprobe.operators.evaluation import label_distribution as _label_distribution
from lakeprobe.operators.evaluation import label_precision_recall as _label_precision_recall
from lakeprobe.operators.evaluation import read_label_sets as _read_label_sets
from lakeprobe.operators.profiling import normalize_column_names
from lakeprobe.session import job_folder
from lakeprobe.sources.lake import COLUMN_KEY, lake_values, read_lake
from lakeprobe.sources.lexicons import Lexicons
from lakeprobe.sources.manifest import read_column_manifest as _read_manifest
from lakeprobe.sources.store import new_run_folder, write_table
from lakeprobe.sources.tables import read_table
from lakeprobe.functions.text import fold, tokens
from lakeprobe.sources.lexicons import (
    lexicon_expand_tokens as _expand,
    lexicon_from_gazetteer as _from_gazetteer,
    lexicon_from_neighborhoods as _from_neighborhoods,
    lexicon_from_word_lists as _from_word_lists,
)


def _detect(spark: SparkSession, folder: str, name: str) -> DataFrame:
    datasets, rows = read_lake(spark, folder)
    return L.detect(datasets, rows, D.detector(name), Lexicons.from_folder(spark, folder))


def detect_website(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like web addresses."""
    return _detect(spark, folder, "website")


def detect_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that name one of the five boroughs."""
    return _detect(spark, folder, "borough")


def detect_phone_number(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are ten-digit phone numbers."""
    return _detect(spark, folder, "phone_number")


def detect_building_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are building class codes with a description."""
    return _detect(spark, folder, "building_classification")


def detect_city(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are cities of the home state."""
    return _detect(spark, folder, "city")


def detect_school_level(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are school levels."""
    return _detect(spark, folder, "school_level")


def detect_school_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like school names."""
    return _detect(spark, folder, "school_name")


def detect_color(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column within one edit of a colour name or abbreviation."""
    return _detect(spark, folder, "color")


def detect_address(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like street addresses."""
    return _detect(spark, folder, "address")


def detect_street_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like street names."""
    return _detect(spark, folder, "street_name")


def detect_subject_in_school(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are school subjects by the loose token rule."""
    return _detect(spark, folder, "subject_in_school")


def detect_city_agency(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are city agency acronyms."""
    return _detect(spark, folder, "city_agency")


def detect_park_playground(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that name parks or playgrounds by the loose token rule."""
    return _detect(spark, folder, "park_playground")


def detect_zip_code(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are local five-digit ZIP codes."""
    return _detect(spark, folder, "zip_code")


def detect_lat_lon_cord(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are coordinate pairs or single coordinates."""
    return _detect(spark, folder, "lat_lon_cord")


def detect_business_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like business names."""
    return _detect(spark, folder, "business_name")


def detect_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that name a neighbourhood."""
    return _detect(spark, folder, "neighborhood")


def detect_car_make(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column within two edits of a car make."""
    return _detect(spark, folder, "car_make")


def detect_area_of_study(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are areas of study."""
    return _detect(spark, folder, "area_of_study")


def detect_college_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that name a college or university."""
    return _detect(spark, folder, "college_name")


def detect_vehicle_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column with a token within two edits of a body type."""
    return _detect(spark, folder, "vehicle_type")


def detect_location_type(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that describe a premises type."""
    return _detect(spark, folder, "location_type")


def detect_person_name(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that look like person names (three typos allowed)."""
    return _detect(spark, folder, "person_name")


def detect_latitude(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are latitudes."""
    return _detect(spark, folder, "latitude")


def detect_longitude(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that are longitudes."""
    return _detect(spark, folder, "longitude")


def _lake_and_lexicons(spark: SparkSession, folder: str):
    datasets, rows = read_lake(spark, folder)
    return datasets, rows, Lexicons.from_folder(spark, folder)


def tag_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every lake cell with all voting types whose detector accepts it."""
    return L.tag_cells(*_lake_and_lexicons(spark, folder))


def semantic_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched cells per lake column for each voting type, zeros included."""
    return L.semantic_type_counts(*_lake_and_lexicons(spark, folder))


def unmatched_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells per lake column that no voting detector accepts."""
    return L.unmatched_cell_counts(*_lake_and_lexicons(spark, folder))


def predict_column_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each lake column's label: the type matching most of its cells."""
    return L.predict_column_labels(*_lake_and_lexicons(spark, folder))


def compare_label_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each lake column's label under both presets of the detectors, and whether it changes."""
    return L.compare_label_rules(*_lake_and_lexicons(spark, folder))


def label_lake_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Label every lake column and write one JSON semantic report per (file, column).

    Reports go to a fresh run folder under the job folder, as JSON lines
    partitioned by file, one line per column keyed by file name and position.
    """
    wide = L.column_type_counts(*_lake_and_lexicons(spark, folder))
    run = new_run_folder(job_folder(spark, "label_lake_columns", folder))
    write_table(wide, f"{run}/counts")
    rows = L.semantic_reports(spark.read.parquet(f"{run}/counts"))
    documents = L.semantic_report_documents(rows).withColumn("file", F.col("dataset_name"))
    write_table(documents, f"{run}/reports", fmt="json", partition_by=["file"])
    return rows.select(*COLUMN_KEY, "rank", "semantic_type", "label", "matched")


def validate_column(spark: SparkSession, folder: str, detector: str = "detect_website") -> DataFrame:
    """One detector's counts per column beside the label the header suggests."""
    return L.validate_column(*read_lake(spark, folder), D.detector(detector), Lexicons.from_folder(spark, folder))


def matched_term_breakdown(spark: SparkSession, folder: str, terms: tuple[str, ...] = L.BOROUGH_TERMS) -> DataFrame:
    """Cells per term (a borough name or alias) in every lake column, with an 'other' bucket."""
    return L.matched_term_breakdown(*read_lake(spark, folder), terms)


def lake_rows_by_borough(spark: SparkSession, folder: str, aliases: dict[str, str] = L.BOROUGH_ALIASES) -> DataFrame:
    """Rows per borough of every lake file with a borough column, spellings and aliases brought together."""
    datasets, rows = read_lake(spark, folder)
    return L.rows_by_borough(datasets, rows, Lexicons.from_folder(spark, folder), aliases)


def inspect_matches(spark: SparkSession, folder: str, detector: str = "detect_website") -> DataFrame:
    """Distinct values of every lake column with whether a detector accepts them."""
    return L.inspect_matches(*read_lake(spark, folder), D.detector(detector), Lexicons.from_folder(spark, folder))


def read_column_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest parsed into (file, column) requests."""
    return _read_manifest(read_table(spark, folder, "column_manifest"))


def label_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """A label suggested by each manifest column's name alone."""
    requests = _read_manifest(read_table(spark, folder, "column_manifest")).where(~F.col("malformed"))
    return L.header_labels(requests, "column_name")


def label_manifest_columns(spark: SparkSession, folder: str, max_rows: int | None = None) -> DataFrame:
    """Label every manifest column, with one status row per entry.

    Status is 'malformed', 'missing_dataset', 'missing_column' or 'labelled';
    with ``max_rows`` set, columns of files with more rows get 'too_large'
    instead of being labelled (there is no gate by default).  Only the
    requested columns are scanned (a semi-join on the lake values), and a JSON
    semantic report is written per labelled (file, column).
    """
    datasets, rows, lex = _lake_and_lexicons(spark, folder)
    entries = _read_manifest(read_table(spark, folder, "column_manifest"))
    located = L.locate_requested_columns(datasets, rows, entries, max_rows)
    run = new_run_folder(job_folder(spark, "label_manifest_columns", folder))
    write_table(L.requested_type_counts(datasets, rows, located, lex), f"{run}/counts")
    counted = spark.read.parquet(f"{run}/counts")
    write_table(
        L.semantic_report_documents(L.semantic_reports(counted)).withColumn("file", F.col("dataset_name")),
        f"{run}/reports",
        fmt="json",
        partition_by=["file"],
    )
    return located.join(counted.select(*COLUMN_KEY, "label"), COLUMN_KEY, "left").select(
        "position",
        "dataset_name",
        "column_name",
        "status",
        F.when(F.col("status") == "labelled", F.col("label")).alias("label"),
    )


def read_label_sets(spark: SparkSession, folder: str) -> DataFrame:
    """One true label per hand-labelled lake column."""
    return _read_label_sets(read_table(spark, folder, "column_labels"))


def _predictions(spark: SparkSession, folder: str) -> DataFrame:
    return L.predict_column_labels(*_lake_and_lexicons(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Number of columns per true label and per predicted label."""
    return _label_distribution(read_label_sets(spark, folder), _predictions(spark, folder))


def columns_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Lake columns grouped by predicted label."""
    return _columns_by_label(_predictions(spark, folder))


def label_precision_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label precision and recall of predicted labels against hand labels; written as a table."""
    result = _label_precision_recall(read_label_sets(spark, folder), _predictions(spark, folder))
    target = new_run_folder(job_folder(spark, "label_precision_recall", folder)) + "/evaluation"
    write_table(result, target)
    return spark.read.parquet(target)


# ---- lexicons and matching ----------------------------------------------

def lexicon_from_gazetteer(spark: SparkSession, folder: str, state: str = "NY") -> DataFrame:
    """Folded city names of one state."""
    return _from_gazetteer(read_table(spark, folder, "gazetteer"), state)


def lexicon_from_word_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every word list as clean distinct terms."""
    return _from_word_lists(read_table(spark, folder, "word_lists"))


def lexicon_from_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased neighbourhood names."""
    return _from_neighborhoods(read_table(spark, folder, "neighborhoods"))


def lexicon_expand_tokens(spark: SparkSession, folder: str, list_name: str = "colors") -> DataFrame:
    """A word list with each word of a multi-word term added as a term."""
    return _expand(read_table(spark, folder, "word_lists"), list_name)


def _request_values(spark: SparkSession, folder: str, col: str) -> DataFrame:
    return (
        read_table(spark, folder, "service_requests")
        .where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
    )


def match_exact(spark: SparkSession, folder: str, state: str = "NY") -> DataFrame:
    """Request city values that are cities of the home state (semi and anti form in one)."""
    cities = _request_values(spark, folder, "city")
    lexicon = _from_gazetteer(read_table(spark, folder, "gazetteer"), state)
    hits = M.exact_pairs(cities.select("city"), fold("city"), lexicon).select("city").distinct().withColumn("hit", F.lit(True))
    return cities.join(hits, "city", "left").select("city", F.coalesce("hit", F.lit(False)).alias("matched"), "rows")


def match_token(spark: SparkSession, folder: str) -> DataFrame:
    """Request street names holding a street word as a token."""
    streets = _request_values(spark, folder, "street_name")
    words = Lexicons.from_folder(spark, folder).terms("street_words")
    hits = M.token_pairs(streets.select("street_name"), tokens(F.lower("street_name")), words).select("street_name").distinct()
    hits = hits.withColumn("hit", F.lit(True))
    return streets.join(hits, "street_name", "left").select("street_name", F.coalesce("hit", F.lit(False)).alias("matched"), "rows")


def match_substring(spark: SparkSession, folder: str) -> DataFrame:
    """Request addresses containing a neighbourhood name; the longest such name is reported."""
    addresses = _request_values(spark, folder, "incident_address")
    lexicon = _from_neighborhoods(read_table(spark, folder, "neighborhoods"))
    pairs = M.containing_pairs(addresses.select("incident_address"), F.lower("incident_address"), lexicon)
    best = pairs.groupBy("incident_address").agg(F.min_by("term", F.struct((-F.length("term")).alias("l"), F.col("term"))).alias("term"))
    return addresses.join(best, "incident_address", "left").select(
        "incident_address", F.col("term").isNotNull().alias("matched"), "term", "rows"
    )


def match_fuzzy(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Lake values within ``k`` edits of a given name: the nearest name and its distance."""
    datasets, rows = read_lake(spark, folder)
    probes = lake_values(datasets, rows).select(fold("value").alias("value")).distinct()
    names = Lexicons.from_folder(spark, folder).given_names
    pairs = M.edit_pairs(probes, "value", names, k)
    return pairs.groupBy(F.col("probe").alias("value")).agg(
        F.min_by("term", F.struct("distance", "term")).alias("term"), F.min("distance").cast("int").alias("distance")
    )


def match_phonetic(spark: SparkSession, folder: str) -> DataFrame:
    """Request street names with a token that sounds like a street word."""
    streets = _request_values(spark, folder, "street_name")
    words = Lexicons.from_folder(spark, folder).terms("street_words")
    hits = M.soundex_pairs(streets.select("street_name"), tokens("street_name"), words).select("street_name").distinct()
    hits = hits.withColumn("hit", F.lit(True))
    return streets.join(hits, "street_name", "left").select("street_name", F.coalesce("hit", F.lit(False)).alias("matched"), "rows")


def column_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every lake column's label with a model trained on the hand labels.

    Writes the held-out agreement of the model and of the rule-based labels to
    the job folder and returns the predictions with their confidence.
    """
    from lakeprobe.operators import classifier as C

    datasets, rows, lex = _lake_and_lexicons(spark, folder)
    run = new_run_folder(job_folder(spark, "column_type_classifier", folder))
    write_table(C.column_features(datasets, rows, lex), f"{run}/features")
    features = spark.read.parquet(f"{run}/features")
    model, labelled = C.train_column_classifier(features, read_table(spark, folder, "column_labels"))
    write_table(C.held_out_agreement(model, labelled), f"{run}/evaluation")
    write_table(C.classify_columns(model, features), f"{run}/predictions")
    return spark.read.parquet(f"{run}/predictions")


def label_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-labelled columns counted per (true label, predicted label) pair."""
    from lakeprobe.operators.evaluation import label_confusion as _confusion

    return _confusion(read_label_sets(spark, folder), _predictions(spark, folder))


def header_value_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per lake column, the label its header suggests beside the label its values get.

    Columns where the two disagree are the ones worth a look: a misleading
    header, or values the detectors do not recognise.
    """
    datasets, rows, lex = _lake_and_lexicons(spark, folder)
    predicted = L.predict_column_labels(datasets, rows, lex)
    safe = normalize_column_names(datasets)
    suggested = L.header_labels(safe, "safe_name").withColumnRenamed("column_name", "safe_name")
    header = safe.join(suggested, "safe_name").select(*COLUMN_KEY, F.col("label").alias("header_label"), F.col("score").alias("header_score"))
    return predicted.join(header, COLUMN_KEY).select(
        *COLUMN_KEY,
        "column_name",
        F.col("label").alias("value_label"),
        "header_label",
        "header_score",
        (F.col("label") == F.col("header_label")).alias("agree"),
    )
