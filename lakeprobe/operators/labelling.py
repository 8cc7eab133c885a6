"""Column labelling: detector counts per column and the winning label.

The detectors run once per distinct string of the whole lake
(``tag_strings``); their tags join back to the per-column value counts and
one aggregate yields all 23 counts of every column.  Ranking a column's
types is an array sort inside its row, so no window is needed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import REAL_CELL
from lakeprobe.functions.similarity import partial_ratio
from lakeprobe.functions.text import strip_ws
from lakeprobe.operators import detectors as D
from lakeprobe.operators.profiling import normalize_column_names, select_by_size
from lakeprobe.session import checkpointed, materialize
from lakeprobe.sources.lake import COLUMN_KEY, lake_catalogue, lake_cells, lake_values, weighted_cells
from lakeprobe.sources.lexicons import Lexicons

OTHER = "other"
HEADER_LABELS = D.VOTING_TYPES + (OTHER,)
# Share of all non-empty cells from which a value counts as hot; so at most a thousand values do.
HOT_SHARE = 0.001
# Terms of the borough breakdown: names and one-letter or two-letter aliases.
BOROUGH_TERMS = ("bronx", "brooklyn", "manhattan", "queens", "staten island", "b", "bx", "m", "q", "s")

# Short forms of the boroughs' names.
BOROUGH_ALIASES = {"bx": "BRONX", "b": "BROOKLYN", "m": "MANHATTAN", "q": "QUEENS", "s": "STATEN ISLAND"}


def _strings(values: DataFrame) -> DataFrame:
    return values.select("value").distinct()


def detector_flags(values: DataFrame, det: D.Detector, lex: Lexicons) -> DataFrame:
    """Values frame with a boolean ``accepted`` column for one detector."""
    if det.rule is None:
        return values.withColumn("accepted", det.accepts(F.col("value")))
    matched = D.matched_strings(materialize(_strings(values)), det, lex).select("value", F.lit(True).alias("hit"))
    return values.join(matched, "value", "left").withColumn("accepted", F.coalesce("hit", F.lit(False))).drop("hit")


def detect(datasets: DataFrame, rows: DataFrame, det: D.Detector, lex: Lexicons) -> DataFrame:
    """Matched and unmatched cells per lake column for one detector; empty cells are unmatched."""
    # A detector without a lexicon only looks at single cells, so unrepeated values need no grouping.
    flags = detector_flags((weighted_cells if det.rule is None else lake_values)(datasets, rows), det, lex)
    per = flags.groupBy(*COLUMN_KEY).agg(F.sum(F.when(F.col("accepted"), F.col("n")).otherwise(0)).alias("m"))
    return lake_catalogue(datasets, rows).join(per, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        F.coalesce("m", F.lit(0)).cast("bigint").alias("matched"),
        (F.col("row_count") - F.coalesce("m", F.lit(0))).cast("bigint").alias("unmatched"),
    )


def tagged_values(values: DataFrame, lex: Lexicons, detectors=D.VOTING) -> DataFrame:
    """Values frame with the voting tags of each value."""
    return values.join(D.tag_strings(_strings(values), lex, detectors), "value")


def type_count_columns(tagged: DataFrame, catalogue: DataFrame, types=D.VOTING_TYPES) -> DataFrame:
    """One wide row per lake column: a count per voting type plus ``matched_any``."""
    aggs = [
        F.sum(F.when(F.array_contains("tags", t), F.col("n")).otherwise(0)).alias(t) for t in types
    ] + [F.sum(F.when(F.size("tags") > 0, F.col("n")).otherwise(0)).alias("matched_any")]
    per = tagged.groupBy(*COLUMN_KEY).agg(*aggs)
    return catalogue.join(per, COLUMN_KEY, "left").select(
        *COLUMN_KEY,
        "column_name",
        "row_count",
        *[F.coalesce(t, F.lit(0)).cast("bigint").alias(t) for t in types],
        F.coalesce("matched_any", F.lit(0)).cast("bigint").alias("matched_any"),
    )


def ranked_types(wide: DataFrame) -> Column:
    """The voting types of a wide row sorted by count descending, then name."""
    pairs = F.array(*[F.struct((-F.col(t)).alias("neg"), F.lit(t).alias("semantic_type"), F.col(t).alias("matched")) for t in D.VOTING_TYPES])
    return F.array_sort(pairs)


def with_label(wide: DataFrame) -> DataFrame:
    """Add the ranked types, the winning label (or 'other') and its count to wide counts."""
    ranked = wide.withColumn("ranked", ranked_types(wide))
    top = F.get(F.col("ranked"), 0)
    return ranked.withColumn("label", F.when(top["matched"] > 0, top["semantic_type"]).otherwise(F.lit(OTHER))).withColumn(
        "label_matched", top["matched"]
    )


def column_type_counts(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Wide per-column counts with the ranked types and the winning label."""
    values = materialize(lake_values(datasets, rows))
    return with_label(type_count_columns(tagged_values(values, lex), lake_catalogue(datasets, rows)))


def locate_requested_columns(datasets: DataFrame, rows: DataFrame, entries: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Manifest entries with their lake column and a status.

    Status is 'malformed', 'missing_dataset' (no readable file of that name),
    'missing_column' (no safe name of the file equals the entry's column),
    'too_large' (only with ``max_rows``: the file has more rows) or
    'labelled'.  ``column_index`` is set for located columns.
    """
    readable = datasets.where(F.col("header").isNotNull()).select("dataset_name").distinct()
    safe = normalize_column_names(datasets).select("dataset_name", F.col("safe_name").alias("column_name"), "column_index")
    located = entries.join(readable.withColumn("has_file", F.lit(True)), "dataset_name", "left").join(
        safe, ["dataset_name", "column_name"], "left"
    )
    if max_rows is not None:
        small = select_by_size(datasets, rows, None, max_rows).select("dataset_name")
        large = readable.join(small, "dataset_name", "left_anti").withColumn("too_large", F.lit(True))
        located = located.join(large, "dataset_name", "left")
    else:
        located = located.withColumn("too_large", F.lit(None).cast("boolean"))
    status = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("has_file").isNull(), F.lit("missing_dataset"))
        .when(F.col("column_index").isNull(), F.lit("missing_column"))
        .when(F.col("too_large").isNotNull(), F.lit("too_large"))
        .otherwise(F.lit("labelled"))
    )
    return located.select("position", "dataset_name", "column_name", "column_index", status.alias("status"))


def requested_type_counts(datasets: DataFrame, rows: DataFrame, located: DataFrame, lex: Lexicons) -> DataFrame:
    """Wide counts and labels for the located columns only (a semi-join on the lake values)."""
    wanted = located.where(F.col("status") == "labelled").select(*COLUMN_KEY).distinct()
    values = lake_values(datasets, rows).join(wanted, COLUMN_KEY, "left_semi")
    catalogue = lake_catalogue(datasets, rows).join(wanted, COLUMN_KEY, "left_semi")
    return with_label(type_count_columns(tagged_values(values, lex), catalogue))


def semantic_type_counts_from(wide: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(t).alias("semantic_type"), F.col(t).alias("matched")) for t in D.VOTING_TYPES])
    return wide.select(*COLUMN_KEY, F.explode(pairs).alias("p")).select(*COLUMN_KEY, "p.semantic_type", "p.matched")


def semantic_type_counts(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Matched cells per column for each of the 23 voting types, zeros included."""
    return semantic_type_counts_from(column_type_counts(datasets, rows, lex))


def unmatched_cell_counts(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Cells (empty ones included) that no voting detector accepts."""
    wide = column_type_counts(datasets, rows, lex)
    return wide.select(*COLUMN_KEY, (F.col("row_count") - F.col("matched_any")).cast("bigint").alias("unmatched"))


def predict_column_labels(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """The type matching most cells of each column, or 'other' when none matches."""
    wide = column_type_counts(datasets, rows, lex)
    return wide.select(*COLUMN_KEY, "column_name", "label", F.col("label_matched").cast("bigint").alias("matched"))


def _winner(columns: dict[str, str]) -> Column:
    """(matched, label) of the type with most cells, given the count column of each type; ties to the smaller name."""
    top = F.array_min(F.array(*[F.struct((-F.col(c)).alias("less"), F.lit(t).alias("label")) for t, c in columns.items()]))
    return F.struct((-top["less"]).alias("matched"), F.when(top["less"] < 0, top["label"]).otherwise(OTHER).alias("label"))


def compare_label_rules(datasets: DataFrame, rows: DataFrame, lex: Lexicons, detectors=D.VOTING, others=D.VOTING_BY_EDITS) -> DataFrame:
    """Every lake column's label under two sets of detectors, and whether it changes.

    Either set may hold detectors of the caller's own.  Detectors that both sets share are evaluated once.
    """
    shared = {d.name for d in others if d in detectors}
    renamed = [replace(d, name=f"other_{d.name}") for d in others if d.name not in shared]
    both = (*detectors, *renamed)
    values = materialize(lake_values(datasets, rows))
    wide = type_count_columns(tagged_values(values, lex, both), lake_catalogue(datasets, rows), [d.name for d in both])
    one = _winner({d.name: d.name for d in detectors})
    two = _winner({d.name: d.name if d.name in shared else f"other_{d.name}" for d in others})
    return wide.select(*COLUMN_KEY, one.alias("one"), two.alias("two")).select(
        *COLUMN_KEY,
        "one.label",
        "one.matched",
        F.col("two.label").alias("other_label"),
        F.col("two.matched").alias("other_matched"),
        (F.col("one.label") != F.col("two.label")).alias("changed"),
    )


def semantic_reports(wide: DataFrame) -> DataFrame:
    """Rows of the semantic report: ranks 1-23 by count, then 'other' with the unmatched count."""
    ranked = F.transform(
        F.col("ranked"),
        lambda p, i: F.struct((i + 1).alias("rank"), p["semantic_type"].alias("semantic_type"), p["matched"].alias("matched")),
    )
    other = F.struct(
        F.lit(len(D.VOTING_TYPES) + 1).alias("rank"),
        F.lit(OTHER).alias("semantic_type"),
        (F.col("row_count") - F.col("matched_any")).alias("matched"),
    )
    return wide.select(*COLUMN_KEY, "column_name", "label", F.explode(F.concat(ranked, F.array(other))).alias("r")).select(
        *COLUMN_KEY,
        "column_name",
        F.col("r.rank").cast("int").alias("rank"),
        "r.semantic_type",
        "label",
        F.col("r.matched").cast("bigint").alias("matched"),
    )


def semantic_report_documents(report_rows: DataFrame) -> DataFrame:
    """One nested report per (file, column): its types in rank order with the label."""
    return report_rows.groupBy(*COLUMN_KEY, "column_name", "label").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "semantic_type", "label", "matched"))),
            lambda s: F.struct(s["semantic_type"].alias("semantic_type"), s["label"].alias("label"), s["matched"].alias("count")),
        ).alias("semantic_types")
    )


def hot_values(values: DataFrame, share: float = HOT_SHARE) -> DataFrame:
    """The values that fill at least ``share`` of all non-empty cells of the lake, at most 1 / share of them."""
    per_value = values.groupBy("value").agg(F.sum("n").alias("cells"))
    total = values.agg(F.sum("n")).first()[0] or 0
    return per_value.where(F.col("cells") >= max(1, share * total)).select("value")


def tag_cells(datasets: DataFrame, rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Every cell with the sorted voting types that accept it (empty list for none).

    Cells find the tags of their value by a join.  A value can fill a large part of the lake, and all its cells would meet in one task; so the tags
    of such values are broadcast, and only the cells of other values are shuffled.
    """
    values = materialize(lake_values(datasets, rows))
    tags = checkpointed(D.tag_strings(_strings(values), lex))
    hot = F.broadcast(tags.join(F.broadcast(hot_values(values)), "value").select("value", F.col("tags").alias("hot_tags")))
    key, no_tags = ["dataset_name", "row_no", "column_index"], F.array().cast("array<string>")
    cells = lake_cells(datasets, rows).join(hot, "value", "left")
    spread = F.col("value").isNull() | F.col("hot_tags").isNotNull()
    at_once = cells.where(spread).select(*key, F.coalesce("hot_tags", no_tags).alias("tags"))
    shuffled = cells.where(~spread).drop("hot_tags").join(tags, "value", "left").select(*key, F.coalesce("tags", no_tags).alias("tags"))
    return at_once.unionByName(shuffled)


def matched_term_breakdown(datasets: DataFrame, rows: DataFrame, terms=BOROUGH_TERMS) -> DataFrame:
    """Cells per matched borough name or alias per column, with an 'other' bucket."""
    values = lake_values(datasets, rows)
    folded = F.lower(strip_ws(F.col("value")))
    per_term = values.select(*COLUMN_KEY, F.when(folded.isin(*terms), folded).otherwise(F.lit(OTHER)).alias("term"), "n")
    catalogue = lake_catalogue(datasets, rows)
    non_empty = values.groupBy(*COLUMN_KEY).agg(F.sum("n").alias("ne"))
    empties = catalogue.join(non_empty, COLUMN_KEY, "left").select(
        *COLUMN_KEY, F.lit(OTHER).alias("term"), (F.col("row_count") - F.coalesce("ne", F.lit(0))).alias("n")
    )
    return (
        per_term.unionByName(empties)
        .groupBy(*COLUMN_KEY, "term")
        .agg(F.sum("n").cast("bigint").alias("cells"))
        .where(F.col("cells") > 0)
    )


def rows_by_borough(datasets: DataFrame, rows: DataFrame, lex: Lexicons, aliases: dict[str, str] = BOROUGH_ALIASES) -> DataFrame:
    """Rows per borough of every lake file with a borough column, whatever spelling or alias the file uses.

    A file's borough column is the one labelled so with the most matched cells, ties to the first.  ``aliases`` maps further texts to a
    borough's name; outer white space and case never matter.  Rows without a known borough are counted under NULL.
    """
    names = {text.strip().lower(): borough.upper() for text, borough in aliases.items()} | {b: b.upper() for b in D.BOROUGHS}
    values = materialize(lake_values(datasets, rows))
    labelled = with_label(type_count_columns(tagged_values(values, lex), lake_catalogue(datasets, rows)))
    labelled = checkpointed(labelled.select(*COLUMN_KEY, "row_count", "label", "label_matched"))
    best = F.max_by(F.struct("column_index", "row_count"), F.struct("label_matched", -F.col("column_index")))
    chosen = checkpointed(labelled.where("label = 'borough'").groupBy("dataset_name").agg(best.alias("c")).select("dataset_name", "c.*"))
    lookup = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    counted = values.join(chosen, COLUMN_KEY).select(*COLUMN_KEY, lookup[F.lower(strip_ws(F.col("value")))].alias("borough"), "n")
    # Empty cells have no value; they are what is left of the file's rows.
    empty = chosen.join(counted.groupBy("dataset_name").agg(F.sum("n").alias("filled")), "dataset_name", "left").select(
        *COLUMN_KEY, F.lit(None).cast("string").alias("borough"), (F.col("row_count") - F.coalesce("filled", F.lit(0))).alias("n")
    )
    found = counted.unionByName(empty).groupBy("dataset_name", "borough", "column_index").agg(F.sum("n").cast("bigint").alias("rows"))
    return found.where(F.col("rows") > 0)


def inspect_matches(datasets: DataFrame, rows: DataFrame, det: D.Detector, lex: Lexicons) -> DataFrame:
    """Every distinct non-empty value per column with whether the detector accepts it."""
    flags = detector_flags(lake_values(datasets, rows), det, lex)
    return flags.select(*COLUMN_KEY, "value", F.col("accepted").alias("accepted"), F.col("n").cast("bigint").alias("occurrences"))


def header_key(name: Column) -> Column:
    """Header words used for labelling: split on '_', numeric pieces dropped, joined, lower-cased."""
    pieces = F.split(strip_ws(name), "_", -1)
    kept = F.filter(pieces, lambda p: ~p.rlike(REAL_CELL))
    return F.lower(F.array_join(kept, ""))


def header_labels(names: DataFrame, name_col: str = "column_name") -> DataFrame:
    """(name, label, score): the label whose name best matches the header key.

    Every distinct name is scored against the 24 labels (generated in the row,
    not joined) and the best score wins, ties to the greatest label.
    """
    keyed = names.select(F.col(name_col).alias("column_name")).distinct().withColumn("key", header_key(F.col("column_name")))
    labels = F.array(*[F.lit(label) for label in HEADER_LABELS])
    scored = F.transform(labels, lambda lab: F.struct(F.coalesce(partial_ratio(F.col("key"), lab), F.lit(0.0)).alias("score"), lab.alias("label")))
    best = F.array_max(scored)
    return keyed.select(
        "column_name",
        F.when(F.length("key") == 0, F.lit(OTHER)).otherwise(best["label"]).alias("label"),
        F.when(F.length("key") == 0, F.lit(0.0)).otherwise(best["score"]).cast("double").alias("score"),
    )


def validate_column(datasets: DataFrame, rows: DataFrame, det: D.Detector, lex: Lexicons) -> DataFrame:
    """One detector's counts per column beside the label its safe header name suggests."""
    counts = detect(datasets, rows, det, lex)
    safe = normalize_column_names(datasets)
    suggested = header_labels(safe, "safe_name").withColumnRenamed("column_name", "safe_name")
    named = safe.join(suggested, "safe_name", "left").select(*COLUMN_KEY, F.col("label").alias("header_label"))
    return counts.join(named, COLUMN_KEY, "left").select(*COLUMN_KEY, "matched", "unmatched", "header_label")
