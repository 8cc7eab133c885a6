"""Semantic detectors: does a cell hold a website, a borough, a phone number...?

A detector is a declaration: a native predicate, a lexicon rule, or both
(either part accepting is enough).  A lexicon rule says how to turn a value
into probe keys, which lexicon to meet, under which guard, and how probes
meet terms: equal to a term, a substring of a term, within k edits of a
term, or containing a term.  All detectors of one shape are evaluated
together in a single join, so tagging runs one exact-key join, one
edit-distance join on pieces of terms and one q-gram join however many detectors
there are.  Every rule runs once per distinct string of the lake.

Twenty-three detectors vote on a column's label; ``latitude`` and
``longitude`` stand alone.  NULL never matches.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.functions.celltypes import REAL_CELL
from lakeprobe.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, delete_chars, fold, scrub, strip_ws, tokens
from lakeprobe.operators import matching as M
from lakeprobe.session import materialize
from lakeprobe.sources.lexicons import Lexicons

# Pieces of a web address, compared case-sensitively after splitting on '.' and '/'.
WEB_PIECES = ("com", "edu", "gov", "http", "https", "info", "net", "org", "www")
# The five boroughs, lower case.
BOROUGHS = ("bronx", "brooklyn", "manhattan", "queens", "staten island")
# School levels, folded.
SCHOOL_LEVELS = ("elementary", "high school", "high school transfer", "k-2", "k-3", "k-8", "middle", "yabc")
# Fragments of school names, after deleting spaces, '/' and '.'.
SCHOOL_NAME_PARTS = ("academy", "high", "hs", "ms", "ps", "school")
# Words that describe a premises type.
PREMISES_WORDS = ("bar", "bus", "club", "diner", "grocery", "hospital", "house", "market", "residence", "store", "street", "subway")
# Leading words of business names.
BUSINESS_FIRST_WORDS = ("the", "le", "la")
# Local ZIP range.
ZIP_LOW, ZIP_HIGH = 10000, 19999


EXACT = "exact"
WITHIN_TERM = "within_term"
EDITS = "edits"
CONTAINS = "contains"


@dataclass(frozen=True)
class LexiconRule:
    """How a value meets a lexicon."""

    kind: str
    # Raw value -> array of probe strings.
    probes: Callable[[Column], Column]
    # Lexicons -> DataFrame(term), already in the probes' normal form.
    terms: Callable[[Lexicons], DataFrame]
    # Condition on the raw value for the lexicon part to apply.
    guard: Callable[[Column], Column] | None = None
    # Edit bound for EDITS.
    k: int = 0


@dataclass(frozen=True)
class Detector:
    name: str
    votes: bool
    # Native predicate over the raw string.
    accepts: Callable[[Column], Column] | None = None
    # Lexicon part; a value is accepted when either part accepts it.
    rule: LexiconRule | None = None


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


# ---- native rules -------------------------------------------------------

def website(v: Column) -> Column:
    return _false_if_null(F.arrays_overlap(F.split(v, "[./]", -1), F.array(*[F.lit(w) for w in WEB_PIECES])))


def borough(v: Column) -> Column:
    return _false_if_null(F.lower(v).isin(*BOROUGHS))


def phone_number(v: Column) -> Column:
    return _false_if_null(delete_chars(strip_ws(v), "-.").rlike("^[0-9]{10}$"))


def school_level(v: Column) -> Column:
    return _false_if_null(fold(v).isin(*SCHOOL_LEVELS))


def school_name(v: Column) -> Column:
    s = F.lower(delete_chars(strip_ws(v), " /."))
    return _false_if_null(s.rlike("|".join(SCHOOL_NAME_PARTS)))


def address(v: Column) -> Column:
    s = delete_chars(fold(v), " ,")
    return _false_if_null(~s.rlike(INTEGER_PATTERN) & s.rlike("^[0-9][\\p{L}\\p{Nd}_]"))


def zip_code(v: Column) -> Column:
    t = strip_ws(v)
    head = t.substr(1, 5).try_cast("int")
    return _false_if_null(t.rlike("^[0-9]{5}(-[0-9]{4})?$") & head.between(ZIP_LOW, ZIP_HIGH))


def _decimal(t: Column) -> Column:
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def _number(t: Column) -> Column:
    return F.when(t.rlike(REAL_CELL), t.try_cast("double"))


def lat_lon_cord(v: Column) -> Column:
    """A pair of coordinates or a single one; unlike plain latitudes, they may have an exponent."""
    parts = F.split(delete_chars(v, "()"), ",", -1)
    first = _number(strip_ws(F.get(parts, 0)))
    second = _number(strip_ws(F.get(parts, 1)))
    pair = (F.size(parts) >= 2) & first.isNotNull() & second.isNotNull() & (first.between(-90, 90) | second.between(-180, 180))
    single = (F.size(parts) == 1) & first.between(-180, 180)
    return _false_if_null(pair | single)


def college_name(v: Column) -> Column:
    s = delete_chars(F.translate(fold(v), ",", " "), "&")
    return _false_if_null(s.contains("university") | (s.contains("college") & ~s.contains("school")))


def location_type(v: Column) -> Column:
    s = delete_chars(scrub(F.lower(v)), ".-")
    return _false_if_null(s.rlike("|".join(PREMISES_WORDS)))


def _coordinate(v: Column, bound: float) -> Column:
    t = strip_ws(v)
    return _false_if_null(~t.rlike("\\p{L}") & _decimal(t).between(-bound, bound))


def latitude(v: Column) -> Column:
    return _coordinate(v, 90)


def longitude(v: Column) -> Column:
    return _coordinate(v, 180)


def _business_text(v: Column) -> Column:
    return delete_chars(fold(v), ".")


def business_name_shape(v: Column) -> Column:
    """The lexicon-free part of the business-name rule."""
    s = _business_text(v)
    toks = tokens(s)
    inner = F.slice(toks, 2, F.greatest(F.size(toks) - 2, F.lit(0)))
    return _false_if_null(
        F.get(toks, 0).isin(*BUSINESS_FIRST_WORDS)
        | s.rlike("[\\p{L}\\p{Nd}] *and *[\\p{L}\\p{Nd}]")
        | F.array_contains(inner, "by")
        | s.contains("'s")
        | s.contains("burger")
    )


# ---- lexicon rules ------------------------------------------------------

def _one(c: Column) -> Column:
    return F.array(c)


def _building_key(v: Column) -> Column:
    return F.upper(F.substring_index(strip_ws(v), "-", 1))


def _car_probe(v: Column) -> Column:
    return F.translate(delete_chars(fold(v), "`"), ".", " ")


def _person_text(v: Column) -> Column:
    return strip_ws(delete_chars(scrub(F.lower(v)), "-"))


def _not_placeholder(v: Column) -> Column:
    return ~v.isin("-", "null")


def person_initial(v: Column) -> Column:
    """The native part of the person-name rule: a one-character first part."""
    return _false_if_null(_not_placeholder(v) & (F.length(F.get(F.split(_person_text(v), ",", -1), 0)) == 1))


def _neighborhood_text(v: Column) -> Column:
    return F.substring_index(F.translate(delete_chars(fold(v), "."), ",", " "), "-", 1)


def _terms(list_name: str):
    return lambda lex: lex.terms(list_name)


# Registry in label order of the vote, then the two stand-alone detectors.
DETECTORS: tuple[Detector, ...] = (
    Detector("website", True, accepts=website),
    Detector("borough", True, accepts=borough),
    Detector("phone_number", True, accepts=phone_number),
    Detector(
        "building_classification",
        True,
        rule=LexiconRule(
            EXACT,
            lambda v: _one(_building_key(v)),
            lambda lex: lex.terms("building_codes").select(F.upper("term").alias("term")),
            guard=lambda v: v.contains("-"),
        ),
    ),
    Detector("city", True, rule=LexiconRule(EXACT, lambda v: _one(fold(v)), lambda lex: lex.cities)),
    Detector("school_level", True, accepts=school_level),
    Detector("school_name", True, accepts=school_name),
    Detector(
        "color",
        True,
        rule=LexiconRule(EDITS, lambda v: _one(fold(v)), _terms("colors"), guard=lambda v: ~fold(v).isin("-", "null"), k=1),
    ),
    Detector("address", True, accepts=address),
    Detector(
        "street_name",
        True,
        rule=LexiconRule(
            EXACT,
            lambda v: tokens(fold(v)),
            _terms("street_words"),
            guard=lambda v: ~F.exists(tokens(fold(v)), lambda t: t.rlike(INTEGER_PATTERN)),
        ),
    ),
    Detector(
        "subject_in_school",
        True,
        rule=LexiconRule(WITHIN_TERM, lambda v: tokens(fold(v)), _terms("subjects"), guard=lambda v: F.get(tokens(fold(v)), 0) != "null"),
    ),
    Detector("city_agency", True, rule=LexiconRule(EXACT, lambda v: _one(fold(v)), _terms("agencies"))),
    Detector("park_playground", True, rule=LexiconRule(WITHIN_TERM, lambda v: tokens(fold(v)), _terms("park_words"))),
    Detector("zip_code", True, accepts=zip_code),
    Detector("lat_lon_cord", True, accepts=lat_lon_cord),
    Detector(
        "business_name",
        True,
        accepts=business_name_shape,
        rule=LexiconRule(EXACT, lambda v: tokens(_business_text(v)), _terms("business_terms")),
    ),
    Detector("neighborhood", True, rule=LexiconRule(CONTAINS, lambda v: _one(_neighborhood_text(v)), lambda lex: lex.neighbourhoods)),
    Detector(
        "car_make",
        True,
        rule=LexiconRule(EDITS, lambda v: _one(_car_probe(v)), _terms("car_makes"), guard=lambda v: _car_probe(v) != "-", k=2),
    ),
    Detector("area_of_study", True, rule=LexiconRule(EXACT, lambda v: tokens(scrub(fold(v))), _terms("majors"))),
    Detector("college_name", True, accepts=college_name),
    Detector("vehicle_type", True, rule=LexiconRule(EDITS, lambda v: tokens(scrub(fold(v))), _terms("body_types"), k=2)),
    Detector("location_type", True, accepts=location_type),
    Detector(
        "person_name",
        True,
        accepts=person_initial,
        rule=LexiconRule(
            EDITS,
            lambda v: F.transform(F.split(_person_text(v), ",", -1), strip_ws),
            lambda lex: lex.given_names,
            guard=_not_placeholder,
            k=3,
        ),
    ),
    Detector("latitude", False, accepts=latitude),
    Detector("longitude", False, accepts=longitude),
)

BY_NAME = {d.name: d for d in DETECTORS}
VOTING = tuple(d for d in DETECTORS if d.votes)
VOTING_TYPES = tuple(sorted(d.name for d in VOTING))


def with_edits(detectors: tuple[Detector, ...], **edits: int) -> tuple[Detector, ...]:
    """The same detectors, but the named ones accept a probe within so many edits of a term."""
    return tuple(replace(d, rule=replace(d.rule, kind=EDITS, k=edits[d.name])) if d.name in edits else d for d in detectors)


#: A second preset: looser words for parks and subjects, stricter names of persons.
VOTING_BY_EDITS = with_edits(VOTING, park_playground=1, subject_in_school=1, person_name=2)


def detector(name: str) -> Detector:
    """Look a detector up by its type name or by its ``detect_<type>`` job name."""
    key = name[len("detect_"):] if name.startswith("detect_") else name
    return BY_NAME[key]


def _values(strings: DataFrame) -> DataFrame:
    return strings.select("value").where(F.col("value").isNotNull())


def _probes(base: DataFrame, det: Detector) -> DataFrame:
    """(value, t, probe) for the values the detector's guard admits."""
    rule = det.rule
    admitted = base if rule.guard is None else base.where(_false_if_null(rule.guard(F.col("value"))))
    return admitted.select(
        "value", F.lit(det.name).alias("t"), F.explode(F.array_distinct(rule.probes(F.col("value")))).alias("probe")
    ).where(F.col("probe").isNotNull())


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key_matches(base: DataFrame, dets: list[Detector], lex: Lexicons) -> DataFrame:
    """Equal-to-term and substring-of-term rules, all in one equi-join on (type, key)."""
    keys = []
    for d in dets:
        terms = d.rule.terms(lex).select(F.col("term").alias("key")).where(F.col("key").isNotNull())
        if d.rule.kind == WITHIN_TERM:
            terms = M.term_substrings(terms.withColumnRenamed("key", "term")).select(F.col("sub").alias("key"))
        keys.append(terms.select(F.lit(d.name).alias("t"), "key").distinct())
    lookup, _ = M.bounded_broadcast(_union(keys))
    probes = _union([_probes(base, d) for d in dets])
    return probes.join(lookup, (probes["t"] == lookup["t"]) & (probes["probe"] == lookup["key"]), "left_semi").select("value", "t")


def _edit_matches(base: DataFrame, dets: list[Detector], lex: Lexicons) -> DataFrame:
    """Within-k-edits rules: a filter for each small lexicon, and one join on (type, piece of a term) against all others."""
    found, keys, probes = [], [], []
    for d in dets:
        terms = d.rule.terms(lex).select("term").where(F.col("term").isNotNull()).distinct()
        few = M.few_terms(terms)
        if few is not None:
            found.append(_probes(base, d).where(M.near_any(F.col("probe"), few, d.rule.k)).select("value", "t"))
            continue
        keys.append(M.edit_keys_of_terms(terms, d.rule.k).withColumn("t", F.lit(d.name)))
        possible = M.near_probes(_probes(base, d), "probe", terms, d.rule.k)
        probes.append(M.edit_keys_of_probes(possible, "probe", d.rule.k).withColumn("k", F.lit(d.rule.k)))
    if keys:
        lookup, _ = M.bounded_broadcast(_union(keys))
        joined = _union(probes).join(lookup, ["t", *M.EDIT_KEY])
        within = F.lit(False)
        for k in sorted({d.rule.k for d in dets}):
            within = F.when(F.col("k") == k, F.levenshtein("probe", "term", k) >= 0).otherwise(within)
        found.append(joined.where(within).select("value", "t"))
    return _union(found)


def _contains_matches(base: DataFrame, dets: list[Detector], lex: Lexicons) -> DataFrame:
    parts = []
    for d in dets:
        probes = _probes(base, d)
        parts.append(M.containing_pairs(probes, F.col("probe"), d.rule.terms(lex)).select("value", "t"))
    return _union(parts)


def lexicon_matches(base: DataFrame, detectors, lex: Lexicons) -> DataFrame | None:
    """(value, t) for every value whose lexicon part of detector ``t`` accepts it (may repeat)."""
    ruled = [d for d in detectors if d.rule is not None]
    parts = []
    keyed = [d for d in ruled if d.rule.kind in (EXACT, WITHIN_TERM)]
    if keyed:
        parts.append(_key_matches(base, keyed, lex))
    edits = [d for d in ruled if d.rule.kind == EDITS]
    if edits:
        parts.append(_edit_matches(base, edits, lex))
    contains = [d for d in ruled if d.rule.kind == CONTAINS]
    if contains:
        parts.append(_contains_matches(base, contains, lex))
    return _union(parts) if parts else None


def matched_strings(strings: DataFrame, det: Detector, lex: Lexicons) -> DataFrame:
    """The distinct strings of ``strings.value`` that ``det`` accepts."""
    base = _values(strings)
    accepted = []
    if det.accepts is not None:
        accepted.append(base.where(det.accepts(F.col("value"))).select("value"))
    if det.rule is not None:
        accepted.append(lexicon_matches(base, [det], lex).select("value"))
    return _union(accepted).distinct()


def tag_strings(strings: DataFrame, lex: Lexicons, detectors=VOTING) -> DataFrame:
    """(value, tags) for distinct strings: the sorted types whose rule accepts each.

    Native predicates are evaluated in one projection; lexicon rules are
    evaluated by shape in a few joins, grouped per string and joined back once.
    """
    base = materialize(_values(strings).distinct())
    native = [d for d in detectors if d.accepts is not None]
    native_tags = F.array_compact(F.array(*[F.when(d.accepts(F.col("value")), F.lit(d.name)) for d in native]))
    from_lex = lexicon_matches(base, detectors, lex)
    if from_lex is None:
        return base.select("value", F.array_sort(native_tags).alias("tags"))
    lex_tags = from_lex.groupBy("value").agg(F.collect_set("t").alias("lex_tags"))
    return base.join(lex_tags, "value", "left").select(
        "value",
        F.array_sort(F.array_union(native_tags, F.coalesce("lex_tags", F.array().cast("array<string>")))).alias("tags"),
    )
