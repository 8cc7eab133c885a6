"""Personal data in texts: rules for plain cases, and boosted trees for what the rules leave open.

Four rules find e-mail addresses, IPv4 addresses, payment cards and phone numbers; what they find always counts.  Generators with
high recall propose further spans, such as phone numbers without a plus sign or addresses that spell out the at sign.  Some candidates
are decided by a check: a rule has found them, or they fail a checksum or lie inside a word.  Boosted trees learn from all of those,
by format and context, and score the undecided ones.  The threshold is the lowest score above which nearly all decided
candidates set aside for it are personal data.

Everything runs as DataFrame expressions.  Patterns take linear time: runs are possessive and start only where a
run begins or the last match has ended.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprobe.llm.common import written

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
_RUN = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++"
RULES = {
    "email": rf"{_RUN}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SPELT_EMAIL = rf"{_RUN}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
SPELT_MARK = r"\x20?[(\[]{}[)\]]\x20?"
NUMBER = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: The share of personal data asked for above the threshold.
PRECISION = 0.99
CONTEXT = 24
FEATURES = ("digits", "length", "groups", "dots", "dashes", "brackets", "spaces", "letters", "labelled", "secret")
#: Matches whose positions are added up together, and characters of a text in which spans are compared.
BLOCK, STRETCH = 256, 256


def _none() -> Column:
    return F.array().cast("array<struct<start:int,kind:int,end:int>>")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(found)).between(14, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(10, 15)
    return F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str) -> Column:
    """Every match as (found, start, end, before, after): positions in code points, and what stands around it up to the next match.

    Matches and the gaps between them add up to positions.  They are added up in blocks, because an array that grows match by
    match is copied each time.
    """
    span = "struct<found:string,start:int,end:int,before:string,after:string>"

    def add(so_far: Column, m: Column) -> Column:
        begin = so_far["at"] + m["skipped"]
        end = begin + F.length(m["found"])
        new = F.struct(m["found"].alias("found"), begin.alias("start"), end.alias("end"), m["before"].alias("before"), m["after"].alias("after"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(new)).alias("spans"))

    def add_block(so_far: Column, block: Column) -> Column:
        start = F.struct(so_far["at"].alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
        return _once(F.aggregate(block, start, add), lambda x: F.struct(x["at"].alias("at"), F.concat(so_far["blocks"], F.array(x["spans"])).alias("blocks")))

    def positions(matches: Column) -> Column:
        firsts = F.sequence(F.lit(0), F.greatest(F.size(matches) - 1, F.lit(0)), F.lit(BLOCK))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("blocks"))
        return F.flatten(F.aggregate(F.transform(firsts, lambda i: F.slice(matches, i + 1, BLOCK)), start, add_block, lambda x: x["blocks"]))

    def matches(p: Column) -> Column:
        many = F.size(p["found"])
        left = lambda f, g: F.struct(f.alias("found"), F.length(g).alias("skipped"), F.right(g, F.lit(CONTEXT)).alias("before"))
        both = lambda m, g: F.struct(m["found"].alias("found"), m["skipped"].alias("skipped"), m["before"].alias("before"), F.left(g, F.lit(CONTEXT)).alias("after"))
        return F.zip_with(F.zip_with(p["found"], F.slice(p["gaps"], 1, many), left), F.slice(p["gaps"], 2, many), both)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    return _once(parts, lambda p: _once(matches(p), positions))


def _rule(text: Column, kind: str) -> Column:
    """What one rule finds: an array of (start, kind, end)."""
    found = F.filter(_spans(text, RULES[kind]), lambda s: _valid(kind, s["found"]))
    found = F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end")))
    needed = {"email": "@", "phone": "+"}.get(kind)
    return F.when(text.contains(needed), found).otherwise(_none()) if needed else found


def rule_spans(text: Column) -> Column:
    """What the four rules find in a text: an array of (start, kind, end), sorted, with ``kind`` a place in KINDS."""
    return F.array_sort(F.concat(*(_rule(text, kind) for kind in KINDS)))


def _candidates(text: Column) -> Column:
    """Numbers of seven digits or more, e-mail addresses and spelt-out ones, with their context."""
    numbers = F.filter(_spans(text, NUMBER), lambda s: F.length(_digits(s["found"])) >= 7)
    none = F.filter(numbers, lambda s: F.lit(False))
    mails = F.when(text.contains("@"), _spans(text, RULES["email"])).otherwise(none)
    spelt = F.when(text.rlike(r"[(\[]at[)\]]"), _spans(text, SPELT_EMAIL)).otherwise(none)
    return F.concat(numbers, mails, spelt)


def _with_known(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """``candidates`` with ``known``: whether a rule's span overlaps them.  Both sides meet in stretches of the text."""

    def stretches(df: DataFrame) -> DataFrame:
        return df.withColumn("stretch", F.explode(F.sequence(F.floor(F.col("start") / STRETCH), F.floor((F.col("end") - 1) / STRETCH))))

    places = stretches(candidates.select("row", "start", "end"))
    spans = stretches(rules).select("row", "stretch", F.col("start").alias("from"), F.col("end").alias("to"))
    known = places.join(spans, ["row", "stretch"]).where("from < end and to > start").select("row", "start", "end").distinct()
    return candidates.join(known.withColumn("known", F.lit(True)), ["row", "start", "end"], "left").withColumn("known", F.col("known").isNotNull())


def _described(candidates: DataFrame) -> DataFrame:
    """Format and context of each candidate, and its label where a check decides it.

    A rule's find is personal data.  A number inside a word, one as long as a card's whose checksum fails and an address with a part over
    255 are not.  The features leave out what these checks and the rules look at, such as the plus sign, so that the
    trees judge by the rest, and spelt-out addresses are read as plain ones.
    """
    found, before, after = F.ltrim(F.col("found"), F.lit("+")), F.col("before"), F.col("after")
    found = F.regexp_replace(F.regexp_replace(found, SPELT_MARK.format("at"), "@"), SPELT_MARK.format("dot"), ".")
    digits = F.length(_digits(found))
    count = lambda mark: F.length(found) - F.length(F.replace(found, F.lit(mark), F.lit("")))
    values = {
        "digits": digits,
        "length": F.length(found),
        "groups": F.regexp_count(found, F.lit("[0-9]+")),
        "dots": count("."),
        "dashes": count("-"),
        "brackets": found.contains("("),
        "spaces": count(" "),
        "letters": found.rlike("[A-Za-z]"),
        "labelled": F.lower(before).rlike("phone|tel|call|mobile|fax|card|visa|account|mail|contact|address"),
        "secret": F.lower(before).rlike("password|token|secret|key|id|ref|order|version|isbn"),
    }
    in_word = before.rlike(r"[\p{L}_]$") | after.rlike(r"^[\p{L}_]")
    refuted = ~values["letters"] & (in_word | (digits >= 14) | found.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"))
    label = F.when(F.col("known"), 1.0).when(refuted, 0.0)
    return candidates.withColumns({name: v.cast("double") for name, v in values.items()} | {"label": label})


def _formats(described: DataFrame) -> DataFrame:
    """All decided candidates, counted by features and label, with a quarter of them set aside.

    Candidates with the same features are the same to the trees, so their number serves as a weight and each one counts.
    """
    aside = F.pmod(F.xxhash64("found", "before", "after"), F.lit(4)) == 0
    counted = described.where("label is not null").groupBy(*FEATURES, "label", aside.alias("aside")).agg(F.count("*").cast("double").alias("weight"))
    return counted.sortWithinPartitions(*FEATURES, "label", "aside")


def _scored(candidates: DataFrame) -> DataFrame:
    """Undecided candidates that the trees take for personal data."""
    described = _described(candidates)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    formats = assembler.transform(written(_formats(described), "pii-formats"))
    both = {(r["aside"], r["label"]) for r in formats.select("aside", "label").distinct().collect()}
    if len({label for aside, label in both if not aside}) < 2 or not any(aside for aside, _ in both):
        return described.where("false")
    model = GBTClassifier(maxIter=10, maxDepth=3, seed=5, cacheNodeIds=False, weightCol="weight").fit(formats.where("not aside"))
    chance = vector_to_array("probability")[1]
    steps = model.transform(formats.where("aside")).groupBy(F.floor(chance * 100).alias("score"))
    steps = steps.agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("all"))
    good = total = 0
    threshold = 2.0
    for r in sorted(steps.collect(), key=lambda r: -r["score"]):
        good, total = good + r["good"], total + r["all"]
        if good < PRECISION * total:
            break
        threshold = r["score"] / 100
    return model.transform(assembler.transform(described.where("label is null"))).where(chance >= threshold)


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, rule_spans, spans) per row: what the rules find, and that with what the trees add.

    Spans are (start, kind, end), sorted; ``kind`` is a place in KINDS, positions are code points and the end is exclusive.  NULL
    is an empty text, and texts without personal data have empty arrays.  Added spans never overlap those of a rule.  Repeated rows
    stay repeated.  Without decided candidates of both sorts, nothing is added.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).withColumn("row", F.monotonically_increasing_id())
    telling = text.rlike(r"[0-9@]|[(\[]at[)\]]")
    rows = rows.withColumn("rule_spans", F.when(telling, rule_spans(text)).otherwise(_none()))
    rows = rows.withColumn("candidates", F.when(telling, _candidates(text)))
    rows = written(rows.drop("text"), "pii-rules")
    candidates = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    candidates = _with_known(candidates, rows.select("row", F.explode("rule_spans").alias("s")).select("row", "s.start", "s.end"))
    kind = F.when(F.col("letters") == 1, 0).when(F.col("digits") >= 14, 2).otherwise(3)
    added = _scored(candidates).groupBy("row").agg(F.collect_list(F.struct("start", kind.alias("kind"), "end")).alias("added"))
    return rows.join(added, "row", "left").select("id", "rule_spans", F.array_sort(F.concat("rule_spans", F.coalesce("added", _none()))).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by the name of its kind in angle brackets."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(so_far: Column, span: Column) -> Column:
        between = F.substring(text, so_far["at"] + 1, F.greatest(span["start"] - so_far["at"], F.lit(0)))
        mark = F.when(span["end"] > so_far["at"], F.concat(F.lit("<"), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(span["end"], so_far["at"]).alias("at"), F.concat(so_far["text"], between, mark).alias("text"))

    return F.aggregate(spans, start, add, lambda x: F.concat(x["text"], F.substring(text, x["at"] + 1, F.length(text))))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")
