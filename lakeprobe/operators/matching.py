"""Matching values against a lexicon, as joins.

Five shapes of lookup are offered, each as a join that returns the matching
pairs, so callers can take the semi form (matched values), the anti form
(the rest) or the matched term itself:

* ``exact_pairs``      - a normalised value equals a term (equi-join).
* ``token_pairs``      - some token of the value equals a term (explode, equi-join).
* ``containing_pairs`` - a term occurs inside the value.  Blocked on q-grams:
  each term is keyed by its first q characters and each value emits the
  places that start with a key, so the join is an equi-join and a candidate is
  verified in place.
* ``token_in_term_pairs`` - a token is a substring of some term.  Terms are
  expanded into all their substrings (terms are short), then equi-joined.
* ``edit_pairs``       - the value is within k edits of a term.  Each term is cut
  into k + 1 pieces, of which k edits leave one unchanged and near its place,
  so the join is an equi-join on pieces; what meets there is verified.
* ``soundex_pairs``    - some token's Soundex code equals a term's code.

Lexicon sides are broadcast only after counting them against
``MAX_BROADCAST_TERMS``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest lexicon broadcast to every task.
MAX_BROADCAST_TERMS = 200_000
# Characters of a long text searched at once.
PIECE = 1_000
# Lexicons of at most so many terms are compared in place when edits are allowed, without a join.
FEW_TERMS = 1_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows (default ``MAX_BROADCAST_TERMS``).

    The rows are counted each time, so a lexicon that has grown is noticed.
    """
    if max_rows is None:
        max_rows = MAX_BROADCAST_TERMS
    if df.count() <= max_rows:
        return F.broadcast(df), True
    return df, False


def _terms(lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    return lexicon.select(F.col(term_col).alias("term")).where(F.col("term").isNotNull()).distinct()


def exact_pairs(probes: DataFrame, key: Column, lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """(probe columns..., term) where ``key`` equals a term."""
    terms, _ = bounded_broadcast(_terms(lexicon, term_col))
    return probes.withColumn("_key", key).join(terms, F.col("_key") == F.col("term")).drop("_key")


def token_pairs(probes: DataFrame, toks: Column, lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """(probe columns..., term) where some token equals a term."""
    terms, _ = bounded_broadcast(_terms(lexicon, term_col))
    exploded = probes.select("*", F.explode(F.array_distinct(toks)).alias("_tok"))
    return exploded.join(terms, F.col("_tok") == F.col("term")).drop("_tok").distinct()


def term_substrings(lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """Every substring of every term, the empty string included: (sub, term)."""
    t = F.col("term")
    subs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.length(t) + 1),
            lambda start: F.transform(
                F.sequence(F.lit(0), F.length(t) + 1 - start), lambda n: t.substr(start, n)
            ),
        )
    )
    return _terms(lexicon, term_col).select(F.explode(F.array_distinct(subs)).alias("sub"), "term").distinct()


def token_in_term_pairs(probes: DataFrame, toks: Column, lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """(probe columns..., term) where some token is a substring of a term."""
    subs, _ = bounded_broadcast(term_substrings(lexicon, term_col))
    exploded = probes.select("*", F.explode(F.array_distinct(toks)).alias("_tok"))
    return exploded.join(subs, F.col("_tok") == F.col("sub")).drop("_tok", "sub").distinct()


def containing_pairs(probes: DataFrame, text: Column, lexicon: DataFrame, term_col: str = "term", q: int = 3) -> DataFrame:
    """(probe columns..., term) where ``text`` contains a non-empty term."""
    terms = _terms(lexicon, term_col).where(F.length("term") > 0)
    keyed = terms.select(
        "term",
        F.length("term").alias("_tlen"),
        F.least(F.length("term"), F.lit(q)).alias("_klen"),
    ).withColumn("_key", F.col("term").substr(F.lit(1), F.col("_klen")))
    keyed_b, small = bounded_broadcast(keyed)
    lengths = keyed.groupBy("_klen").agg(F.max("_tlen").alias("longest"), *([F.collect_set("_key").alias("keys")] if small else [])).collect()
    if not lengths:
        return probes.withColumn("term", F.lit(None).cast("string")).where(F.lit(False))
    longest = max(r["longest"] for r in lengths)

    def starts(piece: Column) -> Column:
        """What follows each place of a piece where a term may start, with the length of its key."""
        found = []
        for r in lengths:
            kl = r["_klen"]
            places = F.sequence(F.lit(1), F.least(F.length(piece) - kl + 1, F.lit(PIECE)))
            if small:
                places = F.filter(places, lambda i: piece.substr(i, F.lit(kl)).isin(r["keys"]))
            rest = F.transform(places, lambda i: F.struct(F.lit(kl).alias("klen"), piece.substr(i, F.lit(longest)).alias("rest")))
            found.append(F.when(F.length(piece) >= kl, rest).otherwise(F.array().cast("array<struct<klen:int,rest:string>>")))
        return F.flatten(F.array(*found))

    # Pieces overlap by the longest term, so that the work grows in proportion to the text.
    offsets = F.sequence(F.lit(0), F.length(text), F.lit(PIECE))
    pieces = F.transform(offsets, lambda o: text.substr(o + 1, F.lit(PIECE + longest)))
    exploded = probes.select("*", F.explode(F.flatten(F.transform(pieces, starts))).alias("_g"))
    is_key = (F.col("_g.klen") == F.col("_klen")) & (F.substring("_g.rest", F.lit(1), F.col("_g.klen")) == F.col("_key"))
    cand = exploded.join(keyed_b, is_key).where(F.startswith("_g.rest", F.col("term")))
    return cand.drop("_g", "_tlen", "_klen", "_key").distinct()


def _cut(term_length: Column, piece: Column, k: int) -> tuple[Column, Column]:
    """(start from 0, length) of a term's numbered piece out of k + 1; the last pieces take what does not divide."""
    count = k + 1
    short = F.floor(term_length / count).cast("int")
    longer = F.pmod(term_length, F.lit(count))
    first_longer = F.lit(count) - longer
    return (piece - 1) * short + F.greatest(piece - 1 - first_longer, F.lit(0)), short + (piece > first_longer).cast("int")


def edit_keys_of_terms(terms: DataFrame, k: int) -> DataFrame:
    """``terms`` with a key (tlen, piece, text) for each of the k + 1 pieces of ``term``.

    Terms of k characters or fewer would have empty pieces; they get one key with piece 0, by which they meet every probe of a
    fitting length.
    """
    pieces = F.when(F.length("term") <= k, F.array(F.lit(0))).otherwise(F.sequence(F.lit(1), F.lit(k + 1)))
    keyed = terms.select("*", F.length("term").alias("tlen"), F.explode(pieces).alias("piece"))
    start, length = _cut(F.col("tlen"), F.col("piece"), k)
    return keyed.withColumn("text", F.when(F.col("piece") == 0, "").otherwise(F.substring("term", start + 1, length)))


def edit_keys_of_probes(probes: DataFrame, probe_col: str, k: int) -> DataFrame:
    """``probes`` with the keys (tlen, piece, text) under which every term within k edits is found.

    Where a term is ``longer`` than the probe by so many characters (or shorter), its piece number i can only have moved by as many places as edits can lie
    before it and after it.  The number of keys depends on k alone: 9 for one edit, 51 for three.
    """
    places = [(longer, 0, 0) for longer in range(-k, k + 1)]
    for longer in range(-k, k + 1):
        for i in range(1, k + 2):
            left, right = i - 1, k + 1 - i
            places += [(longer, i, moved) for moved in range(max(-left, -longer - right), min(left, -longer + right) + 1)]
    options = F.array(*[F.struct(*[F.lit(x).alias(name) for x, name in zip(p, ("longer", "piece", "moved"))]) for p in places])
    keyed = probes.select("*", F.explode(options).alias("_at")).withColumn("tlen", F.length(probe_col) + F.col("_at.longer"))
    start, length = _cut(F.col("tlen"), F.col("_at.piece"), k)
    start = start + F.col("_at.moved")
    whole = F.col("_at.piece") == 0
    inside = (F.col("tlen") > k) & (start >= 0) & (start + length <= F.length(probe_col))
    keyed = keyed.where(F.when(whole, F.col("tlen").between(0, k)).otherwise(inside))
    text = F.when(whole, "").otherwise(F.substring(probe_col, start + 1, length))
    return keyed.withColumns({"piece": F.col("_at.piece"), "text": text}).drop("_at")


EDIT_KEY = ["tlen", "piece", "text"]


def few_terms(terms: DataFrame) -> list[str] | None:
    """The distinct terms of a small lexicon, or None if it holds more than ``FEW_TERMS``."""
    found = [r["term"] for r in terms.select("term").limit(FEW_TERMS + 1).collect()]
    return found if len(found) <= FEW_TERMS else None


def near_any(probe: Column, terms: list[str], k: int) -> Column:
    """Whether a string lies within ``k`` edits of any of a few terms; only terms of a fitting length are compared.

    A string is not compared at all if more than ``k`` of its characters occur in no term, as each of them costs an edit.
    """
    fitting: dict[int, list[str]] = {}
    for term in sorted(terms):
        for length in range(max(0, len(term) - k), len(term) + k + 1):
            fitting.setdefault(length, []).append(term)
    if not fitting:
        return F.lit(False)
    by_length = F.array(*[F.array(*map(F.lit, fitting.get(n, []))).cast("array<string>") for n in range(max(fitting) + 1)])
    near = F.exists(F.get(by_length, F.length(probe)), lambda term: F.levenshtein(probe, term, k) >= 0)
    unknown = F.length(F.translate(probe, "".join(sorted(set().union(*terms))), ""))
    return F.coalesce(F.when(unknown <= k, near), F.lit(False))


def near_probes(probes: DataFrame, probe_col: str, lexicon: DataFrame, k: int) -> DataFrame:
    """The probes that can lie within ``k`` edits of a term of ``lexicon``, by length and by characters.

    Every character that occurs in no term costs at least one edit.
    """
    chars = lexicon.select(F.explode(F.split("term", "")).alias("c"), F.length("term").alias("n"))
    known = chars.agg(F.collect_set("c").alias("alphabet"), F.max("n").alias("longest")).first()
    short = probes.where(F.length(probe_col) <= (known["longest"] or 0) + k)
    return short.where(F.length(F.translate(probe_col, "".join(sorted(known["alphabet"])), "")) <= k)


def edit_candidates(probes: DataFrame, lexicon: DataFrame, k: int) -> DataFrame:
    """(probe, term) pairs that share a piece near its place; a pair occurs once for each such piece.

    ``probes`` has a column ``probe`` and ``lexicon`` a column ``term``.
    """
    terms, _ = bounded_broadcast(edit_keys_of_terms(lexicon.select("term"), k))
    return edit_keys_of_probes(probes.select("probe"), "probe", k).join(terms, EDIT_KEY).select("probe", "term")


def edit_pairs(probes: DataFrame, probe_col: str, lexicon: DataFrame, k: int, term_col: str = "term") -> DataFrame:
    """(probe, term, distance) for every distinct probe within ``k`` edits of a term.

    Distances are Levenshtein distances over characters, computed by the
    bounded native ``levenshtein`` which stops early past ``k``.
    """
    lex = _terms(lexicon, term_col)
    p = probes.select(F.col(probe_col).alias("probe")).where(F.col("probe").isNotNull()).distinct()
    met = edit_candidates(near_probes(p, "probe", lex, k), lex, k).withColumn("distance", F.levenshtein("probe", "term", k))
    return met.where(F.col("distance") >= 0).distinct()


def soundex_code(c: Column) -> Column:
    """American Soundex of a token; NULL when it does not start with a letter."""
    return F.when(c.rlike("^[A-Za-z]"), F.soundex(c))


def soundex_pairs(probes: DataFrame, toks: Column, lexicon: DataFrame, term_col: str = "term") -> DataFrame:
    """(probe columns..., term) where some token sounds like a term."""
    codes = _terms(lexicon, term_col).select("term", soundex_code(F.col("term")).alias("_code")).where(F.col("_code").isNotNull())
    codes_b, _ = bounded_broadcast(codes)
    exploded = probes.select("*", F.explode(F.array_distinct(toks)).alias("_tok")).withColumn("_code", soundex_code(F.col("_tok")))
    return exploded.join(codes_b, "_code").drop("_tok", "_code").distinct()
