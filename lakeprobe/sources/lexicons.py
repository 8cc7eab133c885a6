"""Lexicons: clean term lists built from the raw lookup tables.

A lexicon is a DataFrame of terms, never a driver-side list, so detectors
join against it.  The lookup tables are small and fixed in size; joins that
rely on that check the size first (see ``lakeprobe.operators.matching``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprobe.functions.text import fold
from lakeprobe.sources.tables import read_table

HOME_STATE = "NY"
GIVEN_NAME_LISTS = ("given_names_first", "given_names_second")


def lexicon_from_gazetteer(gazetteer: DataFrame, state: str = HOME_STATE) -> DataFrame:
    """Distinct folded city names of one state (accents kept)."""
    return (
        gazetteer.where(F.col("state_short") == F.lit(state))
        .select(fold("city").alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


def lexicon_from_word_lists(word_lists: DataFrame) -> DataFrame:
    """Distinct folded terms per list; blank lines dropped."""
    return (
        word_lists.select("list_name", fold("line").alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )


def word_list_terms(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Distinct terms of one or more lists, as a single ``term`` column."""
    return (
        lexicon_from_word_lists(word_lists.where(F.col("list_name").isin(*list_names)))
        .select("term")
        .distinct()
    )


def lexicon_from_neighborhoods(neighborhoods: DataFrame) -> DataFrame:
    """Distinct lower-cased neighbourhood names; punctuation and spaces kept."""
    return (
        neighborhoods.where(F.col("neighborhood").isNotNull())
        .select(F.lower("neighborhood").alias("term"))
        .distinct()
    )


def lexicon_expand_tokens(word_lists: DataFrame, list_name: str = "colors") -> DataFrame:
    """Terms of a list plus every non-empty single-space piece of each term."""
    terms = word_list_terms(word_lists, list_name)
    return (
        terms.select(F.explode(F.array_union(F.array("term"), F.split("term", " ", -1))).alias("term"))
        .where(F.col("term") != "")
        .distinct()
    )


class Lexicons:
    """The lexicons the detectors use, built lazily from the lookup tables."""

    def __init__(self, word_lists: DataFrame, gazetteer: DataFrame | None, neighborhoods: DataFrame | None, state: str = HOME_STATE):
        self.word_lists = word_lists
        self.gazetteer = gazetteer
        self.neighborhoods = neighborhoods
        self.state = state

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, state: str = HOME_STATE) -> "Lexicons":
        return cls(
            read_table(spark, folder, "word_lists"),
            read_table(spark, folder, "gazetteer"),
            read_table(spark, folder, "neighborhoods"),
            state,
        )

    def terms(self, list_name: str) -> DataFrame:
        return word_list_terms(self.word_lists, list_name)

    @cached_property
    def given_names(self) -> DataFrame:
        return word_list_terms(self.word_lists, *GIVEN_NAME_LISTS)

    @cached_property
    def cities(self) -> DataFrame:
        return lexicon_from_gazetteer(self.gazetteer, self.state)

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        return lexicon_from_neighborhoods(self.neighborhoods)


def lexicon_from_geojson(spark: SparkSession, path: str, prop: str = "neighborhood") -> DataFrame:
    """Distinct lower-cased values of one feature property of a GeoJSON file."""
    features = spark.read.option("multiLine", True).json(path).select(F.explode("features").alias("f"))
    return (
        features.select(F.lower(F.col("f.properties").getField(prop)).alias("term"))
        .where(F.col("term").isNotNull())
        .distinct()
    )
