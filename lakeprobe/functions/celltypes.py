"""Typing of single cells: Integer, Real, Date/Time or Text, first match wins.

Every test is a regular-expression guard followed by a ``try_`` parse, so no
cell can raise under ANSI mode and the whole chain stays inside generated code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeprobe.functions.text import col_of, strip_ws

INTEGER = "Integer"
REAL = "Real"
DATETIME = "Date/Time"
TEXT = "Text"

# Order of the types inside reports.
REPORT_TYPE_ORDER = (INTEGER, REAL, TEXT, DATETIME)

# Optional sign and 1 to 38 ASCII digits.
INTEGER_CELL = "^[+-]?[0-9]{1,38}$"
# Optional sign, digits with an optional fraction or a fraction alone, and an
# optional exponent.
REAL_CELL = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"

_MONTHS = "(January|February|March|April|May|June|July|August|September|October|November|December)"
_WEEKDAYS = "(Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday)"


@dataclass(frozen=True)
class DateShape:
    """One accepted date shape: a guard pattern and the Spark datetime format."""

    guard: str
    fmt: str
    # Regex group holding the part to parse; 0 parses the whole text.
    group: int = 0


# Date/Time shapes accepted in lake cells, each with a four-digit year.
LAKE_DATE_SHAPES = (
    DateShape("^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    DateShape("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    DateShape("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2} (AM|PM)$", "M/d/yyyy h:mm:ss a"),
    DateShape(f"^{_MONTHS} [0-9]{{1,2}}, [0-9]{{4}}$", "MMMM d, yyyy"),
    DateShape(f"^{_MONTHS}-[0-9]{{4}}$", "MMMM-yyyy"),
    DateShape("^[0-9]{4} / [0-9]{2}$", "yyyy / MM"),
    DateShape(f"^{_WEEKDAYS}, ([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}})$", "M/d/yyyy", group=2),
)

# Timestamps as Spark renders them when a timestamp column is cast to text.
ISO_TIMESTAMP_SHAPE = DateShape("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$", "yyyy-MM-dd HH:mm:ss")

# Characters of the longest date text; longer texts are not searched.
LONGEST_DATE = 40


def parse_datetime(c: Column | str, shapes=LAKE_DATE_SHAPES) -> Column:
    """Timestamp without zone for text of one of ``shapes``, else NULL.

    The text is read as a time in UTC and kept as the time since 1970, so the session's zone, in which some
    hours are missing or occur twice, has no part in it.
    """
    c = col_of(c)
    seconds = None
    for shape in shapes:
        part = c if shape.group == 0 else F.regexp_extract(c, shape.guard, shape.group)
        value = F.when(c.rlike(shape.guard), F.unix_seconds(F.try_to_timestamp(F.concat(part, F.lit(" Z")), F.lit(f"{shape.fmt} X"))))
        seconds = value if seconds is None else F.coalesce(seconds, value)
    seconds = F.when(F.length(c) <= LONGEST_DATE, seconds)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


@dataclass(frozen=True)
class TypedCell:
    """Expressions describing one cell's type and parsed value."""

    cell_type: Column
    int_value: Column
    real_value: Column
    time_value: Column


def type_cell(value: Column | str, shapes=LAKE_DATE_SHAPES) -> TypedCell:
    """Type a non-empty cell from its text with outer white space removed."""
    text = strip_ws(value)
    is_int = text.rlike(INTEGER_CELL)
    is_real = ~is_int & text.rlike(REAL_CELL)
    ts = parse_datetime(text, shapes)
    cell_type = (
        F.when(col_of(value).isNull(), F.lit(None).cast("string"))
        .when(is_int, F.lit(INTEGER))
        .when(is_real, F.lit(REAL))
        .when(ts.isNotNull(), F.lit(DATETIME))
        .otherwise(F.lit(TEXT))
    )
    return TypedCell(
        cell_type=cell_type,
        int_value=F.when(is_int, text.try_cast("decimal(38,0)")),
        real_value=F.when(is_real, text.try_cast("double")),
        time_value=F.when(~is_int & ~is_real, ts),
    )


def with_cell_type(df, value_col: str = "value", shapes=LAKE_DATE_SHAPES):
    """Add ``cell_type``, ``int_value``, ``real_value`` and ``time_value``, as ``type_cell`` gives them.

    Each step is a column of its own that later ones refer to, so that a text is stripped and matched once.
    """
    value, text, number, time = (F.col(c) for c in (value_col, "_text", "_number", "_time"))
    is_number = F.when(text.rlike(INTEGER_CELL), INTEGER).when(text.rlike(REAL_CELL), REAL)
    return (
        df.withColumn("_text", strip_ws(value))
        .withColumn("_number", is_number)
        .withColumn("_time", F.when(number.isNull(), parse_datetime(text, shapes)))
        .withColumns(
            {
                "cell_type": F.when(value.isNotNull(), F.coalesce(number, F.when(time.isNotNull(), DATETIME).otherwise(TEXT))),
                "int_value": F.when(number == INTEGER, text.try_cast("decimal(38,0)")),
                "real_value": F.when(number == REAL, text.try_cast("double")),
                "time_value": time,
            }
        )
        .drop("_text", "_number", "_time")
    )
