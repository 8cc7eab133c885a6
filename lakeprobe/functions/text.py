"""Text normalisation expressions used by detectors, lexicons and matching.

White space follows the Unicode definition used by Python's ``str.strip``:
ASCII blanks and control separators plus the Unicode space characters such as
the non-breaking space.  Spark's ``trim`` only removes the ASCII space, so the
helpers here use an explicit character class instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when stripping text (Unicode White_Space
# plus the ASCII file/group/record/unit separators).
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\u1680\\u2000-\\u200a"
    "\\u2028\\u2029\\u202f\\u205f\\u3000]"
)
_STRIP_PATTERN = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# An optionally signed run of ASCII digits.
INTEGER_PATTERN = "^[+-]?[0-9]+$"
# A decimal number without exponent: digits with an optional fraction, or a
# fraction alone.
DECIMAL_PATTERN = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same characters spelled out, for a cheap test of the first and last character.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space.

    The regular expression only runs when the first or last character is
    white space, which keeps the common case (nothing to strip) cheap on long
    texts.
    """
    c = col_of(c)
    spaces = F.lit(WHITE_SPACE_CHARS)
    edge = spaces.contains(c.substr(1, 1)) | spaces.contains(F.substring(c, -1, 1))
    return F.when(edge, F.regexp_replace(c, _STRIP_PATTERN, "")).otherwise(c)


def fold(c: Column | str) -> Column:
    """Strip white space, then lower-case."""
    return F.lower(strip_ws(c))


def scrub(c: Column | str) -> Column:
    """Delete '&', delete every 'and' (also inside words), turn '/' into a space."""
    no_amp = F.replace(col_of(c), F.lit("&"), F.lit(""))
    no_and = F.replace(no_amp, F.lit("and"), F.lit(""))
    return F.translate(no_and, "/", " ")


def tokens(c: Column | str) -> Column:
    """Split on single spaces, keeping empty tokens."""
    return F.split(col_of(c), " ", -1)


def delete_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of each character in ``chars``."""
    return F.translate(col_of(c), chars, "")


def is_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal number (no exponent, no letters)."""
    return col_of(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: Column | str) -> Column:
    """The text read as a double when it is a plain decimal number, else NULL."""
    c = col_of(c)
    return F.when(is_decimal(c), c.try_cast("double"))


# Characters replaced by '_' in safe column names: space . , ( ) / * - en dash,
# right single quote, apostrophe and '#'.
SAFE_NAME_REPLACED = " .,()/*-–’'#"


def safe_name(c: Column | str) -> Column:
    """Replace each character of ``SAFE_NAME_REPLACED`` by '_', one for one."""
    return F.translate(col_of(c), SAFE_NAME_REPLACED, "_" * len(SAFE_NAME_REPLACED))


def split_fields(line: Column | str, sep: str) -> Column:
    r"""The fields of a delimited line; in a field in double quotes, separators are text and \" is a quote."""
    mark = rf"\Q{sep}\E"
    plain = f"[^{mark}]*+" if len(sep) == 1 else f"(?:(?!{mark}).)*+"
    field = rf'(?s){mark}("(?:[^"\\]++|\\.)*+"(?={mark}|\z)|{plain})'
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(sep), col_of(line)), F.lit(field), F.lit(1)),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) > 1), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('\\"'), F.lit('"'))
        ).otherwise(f),
    )
