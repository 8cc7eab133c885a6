"""String similarity expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def partial_ratio(a: Column, b: Column) -> Column:
    """Best similarity of the shorter string to an equal-length window of the longer.

    Score is ``100 * (1 - edits / len(shorter))`` with Levenshtein edits over
    characters, maximised over every window of the longer string.  NULL when
    the shorter string is empty.
    """
    a_shorter = F.length(a) <= F.length(b)
    s = F.when(a_shorter, a).otherwise(b)
    t = F.when(a_shorter, b).otherwise(a)
    ls = F.length(s)
    windows = F.transform(
        F.sequence(F.lit(1), F.length(t) - ls + 1),
        lambda i: F.levenshtein(s, t.substr(i, ls)),
    )
    return F.when(ls > 0, F.lit(100.0) * (F.lit(1.0) - F.array_min(windows) / ls))
