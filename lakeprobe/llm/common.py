"""Helpers shared by the corpus operators: materialised tables and word hashes of Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeprobe.session import checkpoint_root
from lakeprobe.sources.store import new_run_folder, write_table

#: Text handed to numpy at once; its working arrays take about 50 times as much memory.
CHUNK_BYTES = 2_000_000

# Words of a text for hashing: ASCII letters (lower-cased) and digits and everything beyond ASCII; 0 separates.
_LETTERS = np.zeros(256, np.uint8)
for _c in b"0123456789abcdefghijklmnopqrstuvwxyz":
    _LETTERS[_c] = _c
for _c in b"ABCDEFGHIJKLMNOPQRSTUVWXYZ":
    _LETTERS[_c] = _c + 32
_LETTERS[128:] = np.arange(128, 256)

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Used instead of a checkpoint where the rows are large: Parquet is smaller on disk, and later
    readers scan only the columns they need.
    """
    path = new_run_folder(f"{checkpoint_root(df.sparkSession)}/llm/{name}")
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a string column of at most CHUNK_BYTES, or one longer text: (first row, end row, bytes, offsets).

    Offsets count from the first byte of the slice and have one more entry than it has rows.  NULL is an empty text.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse, modulo 2**64."""
    if n > len(_powers.table[0]):
        size = max(n, CHUNK_BYTES + 64)
        both = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _powers.table = tuple(both)
    return _powers.table[0][:n], _powers.table[1][:n]


_powers.table = (np.empty(0, np.uint64), np.empty(0, np.uint64))


class Words:
    """The words of a slice of texts, in order: the row and a 64-bit hash of each, all with numpy.

    A word is a run of letters and digits; case of A-Z does not count.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        letters = _LETTERS[data]
        solid = np.zeros(len(data) + 1, bool)
        np.not_equal(letters, 0, out=solid[:-1])
        first = solid.copy()
        first[1:] &= ~solid[:-1]
        starts_of_rows = offsets[:-1]
        first[starts_of_rows] |= solid[starts_of_rows]  # words end with their text
        last = ~solid
        last[starts_of_rows] = True
        self.start = np.flatnonzero(first)
        ends = np.flatnonzero(last)
        self.end = ends[np.searchsorted(ends, self.start, "right")] if len(self.start) else self.start
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        power, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(letters * power[:-1], out=self._sums[1:])

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Hashes of whole words, or of their first ``prefix`` bytes."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        h = (self._sums[end] - self._sums[self.start]) * self._inverse[self.start]
        h ^= h >> np.uint64(32)
        h *= _MIX
        h ^= h >> np.uint64(29)
        return h
