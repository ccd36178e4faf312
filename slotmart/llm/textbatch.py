"""Words, hashes and shingles of whole Arrow batches of text, with numpy.

The text operators run as ``mapInArrow`` tasks. Instead of looping over words
in Python, they work on the UTF-8 bytes of a slice of documents at once: a
table look-up marks white space, differences mark word starts, and prefix sums
of a polynomial give every word a 64-bit hash. Slices hold a few MB of text, so
a task's memory does not depend on the number of rows; one document is never
cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: White space and all other ASCII characters but letters and digits.
MARKS = SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least n of each."""
    if len(_POWERS[0]) < n:
        size = max(n + n // 8, SLICE_BYTES + SLICE_BYTES // 4)
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values, so that any of their bits can be used alone."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting takes far less memory than the hash set behind ``np.unique``, and less time."""
    values = np.sort(values, axis=None)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in runs of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text)
        length = np.diff(np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1])
        cuts = np.flatnonzero(np.diff(np.cumsum(length, dtype=np.int64) // size)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


class Text:
    """The bytes of a string column: ``data``, and where each row starts. NULL is empty."""

    def __init__(self, column: pa.Array, lower: bool = True):
        column = column.fill_null("") if column.null_count else column
        at = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
        self.data = LOWER[raw] if lower else raw
        self.rows = at - at[0]

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever the span lies."""
        power, inverse = _powers(len(self.data) + 1)
        if not hasattr(self, "_sums"):
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE[self.data] * power[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])


class Words(Text):
    """Words are runs of bytes other than ``gaps``, by default ASCII white space.

    ``starts`` and ``ends`` are their spans in ``data``; the words of row i are
    those from ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, lower: bool = True, gaps: np.ndarray = SPACE):
        super().__init__(column, lower)
        space = np.ones(len(self.data) + 2, bool)
        space[1:-1] = gaps[self.data]
        inner = ~space[1:-1]
        begins = inner & space[:-2]
        stops = inner & space[2:]
        edge = self.rows[(self.rows > 0) & (self.rows < len(self.data))]
        begins[edge] = inner[edge]
        stops[edge - 1] = inner[edge - 1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, self.rows)
        self.hashes = self.hash_spans(self.starts, self.ends)


_PLACE = [np.uint64(pow(0xBF58476D1CE4E5B9 | 1, k + 1, 1 << 64)) for k in range(16)]


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n neighbouring words, by its first word; runs may cross rows."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : len(hashes) - n + 1 + k] * _PLACE[k]
    return mix(total)


def shingle_sets(words: Words, n: int = 5) -> list[np.ndarray]:
    """For each row its distinct n-word shingles as sorted hashes.

    A row with fewer words has the whole sequence as its one shingle; a row
    without words has none.
    """
    every = windows(words.hashes, n)
    found = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= n:
            s = np.sort(every[a : b - n + 1])
            found.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            found.append(windows(words.hashes[a:b], b - a) + np.uint64(b - a))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``marks`` between neighbouring bounds, 0 for empty spans."""
    sums = np.zeros(len(marks) + 1, np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[bounds])


def text_column(fn: Callable[[pa.Array], pa.Array], returns: str) -> Callable[[Column], Column]:
    """A column function that gives ``fn`` slices of a text column, so that memory stays bounded."""

    @F.arrow_udf(returns)
    def apply(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.RecordBatch.from_arrays([column], names=["text"])]))
        found = [fn(part.column("text")) for part in parts]
        return pa.concat_arrays(found) if found else fn(column)

    return apply
