"""Words of a column of texts as numpy arrays, without a Python object per word.

A word is a run of bytes other than ASCII white space (``\\x20``, ``\\x09`` to
``\\x0D``). Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as a Java regular expression, for the same words in SQL.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

#: Text bytes handled at once, which bounds a task's memory (a longer text is handled alone).
SLICE_BYTES = 500_000

_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class TextSlice:
    """Some consecutive texts: their bytes, end to end, and each text's start, then the end."""

    rows: slice
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of runs of bytes for which ``inside`` holds; a text's end cuts a run."""
        padded = np.zeros(len(inside) + 2, bool)
        padded[1:-1] = inside
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        start = np.flatnonzero(padded[1:] & (edge | ~padded[:-1]))
        return start, np.flatnonzero(padded[:-1] & (edge | ~padded[1:]))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return self.spans(_IS_WORD[self.data])

    def hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of spans of bytes; ``lower`` folds A-Z first."""
        sums = np.zeros(len(self.data) + 1, np.uint64)
        letters = (_LOWER[self.data] if lower else self.data).astype(np.uint64)
        letters += np.uint64(1)
        letters *= _power(_BASE, len(self.data))
        np.cumsum(letters, out=sums[1:])
        return mix((sums[end] - sums[start]) * _power(_UNBASE, len(self.data) + 1)[start])

    def text_of(self, start: np.ndarray) -> np.ndarray:
        """The text that each position lies in, counted from the slice's first."""
        return np.searchsorted(self.bounds, start, "right") - 1

    def counts(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        sums = np.concatenate([[0], np.cumsum(marks)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]

    def is_word(self) -> np.ndarray:
        return _IS_WORD[self.data]


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """A column of strings in slices of at most ``most`` bytes, or one longer text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, buffer = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield TextSlice(slice(row, end), data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end
