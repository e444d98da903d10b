"""Rearranges texts so that a model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
Documents are piece tables: descriptors over two buffers that never change, the
text and the marks.  Cutting splits descriptors, an arrangement permutes them,
its inverse restores the text, and digests read the buffers piece by piece.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from dqloop.llm.texts import TextSlice, slices

MARKS = b"<P><S><M>"
#: Arrangements of prefix, middle, suffix and the three marks, by their places in that list.
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_ARRANGED = pa.struct([
    ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
    ("output", pa.string()), ("output_sha256", pa.string()),
])


@dataclass(frozen=True)
class PieceTable:
    """A document as (buffer, start, end) descriptors."""

    buffers: tuple[memoryview, ...]
    pieces: tuple[tuple[int, int, int], ...]

    @classmethod
    def of(cls, text: bytes | memoryview, *more: bytes) -> PieceTable:
        """The whole of ``text``; descriptors can also refer to the buffers ``more``."""
        return cls((memoryview(text), *map(memoryview, more)), ((0, 0, len(text)),))

    def cut(self, *offsets: int) -> PieceTable:
        """Splits the only piece at ascending offsets; pieces can be empty."""
        [(buffer, start, end)] = self.pieces
        bounds = [start, *(start + at for at in offsets), end]
        return PieceTable(self.buffers, tuple((buffer, a, b) for a, b in zip(bounds, bounds[1:])))

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable(self.buffers, tuple(self.pieces[i] for i in order))

    def __iter__(self) -> Iterator[memoryview]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self:
            digest.update(part)
        return digest.hexdigest()


def inverse(order: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(order.index(i) for i in range(len(order)))


def rearranged(text: memoryview, start: int, end: int, form: str) -> PieceTable:
    """``text`` with its middle, from ``start`` to ``end``, put last."""
    table = PieceTable.of(text, MARKS).cut(start, end)
    marks = tuple((1, at, at + 3) for at in range(0, len(MARKS), 3))
    return PieceTable(table.buffers, table.pieces + marks).arranged(ORDERS[form])


def restored(output: bytes, form: str) -> PieceTable:
    """The text that was rearranged into ``output``."""
    if form not in ORDERS:
        return PieceTable.of(output)
    at = sorted(output.index(MARKS[i : i + 3]) for i in range(0, len(MARKS), 3))
    whole = PieceTable.of(output).cut(*(x for mark in at for x in (mark, mark + 3)))
    pieces = PieceTable(whole.buffers, whole.pieces[1:])  # nothing stands before the first mark
    return PieceTable(pieces.buffers, pieces.arranged(inverse(ORDERS[form])).pieces[:3])


def _units(texts: TextSlice) -> np.ndarray:
    """Starts of the runs of ASCII letters and of all other characters."""
    letter = _LETTER[texts.data]
    start = (texts.data & 0xC0) != 0x80
    start[1:] &= ~(letter[1:] & letter[:-1])
    begin = texts.bounds[:-1]
    start[begin[begin < len(start)]] = True
    return np.flatnonzero(start)


def _marked(texts: TextSlice) -> np.ndarray:
    """Which texts hold one of the marks."""
    data, out = texts.data, np.zeros(len(texts), bool)
    at = np.flatnonzero((data[:-2] == MARKS[0]) & np.isin(data[1:-1], [MARKS[i] for i in (1, 4, 7)]) & (data[2:] == MARKS[2]))
    own = texts.text_of(at)
    out[own[own == texts.text_of(at + 2)]] = True
    return out


def _arrange(texts: TextSlice, draws: np.ndarray, plain: int, spm: int) -> list[dict]:
    units = np.append(_units(texts), len(texts.data))
    first = np.searchsorted(units[:-1], texts.bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    at = np.where(cuts < n[:, None], units[first[:-1, None] + np.minimum(cuts, n[:, None])], texts.bounds[1:, None])
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    prefix, middle = chars[at[:, 0]] - chars[texts.bounds[:-1]], chars[at[:, 1]] - chars[at[:, 0]]
    as_is = (n == 0) | _marked(texts) | (draws[:, 2] % 100 >= 100 - plain)
    forms = np.where(as_is, "plain", np.where(draws[:, 3] % 100 < spm, "spm", "psm")).tolist()
    view, out = memoryview(texts.data), []
    for i, form in enumerate(forms):
        begin, end = texts.bounds[i : i + 2].tolist()
        text, (start, stop) = view[begin:end], (at[i] - begin).tolist()
        table = PieceTable.of(text) if form == "plain" else rearranged(text, start, stop, form)
        counts = (None, None) if form == "plain" else (int(prefix[i]), int(middle[i]))
        out.append(dict(zip((f.name for f in _ARRANGED), (int(n[i]), form, *counts, b"".join(table).decode(), table.sha256()))))
    return out


@functools.cache
def _arranger(plain: int, spm: int):
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, draws in batches:
            drawn = draws.flatten().to_numpy().reshape(-1, 4)
            parts = [pa.array(_arrange(texts, drawn[texts.rows], plain, spm), _ARRANGED) for texts in slices(column)]
            yield pa.concat_arrays([pa.array([], _ARRANGED), *parts])

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def arrange(text: Column | str, key: Column | str, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> Column:
    """A text rearranged for filling in its middle, as a struct.

    ``n`` counts its units: runs of ASCII letters, and single other characters.
    The cuts and the ``form`` depend on ``seed`` and ``key`` alone: ``psm``
    (prefix, suffix, middle), ``spm`` (suffix first) or ``plain`` (as it is).
    Empty texts and those that hold a mark stay plain; a null text counts as
    empty, and null keys are equal.  ``prefix_chars`` and ``middle_chars`` are
    null for plain texts.  ``output`` and ``output_sha256`` are the result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit(""))), 256)
    draws = F.array(*[F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)])
    return _arranger(plain_percent, spm_percent)(text, draws)


@functools.cache
def _restorer():
    fields = [pa.field("text", pa.string()), pa.field("sha256", pa.string())]

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            for at in range(0, len(outputs), 500):
                tables = [restored(o.as_buffer().to_pybytes(), f.as_py()) for o, f in zip(outputs[at : at + 500], forms[at : at + 500])]
                yield pa.StructArray.from_arrays([pa.array([b"".join(t).decode() for t in tables], pa.string()), pa.array([t.sha256() for t in tables], pa.string())], fields=fields)

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "text string, sha256 string")


def restore(output: Column | str, form: Column | str) -> Column:
    """The text from which :func:`arrange` made ``output``, and its digest, as a struct."""
    return _restorer()(output, form)
