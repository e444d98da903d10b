"""Quality rules on texts: word and line counts, and compression bands.

Repetitive text compresses far better, and random characters far worse, than
prose of the same length.  A text is rejected when the ratio of its compressed
to its plain size lies outside the limits for its length, or when that holds
for many of its fixed-size chunks (a long text can hide a repetitive part).
The last chunk ends where the text ends, so that every byte is judged.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

from dqloop.llm.texts import TextSlice, mix, slices

#: Up to so many bytes, the least and the greatest ratio; shorter texts mostly hold the format's own overhead.
BANDS = ((200, 0.0, 9.0), (800, 0.30, 0.90), (3_200, 0.22, 0.78), (12_800, 0.18, 0.72), (float("inf"), 0.12, 0.70))
CHUNK_BYTES = 2_048
CHUNK_LIMITS = (0.20, 0.75)
#: A text is rejected when more than this share of its chunks is outside the limits.
CHUNK_SHARE = 0.2
LEVEL = 3

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_FIELDS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "ratio": pa.float64(), "odd_chunks": pa.float64(), "base_failed": pa.bool_(),
    "kept": pa.bool_(),
}
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "ratio double, odd_chunks double, base_failed boolean, kept boolean")


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each text, its words in windows that occur at least twice in it."""
    n = len(hashes)
    sums = np.zeros(n + 1, np.int64)
    if n >= window:
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        keys = text[: n - window + 1].astype(np.uint64)
        for k in range(window):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n - window + 1 + k]
        whole = np.flatnonzero(text[: n - window + 1] == text[window - 1 :])
        keys = mix(keys[whole])
        order = np.sort(keys)
        again = np.unique(order[1:][order[1:] == order[:-1]])
        if len(again):
            at = whole[again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys]
            depth = np.bincount(at, minlength=n + 1) - np.bincount(at + window, minlength=n + 1)
            sums[1:] = np.cumsum(np.cumsum(depth[:n]) > 0)
    return sums[first[1:]] - sums[first[:-1]]


def repeated_lines(texts: TextSlice) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    start, end = texts.spans(texts.data != 10)
    words = np.concatenate([[0], np.cumsum(texts.is_word())])
    full = words[end] > words[start]
    start, end = start[full], end[full]
    text, lines = texts.text_of(start), texts.hashes(start, end)
    order = np.lexsort((lines, text))
    text, lines = text[order], lines[order]
    again = (text[1:] == text[:-1]) & (lines[1:] == lines[:-1])
    return np.bincount(text[1:][again], minlength=len(texts))


def compression(text: bytes, pack) -> tuple[float, float, bool]:
    """The ratio of a text, the share of its chunks outside the limits, and the verdict."""
    if not text:
        return 0.0, 0.0, False
    ratio = len(pack(text)) / len(text)
    low, high = next((low, high) for most, low, high in BANDS if len(text) <= most)
    starts = [*range(0, len(text) - CHUNK_BYTES, CHUNK_BYTES), len(text) - CHUNK_BYTES] if len(text) >= CHUNK_BYTES else []
    chunks = [len(pack(text[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
    odd = sum(not CHUNK_LIMITS[0] <= r <= CHUNK_LIMITS[1] for r in chunks) / max(1, len(chunks))
    return ratio, odd, low <= ratio <= high and odd <= CHUNK_SHARE


def measure(texts: TextSlice, pack) -> dict[str, np.ndarray]:
    """All columns of the verdict for a slice of texts."""
    start, end = texts.word_spans()
    first = np.searchsorted(start, texts.bounds)
    n_words = np.diff(first)
    repeats = repeated_words(texts.hashes(start, end), first)
    view, bounds = memoryview(texts.data), texts.bounds.tolist()
    packed = [compression(bytes(view[a:b]), pack) for a, b in zip(bounds, bounds[1:])]
    failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
    return {
        "n_words": n_words,
        "word_chars": texts.counts(texts.is_word() & (texts.data & 0xC0 != 0x80)),
        "n_symbols": texts.counts(_SYMBOLS[texts.data]),
        "n_dup_lines": repeated_lines(texts),
        "n_repeat_words": repeats,
        "ratio": np.array([x[0] for x in packed]),
        "odd_chunks": np.array([x[1] for x in packed]),
        "base_failed": failed,
        "kept": ~failed & np.array([x[2] for x in packed], bool),
    }


def _verdicts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    for column in batches:
        parts = [measure(texts, pack) for texts in slices(column)]
        columns = [np.concatenate([p[name] for p in parts]) if parts else [] for name in _FIELDS]
        yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, _FIELDS.values())], names=list(_FIELDS))


@functools.cache
def _udf():
    _verdicts.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(_verdicts, SCHEMA)


def quality(text: Column | str) -> Column:
    """The verdict on a text, as a struct.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words`` are counts; ``ratio`` and
    ``odd_chunks`` come from compression.  ``base_failed``: under 20 words, or
    over 30 % of the words in repeated 8-word windows.  ``kept``: neither that
    nor the compression bands speak against the text.  A null text counts as
    empty and is not kept; equal texts get equal verdicts.
    """
    return _udf()(text)
