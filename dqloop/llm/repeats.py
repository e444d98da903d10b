"""Removes passages that occur more than once in a corpus.

A passage counts when a window of so many words is found at two places, in
different texts or in one.  Windows are found level by level: short ones first,
and only those that are repeated are extended to twice their length, until none
survives or the full length is reached.

Not every short window is needed.  Of the short windows inside a full one, the
one with the least hash stands for it; two equal full windows choose the same.
So about one word in fourteen starts a candidate, and with it goes the whole
stretch of full windows that it stands for.  Where a stretch as such is
repeated, so are all of its windows.  The few stretches left, at the ends of
shared passages, are compared window by window.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.llm.texts import TextSlice, mix, slices
from dqloop.sources.storage import settled

WINDOW = 35

_BASE = 0xD1342543DE82EF95
_UNBASE = pow(_BASE, -1, 1 << 64)
_PLACE = pa.struct([("core", pa.int64()), ("half", pa.int64()), ("whole", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])
_CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def half(length: int) -> int:
    return (length + 1) // 2


def least(values: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` consecutive values is, the first one of equals."""
    at, have = np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        one, other = at[:-step], at[step:]
        at, have = np.where(values[other] < values[one], other, one), have + step
    return at


class Windows:
    """The words of some texts, end to end, and hashes of any windows of them."""

    def __init__(self, texts: TextSlice) -> None:
        start, end = texts.word_spans()
        self.first = np.searchsorted(start, texts.bounds)
        n = len(start)
        powers = np.full(n + 1, _BASE, np.uint64)
        powers[0] = 1
        self._unpowers = np.full(n + 1, _UNBASE, np.uint64)
        self._unpowers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self._unpowers, out=self._unpowers)
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((texts.hashes(start, end) | np.uint64(1)) * powers[:n])])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._unpowers[start])

    def full(self, window: int) -> np.ndarray:
        """Starts of all windows that lie in one text."""
        n = np.diff(self.first) - window + 1
        text = np.repeat(np.arange(len(n)), np.maximum(n, 0))
        before = np.cumsum(np.maximum(n, 0)) - np.maximum(n, 0)
        return np.arange(len(text)) - before[text] + self.first[text]

    def stretches(self, window: int) -> dict[str, np.ndarray]:
        """Runs of full windows for which one short window stands.

        ``core`` is the short window's hash, ``half`` that of a window twice as
        long which lies in all of the run's windows, ``whole`` that of all words
        of the run.  ``first`` and ``last`` are the starts of its windows.
        """
        middle = half(window)
        short = half(middle)
        start = self.full(window)
        if not len(start):
            return {name: np.zeros(0, np.int64) for name in ("core", "half", "whole", "first", "last")}
        every = np.arange(len(self._sums) - short)
        cores = self.hashes(every, every + short)
        core = least(cores, window - short + 1)[start]
        # Twice the core to its right where that fits into the window, else to its left.
        left = core - start > window - middle
        new = np.ones(len(start), bool)
        new[1:] = (core[1:] != core[:-1]) | (left[1:] != left[:-1])
        at = np.flatnonzero(new)
        last = start[np.append(at[1:], len(start)) - 1]
        first, core, left = start[at], core[at], left[at]
        begin = np.where(left, core + short - middle, core)
        whole = self.hashes(first, last + window)
        return {"core": cores[core], "half": self.hashes(begin, begin + middle), "whole": whole, "first": first, "last": last}


def _lists(texts: int, owner: np.ndarray, values: pa.Array) -> pa.Array:
    """A list per text of the values that it owns, which are in order of their texts."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(texts + 1)), pa.int32()), values)


@functools.cache
def _stretches(window: int):
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts = [pa.array([], pa.list_(_PLACE))]
            for texts in slices(column):
                words = Windows(texts)
                found = words.stretches(window)
                text = np.searchsorted(words.first, found["first"], "right") - 1
                for name in ("first", "last"):
                    found[name] = found[name] - words.first[text]
                fields = [pa.array(found[f.name].view(np.int64), f.type) for f in _PLACE]
                parts.append(_lists(len(texts), text, pa.StructArray.from_arrays(fields, fields=list(_PLACE))))
            yield pa.concat_arrays(parts)

    find.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, "array<struct<core: long, half: long, whole: long, first: int, last: int>>")


@functools.cache
def _windows(window: int):
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, places in batches:
            parts = [pa.array([], pa.list_(pa.int64()))]
            for texts in slices(column):
                words = Windows(texts)
                wanted = places[texts.rows]
                text = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
                start = wanted.flatten().to_numpy() + words.first[text]
                parts.append(_lists(len(texts), text, pa.array(words.hashes(start, start + window).view(np.int64))))
            yield pa.concat_arrays(parts)

    find.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(find, "array<long>")


def cut(texts: TextSlice, text: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, how many of them the spans cover, and the others joined by one space.

    ``text`` tells for each span of words which text it belongs to.
    """
    begin, stop = texts.word_spans()
    first = np.searchsorted(begin, texts.bounds)
    n = len(begin)
    depth = np.bincount(first[text] + start, minlength=n + 1) - np.bincount(first[text] + end, minlength=n + 1)
    kept = np.cumsum(depth[:n]) == 0
    counts = np.concatenate([[0], np.cumsum(kept)])[first]
    begin, stop = begin[kept], stop[kept]
    # The byte after a word is white space, unless the text ends there; it serves as the space between words.
    more = np.ones(len(begin), bool)
    more[counts[1:][np.diff(counts) > 0] - 1] = False
    data = texts.data.copy()
    data[stop[more]] = 32
    size = len(data)
    taken = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(stop + more, minlength=size + 1))[:size] > 0
    offsets = np.concatenate([[0], np.cumsum(taken)])[texts.bounds].astype(np.int32)
    joined = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])])
    return np.diff(first), np.diff(first) - np.diff(counts), joined


@functools.cache
def _cut():
    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, spans in batches:
            parts = [pa.array([], _CUT)]
            for texts in slices(column):
                own = spans[texts.rows]
                text = np.repeat(np.arange(len(texts)), own.value_lengths().fill_null(0).to_numpy())
                flat = own.flatten()
                columns = cut(texts, text, flat.field("start").to_numpy(), flat.field("stop").to_numpy())
                parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_CUT)))
            yield pa.concat_arrays(parts)

    apply.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(apply, "n_words long, n_removed long, kept string")


def _key(text: Column | str) -> Column:
    """Names a text by its content, so that no scan has to number the rows as another did."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def _repeated(windows: DataFrame, *columns: str) -> DataFrame:
    return settled(windows.groupBy(*columns).agg(F.count("*").alias("places")).where("places > 1").select(*columns), "repeated")


def repeated_spans(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where the texts hold repeated windows: ``key`` (the text's MD5) and ``spans``.

    Spans are (``start``, ``stop``) in words and may overlap; texts without any
    have no row, and equal texts share one.
    """
    texts = docs.select(_key(text).alias("key"), F.col(text).alias("text"))
    alive = settled(texts.select("key", _stretches(window)("text").alias("places")), "windows").select("key", F.inline("places"))
    for level in ("core", "half"):
        alive = settled(alive.join(_repeated(alive, level), level, "left_semi").drop("core"), f"{level}-repeated")

    # One place of each stretch is enough to compare its windows with others.
    places = settled(
        alive.groupBy("half", "whole").agg(F.count("*").alias("places"), F.min(F.struct("key", "first", "last")).alias("at")), "stretches"
    )
    whole = alive.join(places.where("places > 1").select("half", "whole"), ["half", "whole"], "left_semi")
    spans = whole.select("key", F.struct(F.col("first").alias("start"), (F.col("last") + window).alias("stop")).alias("span"))

    mixed = places.groupBy("half").agg(F.min("places").alias("least"), F.count("*").alias("kinds")).where("least = 1 AND kinds > 1")
    left = places.join(settled(mixed.select("half"), "open"), "half", "left_semi")
    starts = left.select("at.key", F.explode(F.sequence("at.first", "at.last")).alias("start"), "half", "places")
    starts = settled(starts.groupBy("key").agg(F.collect_list(F.struct("start", "half", "places")).alias("windows")), "starts")
    hashed = texts.join(starts, "key").withColumn("hashes", _windows(window)("text", "windows.start"))
    single = settled(hashed.select("key", F.inline(F.arrays_zip("windows", "hashes"))).select("key", "windows.*", F.col("hashes").alias("hash")), "single")
    found = single.groupBy("half", "hash").agg(F.sum("places").alias("n")).where("n > 1").select("half", "hash")
    single = single.where("places = 1").join(settled(found, "repeated"), ["half", "hash"], "left_semi")
    spans = spans.unionByName(single.select("key", F.struct("start", (F.col("start") + window).alias("stop")).alias("span")))
    return settled(spans.groupBy("key").agg(F.collect_set("span").alias("spans")), "spans")


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Every text without the words that a repeated window covers.

    Returns ``id_column``, ``n_words``, ``n_removed`` and ``kept`` (the other
    words, joined by one space), one row per input row.  All occurrences of a
    passage go, the first too.  Words are as in :mod:`dqloop.llm.texts` and
    compared exactly; a null text counts as empty, texts shorter than a window
    stay, and of a text with an exact copy nothing else does.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).withColumn("key", _key("text"))
    rows = rows.join(repeated_spans(docs, text, window), "key", "left")
    return rows.select(F.col("id").alias(id_column), _cut()("text", "spans").alias("c")).select(id_column, "c.*")
