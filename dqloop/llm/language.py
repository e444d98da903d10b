"""Language identification by prediction by partial matching.

Every language has a tree of byte contexts up to three bytes long with the
counts of the bytes that followed.  A byte is coded in the longest context in
which it has been seen; each longer context adds the cost of its escape (method
C: as likely as its number of distinct followers).  The language whose frozen
counts give the whole text the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dqloop.llm.texts import TextSlice, slices

ORDER = 3
#: Texts of each language to learn from, chosen by hash.
SAMPLE_TEXTS = 500
UNKNOWN = "und"
_SLOTS = 22


def contexts(texts: TextSlice) -> np.ndarray:
    """Each byte with the three before it as one number, the nearest lowest; texts start after spaces."""
    data = texts.data.astype(np.uint32)
    codes, starts = data.copy(), texts.bounds[:-1]
    for back in range(1, ORDER + 1):
        before = np.full(len(data), 32, np.uint32)
        before[back:] = data[:-back] if back < len(data) else before[back:]
        for i in range(back):
            at = starts + i
            before[at[at < len(data)]] = 32
        codes |= before << np.uint32(8 * back)
    return codes


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool))


@dataclass
class Model:
    """For each order, sorted codes of a context and its next byte with the bits that
    they cost in every language, and sorted contexts with the bits of an escape."""

    languages: list[str]
    codes: list[np.ndarray]
    bits: list[np.ndarray]
    above: list[np.ndarray]
    escapes: list[np.ndarray]
    slots: np.ndarray

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> Model:
        """From rows of ``lang``, ``code`` (four bytes) and ``n``."""
        languages = sorted(counts["lang"].unique())
        n_langs = len(languages)
        lang = np.searchsorted(np.array(languages, object), counts["lang"].to_numpy(object)) if n_langs else np.zeros(0, int)
        code, n = counts["code"].to_numpy(np.int64), counts["n"].to_numpy(float)
        all_codes, all_bits, all_above, all_escapes = [], [], [], []
        for order in range(ORDER + 1):
            own = code & (1 << 8 * (order + 1)) - 1
            keys = np.unique(own) if order else np.arange(256)
            seen = np.zeros((len(keys), n_langs))
            np.add.at(seen, (np.searchsorted(keys, own), lang), n)
            above, of = np.unique(keys >> 8, return_inverse=True)
            total, kinds = np.zeros((2, len(above), n_langs))
            np.add.at(total, of, seen)
            np.add.at(kinds, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                direct = -np.log2(seen / (total + kinds)[of])
            shorter = all_bits[-1][np.searchsorted(all_codes[-1], keys & (1 << 8 * order) - 1)] if order else np.full((256, n_langs), 8.0)
            all_codes.append(keys.astype(np.uint32))
            all_bits.append(np.where(seen > 0, direct, escape[of] + shorter))
            all_above.append(above.astype(np.uint32))
            all_escapes.append(escape)
        slots = np.zeros(1 << _SLOTS, np.int32)
        slots[_slot(all_codes[-1])] = np.arange(len(all_codes[-1]))
        return cls(languages, all_codes, all_bits, all_above, all_escapes, slots)

    def code_lengths(self, texts: TextSlice) -> np.ndarray:
        """Bits of each text in every language."""
        codes = contexts(texts)
        top = self.codes[ORDER]
        at = self.slots[_slot(codes)]
        bits = np.zeros((len(codes) + 1, len(self.languages)))
        known = top[at] == codes if len(top) else np.zeros(len(codes), bool)
        bits[1:][known] = self.bits[ORDER][at[known]]
        rest = np.flatnonzero(~known)
        for order in range(ORDER, -1, -1):
            own = _shorten(codes[rest], order)
            at, known = _find(self.codes[order], own)
            bits[rest[known] + 1] += self.bits[order][at[known]]
            rest, own = rest[~known], own[~known]
            if order and len(rest):
                at, known = _find(self.above[order], own >> np.uint32(8))
                bits[rest[known] + 1] += self.escapes[order][at[known]]
        np.cumsum(bits, axis=0, out=bits)
        return bits[texts.bounds[1:]] - bits[texts.bounds[:-1]]


def _slot(codes: np.ndarray) -> np.ndarray:
    return (codes.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _SLOTS)


def _shorten(codes: np.ndarray, order: int) -> np.ndarray:
    """The byte and the ``order`` bytes before it."""
    return codes & np.uint32((1 << 8 * (order + 1)) - 1)


def byte_counts(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Counts of four-byte codes by ``lang`` from a bounded number of texts per language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = pd.factorize(batch["lang"].to_pandas())
            for part in slices(batch["text"]):
                lang = np.repeat(langs[0][part.rows], np.diff(part.bounds)).astype(np.uint64)
                codes, n = np.unique(lang << np.uint64(32) | contexts(part), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array(langs[1][(codes >> np.uint64(32)).astype(int)], pa.string()),
                    "code": pa.array((codes & np.uint64(0xFFFFFFFF)).astype(np.int64)), "n": pa.array(n.astype(np.int64)),
                })

    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sample = sample.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= texts).select("lang", "text")
    return sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> Model:
    """Learns from ``text`` and ``lang``; the counts are as small as the sample."""
    return Model.fit(byte_counts(labelled, texts).toPandas())


def predictor(model: Model):
    """A function from a text column to a struct of ``lang`` and ``score``.

    ``score`` is the language's share of probability, from 0 to 1.  A null text,
    a text without a letter, and any text under a model that has learnt nothing
    is ``und`` with score 0.  Equally good languages: the first by name.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array([*model.languages, UNKNOWN], object)
        for column in batches:
            best, score = [np.zeros(0, int)], [np.zeros(0)]
            for part in slices(column):
                if model.languages:
                    bits = model.code_lengths(part)
                    best.append(bits.argmin(axis=1))
                    score.append(1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1))
                else:
                    best.append(np.full(len(part), -1))
                    score.append(np.zeros(len(part)))
            yield pa.StructArray.from_arrays([pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))], names=["lang", "score"])

    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(predict, "lang string, score double")

    def predicted(text: Column | str) -> Column:
        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return F.when(F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False)), udf(text)).otherwise(unknown)

    return predicted
