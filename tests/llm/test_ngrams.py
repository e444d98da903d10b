import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from corpora import docs, odd_rows, prose

from dqloop.llm.elias_fano import access, encode
from dqloop.llm.ngrams import ADDED, DISCOUNT, MIN_COUNT, pack, probabilities, scorer, tokens, train, unpack


def split(text):
    spaced = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in spaced.split(" ") if w] + [None]


class Plain:
    """The same model in dictionaries."""

    def __init__(self, texts, order=3):
        self.grams, self.order = Counter(), order
        for text in texts:
            words = split(text)
            for n in range(1, order + 1):
                self.grams.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        self.total = sum(c for g, c in self.grams.items() if len(g) == 1)
        self.size = sum(len(g) == 1 for g in self.grams)

    def kept(self, gram):
        return all(len(p) == 1 and p in self.grams or self.grams[p] >= MIN_COUNT for p in (gram[:n] for n in range(1, len(gram) + 1)))

    def word(self, gram):
        if len(gram) == 1:
            return math.log10((self.grams[gram] + ADDED) / (self.total + ADDED * (self.size + 1)))
        context = gram[:-1]
        after = {g: c for g, c in self.grams.items() if len(g) == len(gram) and g[:-1] == context} if self.kept(context) else {}
        if not after:
            return self.word(gram[1:])
        every, kept = sum(after.values()), {g: c - DISCOUNT for g, c in after.items() if c >= MIN_COUNT}
        return math.log10((kept.get(gram, 0) + (every - sum(kept.values())) * 10 ** self.word(gram[1:])) / every)

    def score(self, text):
        words = split(text)
        return sum(self.word(tuple(words[max(0, i - self.order + 1) : i + 1])) for i in range(len(words)))


def test_scores_equal_a_plain_model(spark, scratch):
    rows = [r for r in odd_rows() if r[0] not in (6, 7)] + [(100 + i, prose(40, i % 20) + " Over the quiet river", *[None] * 3) for i in range(30)]
    frame = docs(spark, rows, scratch)
    learnt = frame.where("doc_id % 5 != 0")
    plain, model = Plain([r.text for r in learnt.collect()]), train(learnt)
    assert (model.n_tokens, model.n_words, len(model.levels)) == (plain.total, plain.size, 3)
    for r in frame.select("text", scorer(model)("text").alias("s")).collect():
        words = split(r.text)
        assert (r.s.n_tokens, r.s.n_known) == (len(words), sum((w,) in plain.grams for w in words))
        assert r.s.base_score == pytest.approx(sum(plain.word((w,)) for w in words))
        assert abs(r.s.score - plain.score(r.text)) <= 1.5 * model.step * len(words)  # up to three rounded numbers a word
    empty = train(frame.limit(0))
    assert empty.levels == [] and len(frame.select(scorer(empty)("text")).collect()) == len(rows)


def test_probabilities_after_a_context_sum_to_one(spark, scratch):
    frame = docs(spark, [(i, "the " + prose(60, i) + " the end", *[None] * 3) for i in range(40)], scratch)
    model, texts = train(frame), [r.text for r in frame.collect()]
    words = sorted({w for t in texts for w in split(t) if w})
    for context in ("the", texts[0].split()[1], " ".join(texts[0].split()[:2]), "end", "neverseen"):
        n, every = len(context.split()), 0
        for hashes, first in tokens(pa.array([f"{context} {w}" for w in [*words, "unknown"]] + [context])):  # the last: its end
            every += probabilities(model, hashes, first)[2][first[:-1] + n].sum()
        assert every == pytest.approx(1, abs=0.02)  # stored numbers are rounded


def test_ngrams_seen_once_are_stored(spark, scratch):
    frame = docs(spark, [(i, prose(30, i), *[None] * 3) for i in range(10)], scratch)
    plain = Plain([r.text for r in frame.collect()])
    assert [level.first_nodes[-1] for level in train(frame).levels] == [sum(len(g) == n for g in plain.grams) for n in (1, 2, 3)]


def test_monotone_numbers_come_back():
    rng = np.random.default_rng(1)
    for n, step in ((1, 5), (700, 1), (5_000, 3), (3_000, 70_000)):
        values = np.cumsum(rng.integers(0, step + 1, n) * rng.integers(0, 2, n))
        assert (access(encode(values), np.arange(n)) == values).all()
        assert (unpack(pack(values)) == values.astype(np.uint64)).all()
