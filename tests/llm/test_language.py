import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from corpora import SCHEMA, odd_rows

from dqloop.llm.language import predictor, train
from dqloop.llm.texts import slices

# Made-up words with the endings of two languages.
ENDINGS = {"aa": ["ation", "ing", "the", "wh"], "bb": ["ung", "keit", "ßer", "sch"]}


def text(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiou", k=2)) + rng.choice(ENDINGS[lang]) for _ in range(n))


def plain_bits(trained, text):
    """The code length, one byte at a time."""
    seen = defaultdict(Counter)
    for t in trained:
        data = b"   " + t.encode()
        for i in range(3, len(data)):
            for k in range(4):
                seen[data[i - k : i]][data[i]] += 1
    data, bits = b"   " + text.encode(), 0.0
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0):
            nexts = seen.get(data[i - k : i])
            if nexts is None:
                continue
            total = sum(nexts.values()) + len(nexts)
            if data[i] in nexts:
                bits -= math.log2(nexts[data[i]] / total)
                break
            bits -= math.log2(len(nexts) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_and_accuracy(spark):
    rows = [(i, text(lang, i), lang, None, None) for i, lang in enumerate(["aa", "bb"] * 20)]
    model = train(spark.createDataFrame(rows + [(99, None, "cc", None, None), (99, "x", None, None, None)], SCHEMA))
    assert model.languages == ["aa", "bb"]
    fresh = ["", "Z", text("aa", 900, 3), "zz qq" + text("bb", 901, 3), "日本 " + text("aa", 902, 2)]
    lengths = next(slices(pa.array(fresh)))
    for own, found in zip(fresh, model.code_lengths(lengths)):
        for lang, bits in zip(model.languages, found):
            assert bits == pytest.approx(plain_bits([r[1] for r in rows if r[2] == lang], own))
    tests = [(i, text(lang, i, 6), lang, None, None) for i, lang in enumerate(["bb", "aa"] * 20, 1000)]
    found = spark.createDataFrame(tests, SCHEMA).select("lang", predictor(model)("text").alias("p")).collect()
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found)


def test_odd_texts(spark):
    frame = spark.createDataFrame(odd_rows(), SCHEMA)
    for r in frame.select("text", predictor(train(frame))("text").alias("p")).collect():
        assert (r.p.lang == "und") == (not any(c.isalpha() for c in r.text or ""))
    untrained = predictor(train(frame.limit(0)))
    assert {r.p.lang for r in frame.select(untrained("text").alias("p")).collect()} == {"und"}
