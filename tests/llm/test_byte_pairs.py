import hashlib
import os
import random

import pytest
import tiktoken
from corpora import docs, odd_rows, prose
from hypothesis import given, settings
from hypothesis import strategies as st

from dqloop.llm.byte_pairs import PATTERN, BytePairs, encoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def pairs():
    return BytePairs.read(PATH)


@pytest.fixture(scope="module")
def library(pairs):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


@settings(max_examples=150, deadline=None)
@given(st.one_of(st.text(max_size=60), st.text("abeinorst", max_size=300), st.text(" \n\t'sé1.", max_size=60)))
def test_tokens_equal_the_library(pairs, library, text):
    ids = pairs.encode(text)
    assert ids.tolist() == library.encode_ordinary(text)
    assert pairs.decode(ids).decode() == text


def test_a_merge_that_opens_a_lower_rank_goes_first():
    base = {bytes([b]): b for b in range(256)}
    ranks = base | {b"bc": 300, b"abc": 256, b"cb": 299, b"bcb": 257}
    other = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = BytePairs(ranks), random.Random(2)
    for _ in range(300):
        text = "".join(rng.choices("abc", k=12))
        assert own.encode(text).tolist() == other.encode_ordinary(text)


def test_long_pre_token(pairs, library):
    text = "".join(random.Random(4).choices("etaoinshr", k=50_000))
    assert pairs.encode(text).tolist() == library.encode_ordinary(text)


def test_whole_table(spark, scratch, library):
    rows = odd_rows() + [(50 + i, prose(40, i), None, None, None) for i in range(10)]
    encoded = encoder(spark, PATH)
    frame = docs(spark, rows, scratch).select("text", encoded("text").alias("t"))
    for r in frame.collect():
        text = r.text or ""
        assert r.t.ids == library.encode_ordinary(text) and r.t.n_tokens == len(r.t.ids)
        assert r.t.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert frame.limit(0).collect() == []
