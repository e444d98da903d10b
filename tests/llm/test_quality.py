import random
import string
from collections import Counter

from corpora import docs, odd_rows, prose

from dqloop.llm.quality import quality

SPACE = " \t\n\x0b\x0c\r"


def counted(text):
    """The counts, one word at a time."""
    text = text or ""
    words = "".join(" " if c in SPACE else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(SPACE)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def verdicts(frame):
    return frame.select("doc_id", "text", quality("text").alias("q")).select("doc_id", "text", "q.*").collect()


def test_counts_equal_a_plain_count(spark, scratch):
    rng = random.Random(3)
    texts = [prose(rng.randint(1, 60), i) for i in range(20)]
    texts += [("one two three four five six seven eight\n" * 3) + prose(30, 1), "x\n\nx\n x\nx ", "# a\n# a\n|é|", "w " * 40]
    rows = odd_rows() + [(100 + i, t, None, None, None) for i, t in enumerate(texts)]
    for r in verdicts(docs(spark, rows, scratch)):
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counted(r.text)
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_compression_bands_reject_repetitive_and_random_text(spark, scratch):
    rng = random.Random(5)
    repetitive = " ".join(f"item {i % 7} of {i % 5} is {'in stock' if i % 3 else 'sold'}" for i in range(400))
    noise = " ".join("".join(rng.choices(string.ascii_letters + string.digits + "+/", k=30)) for _ in range(300))
    hidden = prose(2_000, 1) + " " + " ".join(f"{i % 4} ok {i % 3}" for i in range(3_000))
    rows = [(1, prose(50, 1), *[None] * 3), (2, prose(5_000, 2), *[None] * 3), (3, repetitive, *[None] * 3), (4, noise, *[None] * 3), (5, hidden, *[None] * 3)]
    assert {r.doc_id: r.kept for r in verdicts(docs(spark, rows, scratch))} == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_junk_is_found_at_the_start_and_at_the_end(spark, scratch):
    # Made-up prose and random characters, 4 KB together.
    good, junk = prose(600, 1)[:2_048], "".join(random.Random(6).choices(string.ascii_letters + string.digits + "+/", k=1_950))
    rows = [(1, good + junk, *[None] * 3), (2, junk + good, *[None] * 3), (3, prose(1_200, 1)[:3_998], *[None] * 3)]
    assert {r.doc_id: r.kept for r in verdicts(docs(spark, rows, scratch))} == {1: False, 2: False, 3: True}


def test_empty_table(spark, scratch):
    assert verdicts(docs(spark, odd_rows(), scratch).limit(0)) == []
