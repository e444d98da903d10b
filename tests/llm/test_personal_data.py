import re
import time

from corpora import docs, odd_rows, prose
from pyspark.sql import Row
from pyspark.sql import functions as F

from dqloop.llm.personal_data import LABELERS, PATTERNS, find, reliabilities, spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            odd, even = digits[::-1][::2], digits[::-1][1::2]
            fits = {
                "email": True,
                "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else None,
                "card": 16 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0,
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                out.append((kind, *m.span()))
    return out


# Made-up personal data.
TEXTS = [
    "mail jo.e@a-b.example.com_x@y.example, 𝒳 é a@b.c.d.", "1.2.3.4.5.6.7.8 999.1.1.1.1 10.0.0.255 0010.00.1.1 1.2.3", "a@b c@d. @x.y a@@b.c",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111111111111111", "5 4111111111111111 41111111111111110", "+1 (017) 555-7713 +12 +1234567 +49-30-1234567-",
    "+1.2.3.4.5.6.7.8 +1234567890123456", "a@b" + ".c" * 20_000, "1 " * 20_000, "x" * 50_000 + "@a.b",
]


def test_base_spans_equal_the_plain_patterns(spark, scratch):
    rows = odd_rows() + [(100 + i, t, None, None, None) for i, t in enumerate(TEXTS)]
    frame = docs(spark, rows, scratch).withColumnRenamed("lang", "email")
    found = find(frame).collect()
    want = sorted((str(r[0]), [x for x in plain(r[1])]) for r in rows)
    assert sorted((str(r.doc_id), [tuple(s) for s in r.base]) for r in found) == want
    assert find(frame.limit(0)).collect() == []


def test_names_are_found_by_votes(spark, scratch):
    rows = [(i, f"{prose(20, i)}. Contact: Maria Lopez, mail m{i}@a.example. {prose(20, -i)}", *[None] * 3) for i in range(30)]
    rows += [(100 + i, f"{prose(20, i)} in the Golden Harbour {prose(20, -i)}", *[None] * 3) for i in range(300)]
    for r in find(docs(spark, rows, scratch)).collect():
        text = dict((x[0], x[1]) for x in rows)[r.doc_id]
        assert [text[s.start : s.end] for s in r.more] == (["Maria Lopez"] if r.doc_id < 100 else [])


def test_a_labeler_that_agrees_with_the_others_is_trusted():
    votes = lambda *v, n: Row(**dict(zip(LABELERS, v)), n=n)
    rows = [votes(1, 1, 1, 1, n=100), votes(0, -1, -1, 0, n=900), votes(0, 1, 1, 0, n=5)]
    chances = reliabilities(rows)
    assert chances[0] > 0.95 and chances[1] < 0.05 and chances[1] < chances[2]


def test_matches_of_a_long_text_are_placed_in_seconds(spark):
    text = "".join(f"{'é' * (i % 5)}u{i}@example.com " for i in range(100_000))  # made-up addresses
    frame = spark.createDataFrame([(1, text)], "doc_id long, text string")
    start = time.monotonic()
    found = frame.select(spans(F.col("text"), PATTERNS["email"]).alias("s")).first().s
    assert time.monotonic() - start < 60
    assert [(s.start, s.end) for s in found] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+", text)]
