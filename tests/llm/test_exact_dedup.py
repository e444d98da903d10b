import hashlib
import re
from collections import Counter, defaultdict

from corpora import docs, odd_rows

from dqloop.llm.exact_dedup import duplicate_groups, frequent, misra_gries


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        hashlib.sha256(text.encode()).hexdigest(): (min((i for i in ids if i is not None), default=None), Counter(ids)) for text, ids in groups.items()
    }


def check(rows, found):
    assert len(found) == len(rows)
    by_text = defaultdict(list)
    for r in found:
        by_text[r.text_sha256].append(r)
    want = expected(rows)
    assert by_text.keys() == want.keys()
    for digest, group in by_text.items():
        keep, ids = want[digest]
        assert Counter(r.doc_id for r in group) == ids
        assert {(r.keep_id, r.group_size) for r in group} == {(keep, len(group))}
        assert [r.doc_id for r in group if r.kept] == [keep]


def test_groups_equal_a_plain_grouping(spark, scratch):
    rows = odd_rows() + [(1000 - i, "the same line", "en", "x", 13) for i in range(400)] + [(2000 + i, f"text {i % 150}", "en", "x", 5) for i in range(300)]
    check(rows, duplicate_groups(docs(spark, rows, scratch)).collect())


def test_empty_table_and_clashing_columns(spark, scratch):
    frame = docs(spark, odd_rows(), scratch).withColumnsRenamed({"lang": "row", "source": "kept"})
    check(odd_rows(), duplicate_groups(frame).collect())
    assert duplicate_groups(frame.limit(0)).count() == 0


def test_frequent_values_are_found(spark, scratch):
    rows = [(i, "often" if i % 3 == 0 else f"once {i}", None, None, None) for i in range(900)]
    found = [r[0] for r in frequent(docs(spark, rows, scratch), "text", counters=9).collect()]
    assert "often" in found and len(found) <= 10


def test_summary_counts_are_low_by_a_bounded_number():
    stream = ["a"] * 60 + ["b"] * 25 + [str(i) for i in range(100)]
    counts = Counter()
    for i in range(0, len(stream), 7):
        counts = misra_gries(counts, Counter(stream[i : i + 7]), counters=5)
    true = Counter(stream)
    assert len(counts) <= 5
    assert all(true[k] - len(stream) / 6 <= counts[k] <= true[k] for k in true)
