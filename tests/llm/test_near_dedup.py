import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
from corpora import docs, odd_rows, prose

from dqloop.llm.components import components, merged
from dqloop.llm.near_dedup import aligned, compare, near_duplicate_groups
from dqloop.llm.texts import slices


def edited(text, seed, n=1):
    """The text with n of its words replaced, left out or doubled."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], ["changed"], [words[at]] * 2])
    return " ".join(words)


def shingled(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    """Groups by comparing all pairs."""
    sets, root = [shingled(r[1]) for r in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if (rows[i][1] or "").split() == (rows[j][1] or "").split() or (a and len(a & b) >= 0.8 * len(a | b)):
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i, r in enumerate(rows):
        groups[find(i)].append(r[0])
    return sorted(sorted(map(str, g)) for g in groups.values())


def test_groups_equal_comparing_all_pairs(spark, scratch):
    passage = prose(60, 999)
    rows = [(100 + i, prose(30 + i * 7, i), None, None, None) for i in range(40)]
    rows += [(200 + i, edited(rows[i][1], i, 1 + len(rows[i][1].split()) // 100), None, None, None) for i in range(10, 40)]
    rows += [(300 + i, edited(prose(300, 5000), i, 3), None, None, None) for i in range(40)]  # a large group
    rows += [(400 + i, passage + " " + prose(60, 7000 + i), None, None, None) for i in range(40)]  # only a passage in common
    rows += [r for r in odd_rows() if r[1] is None or "  \t" not in r[1]]
    frame = docs(spark, rows, scratch)
    found = near_duplicate_groups(frame).collect()
    groups, kept = defaultdict(list), defaultdict(int)
    for r in found:
        groups[r.group_id].append(str(r.doc_id))
        kept[r.group_id] += r.kept
    assert set(kept.values()) == {1}
    assert sorted(map(sorted, groups.values())) == plain_groups(rows)
    assert near_duplicate_groups(frame.limit(0)).count() == 0


def test_pairs_within_a_template_are_found(spark, scratch):
    template, rows = prose(170, 1), []
    for i in range(240):
        own = prose(30, 100 + i).split()
        rows.append((i, f"{template} {' '.join(own)}", None, None, None))
        if i % 3 == 0:
            rows.append((1000 + i, f"{template} {' '.join(own[:12])} {prose(18, 5000 + i)}", None, None, None))
    groups = defaultdict(list)
    for r in near_duplicate_groups(docs(spark, rows, scratch)).collect():
        groups[r.group_id].append(str(r.doc_id))
    assert sorted(map(sorted, groups.values())) == plain_groups(rows)


def test_mixtures_of_common_passages_are_told_apart(spark, scratch):
    rng, passages, rows = random.Random(3), [prose(40, 900 + i) for i in range(20)], []
    for i in range(300):
        own = rng.sample(range(20), 10)
        rows.append((i, " ".join(passages[k] for k in own), None, None, None))
        if i % 5 == 0:  # the same but for its last passage
            rows.append((1000 + i, " ".join([*(passages[k] for k in own[:9]), prose(40, i)]), None, None, None))
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(docs(spark, rows, scratch)).collect()}
    sets = {r[0]: shingled(r[1]) for r in rows}
    pairs = [(i, 1000 + i) for i in range(0, 300, 5)]
    assert all(len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for a, b in pairs)
    assert sum(group[a] == group[b] for a, b in pairs) >= 0.9 * len(pairs)
    assert len(set(group.values())) >= 300


def test_aligned_equals_the_plain_recursion():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (rng.sample(range(12), rng.randrange(12)) for _ in "ab")
        for band in (2, 20):
            row = [0] * (len(b) + 1)
            for i, x in enumerate(a):
                new = [0]
                for j, y in enumerate(b):
                    new.append(row[j] + 1 if x == y and abs(i - j) <= band else max(row[j + 1], new[-1]))
                row = new
            assert aligned(np.array(a, np.uint64), np.array(b, np.uint64), band) == row[-1]


def test_long_texts_with_swapped_halves_are_judged_in_seconds():
    words = prose(100_000, 5).split()
    texts = [" ".join(words), " ".join(words[50_000:] + words[:50_000]), " ".join(words[:70_000] + words[70_100:])]
    parts = [next(slices(pa.array([t]), most=1 << 62)) for t in texts]
    start = time.monotonic()
    assert [compare(parts[0], other)[0] for other in parts] == [[True], [False], [True]]
    assert time.monotonic() - start < 20


def test_components_of_a_long_chain_and_a_star(spark, monkeypatch):
    links = [(i, i + 1) for i in range(60)] + [(1000 + i, 500) for i in range(50)] + [(700, 701), (701, 700), (800, 800)]
    for most in (0, 1000):  # joins by a shuffle, and by a broadcast
        monkeypatch.setattr("dqloop.llm.components.BROADCAST_LINKS", most)
        found = dict(components(spark.createDataFrame(links, "x long, y long")).collect())
        assert found == {i: 0 for i in range(1, 61)} | {1000 + i: 500 for i in range(50)} | {701: 700}


def test_new_links_join_earlier_components(spark):
    roots = spark.createDataFrame([(2, 1), (3, 1), (12, 11), (22, 21)], "node long, root long")
    found = merged(roots, spark.createDataFrame([(11, 1), (30, 11), (41, 40)], "x long, y long")).collect()
    assert sorted(map(tuple, found)) == [(2, 1), (3, 1), (11, 1), (12, 1), (22, 21), (30, 1), (41, 40)]
