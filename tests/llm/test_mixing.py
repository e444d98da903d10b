import random
import re
from collections import Counter, defaultdict

import pytest
from corpora import docs, odd_rows, prose

from dqloop.llm.mixing import BLOCK_WORDS, block_quotas, mix


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets by filling one source after the other up to its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if most * sizes[s] <= level * weight[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        out |= {s: most * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


@pytest.mark.parametrize("shard_words", [10**7, 4_000])
def test_sources_reach_their_targets(spark, scratch, shard_words):
    rng = random.Random(1)
    rows = odd_rows() + [(i, prose(rng.randint(1, 200), i), None, rng.choice(["a", "a", "a", "b", "é", "Z", None]), None) for i in range(300)]
    frame = docs(spark, rows, scratch)
    found = mix(frame, shard_words=shard_words).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(
        (i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t, _, s, _ in rows
    )
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = targets(size)
    for s in size:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= BLOCK_WORDS * len({r.shard for r in found})
    key = lambda r: (str(r.doc_id), r.size, r.taken)
    assert sorted(map(key, mix(frame, shard_words=shard_words).collect())) == sorted(map(key, found))
    assert mix(frame.limit(0)).collect() == []


def test_quotas_equal_seat_by_seat_allocation(spark):
    rng = random.Random(2)
    shares = [(shard, s, rng.choice([0.3, 1, 5, 40]) * BLOCK_WORDS * rng.random()) for shard in range(40) for s in range(rng.randint(1, 9))]
    found = {(r.shard, r.number): r.quota for r in block_quotas(spark.createDataFrame(shares, "shard long, number int, words double")).collect()}
    for shard in range(40):
        own = {s: w for g, s, w in shares if g == shard}
        seats = dict.fromkeys(own, 0)
        for _ in range(int(sum(own.values()) / BLOCK_WORDS + 0.5)):
            seats[max(own, key=lambda s: own[s] / (2 * seats[s] + 1))] += 1
        assert seats == {s: found[shard, s] for s in own}
