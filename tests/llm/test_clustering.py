import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from dqloop.llm.clustering import DIMENSIONS, clusters, coefficients, components, nearest

SCHEMA = "vec_id long, embedding array<double>, label int"


def distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def expected(rows, k=16, rounds=3):
    """Rows of the result by plain integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest())[:k]]

    def assign():
        return [min((distance(v, c), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        own = assign()
        members = [[v for (_, v), (_, j) in zip(kept, own) if j == i] for i in range(len(centroids))]
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    own = assign()
    inertia = Counter()
    for d, j in own:
        inertia[j] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return Counter((i, j, d, inertia[j], sum(inertia.values()), digests[j]) for (i, _), (d, j) in zip(kept, own))


def vectors(n, seed):
    rng = random.Random(seed)
    middles = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(9)]
    return [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(middles)], 0) for i in range(n)]


def test_clusters_equal_plain_integers(spark):
    rows = vectors(500, 1)
    rows += [(i + 1000, rows[7][1], 0) for i in range(200)]  # equal vectors, so that some centroids tie
    rows += [(7, rows[7][1], 0), (None, rows[8][1], 0), (2000, None, 0), (2001, [], 0), (2002, [1.0] * 63, 0), (2003, [None] + [1.0] * 63, 0)]
    rows += [(2004, [math.nan] + [1.0] * 63, 0), (2005, [math.inf] * 64, 0), (2006, [1000.25] * 64, 0)]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumnRenamed("label", "cluster")
    assert Counter(map(tuple, clusters(frame, "vec_id", "embedding").collect())) == expected(rows)


def test_few_vectors_and_empty_tables(spark):
    rows = vectors(5, 2)
    frame = spark.createDataFrame(rows, SCHEMA)
    assert Counter(map(tuple, clusters(frame, "vec_id", "embedding").collect())) == expected(rows)
    assert clusters(frame.limit(0), "vec_id", "embedding").count() == 0


def test_vectors_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="components must be below"):
        clusters(spark.createDataFrame([(1, [1e9] * 64, 0)], SCHEMA), "vec_id", "embedding").count()


def test_search_drops_no_nearest_centroid():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-40, 40, (300, DIMENSIONS)), rng.integers(-40, 40, (20, DIMENSIONS))
    b[11] = b[4]
    assert (components(coefficients(a)) == a).all()
    full = ((a[:, None] - b[None]) ** 2).sum(2)
    found = nearest(coefficients(a), coefficients(b))
    assert (found[0] == full.argmin(1)).all() and (found[1] == full.min(1)).all()
