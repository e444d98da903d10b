"""Clusters vectors around centroids, exactly.

Vectors are rounded to whole numbers and turned by a Walsh-Hadamard transform,
which keeps their distances (times the number of components) and moves most of
a vector into its first, coarse coefficients.  The search for the nearest
centroid adds up squared differences from coarse to fine.  A sum only grows, so
a centroid drops out once it exceeds the full distance of another; those that
stay are compared on all coefficients.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.sources.storage import settled

DIMENSIONS = 64
#: Components are multiplied by this and rounded down.
SCALE = 64
#: Rounded components below this size have exact distances in 64 bits.
LIMIT = 1 << 24
#: Coefficients known at the end of each step of the search.
STEPS = (8, 24, DIMENSIONS)


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, in natural order; twice gives the rows times their length."""
    n, size = rows.shape
    width = 1
    while width < size:
        pairs = rows.reshape(n, size // (2 * width), 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
        width *= 2
    return rows


#: Coefficients from coarse to fine, by how often their wave changes its sign.
COARSE_FIRST = np.argsort((np.diff(transform(np.eye(DIMENSIONS, dtype=np.int64)), axis=0) != 0).sum(0), kind="stable")


def coefficients(rows: np.ndarray) -> np.ndarray:
    return transform(rows)[:, COARSE_FIRST]


def components(coefs: np.ndarray) -> np.ndarray:
    """Rows from their coefficients."""
    natural = np.empty_like(coefs)
    natural[:, COARSE_FIRST] = coefs
    return transform(natural) // DIMENSIONS


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller of equals) and the squared distance; both inputs are coefficients."""
    sums = np.stack([((vectors[:, : STEPS[0]] - c[: STEPS[0]]) ** 2).sum(1) for c in centroids], axis=1)
    bound = ((vectors - centroids[sums.argmin(1)]) ** 2).sum(1)
    row, centroid = np.nonzero(sums <= bound[:, None])
    sums = sums[row, centroid]
    for start, end in zip(STEPS, STEPS[1:]):
        sums = sums + ((vectors[row, start:end] - centroids[centroid, start:end]) ** 2).sum(1)
        alive = sums <= bound[row]
        row, centroid, sums = row[alive], centroid[alive], sums[alive]
    order = np.lexsort((centroid, sums, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return centroid[best], sums[best] // DIMENSIONS


@functools.cache
def _coefficients():
    def turn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            fits = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy() == DIMENSIONS)
            values = column.take(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, DIMENSIONS)
            whole = np.isfinite(values).all(1)  # a null reads as NaN
            rounded = np.floor(SCALE * values[whole])
            if (np.abs(rounded) >= LIMIT).any():
                raise ValueError(f"components must be below {LIMIT // SCALE} in size")
            kept = np.zeros(len(column), bool)
            kept[fits[whole]] = True
            offsets = pa.array(np.concatenate([[0], np.cumsum(kept) * DIMENSIONS]), pa.int32())
            turned = pa.array(coefficients(rounded.astype(np.int64)).astype(np.int32).ravel())
            yield pa.ListArray.from_arrays(offsets, turned, mask=pa.array(~kept))

    turn.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(turn, "array<int>")


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, DIMENSIONS)


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            cluster, distance = nearest(_rows(column), centroids) if len(column) else (np.zeros(0, np.int64),) * 2
            yield pa.StructArray.from_arrays([pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], names=["cluster", "distance"])

    assign.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(assign, "cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids in the middle of their vectors, rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = _rows(batch.column(0))
                cluster = nearest(rows, centroids)[0]
                for i in np.unique(cluster):
                    own = rows[cluster == i]
                    sums[i] += np.append(own.sum(0), len(own))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], names=["cluster", "sums"])

    parts = vectors.select("coefs").mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("i", "x"))
    # One row per centroid and component.
    total = np.zeros((len(centroids), DIMENSIONS + 1), object)
    for r in parts.groupBy("cluster", "i").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect():
        total[r.cluster, r.i] = int(r.x)
    sums, counts = components(total[:, :-1]), total[:, -1]
    means = [[int(x) // n for x in row] if n else old for row, n, old in zip(sums, counts, components(centroids).tolist())]
    return coefficients(np.array(means, np.int64))


def _digest(centroid: list[int]) -> str:
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()


def _by_cluster(values: list, kind: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1).cast(kind)


def clusters(vectors: DataFrame, id_column: str, column: str, k: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """The cluster of every vector after some rounds of moving ``k`` centroids.

    Vectors with another number of components than 64, or with one that is null
    or not finite, are left out.  Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256 (with fewer vectors there are fewer
    centroids; equal ids go by their components).  Returns ``id_column``,
    ``cluster``, ``distance`` (squared, of rounded components),
    ``cluster_inertia`` and ``inertia`` (its sums over the cluster and over
    all), and ``centroid_sha256``, one row per vector that takes part.
    """
    turned = settled(vectors.select(F.col(id_column).alias("id"), _coefficients()(column).alias("coefs")), "coefficients").where("coefs IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = turned.orderBy(order, "coefs").limit(k).select("coefs").collect()
    centroids = np.array([r.coefs for r in start], np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if start else 0):
        centroids = _moved(turned, centroids)
    found = settled(turned.select("id", _assigned(centroids)("coefs").alias("a")).select("id", "a.*"), "clusters")
    inertia = [0] * max(1, len(centroids))
    for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect():  # one row per centroid
        inertia[r.cluster] = r.inertia
    digests = [_digest(c) for c in components(centroids).tolist()] or [None]
    return found.select(
        F.col("id").alias(id_column), "cluster", "distance", _by_cluster(inertia, "long").alias("cluster_inertia"),
        F.lit(sum(inertia)).cast("long").alias("inertia"), _by_cluster(digests, "string").alias("centroid_sha256"),
    )
