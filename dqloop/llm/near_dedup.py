"""Near-duplicate texts by Order MinHash.

A sketch takes the few five-word shingles with the least hashes, each labelled
with its occurrence in the text, and keeps them in text order; texts a few
edits apart are likely to share a sketch, texts that only share some words or
hold them in another order are not.  Every text of a bucket (one sketch) is
compared with a leader or a few, so the pairs grow with the texts and not
with the square of a bucket; a pair counts once its shingles have been aligned.

Passages that many texts hold fill buckets with texts of many groups.  Those
texts go on to finer buckets: by several sketches at once, which tells apart
mixtures of common passages, and by shingles that their leader lacks, which
tells apart the texts within a template.  This ends when no bucket holds several groups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dqloop.llm.components import merged
from dqloop.llm.exact_dedup import normalized
from dqloop.llm.rows import numbered
from dqloop.llm.texts import SLICE_BYTES, TextSlice, mix, slices
from dqloop.sources.storage import materialize, new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a text, and shingles in each: texts at the similarity share each sketch with probability 0.8**3.
SKETCHES, KEPT = 16, 3
#: Neighbouring sketches that make a finer bucket.
JOINED = 3
#: Shingles that a text's leader lacks, each a finer bucket: those with the least hashes.
OWN = 32
#: Leaders of each finer bucket; more mean fewer turns with more pairs to compare.
DRAWN = 3
#: Turns over finer buckets of all texts, each with new leaders; later buckets lie within one leader's.
OPEN_TURNS = 2
#: Pairs to compare are broadcast up to so many, 24 bytes each, and joined by a shuffle beyond.
BROADCAST_ROWS = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where each text's begin; a text under five words is one shingle."""
    start, end = texts.word_spans()
    words, first = texts.hashes(start, end), np.searchsorted(start, texts.bounds)
    hashes = np.zeros(len(words), np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    for k in range(SHINGLE):
        there = np.flatnonzero(text[: len(words) - k] == text[k:])
        hashes[there] = hashes[there] * _STEP + words[there + k]
    n = np.diff(first)
    whole = np.arange(len(words)) < (first[:-1] + np.maximum(n - SHINGLE + 1, np.minimum(n, 1)))[text]
    return mix(hashes[whole]), np.concatenate([[0], np.cumsum(np.maximum(n - SHINGLE + 1, np.minimum(n, 1)))])


def labelled(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Makes a text's equal shingles differ by their occurrence."""
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    order = np.argsort(hashes + text * _STEP, kind="stable")
    run = (hashes + text * _STEP)[order]
    fresh = np.concatenate([[True], run[1:] != run[:-1]])[: len(run)]
    nth = np.arange(len(run)) - np.maximum.accumulate(np.where(fresh, np.arange(len(run)), 0))
    out = hashes.copy()
    out[order] = mix(hashes[order] + nth.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return out


def sketch(texts: TextSlice) -> np.ndarray:
    """A row of sketches for every text; those of a text without words mean nothing."""
    hashes, first = shingles(texts)
    hashes = labelled(hashes, first)
    out = np.zeros((len(texts), SKETCHES), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if not len(full):
        return out
    places = np.arange(len(hashes), dtype=np.uint64)
    bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    for k in range(SKETCHES):
        keys = mix(hashes ^ np.uint64((k + 1) * 0xA0761D6478BD642F & (1 << 64) - 1)) & ~bits | places
        least = np.full((len(full), KEPT), bits)
        for i in range(KEPT):
            found = np.minimum.reduceat(keys, first[full])
            rest = found != np.uint64(0xFFFFFFFFFFFFFFFF)
            least[rest, i] = found[rest] & bits
            keys[least[rest, i]] = np.uint64(0xFFFFFFFFFFFFFFFF)
        least.sort(axis=1)  # text order
        for i in range(KEPT):
            there = least[:, i] < len(hashes)
            out[full[there], k] = out[full[there], k] * _STEP + hashes[least[there, i]]
        out[:, k] = mix(out[:, k] + np.uint64(k))
    return out


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        n, rows = [np.zeros(0, int)], [np.zeros((0, SKETCHES), np.uint64)]
        for texts in slices(column):
            n.append(np.diff(np.searchsorted(texts.word_spans()[0], texts.bounds)))
            rows.append(sketch(texts))
        values = np.concatenate(rows).view(np.int64)
        offsets = np.arange(0, values.size + 1, SKETCHES, dtype=np.int32)
        yield pa.StructArray.from_arrays([pa.array(np.concatenate(n)), pa.ListArray.from_arrays(offsets, values.ravel())], names=["n_words", "keys"])


def aligned(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Most entries of a that can be matched with equal ones of b in the same order.

    Neither holds an entry twice.  Matches lie within a band: their places differ by ``band`` at most.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= band]
    if (j[1:] > j[:-1]).all():
        return len(j)
    ends: list[int] = []  # the least end of a rising chain of each length
    for place in j.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends)


def compare(a: TextSlice, b: TextSlice) -> tuple[list[bool], list[np.ndarray]]:
    """For two slices of as many texts: which pairs share 80 % of their shingles, in the same order,
    and the ``OWN`` least shingles that the first text has and the second lacks."""
    alike, own, parts = [], [], []
    for texts in (a, b):
        hashes, first = shingles(texts)
        parts.append((hashes, labelled(hashes, first), first))
    for i in range(len(a)):
        (x, v), (y, w) = ((np.unique(h[f[i] : f[i + 1]]), u[f[i] : f[i + 1]]) for h, u, f in parts)
        rest = np.setdiff1d(x, y, assume_unique=True)
        both = len(x) - len(rest)
        near = both > 0 and both >= SIMILARITY * (len(x) + len(y) - both)
        every = len(v) + len(w)
        alike.append(bool(near and 2 * aligned(v, w, int((1 - SIMILARITY) * every) + 1) >= SIMILARITY * every))
        own.append(rest[:OWN])
    return alike, own


def _compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for a, b in batches:
        sizes = np.cumsum(pc.add(pc.binary_length(a), pc.binary_length(b)).to_numpy(zero_copy_only=False).astype(np.int64))
        alike, own, row = [], [np.zeros(0, np.uint64)], 0
        while row < len(a):
            before = sizes[row - 1] if row else 0
            n = max(1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")) - row)
            found = compare(*(next(slices(column.slice(row, n), most=1 << 62)) for column in (a, b)))
            alike, own, row = alike + found[0], own + found[1], row + n
        offsets = np.cumsum([len(x) for x in own], dtype=np.int32)
        yield pa.StructArray.from_arrays([pa.array(alike, pa.bool_()), pa.ListArray.from_arrays(offsets, np.concatenate(own).view(np.int64))], names=["alike", "own"])


def _udfs():
    _sketches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    _compare.__annotations__ = {"batches": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    return F.arrow_udf(_sketches, "n_words long, keys array<long>"), F.arrow_udf(_compare, "alike boolean, own array<long>")


def bucket_leaders(members: DataFrame, turn: int) -> DataFrame:
    """``key``, ``leader`` and ``leader_group`` for each bucket that holds several groups: one leader
    in the first turn, up to ``DRAWN`` later.

    The same orders of the texts decide in all buckets, so that a large group
    meets few leaders; every turn has orders of its own.
    """
    orders = [F.struct(F.xxhash64("likeness", F.lit(turn), F.lit(i)).alias("order"), "node", "group") for i in range(DRAWN if turn else 1)]
    least = [F.min(order).alias(f"l{i}") for i, order in enumerate(orders)]
    found = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), *least).where("low != high")
    leaders = F.array(*[F.struct(F.col(f"l{i}.node").alias("leader"), F.col(f"l{i}.group").alias("leader_group")) for i in range(len(least))])
    return found.select("key", F.explode(F.array_distinct(leaders)).alias("l")).select("key", "l.*")


def candidate_pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Each ``node`` with every ``leader`` of another group that it meets, their groups, and the number of buckets they ``share``.

    ``leaders`` should be stored, so that a large bucket's members are split over tasks.
    """
    met = members.join(leaders, "key").where("group != leader_group")
    return met.groupBy("node", "leader").agg(F.count("*").alias("share"), F.first("group").alias("group"), F.first("leader_group").alias("leader_group"))


def finer_buckets(texts: DataFrame, met: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """Members of finer buckets: the texts that have met a leader whose bucket still holds several groups.

    ``met`` has the compared pairs, ``roots`` the groups found so far.  After
    ``OPEN_TURNS``, a bucket holds only texts that met the same leader and share
    two shingles that it lacks, so buckets shrink until none holds several groups.
    """
    groups = [roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("node", "leader")]
    now = met.join(groups[0], "node", "left").withColumn("group", F.coalesce("node_root", "node"))
    unlike = now.where("NOT alike").join(groups[1], "leader", "left")
    several = unlike.where(F.col("group") != F.coalesce("leader_root", "leader")).select("leader").distinct()
    left = now.join(several, "leader", "left_semi").groupBy("node", "group")
    left = left.agg(F.max_by(F.struct("own", "leader"), F.struct("share", "leader")).alias("met")).select("node", "group", "met.*").join(texts, "node")
    if turn > OPEN_TURNS:
        pairs = F.transform("own", lambda shingle, i: F.xxhash64("leader", shingle, F.get("own", (i + 1) % F.size("own"))))
        return left.select("node", "group", "likeness", F.explode(pairs).alias("key"))
    joined = F.transform(F.sequence(F.lit(0), F.lit(SKETCHES - 1)), lambda i: F.xxhash64(*(F.get("keys", (i + k) % SKETCHES) for k in range(JOINED))))
    return left.select("node", "group", "likeness", F.explode(F.concat(joined, "own")).alias("key"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text: str = "text", row: str | None = None) -> DataFrame:
    """Each row's group of near duplicates.

    Texts are read again to compare them, so unless ``row`` names a column of
    stored numbers, they are stored with one first.  Returns ``id_column``,
    ``group_id`` (the smallest id in the group), ``group_size``, ``kept`` and
    ``row`` (the number), one row per input row; one row of each group is kept.
    Groups are joined by chains of similar texts.  Texts that differ in white
    space alone are equal, as are null and empty texts.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-dedup")
    sketches, compared = _udfs()
    if row is None:
        docs, row = numbered(docs.select(id_column, text))
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"), F.col(row).alias("row"))
    rows = materialize(spark, docs.select("id", "row", F.sha2(F.trim(normalized("text")), 256).alias("digest"), sketches("text").alias("s")), f"{folder}/sketches")
    # Equal texts have equal sketches; one row stands for all.
    texts = rows.groupBy("digest").agg(F.min(F.struct("row", "s")).alias("x")).select("digest", F.col("x.row").alias("node"), "x.s.*")
    texts = materialize(spark, texts.withColumn("likeness", F.xxhash64("keys")), f"{folder}/texts")

    def comparison(pairs: DataFrame, path: str) -> DataFrame:
        """Stored pairs with what comparing their texts gives."""
        few = F.broadcast if pairs.count() <= BROADCAST_ROWS else lambda some: some
        a = docs.select(F.col("row").alias("node"), F.col("text").alias("a")).join(few(pairs), "node")
        b = docs.select(F.col("row").alias("leader"), F.col("text").alias("b")).join(few(pairs.select("leader").distinct()), "leader", "left_semi")
        return materialize(spark, a.join(b, "leader").select(*pairs.columns, compared("a", "b").alias("c")).select(*pairs.columns, "c.*"), path)

    members = texts.where("n_words > 0").select("node", F.col("node").alias("group"), "likeness", F.explode("keys").alias("key"))
    roots, turn = spark.createDataFrame([], "node long, root long"), 0
    while True:
        leaders = materialize(spark, bucket_leaders(members, turn), f"{folder}/leaders-{turn}")
        met = comparison(materialize(spark, candidate_pairs(members, leaders), f"{folder}/pairs-{turn}"), f"{folder}/met-{turn}")
        if met.isEmpty():
            break
        links = met.where("alike").select("group", "leader_group")
        turn += 1
        if not links.isEmpty():
            roots = materialize(spark, merged(roots, links), f"{folder}/roots-{turn}")
        members = materialize(spark, finer_buckets(texts, met, roots, turn), f"{folder}/members-{turn}")

    groups = texts.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    members = materialize(spark, rows.select("id", "row", "digest").join(groups, "digest").drop("digest"), f"{folder}/members")
    least = members.groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first"), F.count("*").alias("group_size"))
    least = materialize(spark, least, f"{folder}/least")  # so that a large group's rows are split over tasks
    return members.join(least, "root").select(
        F.col("id").alias(id_column), F.col("first.id").alias("group_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "row"
    )
