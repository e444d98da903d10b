"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The merges that are possible in a pre-token wait in one bucket per rank.  A
bitmap of the buckets in use, and above it one of its 64-bit words in use, give
the lowest rank by find-first-set, so a pre-token of n bytes takes O(n) queue
steps however long it is.  The pre-token is a linked list; a queued
position whose pair has changed since is skipped when its turn comes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Cuts a text into pre-tokens; merges never cross them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens of at most so many bytes are remembered, up to so many of them in a worker (about 200 bytes each).
CACHED_BYTES, CACHED_TOKENS = 32, 700_000
#: Texts whose tokens are returned together.
TEXTS_AT_ONCE = 500
SCHEMA = "ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"


class BytePairs:
    """A vocabulary of byte strings with their merge ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.split = regex.compile(PATTERN).findall
        self.cache: dict[str, bytes] = {}

    @classmethod
    def read(cls, path: str) -> BytePairs:
        """From a file with a base64 byte string and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one pre-token: the lowest rank merges first, the leftmost pair first among equals."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n, find = len(piece), ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        want: list[int | None] = [None] * n  # the rank of the pair that starts here
        buckets: dict[int, list[int]] = {}
        words: dict[int, int] = {}  # by rank // 64: which of the 64 buckets are in use
        top = 0  # which of the words are in use
        changed = range(n - 1)
        while True:
            for i in changed:
                want[i] = rank = find(piece[i : after[after[i]]])
                if rank is not None:
                    if rank in buckets:
                        heappush(buckets[rank], i)
                    else:
                        buckets[rank] = [i]
                        word = rank >> 6
                        words[word] = words.get(word, 0) | 1 << (rank & 63)
                        top |= 1 << word
            if not top:
                break
            word = (top & -top).bit_length() - 1
            bits = words[word]
            rank = word << 6 | (bits & -bits).bit_length() - 1
            positions = buckets[rank]
            i = heappop(positions)  # the leftmost
            if not positions:
                del buckets[rank]
                words[word] = bits = bits & (bits - 1)
                if not bits:
                    top &= top - 1
            changed = ()
            if want[i] == rank:  # else one of the two has merged with another since
                right = after[i]
                want[right] = want[i] = None
                after[i] = right = after[right]
                left = before[i]
                if right < n:
                    before[right] = i
                    changed = (left, i) if left >= 0 else (i,)
                elif left >= 0:
                    changed = (left,)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def packed(self, piece: str) -> bytes:
        """Ids of a pre-token as little-endian 32-bit integers."""
        found = self.cache.get(piece)
        if found is None:
            raw = piece.encode()
            found = np.array(self.merge(raw), "<u4").tobytes()
            if len(raw) <= CACHED_BYTES:
                if len(self.cache) >= CACHED_TOKENS:
                    self.cache.clear()
                self.cache[piece] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.packed, self.split(text))), "<u4")

    def decode(self, ids) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.asarray(ids).tolist()))


@functools.cache
def _load(path: str) -> BytePairs:
    return BytePairs.read(path)


def encoder(spark: SparkSession, path: str, with_ids: bool = True):
    """A function from a text column to its tokens, as a struct.

    ``path`` is a rank file that the driver can read; it is sent to the
    executors.  The struct has ``ids``, ``n_tokens``, ``ids_sha256`` (of the
    ids as little-endian 32-bit integers) and ``decoded_sha256`` (of the bytes
    that the ids decode to).  ``with_ids=False`` leaves ``ids`` null.  A null
    text counts as empty and has no tokens.
    """
    spark.sparkContext.addFile(path)
    name = path.rstrip("/").rpartition("/")[2]

    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _load(SparkFiles.get(name))
        for column in (batch.slice(i, TEXTS_AT_ONCE) for batch in batches for i in range(0, len(batch), TEXTS_AT_ONCE)):
            ids, n, hashes, decoded = [], [], [], []
            for text in column:
                own = pairs.encode(text.as_py() or "")
                n.append(len(own))
                hashes.append(hashlib.sha256(own.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(pairs.decode(own)).hexdigest())
                ids.append(own.astype(np.int32) if with_ids else None)
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.list_(pa.int32())), pa.array(n, pa.int64()), pa.array(hashes, pa.string()), pa.array(decoded, pa.string())],
                names=["ids", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    tokens.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(tokens, SCHEMA)

    def encoded(text: Column | str) -> Column:
        return udf(text)

    return encoded
