"""An n-gram language model in a trie that tasks map into memory.

Level 1 holds the words, level n the successors of the (n-1)-grams.  A level
lies in parts, each for a range of contexts: for every context a pointer to its
first successor (Elias-Fano), the successors' word numbers, which a search
finds within the context's own range, and log probabilities in one byte each.
Each n-gram gives up a discount; what its context gathers that way is dealt to
all words as the shorter context would, so probabilities sum to 1.
Spark counts n-grams level by level and builds each part in a task of its own.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dqloop.llm.elias_fano import access, encode
from dqloop.llm.texts import slices
from dqloop.sources.storage import materialize, new_work_dir

ORDER = 3
#: n-grams of two words and more enter the trie from this count: all of them, since most occur once.
MIN_COUNT = 1
DISCOUNT = 0.7
ADDED = 0.1
#: Tokens of the corpus for each part of a level.
PART_TOKENS = 4_000_000
SLICE_BYTES = 2_000_000
END = np.uint64(0x5BD1E995C6A4A793)
#: Log10 probabilities are stored in 256 steps, from 0 to the least that the corpus can hold.
STEPS = 255


def _open(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (LocalFileSystem(), folder)


def save(folder: str, arrays: dict[str, np.ndarray]) -> None:
    files, path = _open(folder)
    files.create_dir(path, recursive=True)
    for name, array in arrays.items():
        with files.open_output_stream(f"{path}/{name}.npy") as out:
            buffer = io.BytesIO()
            np.save(buffer, array)
            out.write(buffer.getbuffer())


def load(folder: str, name: str) -> np.ndarray:
    """Memory-mapped where the shared folder is mounted, else read whole."""
    files, path = _open(folder)
    if isinstance(files, LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r").view(np.ndarray)
    with files.open_input_file(f"{path}/{name}.npy") as source:
        return np.load(io.BytesIO(source.read()))


def pack(values: np.ndarray) -> bytes:
    """Rising or small numbers in little space."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def quantised(probability: np.ndarray, step: float) -> np.ndarray:
    return np.clip(np.rint(-np.log10(probability) / step), 0, STEPS).astype(np.uint8)


@dataclass
class Level:
    """Parts in order: the first key (word hash or context) of each, its first node, and its folder."""

    first_keys: np.ndarray
    first_nodes: np.ndarray
    folders: list[str]
    loaded: dict[tuple[int, str], np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"loaded": {}}

    def array(self, part: int, name: str) -> np.ndarray:
        if (part, name) not in self.loaded:
            self.loaded[part, name] = load(self.folders[part], name)
        return self.loaded[part, name]

    def by_part(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each part that keys belong to, and their places."""
        parts = np.searchsorted(self.first_keys, keys, "right")  # counted from 1; 0 lies before all parts
        order = np.argsort(parts.astype(np.min_scalar_type(len(self.folders))), kind="stable")  # small numbers sort faster
        ends = np.cumsum(np.bincount(parts, minlength=len(self.folders) + 1))
        for part in np.flatnonzero(np.diff(ends)):
            yield int(part), order[ends[part] : ends[part + 1]]


@dataclass
class Trie:
    levels: list[Level]
    n_tokens: int
    n_words: int

    @property
    def step(self) -> float:
        """Between stored log10 probabilities; the least is that of an n-gram seen once in a context that is the whole corpus."""
        return np.log10(max(self.n_tokens, 1) / (1 - DISCOUNT)) / STEPS

    def words(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number (-1: unknown) and count."""
        number, count = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64)
        level = self.levels[0]
        for part, places in level.by_part(hashes):
            keys = level.array(part, "words")
            at = np.minimum(np.searchsorted(keys, hashes[places]), len(keys) - 1)
            known = keys[at] == hashes[places]
            number[places[known]] = level.first_nodes[part] + at[known]
            count[places[known]] = level.array(part, "counts")[at[known]]
        return number, count

    def successors(self, n: int, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For pairs of a context and a word: the node in level n (-1: none), its own probability
        (0 without a node), and the share that the context leaves to shorter ones."""
        node, own_share, left = np.full(len(words), -1), np.zeros(len(words)), np.ones(len(words))
        shares = 10.0 ** (-self.step * np.arange(STEPS + 1))
        level = self.levels[n - 1]
        for part, places in level.by_part(contexts):
            pointers = {name: level.array(part, name) for name in ("high", "ones", "low")}
            own, word = contexts[places] - level.first_keys[part], words[places]
            there = np.flatnonzero(own < len(pointers["low"]) - 1)
            places, own, word = places[there], own[there], word[there]
            low, end = access(pointers, own), access(pointers, own + 1)
            ids, high = level.array(part, "ids"), end.copy()
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) >> 1
                less = ids[middle] < word[open_]
                low[open_[less]], high[open_[~less]] = middle[less] + 1, middle[~less]
                open_ = open_[low[open_] < high[open_]]
            found = (low < end) & (ids[np.minimum(low, len(ids) - 1)] == word)
            node[places[found]] = level.first_nodes[part] + low[found]
            own_share[places[found]] = shares[level.array(part, "probabilities")[low[found]]]
            left[places] = shares[level.array(part, "left")[own]]
        return node, own_share, left


def tokens(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """63-bit hashes of lower-cased words with an end after each text, and where texts start, slice by slice."""
    for texts in slices(column, SLICE_BYTES):
        start, end = texts.word_spans()
        first = np.searchsorted(start, texts.bounds)
        yield np.insert(texts.hashes(start, end, lower=True) >> np.uint64(1), first[1:], END), first + np.arange(len(first))


def follow(trie: Trie, number: np.ndarray, first: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For n from 2 to the order: the places of tokens whose n-1 predecessors are a node, that
    node, and the n-gram's own probability and the share left as in ``successors``; for a level
    that the trie doesn't have yet, only the places and nodes."""
    node, starts = number, np.zeros(len(number), bool)
    starts[first[:-1][first[:-1] < len(number)]] = True
    for n in range(2, order + 1):
        context = np.concatenate([[-1], node[:-1]])[: len(number)]
        context[starts] = -1
        places = np.flatnonzero(context >= 0)
        if n > len(trie.levels):
            yield places, context[places], np.zeros(0), np.zeros(0)
            return
        node = np.full(len(number), -1)
        node[places], own, left = trie.successors(n, context[places], number[places])
        yield places, context[places], own, left


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[fresh], np.add.reduceat(counts, fresh) if len(fresh) else counts


def _add_level(docs: DataFrame, trie: Trie, parts: int, folder: str) -> Level:
    """Counts n-grams one word longer than the trie's and builds their level."""
    n = len(trie.levels) + 1
    contexts = (1 << 63) if n == 1 else int(trie.levels[-1].first_nodes[-1])
    span = -(-contexts // parts)
    step = trie.step

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for hashes, first in tokens(batch["text"]):
                if n == 1:
                    keys = hashes
                else:
                    number = trie.words(hashes)[0]
                    places, context, *_ = list(follow(trie, number, first, n))[-1]
                    places, context = places[number[places] >= 0], context[number[places] >= 0]
                    keys = context.astype(np.uint64) * np.uint64(trie.n_words) + number[places].astype(np.uint64)
                keys, counts = np.unique(keys, return_counts=True)
                found.append((keys, counts))
                if len(found) == 16:
                    found = [_summed(*map(np.concatenate, zip(*found)))]
        if found:
            keys, counts = _summed(*map(np.concatenate, zip(*found)))
            part = (keys if n == 1 else keys // np.uint64(trie.n_words)) // np.uint64(span)
            ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
            for p in np.flatnonzero(np.diff(ends)):
                own = slice(ends[p], ends[p + 1])
                yield pa.RecordBatch.from_pydict({"part": pa.array([int(p)]), "keys": [pack(keys[own])], "counts": [pack(np.cumsum(counts[own]))]})

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        counts = [np.diff(unpack(c), prepend=np.uint64(0)).astype(np.int64) for c in rows["counts"]]
        keys, counts = _summed(np.concatenate([unpack(k) for k in rows["keys"]]), np.concatenate(counts))
        total = int(counts.sum())
        if n == 1:
            arrays, size = {"words": keys, "counts": counts}, len(keys)
        else:
            context = (keys // np.uint64(trie.n_words)).astype(np.int64) - part * span
            size_of = np.bincount(context, weights=counts)
            kept = counts >= MIN_COUNT
            context, ids, counts = context[kept], (keys % np.uint64(trie.n_words)).astype(np.uint32 if trie.n_words < 1 << 32 else np.int64)[kept], counts[kept]
            size = len(ids)
            chance = (counts - DISCOUNT) / size_of[context]
            left = 1 - np.bincount(context, weights=chance, minlength=len(size_of))  # 1 for a context that nothing follows
            pointers = encode(np.concatenate([[0], np.cumsum(np.bincount(context, minlength=len(size_of)))]))
            arrays = pointers | {"ids": ids, "probabilities": quantised(chance, step), "left": quantised(left, step)}
        path = f"{folder}/level-{n}/{part}-{uuid.uuid4().hex[:8]}"  # a task that runs again writes anew
        if size:
            save(path, arrays)
        return pd.DataFrame({"part": [part], "size": [size], "total": [total], "folder": [path]})

    counted = docs.select("text").mapInArrow(count, "part long, keys binary, counts binary")
    built = counted.groupBy("part").applyInPandas(build, "part long, size long, total long, folder string")
    # One row for each part.
    rows = [r for r in materialize(docs.sparkSession, built, f"{folder}/parts-{n}").orderBy("part").collect() if r["size"]]
    nodes = np.concatenate([[0], np.cumsum([r["size"] for r in rows], dtype=np.int64)]).astype(np.int64)
    if n == 1:
        trie.n_tokens, trie.n_words = sum(r["total"] for r in rows), int(nodes[-1])
    return Level(np.array([r["part"] * span for r in rows], np.uint64 if n == 1 else np.int64), nodes, [r["folder"] for r in rows])


def train(docs: DataFrame, order: int = ORDER) -> Trie:
    """Learns from every ``text``; null texts count as empty."""
    folder = new_work_dir(docs.sparkSession, "ngrams")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    trie = Trie([], 0, 0)
    for _ in range(order):
        level = _add_level(docs, trie, 1 + size // (6 * PART_TOKENS), folder)
        if not level.folders:
            break
        trie.levels.append(level)
    return trie


def probabilities(trie: Trie, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token: whether it is known, its probability from word counts alone, and that after the tokens before it."""
    number, count = trie.words(hashes) if trie.levels else (np.full(len(hashes), -1), np.zeros(len(hashes)))
    base = (count + ADDED) / (trie.n_tokens + ADDED * (trie.n_words + 1))
    best = base.copy()
    for places, _, own, left in follow(trie, number, first, len(trie.levels)):
        best[places] = own + left * best[places]
    return count > 0, base, best


def scorer(trie: Trie):
    """A function from a text column to a struct: ``n_tokens`` (words and the end),
    ``n_known``, ``base_score`` (from word counts alone) and ``score``, both log10
    probabilities of the whole text.  A null text counts as empty: only its end is scored."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            out = [np.zeros((4, 0))]
            for hashes, first in tokens(column):
                known, base, best = probabilities(trie, hashes, first)
                out.append(np.add.reduceat([np.ones(len(hashes)), known, np.log10(base), np.log10(best)], first[:-1], axis=1))
            n, known, base, best = np.concatenate(out, axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(best)], names=["n_tokens", "n_known", "base_score", "score"]
            )

    score.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    udf = F.arrow_udf(score, "n_tokens long, n_known long, base_score double, score double")

    def scored(text: Column | str) -> Column:
        return udf(text)

    return scored
