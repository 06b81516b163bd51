"""Benchmark decontamination with an FM-index of the training text.

A phrase is a window of 10 consecutive words of a benchmark item, or a whole
shorter item. Words are ASCII letters and digits in lower case and all
characters beyond ASCII.

The documents of a task are indexed a few megabytes at a time. Words that no
benchmark item has end any match, so a shard's index covers the runs of
benchmark words that are long enough for a phrase, which loses no occurrence.
Its suffix array gives the Burrows-Wheeler transform, kept as a wavelet tree;
all phrases are searched backwards through the tree's ranks together, and the
rows that they reach are walked to the nearest sampled suffix position. What the
occurrences cover is merged into spans to remove.
"""

from __future__ import annotations

from typing import NamedTuple

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillstar.llm.text_buffers import ALPHANUMERIC, LOWER, hashes, text_function, words

WINDOW_WORDS = 10
#: Every so many positions of a shard keep their place in the text.
SAMPLE_EVERY = 8
#: The phrases are sent to every task, so their number is checked.
MOST_BENCHMARK_BYTES = 64 << 20


class Phrases(NamedTuple):
    """Phrases as numbers of benchmark words (0 pads on the left), with length and item of each."""

    vocabulary: np.ndarray  # sorted hashes; word number i + 2 is vocabulary[i]
    common: np.ndarray  # 2^16 flags: which leading hash bits occur
    words: np.ndarray
    length: np.ndarray
    phrase: np.ndarray  # (phrase, item) pairs: a phrase can belong to several items
    item: np.ndarray
    items: tuple[str, ...]


def benchmark_phrases(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> Phrases:
    """The phrases of all items; rows without an ID, a text or words have none."""
    rows = benchmark.select(id_col, text_col).where(f"{id_col} is not null and {text_col} is not null")
    size = rows.selectExpr(f"coalesce(sum(octet_length({text_col})), 0)").first()[0]
    if size > MOST_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; split it into parts of {MOST_BENCHMARK_BYTES}")
    texts = sorted({(str(r[0]), r[1]) for r in rows.collect()})
    items = tuple(sorted({i for i, _ in texts}))
    place = {item: i for i, item in enumerate(items)}
    encoded = [t.encode() for _, t in texts]
    data = LOWER[np.frombuffer(b"".join(encoded), np.uint8)]
    found = words(data, np.concatenate([[0], np.cumsum([len(e) for e in encoded])]).astype(np.int64), ALPHANUMERIC)
    vocabulary, number = np.unique(hashes(data, found.start, found.end), return_inverse=True)
    windows: dict[tuple[int, ...], set[int]] = {}
    for (item, _), first, last in zip(texts, found.bounds[:-1], found.bounds[1:], strict=True):
        line = (number[first:last] + 2).tolist()
        for at in range(max(1, len(line) - WINDOW_WORDS + 1) if line else 0):
            windows.setdefault(tuple(line[at:at + WINDOW_WORDS]), set()).add(place[item])
    common = np.zeros(1 << 16, bool)
    common[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    padded = np.array([(0,) * (WINDOW_WORDS - len(w)) + w for w in windows], np.int64).reshape(-1, WINDOW_WORDS)
    pairs = [(p, i) for p, owners in enumerate(windows.values()) for i in sorted(owners)]
    phrase, item = np.array(pairs, np.int64).reshape(-1, 2).T
    return Phrases(vocabulary, common, padded, (padded > 0).sum(axis=1), phrase, item, items)


class FMIndex:
    """Counts and places of phrases in a sequence of numbers whose last, and only the last, is 0."""

    def __init__(self, sequence: np.ndarray):
        size = len(sequence)
        _, rank = np.unique(sequence, return_inverse=True)
        reach = 1
        while True:  # sort suffixes by twice as many words each time
            ahead = np.zeros(size, np.int64)
            ahead[:-reach or None] = rank[reach:] + 1 if reach < size else 0
            key = rank * (size + 1) + ahead
            order = np.argsort(key, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) > 0)
            reach *= 2
            if rank[order[-1]] == size - 1 or reach >= size:
                break
        last = sequence[order - 1]  # the transform: the word before each suffix
        self.bits = max(1, int(sequence.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(sequence, minlength=1 << self.bits))])
        self.last, self.levels = last, []
        for bit in reversed(range(self.bits)):  # the wavelet tree, a level a bit, zeros before ones
            ones = last >> bit & 1
            count = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((count, size - count[-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        sampled = order % SAMPLE_EVERY == 0
        self.sampled, self.place, self.sample = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, word: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each word occurs in the transform before `end`."""
        start = np.zeros_like(end)
        for (count, zeros), bit in zip(self.levels, reversed(range(self.bits)), strict=True):
            one = (word >> bit & 1) == 1
            start = np.where(one, zeros + count[start], start - count[start])
            end = np.where(one, zeros + count[end], end - count[end])
        return end - start

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows [low, high) whose suffixes start with each phrase (0 pads on the left)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for word in phrases.T[::-1]:
            go = np.flatnonzero((word > 0) & (high > low))
            known = word[go] < 1 << self.bits
            high[go[~known]] = low[go[~known]]
            go, base = go[known], self.before[word[go[known]]]
            low[go], high[go] = base + self.rank(word[go], low[go]), base + self.rank(word[go], high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position in the sequence of each row's suffix."""
        steps, open_ = np.zeros(len(rows), np.int64), np.flatnonzero(~self.sampled[rows])
        rows = rows.copy()
        while len(open_):
            word = self.last[rows[open_]]
            rows[open_] = self.before[word] + self.rank(word, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.sample[self.place[rows]] + steps


def _occurrences(phrases: Phrases, data: np.ndarray, start: np.ndarray, end: np.ndarray,
                 row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and first word of each occurrence in the words of several texts."""
    nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.length) or not len(start):
        return nothing
    word = hashes(data, start, end)
    known = np.flatnonzero(phrases.common[(word >> np.uint64(48)).astype(np.int64)])
    place = np.minimum(np.searchsorted(phrases.vocabulary, word[known]), len(phrases.vocabulary) - 1)
    same = phrases.vocabulary[place] == word[known]
    known, number = known[same], place[same] + 2
    if not len(known):
        return nothing
    run = np.cumsum((np.diff(known, prepend=-9) > 1) | (np.diff(row[known], prepend=-1) != 0)) - 1
    long = np.bincount(run)[run] >= phrases.length.min()
    known, number, run = known[long], number[long], run[long]
    if not len(known):
        return nothing
    _, run = np.unique(run, return_inverse=True)
    at = np.arange(len(known)) + run  # a 1 after each run, and a 0 at the end
    sequence, source = np.ones(at[-1] + 2, np.int64), np.zeros(at[-1] + 2, np.int64)
    sequence[at], source[at], sequence[-1] = number, known, 0
    index = FMIndex(sequence)
    low, high = index.search(phrases.words)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return phrase, source[index.locate(rows)]


def benchmark_overlap(text: Column, phrases: Phrases) -> Column:
    """What of a text occurs in the benchmark.

    A struct: n_words; n_hit, the words inside occurrences; n_items and
    items_sha256, the number of items found and the SHA-256 of their sorted IDs
    with commas; spans, the merged byte ranges; and cleaned, the text without
    them (null if there are none). A null text has no words.
    """
    def measure(data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        found, size = words(LOWER[data], offsets, ALPHANUMERIC), len(offsets) - 1
        row = found.row
        phrase, first = _occurrences(phrases, LOWER[data], found.start, found.end, row)
        edges = np.zeros(len(row) + 1, np.int64)
        np.add.at(edges, first, 1)
        np.add.at(edges, first + phrases.length[phrase], -1)
        hit = np.cumsum(edges)[:-1] > 0
        items: list[set[int]] = [set() for _ in range(size)]
        owners = np.searchsorted(phrases.phrase, [phrase, phrase + 1])
        for text_at, low, high in zip(row[first], *owners, strict=True):
            items[text_at].update(phrases.item[low:high].tolist())
        spans: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        hits = np.flatnonzero(hit)
        new = np.flatnonzero((np.diff(hits, prepend=-9) > 1) | (np.diff(row[hits], prepend=-1) != 0))
        for a, b in zip(hits[new], hits[np.append(new[1:], len(hits)) - 1] if len(new) else new, strict=True):
            spans[row[a]].append((int(found.start[a] - offsets[row[a]]), int(found.end[b] - offsets[row[a]])))

        def cleaned(i: int) -> str | None:
            if not spans[i]:
                return None
            whole, at, parts = data[offsets[i]:offsets[i + 1]].tobytes(), 0, []
            for low, high in spans[i]:
                parts.append(whole[at:low])
                at = high
            return b"".join([*parts, whole[at:]]).decode()

        names = [sorted(phrases.items[i] for i in s) for s in items]
        return pa.StructArray.from_arrays([
            pa.array(np.diff(found.bounds)), pa.array(np.bincount(row[hit], minlength=size)),
            pa.array([len(n) for n in names], pa.int64()),
            pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], pa.string()),
            pa.array([[{"first": a, "last": b} for a, b in s] for s in spans],
                     pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
            pa.array([cleaned(i) for i in range(size)], pa.string()),
        ], names=["n_words", "n_hit", "n_items", "items_sha256", "spans", "cleaned"])

    return text_function(measure, "n_words long, n_hit long, n_items long, items_sha256 string, "
                                  "spans array<struct<first: long, last: long>>, cleaned string")(text)
