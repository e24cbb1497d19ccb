"""Stretches of a text that repeat themselves: a phrase written again and again.

A run with period p and n words is a place i whose words agree with those from i + p on
for n - p words. Such pairs of places come out of the suffixes of a text: classes of
suffixes are united by decreasing length of what they have in common, and each class
keeps its places in order. When two places become neighbours in a class, their
distance is a period if it is not longer than what they share.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

#: The shortest run, and how often it must at least hold its period.
SHORTEST, TIMES = 6, 4
#: What the ends of such a run's first two periods have in common at least.
SHARED = SHORTEST - 1

Run = tuple[int, int, int]


def repeated_places(words: np.ndarray) -> np.ndarray:
    """Places (hashed words) where a sequence of ``SHARED`` words starts that starts elsewhere too."""
    n = len(words) - SHARED + 1
    if n < 2:
        return np.zeros(0, np.int64)
    grams = words[:n].copy()
    with np.errstate(over="ignore"):
        for i in range(1, SHARED):
            grams = (grams ^ (grams >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words[i : n + i]
    order = np.argsort(grams, kind="stable")
    same = grams[order][1:] == grams[order][:-1]
    return order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]


def common_starts(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes at ``places`` in alphabetic order, and how many words each shares with the one before it.

    Ranks by the first 1, 2, 4, ... words are refined until they tell all these suffixes apart.
    """
    n = len(words)
    ranks = [np.unique(words, return_inverse=True)[1] + 1]
    while len(np.unique(ranks[-1][places])) < len(places):
        rank, step = ranks[-1], 1 << (len(ranks) - 1)
        further = np.zeros(n, np.int64)
        further[: max(n - step, 0)] = rank[step:]
        ranks.append(np.unique(rank * (n + 1) + further, return_inverse=True)[1] + 1)
    order = places[np.argsort(ranks[-1][places])]
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(len(left), np.int64)
    for i in reversed(range(len(ranks))):
        at = (left < n) & (right < n)
        # A rank stands for 2^i words only where the text has as many left.
        at &= (np.maximum(left, right) + (1 << i)) <= n
        at[at] = ranks[i][left[at]] == ranks[i][right[at]]
        for side in (left, right, shared):
            side[at] += 1 << i
    return order, shared


def runs(words: np.ndarray) -> list[Run]:
    """All runs (start, length, period) of the hashed words, by start, then period.

    A run has at least ``SHORTEST`` words and ``TIMES`` periods, its period is its
    smallest one, and it cannot be longer on either side.
    """
    places = repeated_places(words)
    if not len(places):
        return []
    order, shared = common_starts(words, places)
    found: set[Run] = set()
    members: dict[int, list[int]] = {}
    owner = np.arange(len(order)).tolist()

    def top(i: int) -> int:
        while owner[i] != i:
            owner[i] = i = owner[owner[i]]
        return i

    order = order.tolist()
    by_length = np.argsort(-shared, kind="stable")
    for i, common in zip(by_length.tolist(), shared[by_length].tolist(), strict=True):
        if common < SHARED:
            break
        a, b = top(i), top(i + 1)
        large, small = members.pop(a, None) or [order[a]], members.pop(b, None) or [order[b]]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        owner[b] = a
        members[a] = large
        for place in small:
            insort(large, place)
        # Two places of the smaller class were neighbours before and share more than this.
        for before, place, after in zip([-1, *small], small, [*small[1:], -1], strict=False):
            at = bisect_left(large, place)
            for first, second in pairwise(large[max(at - 1, 0) : at + 2]):
                period = second - first
                if first == before or second == after or (TIMES - 1) * period > common:
                    continue
                if first == 0 or words[first - 1] != words[second - 1]:
                    found.add((first, common + period, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapsed(words: list[bytes], found: list[Run]) -> list[bytes]:
    """The words without those that a run has after its first period."""
    if not found:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    return [word for word, over in zip(words, np.cumsum(change).tolist(), strict=False) if not over]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each document (doc_id, text), and its text with every run cut to one period.

    Words are what stands between ASCII white space. Returns doc_id, runs (an array of
    start, length and period in words, by start, then period) and collapsed (the words
    that stay, joined by single spaces). Null texts and texts without words have no
    runs and collapse to the empty text. Repeated rows each give a row; other columns
    are ignored.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, texts = [], []
            for text in batch.column("text").to_pylist():
                words = (text or b"").split()
                hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                found = runs(hashed)
                all_runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in found])
                texts.append(b" ".join(collapsed(words, found)))
            fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(all_runs, pa.list_(fields)), pa.array(texts, pa.binary())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").mapInArrow(
        find, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    )
    return found.selectExpr("doc_id", "runs", "CAST(collapsed AS STRING) AS collapsed")
