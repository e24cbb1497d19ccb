"""Repeated passages, conversation tries, periodic runs and list ranking against brute force.

All texts and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from storecast.llm import list_ranking, similar_sets
from storecast.llm.list_ranking import rank_lists
from storecast.llm.periodic_runs import periodic_runs
from storecast.llm.prefix_trie import end_digests, prefix_trie, prefixes
from storecast.llm.repeated_passages import hashed_words, remove_repeats, sequences
from storecast.llm.sampling import labelled_sample

ODD = [None, "", " \n\t", "one", "É é\x85b", "日本語 😀", "a" * 5000]


def words(seed: int, n: int, kinds: int = 500) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(kinds)}" for _ in range(n)]


# ---------------------------------------------------------------- repeated passages
def test_passages_that_stand_elsewhere_go(spark):
    shared = words(1, 60)
    texts = [*ODD, " ".join(words(2, 34)), " ".join(words(2, 34))]  # equal, but shorter than a window
    texts += [" ".join(words(10 + i, 5 * i) + shared[i : 36 + 3 * i] + words(30 + i, 40)) for i in range(8)]  # parts of it
    texts += [" ".join(words(50, 90))] * 3  # copies
    texts += [" ".join(["x", "y"] * 40), " ".join(words(60, 50) * 2), "z " * 200]  # repeats within one text
    texts += [" ".join(words(70, 120)), " ".join([*words(70, 120)[:60], "other", *words(70, 120)[61:]])]  # one word differs
    rows = [(i, text, 0, 1) for i, text in enumerate(texts)] + [(len(texts), " ".join(words(80, 70)), 0, 1)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long, spans int").repartition(5)

    split = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    seen = Counter(tuple(w[j : j + 35]) for _, w in split for j in range(len(w) - 34))
    expected = []
    for i, w in split:
        gone = {j + k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(35)}
        expected.append((i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    assert sorted(map(tuple, remove_repeats(docs).collect())) == sorted(expected)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)


def test_passages_with_words_in_another_order_stay(spark):
    for length in (3, 6, 11, 35):
        w = [f"w{i}" for i in range(length)]
        orders = [w, *([*w[:i], *w[j:k], *w[i:j], *w[k:]] for i in range(length) for j in range(i + 1, length) for k in range(j + 1, length + 1))]
        hashes = {int(sequences(hashed_words(" ".join(o).encode()), length)[0]) for o in orders}
        assert len(hashes) == len(set(map(tuple, orders)))

    tail = words(90, 33)
    docs = spark.createDataFrame([(1, " ".join(["a", "b", *tail])), (2, " ".join(["b", "a", *tail]))], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()} == {(1, 0), (2, 0)}


# ---------------------------------------------------------------- tries
def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below = {node: [m for m in members if len(m) > len(node) - 1 and m[: len(node)] == node] for node in members}
    out = set()
    for node, convs in members.items():
        children = [m for m in below[node] if len(m) == len(node) + 1]
        leaves = sum(not any(len(x) == len(m) + 1 for x in below[m]) for m in below[node])
        saved = sum((len(members[m]) - 1) * len(m[-1][1]) for m in below[node] if m)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        digest = hashlib.sha256(ends.encode()).hexdigest() if ends else None
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), leaves, saved, digest))
    return out


def test_trie_matches_brute_force(spark):
    rng = random.Random(4)
    conversations = {i: [(rng.choice(["user", "bot"]), rng.choice(["hi", "é", "why?"])) for _ in range(rng.randrange(6))] for i in range(150)}
    conversations |= {10_000 + i: [("user", "hi"), ("bot", f"answer {i}")] for i in range(40)} | {70_000: [("user", "hi")] * 30}
    rows = [(c, t, role, text, 7) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(4)
    of = prefixes(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    found = prefix_trie(of).join(end_digests(of), ["key_1", "key_2"], "left").drop("key_1", "key_2")
    assert {tuple(r) for r in found.collect()} == brute_trie(conversations)


def test_trie_of_odd_turns(spark):
    """Null turns come first, null roles and texts are empty, turns without a conversation are left out."""
    rows = [(1, 0, "user", "b"), (1, None, None, None), (2, 5, "user", "b"), (2, 1, "", ""), (None, 1, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = {(r.conv_id, r.depth): (r.n_convs, r.saved_chars) for r in prefix_trie(prefixes(turns)).collect()}
    assert nodes == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (2, 1)}
    assert prefix_trie(prefixes(turns.limit(0))).isEmpty()


@pytest.mark.parametrize("last_turn", [0, 8, 1 << 20])
def test_lists_are_ranked_whatever_is_at_hand(spark, monkeypatch, last_turn):
    monkeypatch.setattr(list_ranking, "LAST_TURN", last_turn)
    order = random.Random(1).sample(range(60), 60)
    lists = [order[:40], order[40:59], order[59:]]
    rows = [(a, -a, b, None if b is None else -b, a) for part in lists for a, b in zip(part, [*part[1:], None], strict=True)]
    links = spark.createDataFrame(rows, "a long, b long, next_a long, next_b long, w long").repartition(7)
    found = {r.a: (r.first_a, r.first_b, r.w) for r in rank_lists(links, ["w"]).collect()}
    assert found == {a: (part[0], -part[0], sum(part[:i])) for part in lists for i, a in enumerate(part)}


# ---------------------------------------------------------------- periodic runs
def brute_runs(w: list) -> list[tuple[int, int, int]]:
    out = []
    for period in range(1, len(w) // 4 + 1):
        start = 0
        while start + period < len(w):
            end = start
            while end + period < len(w) and w[end] == w[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(w[start + k] == w[start + k + p] for k in range(length - p)) for p in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                out.append((start, length, period))
            start = end + 1
    return sorted(out, key=lambda run: (run[0], run[2]))


def test_runs_match_brute_force(spark):
    rng = random.Random(2)
    texts = [*ODD, "no " * 3000, "a b c " * 50 + "a b b " * 9]
    for kinds in (1, 2, 3, 6):
        for n in range(0, 90, 3):
            text = words(rng.random(), n, kinds)
            texts.append(" ".join(text[: n // 2] + text[n // 2 : n // 2 + 1 + n % 5] * 7))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    total = 0
    for row in periodic_runs(docs).collect():
        w = (texts[row.doc_id] or "").encode().split()
        expected = brute_runs(w) if len(w) < 2000 else [(0, len(w), 1)]
        assert [tuple(r) for r in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(x for i, x in enumerate(w) if i not in gone).decode()
        total += len(expected)
    assert total > 100
    assert periodic_runs(docs.limit(0)).isEmpty()


# ---------------------------------------------------------------- repeated rows
def test_a_row_repeated_many_times_counts_once(spark):
    rows = [(1, "good text")] * 500 + [(i, f"text {i}") for i in range(2, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 12)], "doc_id long, quality int")
    sample, sizes = labelled_sample(docs, labels, "quality", 1000)
    assert len(sample) == 11 and sizes == {0: 5, 1: 6}

    twice = spark.createDataFrame([(i, " ".join(words(i, 80))) for i in (1, 2)] * 50, "doc_id long, text string")
    found = similar_sets.similar_groups(twice, 3, 90).groupBy("doc_id", "component_id").agg(F.count("*").alias("n"))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 50), (2, 2, 50)]
