"""Ranking of linked lists whose elements are spread over a cluster.

Every element names the next one. Elements that lie in one partition are joined into
chains there, each chain becomes one element of a shorter list, and so on until the
list fits one task of bounded size. Sums are then handed back from chains to members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import materialize

#: Elements that one task ranks at the end, about 50 bytes each.
LAST_TURN = 1 << 20


def chains(
    ids: tuple[np.ndarray, np.ndarray], following: tuple[np.ndarray, np.ndarray], ends: np.ndarray, weights: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Join elements whose next one is at hand.

    ``ends`` marks elements without a next one. Returns for each element where its
    chain starts, whether its chain stops at it, and the weights between the start
    (included) and the element (excluded).
    """
    n = len(ends)
    pairs = [np.concatenate(both) for both in zip(ids, following, strict=True)]
    order = np.lexsort(pairs[::-1])
    new = np.zeros(2 * n, bool)
    for part in pairs:
        new[1:] |= part[order][1:] != part[order][:-1]
    number = np.empty(2 * n, np.int64)
    number[order] = np.cumsum(new)
    place = np.full(2 * n, -1)
    place[number[:n]] = np.arange(n)
    after = np.where(ends, -1, place[number[n:]])
    start = np.arange(n)
    start[after[after >= 0]] = np.flatnonzero(after >= 0)
    before = [np.where(start == np.arange(n), 0, w[start]) for w in weights]
    while (start[start] != start).any():
        before = [b + b[start] for b in before]
        start = start[start]
    return start, after < 0, before


def _join_in_partitions(links: DataFrame, weights: list[str]) -> DataFrame:
    """Per element its chain's first element and the weights before it; first elements also stand for their chain."""
    sums = [f"{w}_before" for w in weights]
    columns = ["a", "b", "first_a", "first_b", *sums, "next_a", "next_b", *weights]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (parts := list(batches)):
            return
        rows = pa.Table.from_batches(parts)
        ends = rows["next_a"].is_null().to_numpy(zero_copy_only=False)
        a, b, next_a, next_b, *weight = (rows[c].fill_null(0).to_numpy() for c in ["a", "b", "next_a", "next_b", *weights])
        start, stops, before = chains((a, b), (next_a, next_b), ends, weight)
        # What the last element of a chain knows belongs to the first, which stands for the chain.
        last = np.zeros(len(a), np.int64)
        last[start[stops]] = np.flatnonzero(stops)
        first = start == np.arange(len(a))
        out = [a, b, a[start], b[start], *before]
        onward = [pa.array(x[last], mask=~first | ends[last]) for x in (next_a, next_b)]
        totals = [pa.array((s + w)[last], mask=~first) for s, w in zip(before, weight, strict=True)]
        yield from pa.table([*map(pa.array, out), *onward, *totals], columns).to_batches()

    return links.select("a", "b", "next_a", "next_b", *weights).mapInArrow(join, ", ".join(f"{c} long" for c in columns))


def rank_lists(links: DataFrame, weights: list[str], near: str | None = None) -> DataFrame:
    """For every element the first one of its list and the sums of ``weights`` before it.

    ``links`` has the element (a, b), the next one (next_a, next_b; null at the end of
    a list) and the weights, all long. Elements are unique, each follows one other at
    most, and no list closes on itself. Returns a, b, first_a, first_b and the sums
    under the names of the weights. ``near`` is an expression with equal values for
    elements that are likely to be neighbours; the first turn brings those together.

    In each further turn a coin is thrown for every element. Those with heads move to
    their next element's partition and those with tails stay in their own, so about a
    quarter of all elements join the next one, wherever it is.
    """
    turns, turn = [], 0
    links = links.repartition(F.expr(near)) if near else links
    while True:
        joined = materialize(_join_in_partitions(links, weights))
        turns.append(joined)
        links = joined.where("a = first_a AND b = first_b").select("a", "b", "next_a", "next_b", *weights)
        open_ends = links.where("next_a IS NOT NULL")
        n_open = open_ends.count()
        if n_open == 0:
            break
        if n_open <= LAST_TURN:
            # Lists that are whole already stay behind; what the others lead to is at most as much again.
            wanted = open_ends.select(F.col("next_a").alias("a"), F.col("next_b").alias("b"))
            last = links.where("next_a IS NULL").join(F.broadcast(wanted), ["a", "b"], "left_semi")
            links = open_ends.unionByName(last).coalesce(1)
            continue
        turn += 1
        heads = F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.lit(2)) == 0
        own, following = F.xxhash64("a", "b"), F.xxhash64("next_a", "next_b")
        links = links.repartition(F.when(heads & F.col("next_a").isNotNull(), following).otherwise(own))

    sums = [F.col(f"{w}_before").alias(w) for w in weights]
    ranked = turns.pop().select("a", "b", "first_a", "first_b", *sums)
    while turns:
        chain = ranked.select(
            F.col("a").alias("chain_a"), F.col("b").alias("chain_b"), "first_a", "first_b", *(F.col(w).alias(f"{w}_chain") for w in weights)
        )
        members = turns.pop().withColumnsRenamed({"first_a": "chain_a", "first_b": "chain_b"}).drop(*weights)
        ranked = members.join(chain, ["chain_a", "chain_b"], "left").select(
            "a", "b",
            *(F.coalesce(f"first_{x}", f"chain_{x}").alias(f"first_{x}") for x in "ab"),
            *((F.col(f"{w}_before") + F.coalesce(f"{w}_chain", F.lit(0))).alias(w) for w in weights),
        )
    return ranked
