"""Packing documents into training sequences of a fixed length.

Documents are encoded and cut into pieces no longer than a sequence. Partitions of
pieces are packed on their own by best-fit decreasing, and a lower bound from
dual-feasible functions tells whether a partition could use fewer sequences. Those
that might exchange what stands in their unfilled sequences and are packed again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm.tokenizer import ByteBpe
from storecast.session import materialize

#: Pieces that one task packs, about.
GROUP = 16_384
#: More sequences than one task can ever make of its pieces.
BINS = 1 << 28
PIECES = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
PLACES = "row long, piece int, length long, bucket long, bin long, offset long, certified boolean"


def pieces(text: Column, encoder: ByteBpe, size: int, end_id: int) -> Column:
    """Cut a text's ids, with ``end_id`` after them, into pieces of ``size``; the first may be shorter.

    Texts that fit stay whole. A null text is its end token alone.
    """

    def cut(text: str | None) -> list[dict]:
        ids = np.append(encoder.encode(text), np.uint32(end_id)).astype("<u4")
        first = len(ids) % size or size
        edges = [0, *range(first, len(ids) + 1, size)]
        return [
            {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])}
            for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))
        ]

    @F.arrow_udf(PIECES)
    def cut_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(
            pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
        )
        for batch in batches:
            yield pa.array([cut(value.as_py()) for value in batch], kind)

    return cut_all(text)


def lower_bound(lengths: np.ndarray, size: int) -> int:
    """Sequences that these lengths need at least, by two families of dual-feasible functions.

    Such a function maps lengths so that whatever fits a sequence still does
    afterwards; the mapped total, in sequences, is then a lower bound.
    """
    if not len(lengths):
        return 0
    numbers = np.bincount(lengths, minlength=size + 1)
    sums = np.cumsum(numbers * np.arange(size + 1))
    counts = np.cumsum(numbers)
    # Lengths under a limit count nothing, those over the rest of a sequence count a whole one.
    limits = np.arange(0, size // 2 + 1)
    whole = counts[-1] - counts[size - limits]
    between = sums[size - limits] - np.where(limits > 0, sums[np.maximum(limits - 1, 0)], 0)
    best = int(np.max(-(-(whole * size + between) // size)))
    for k in range(1, 20):
        # A length counts in k-ths of a sequence, rounded down unless it is a whole number of (k + 1)-ths.
        parts = (k + 1) * np.arange(size + 1)
        share = np.where(parts % size == 0, np.arange(size + 1) * k, parts // size * size)
        best = max(best, -(-int((numbers * share).sum()) // (k * size)))
    return best


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put each length, longest first, where it leaves the least room: bins, offsets, number of bins."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(size + 1)]  # bins by the room they have left
    some = 0  # bit r is set if a bin has room r
    made = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            place = room[left].pop()
            if not room[left]:
                some &= ~(1 << left)
        else:
            left, place = size, made
            made += 1
        bins[at], offsets[at] = place, size - left
        if left > length:
            room[left - length].append(place)
            some |= 1 << (left - length)
    return bins, offsets, made


def _pack(items: DataFrame, groups: int, turn: int, size: int) -> DataFrame:
    """Pack ``items`` (row, piece, length) in ``groups`` parts, dealt anew on each ``turn``."""

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["row", "piece"], kind="stable", ignore_index=True)
        lengths = part["length"].to_numpy()
        part["bin"], part["offset"], made = best_fit_decreasing(lengths, size)
        certain = made <= lower_bound(lengths, size)
        used = np.bincount(part["bin"], weights=lengths)
        # Without a certificate, sequences with room left go back; full ones cannot be bettered.
        part["certified"] = certain | (used[part["bin"]] == size)
        return part[["row", "piece", "length", "bucket", "bin", "offset", "certified"]]

    bucket = F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(groups))
    return items.select("row", "piece", "length", bucket.alias("bucket")).groupBy("bucket").applyInPandas(pack, PLACES)


def pack_documents(docs: DataFrame, encoder: ByteBpe, size: int = 1024, end_id: int = 2, turns: int = 3) -> DataFrame:
    """Pack every document (doc_id, text) into sequences of at most ``size`` tokens.

    Returns, for each piece, doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. Offsets run from 0 without gaps in each sequence. After ``turns``
    exchanges, or when one saves nothing, the packing stays as it is. Rows that share
    a doc_id, or have none, are documents of their own, each with its own places.
    Other columns are ignored.
    """
    cut = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), pieces(F.col("text"), encoder, size, end_id).alias("p"))
    # The encoding takes most of the time; every exchange reads its result, and the row numbers stay as they are.
    cut = cut.select("doc_id", "row", F.explode("p").alias("p")).select("doc_id", "row", "p.*")
    cut = materialize(cut.withColumn("number", F.monotonically_increasing_id()))
    whole = cut.where(F.col("length") == size).select(
        "row", "piece", (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )

    def number(turn: int) -> Column:
        # Sequences of a single whole piece have negative numbers, so no two sequences share one.
        return ((F.col("bucket") * BINS + F.col("bin")) * (turns + 1) + turn).alias("sequence_id")

    items, done, before = cut.where(F.col("length") < size), [whole], None
    for turn in range(turns + 1):
        packed = materialize(_pack(items, 1 + items.count() // GROUP, turn, size))
        open_ = packed.where("NOT certified")
        used = packed.select("bucket", "bin").distinct().count()
        if before is not None and used >= before[1]:
            done.append(before[0])  # the exchange saved nothing
            break
        done.append(packed.where("certified").select("row", "piece", number(turn), "offset"))
        left = open_.select("bucket", "bin").distinct().count()
        if not left:
            break
        before = open_.select("row", "piece", number(turn), "offset"), left
        items = open_
    else:
        done.append(before[0])
    places = done[0]
    for part in done[1:]:
        places = places.unionByName(part)
    return cut.join(places, ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
