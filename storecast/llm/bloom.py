"""Blocked Bloom filters made and probed with DataFrame functions alone.

A filter is a small table: one row per block, four 64-bit words per row. A key
sets one bit in each word of its block, so a probe touches one row. The number of
blocks is fixed by the caller, which bounds the table's size; more keys than it
suits only raise the share of false positives. There are no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2^16 blocks of 32 bytes: 2 MB, for about a million keys.
BLOCKS = 1 << 16
WORDS = 4


def _bit(key: Column, word: int) -> Column:
    """The key's bit of one word: six bits of the hash say which."""
    place = F.shiftright(key, 6 * word).bitwiseAND(F.lit(63)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def build(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """The filter of the 64-bit hashes in column ``key``; nulls are left out."""
    hashed = F.col(key)
    return (
        keys.where(hashed.isNotNull())
        .groupBy(F.pmod(F.xxhash64(hashed), F.lit(blocks)).alias("bloom_block"))
        .agg(*(F.bit_or(_bit(hashed, i)).alias(f"bloom_{i}") for i in range(WORDS)))
    )


def probe(rows: DataFrame, key: str, filter_: DataFrame, result: str, blocks: int = BLOCKS) -> DataFrame:
    """Add the boolean ``result``: false if the hash in ``key`` is surely not in the filter.

    The filter is broadcast: it has at most ``blocks`` rows of 40 bytes.
    """
    hashed = F.col(key)
    hit = F.lit(True)
    for i in range(WORDS):
        bit = _bit(hashed, i)
        hit = hit & (F.col(f"bloom_{i}").bitwiseAND(bit) == bit)
    return (
        rows.withColumn("bloom_block", F.pmod(F.xxhash64(hashed), F.lit(blocks)))
        .join(F.broadcast(filter_), "bloom_block", "left")
        .withColumn(result, F.coalesce(hit, F.lit(False)))
        .drop("bloom_block", *(f"bloom_{i}" for i in range(WORDS)))
    )
