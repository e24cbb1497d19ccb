"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then a hash of their first
characters, then a hash of the whole. Each step looks only at documents whose
group of the step before had two members or more; the full content is hashed for
what is left. The groups that go on are handed over as a Bloom filter of fixed
size, so no text is shuffled. All of it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.llm import bloom

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX = 64


def fold_case(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null counts as empty.

    ``lower`` does the same to ASCII text, and far faster than ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    return bloom.build(rows.groupBy(key).count().where("count > 1"), key)


def exact_groups(docs: DataFrame, hash_all: bool = False) -> DataFrame:
    """For each document (doc_id, text) the group of documents with equal text.

    Returns doc_id, keep_id (the largest doc_id of the group, which stays),
    group_size, kept and text_sha256, the hash of the case-folded text. The hash is
    null for documents that no other can equal, unless ``hash_all``. Texts are equal
    if they are identical after lower-casing A-Z; null and empty texts are one group.
    A row repeated with its doc_id counts again in group_size, and all its copies
    are kept or dropped alike. Other columns are ignored.
    """
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = docs.select("doc_id", "text", F.xxhash64(length).alias("by_length"))
    rows = bloom.probe(rows, "by_length", _repeated(rows, "by_length"), "length_repeats")
    start = F.xxhash64(length, fold_case(F.substring("text", 1, PREFIX)))
    rows = rows.withColumn("by_start", F.when(F.col("length_repeats"), start))
    rows = bloom.probe(rows, "by_start", _repeated(rows.where("by_start IS NOT NULL"), "by_start"), "start_repeats")
    full = F.sha2(fold_case(F.col("text")).cast("binary"), 256)
    hashed = rows.select(
        "doc_id", (full if hash_all else F.when(F.col("start_repeats"), full)).alias("text_sha256"), "start_repeats"
    )
    groups = (
        hashed.where("start_repeats")
        # The constant keeps this grouping's layout apart from the join's, so that a
        # group with a large share of all rows can still be split there.
        .groupBy("text_sha256", "start_repeats")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.col("text_sha256").alias("group_hash"), "keep_id", "group_size")
    )
    # Documents without a hash get a key of their own, so that they do not meet in one task.
    key = F.coalesce("text_sha256", F.col("doc_id").cast("string"), F.lit(""))
    return (
        hashed.withColumn("group_key", key)
        .join(groups, F.col("group_key") == F.col("group_hash"), "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that have an equal text under a larger doc_id; columns as they are.

    Of a row that is repeated with its doc_id, or without one, a single copy stays.
    """
    dropped = exact_groups(docs).where("NOT kept").select("doc_id").distinct()
    key, columns = F.xxhash64("doc_id"), docs.columns
    ids = _repeated(docs.select(key.alias("id_key")), "id_key")
    rows = bloom.probe(docs.withColumn("id_key", key), "id_key", ids, "id_repeats")
    rows = rows.join(dropped, "doc_id", "left_anti")
    # Only rows whose doc_id may come again are moved to find their copies.
    again = rows.where("id_repeats").withColumn("text_key", F.sha2(fold_case(F.col("text")).cast("binary"), 256))
    return rows.where("NOT id_repeats").select(*columns).unionByName(
        again.dropDuplicates(["doc_id", "text_key"]).select(*columns)
    )
