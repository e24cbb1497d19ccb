"""Bounded samples of labelled documents, on which the classifiers are fitted."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1_000_000


def in_fold(doc_id, folds: int, fold: int):
    """True for documents whose CRC-32 of the id, written as text, falls in ``fold``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int = 200_000
) -> tuple[list[tuple[str, object]], dict[object, int]]:
    """About ``per_class`` whole texts of each class, and how many rows each class has.

    ``docs`` has doc_id and text, ``labels`` has doc_id and the column ``label``;
    rows without text or label are left out, and of a doc_id that comes more than once
    the first text in alphabetic order counts. The same rows are picked on every
    run, by a hash of their id. The bound is what makes it safe to fit a model
    on the driver: ``per_class`` rows of at most ``max_chars`` characters each,
    for every class, whatever the size of the input.
    """
    known = labels.select("doc_id", F.col(label).alias("class")).where("class IS NOT NULL").dropDuplicates(["doc_id"])
    sizes = {r["class"]: r["count"] for r in known.groupBy("class").count().collect()}
    if not sizes:
        return [], {}
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(BUCKETS))
    chosen = F.lit(False)
    for value, size in sizes.items():
        chosen = chosen | ((F.col("class") == F.lit(value)) & (bucket < int(BUCKETS * min(1.0, per_class / size))))
    rows = (
        docs.select("doc_id", "text")
        .where((F.length("text") > 0) & (F.length("text") <= max_chars))
        .join(F.broadcast(known.where(chosen)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), F.first("class").alias("class"))
        .collect()
    )
    return [(r["text"], r["class"]) for r in sorted(rows, key=lambda r: r["doc_id"])], sizes


def rising(levels: list[tuple[float, float]]) -> list[float]:
    """Share of the first count at each level, pooled until it never falls (isotonic regression).

    Levels without a count lie on the line between their neighbours that have one.
    """
    counted = [i for i, level in enumerate(levels) if sum(level) > 0]
    if not counted:
        return [0.0] * len(levels)
    pools: list[list[float]] = []
    for hits, others in (levels[i] for i in counted):
        pools.append([hits, hits + others, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    shares = [hits / total for hits, total, n in pools for _ in range(int(n))]
    return np.interp(range(len(levels)), counted, shares).tolist()
