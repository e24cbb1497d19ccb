"""Passages that stand in the corpus more than once, found in a graph of word sequences.

Each window of consecutive words is an edge of a De Bruijn graph: it leads from its words
but the last to its words but the first. Only edges that occur again matter:

* Neighbouring windows with the same least n-gram (their anchor) travel as one edge.
  Equal windows have equal anchors, so edges whose anchor is unique are dropped at once.
* Edges that always follow each other form a nonbranching path. Joins link them and
  the list ranking compacts each path to one row, which stands for a long passage.
* Where paths fork or end, a passage can stop inside an edge. The texts are read again at
  these coordinates and compared there window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.llm.list_ranking import rank_lists
from storecast.session import materialize

MIX = np.uint64(0x9E3779B97F4A7C15)
REMIX = np.uint64(0xBF58476D1CE4E5B9)
#: Words that are hashed at once, for as many texts as it takes.
WORDS = 1 << 17
TEXT = ["text_1", "text_2"]


def _combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two sequences in a row. The sum is mixed again, else f(a) + (f(b) + c) would equal f(b) + (f(a) + c)."""
    n = min(len(left), len(right))
    with np.errstate(over="ignore"):
        both = (left[:n] ^ (left[:n] >> np.uint64(32))) * MIX + right[:n]
        return (both ^ (both >> np.uint64(29))) * REMIX


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, put together from powers of two."""
    power, size, done, out = words, 1, 0, None
    while size <= length:
        if length & size:
            out = power if out is None else _combine(out, power[done:])
            done += size
        power = _combine(power, power[size:])
        size *= 2
    return out[: max(len(words) - length + 1, 0)]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each place on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def hashed_words(text: bytes | None) -> np.ndarray:
    """64-bit hashes of what stands between ASCII white space."""
    words = (text or b"").split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def edges(texts: list[np.ndarray], window: int) -> tuple[np.ndarray, ...]:
    """The edges of several texts (hashed words), windows with a common anchor taken together.

    Returns each edge's text, its first window's place, its number of windows, anchor,
    hash, and whether the next edge follows in the same text.
    """
    words = np.concatenate(texts)
    if len(words) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    starts = np.cumsum(sizes) - sizes
    grams = sequences(words, window // 3)
    least = lowest(grams, window - window // 3 + 1)
    whole = np.flatnonzero(owner[: len(least)] == owner[window - 1 :])
    if not len(whole):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    before, after = whole[:-1], whole[1:]
    # An anchor is a place, not only a value: it changes as well when the window moves past it.
    cut = (after != before + 1) | (owner[before] != owner[after]) | (least[before] != least[after]) | (grams[before] == least[before])
    firsts = np.concatenate([[0], np.flatnonzero(cut) + 1])
    at, n = whole[firsts], np.diff(firsts, append=len(whole))
    hashes = sequences(words, window)[whole]
    with np.errstate(over="ignore"):
        total = np.add.reduceat((hashes ^ (hashes >> np.uint64(31))) * MIX, firsts)
    follows = np.append((owner[at[1:]] == owner[at[:-1]]), False)
    return owner[at], at - starts[owner[at]], n, least[at].view(np.int64), total.view(np.int64), follows


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The hashed texts of a batch, a bounded number of words at a time, and the first one's row."""
    start, held, words = 0, [], 0
    for row, text in enumerate(batch.column("text")):
        held.append(hashed_words(text.as_py()))
        words += len(held[-1])
        if words >= WORDS:
            yield start, held
            start, held, words = row + 1, [], 0
    if held:
        yield start, held


def _edges(texts: DataFrame, window: int) -> DataFrame:
    names = [*TEXT, "at", "n", "anchor", "edge", "next"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(c).to_numpy() for c in TEXT]
            for start, held in _groups(batch):
                owner, at, n, anchor, edge, follows = edges(held, window)
                following = pa.array(np.append(edge[1:], 0)[: len(edge)], pa.int64(), mask=~follows.astype(bool))
                columns = [*(k[start + owner] for k in keys), at, n, anchor, edge]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), following], names)

    return texts.mapInArrow(find, ", ".join(f"{c} long" for c in names))


def _windows(texts: DataFrame, window: int) -> DataFrame:
    """The single windows (hash, text, at, alone) of the edges listed in ``parts`` of each text."""
    names = ["hash", *TEXT, "at", "alone"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key_1, key_2, text, parts in zip(*(batch.column(c) for c in (*TEXT, "text", "parts")), strict=True):
                hashes = sequences(hashed_words(text.as_py()), window).view(np.int64)
                parts = parts.as_py()
                places = np.concatenate([np.arange(p["at"], p["at"] + p["n"]) for p in parts])
                alone = np.repeat([p["alone"] for p in parts], [p["n"] for p in parts])
                keys = [pa.array(np.full(len(places), k.as_py(), np.int64)) for k in (key_1, key_2)]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[places]), *keys, pa.array(places), pa.array(alone)], names)

    return texts.mapInArrow(read, "hash long, text_1 long, text_2 long, at long, alone boolean")


def _with_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """Texts as bytes under a 128-bit hash; equal texts have equal passages, so they share a key."""
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select(*columns, F.xxhash64(text).alias("text_1"), F.xxhash64(F.lit(1), text).alias("text_2"), text.alias("text"))


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where texts have windows that stand elsewhere too: text_1, text_2, and spans of at and n.

    ``n`` windows in a row from word ``at`` on occur more than once in the corpus.
    """
    texts = _with_keys(docs)
    found = _edges(texts, window)
    # Grouping by a finer key than the join's keeps their layouts apart, so that an anchor
    # that a large share of all texts have can still be split in the join.
    again = found.groupBy("anchor", F.col("anchor") % 2).count().where("count > 1").select("anchor")
    met = materialize(found.join(again, "anchor", "left_semi"))

    graph = materialize(
        met.groupBy("anchor", "edge").agg(
            F.count("*").alias("uses"), F.count("next").alias("followed"), F.min("next").alias("next"), F.max("next").alias("last_next"),
            F.min(F.struct(*TEXT, "at", "n")).alias("source"),
        )
    )
    repeated = graph.where("uses > 1")
    # Edge x always goes on to edge y, and y has no more uses than x, so y always comes from x.
    onward = repeated.where("followed = uses AND next = last_next").select("edge", "next", "uses")
    targets = repeated.select(F.col("edge").alias("next"), F.col("uses").alias("next_uses"))
    links = onward.join(targets, "next").where("uses = next_uses").select("edge", "next")
    zero = F.lit(0).cast("long")
    path_edges = repeated.select("edge", F.col("source.n").alias("windows"), F.col("source.text_1").alias("text_1")).join(links, "edge", "left")
    ranked = rank_lists(
        path_edges.select(
            F.col("edge").alias("a"), zero.alias("b"), F.col("next").alias("next_a"), F.when(F.col("next").isNotNull(), zero).alias("next_b"),
            "windows", "text_1",
        ),
        ["windows"],
        near="text_1",
    )
    paths = (
        ranked.join(repeated.select(F.col("edge").alias("a"), F.col("source.n").alias("own")), "a")
        .groupBy(F.col("first_a").alias("edge"))
        .agg(F.max(F.col("windows") + F.col("own")).alias("path"))
    )
    long_spans = met.select("edge", *TEXT, "at").join(paths, "edge").select(*TEXT, "at", F.col("path").alias("n"))

    # Edges that occur once but share their anchor with others can hold the end of a passage.
    forks = graph.groupBy("anchor").agg(F.count("*").alias("edges"), F.min("uses").alias("least")).where("edges > 1 AND least = 1")
    parts = (
        graph.join(forks.select("anchor"), "anchor", "left_semi")
        .select("source.*", (F.col("uses") == 1).alias("alone"))
        .groupBy(*TEXT)
        .agg(F.collect_list(F.struct("at", "n", "alone")).alias("parts"))
    )
    windows = materialize(_windows(texts.join(parts, TEXT), window))
    shared = windows.groupBy("hash").count().where("count > 1").select("hash")
    short_spans = windows.where("alone").join(shared, "hash", "left_semi").select(*TEXT, "at", F.lit(1).cast("long").alias("n"))
    return long_spans.unionByName(short_spans).groupBy(*TEXT).agg(F.collect_set(F.struct("at", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Each document's text without the passages of ``window`` words or more that stand elsewhere too.

    ``docs`` has doc_id and text. Words are what stands between ASCII white space. A word
    goes if any window over it also starts at another place, in the same text or any
    other; no copy of a passage is spared. Returns doc_id, n_words, n_removed and kept (the
    other words, joined by single spaces). Null texts count as empty. Repeated rows are
    copies of each other like any other equal texts, and each gives a row. Other columns
    are ignored. Windows are compared by 64-bit hashes.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(docs, window)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, removed, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = text.as_py().split()
                numbers.append(len(words))
                if spans.as_py():
                    change = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        change[span["at"]] += 1
                        change[span["at"] + span["n"] + window - 1] -= 1
                    words = [word for word, over in zip(words, np.cumsum(change).tolist(), strict=False) if not over]
                removed.append(numbers[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return (
        _with_keys(docs, "doc_id")
        .join(spans, TEXT, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )
