"""Documents whose sets of word n-grams are similar, by a size-aware join.

Two sets are linked if their Jaccard similarity reaches a limit. Documents with
equal sets count as one from the start. Then:

* Small sets list their large subsets. Linked sets have their intersection in both
  lists, so they meet there, and the sizes alone say whether they are linked.
* Large sets have too many subsets. They enter inverted lists under their rarest
  n-grams, as many as it takes for linked sets to share a certain number of them, and
  the pairs that do are compared in full.

The boundary between the two is where the estimated cost over all documents is
least. Only components are asked for, so a group of n near copies is never turned
into its n^2 pairs. First each inverted list's most central member, its head, is compared
with the others. What is left are copies that differ too much from the head. Two of them
can only be linked if they differ from it in the same n-grams, so they meet at those
in which the fewest copies differ: edits made independently are hardly ever the same.
Where many do meet, as copies cut at the same place, one of them is the next head.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm import bloom
from storecast.llm.components import components
from storecast.session import materialize

#: Slots in which the frequencies of n-grams are counted, and rows they travel in.
SLOTS, BLOCKS = 1 << 20, 256
#: Sets above this size are never small.
LARGEST_SMALL = 48
#: Cost of comparing one n-gram of a large set, in rows written to a list.
COMPARE = 0.2
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Blocks of the filter of n-grams that stand in several lists: 8 MB.
LIST_BLOCKS = 1 << 18
#: More copies than this that differ from a head in the same n-gram get a head of their own,
#: up to so many times; what is left then is compared pair by pair.
CROWD, HEADS = 64, 8


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct n-grams of ``width`` words, with A-Z in lower case.

    Words are runs of anything but ASCII white space. A text with fewer words is one
    n-gram; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    grams = hashed[: len(words) - width + 1] + np.uint64(width)
    with np.errstate(over="ignore"):
        for i in range(1, width):
            grams = (grams ^ (grams >> np.uint64(29))) * MIX + hashed[i : len(words) - width + 1 + i]
        grams = (grams ^ (grams >> np.uint64(32))) * MIX
    return np.unique(grams)


def removable(size: int, percent: int) -> int:
    """How many members a set may have that a linked set lacks."""
    return size * (100 - percent) // 100


def meetings(size: int) -> int:
    """In how many lists a large set must meet another to be compared with it.

    It enters as many more lists than the one member that it may lack asks for, so
    sets that are linked do meet that often, while a shared passage is not enough.
    """
    return 2 + size // 20


def meetings_of(size: Column) -> Column:
    """``meetings`` of a column of set sizes."""
    return 2 + F.floor(size / 20)


def spared(size: Column, percent: int) -> Column:
    """How many of its most frequent n-grams a set leaves out of the lists.

    Of what two linked sets share in the lists, each leaves out the most frequent
    part only, and fewer than they share; the lists of common passages disappear.
    """
    return F.floor(2 * meetings_of(F.floor(size * percent / 100)) / 3)


def may_link(reach_1: Column, last_1: Column, n_1: Column, reach_2: Column, last_2: Column, n_2: Column) -> Column:
    """Whether what two large sets have in their lists leaves room for a link.

    ``last`` is where a set's listed n-grams end in the common order. The set that ends
    first shares no listed n-gram with the other but in a list both stand in, so those
    it has to itself are missing in the other, which must not be larger than ``reach``.
    """
    return ((last_1 <= last_2) & (n_2 <= reach_1)) | ((last_2 <= last_1) & (n_1 <= reach_2))


def subset_keys(grams: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Hash and size of every subset that could be the set's intersection with a linked one."""
    with np.errstate(over="ignore"):
        total = grams.sum(dtype=np.uint64)
        out = []
        for k in range(removable(len(grams), percent) + 1):
            for gone in combinations(grams, k):
                out.append((int((total - np.array(gone, np.uint64).sum(dtype=np.uint64)).astype(np.int64)), len(grams) - k))
    return out


def boundary(sizes: np.ndarray, percent: int) -> int:
    """The size up to which sets are small: where subsets and lists together cost least.

    ``sizes[n]`` is the number of documents whose set has n members.
    """
    numbers = np.arange(len(sizes))
    subsets = np.array([sum(comb(n, k) for k in range(removable(n, percent) + 1)) for n in numbers], float)
    lists = np.array([removable(n, percent) + meetings(n) + COMPARE * n for n in numbers])
    costs = [
        (sizes * subsets)[: b + 1].sum() + (sizes * lists)[-(-(b + 1) * percent // 100) :].sum() for b in numbers
    ]
    return int(np.argmin(costs))


def _survey(docs: DataFrame, width: int) -> DataFrame:
    """One look at all texts: each document's set size and digest, and counts of all n-grams.

    Counts come as one row for each block of slots and task, under the block's
    number; the last block has how many sets there are of each small size.
    """

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, sizes = np.zeros(SLOTS, np.int64), np.zeros(LARGEST_SMALL + 1, np.int64)
        names = ["doc_id", "n", "digest", "block"]
        for batch in batches:
            numbers, digests = [], []
            for text in batch.column(1):
                grams = shingles(text.as_py(), width)
                np.add.at(slots, (grams & np.uint64(SLOTS - 1)).astype(np.int64), 1)
                if len(grams) <= LARGEST_SMALL:
                    sizes[len(grams)] += 1
                numbers.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(numbers, pa.int64()), pa.array(digests, pa.binary()), pa.nulls(len(numbers), pa.int32())],
                names,
            )
        parts = [p.astype("<i4").tobytes() for p in (*np.split(slots, BLOCKS), sizes)]
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays([none, none, pa.array(parts, pa.binary()), pa.array(range(len(parts)), pa.int32())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, "doc_id long, n long, digest binary, block int")


def _frequencies(survey: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The counts of all tasks added up: by slot, and by small set size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*batch.to_pydict().values(), strict=True):
                total[block] = total.get(block, 0) + np.frombuffer(counts, "<i4").astype("<i8")
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()], pa.binary())],
            ["block", "digest"],
        )

    # Each block is added up in one task, which reads a few kilobytes for every task of the survey.
    counts = survey.where("block IS NOT NULL").select("block", "digest").repartition(16, "block")
    parts = {r["block"]: np.frombuffer(r["digest"], "<i8") for r in counts.mapInArrow(add, "block int, digest binary").collect()}
    if not parts:
        return np.zeros(SLOTS, np.int64), np.zeros(LARGEST_SMALL + 1, np.int64)
    return np.concatenate([parts[i] for i in range(BLOCKS)]), parts[BLOCKS]


def _signatures(docs: DataFrame, slots: np.ndarray, sizes: np.ndarray, width: int, percent: int) -> DataFrame:
    """For each document (id, text) its subsets if the set is small, its rarest n-grams if it is large."""
    small = boundary(sizes, percent)
    # Sets a little smaller than the boundary can be linked with larger ones.
    listed = -(-(small + 1) * percent // 100)
    ranks = np.minimum(slots, np.iinfo(np.int32).max).astype(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, subsets, rarest, ends = [], [], [], []
            for text in batch.column(1):
                grams = shingles(text.as_py(), width)
                n = len(grams)
                rare, last = grams[:0], None
                if n >= max(1, listed):
                    places = ranks[(grams & np.uint64(SLOTS - 1)).astype(np.int64)] << 32 | (grams >> np.uint64(32)).astype(np.int64)
                    order = np.argsort(places, kind="stable")[: removable(n, percent) + meetings(n)]
                    rare, last = grams[order], int(places[order[-1]])
                numbers.append(n)
                ends.append(last)
                subsets.append([{"key": k, "size": c} for k, c in (subset_keys(grams, percent) if 0 < n <= small else [])])
                rarest.append(rare.astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(numbers, pa.int64()),
                    pa.array(subsets, pa.list_(pa.struct([("key", pa.int64()), ("size", pa.int32())]))),
                    pa.array(rarest, pa.list_(pa.int64())),
                    pa.array(ends, pa.int64()),
                ],
                ["id", "n", "subsets", "rare", "last"],
            )

    return docs.select("id", "text").mapInArrow(
        sign, "id long, n long, subsets array<struct<key: long, size: int>>, rare array<long>, last long"
    )


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) with the texts of both, as ``left`` and ``right``.

    Texts take less room than their n-grams' hashes, so those are computed where a pair
    is compared. Texts of other documents are not moved.
    """
    ids = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id"))).distinct()
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").withColumn("key", F.xxhash64("id"))
    rows = bloom.probe(rows, "key", bloom.build(ids.withColumn("key", F.xxhash64("id")), "key"), "maybe").where("maybe")
    texts = rows.select("id", "text").join(ids, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
    return pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a"
    )


def _linked(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough."""

    @F.arrow_udf("boolean")
    def similar(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for left, right in zip(lefts, rights, strict=True):
            one, two = shingles(left.as_py(), width), shingles(right.as_py(), width)
            shared = len(np.intersect1d(one, two, assume_unique=True))
            out.append(100 * shared >= percent * (len(one) + len(two) - shared))
        return pa.array(out, pa.bool_())

    return _with_texts(pairs, docs).where(similar("left", "right")).select("a", "b")


def difference_keys(head: np.ndarray, own: np.ndarray, largest: int, ranks: np.ndarray, percent: int) -> dict:
    """How a set differs from its head, and the n-grams of that difference that the fewest others have in theirs.

    Let A and B differ from their head H in the n-grams D(A) and D(B). A and B are linked
    if D(A) and D(B) differ in at most t * (|A| + |B|) n-grams, t being
    (100 - percent) / (100 + percent). Unless both are linked with H, that needs n-grams
    that D(A) and D(B) share. The more they must share, the fewer of the first are enough
    for the two to meet: ``fewer`` where the other set differs from H at least as much as
    this one, ``more`` where it differs at most as much. ``largest`` is the size of
    the largest set compared with H.

    Any order does that depends on the n-gram and H alone. As most of H's n-grams stand in
    all of its copies, their median frequency tells how many copies there are, and so
    how many lack one of H's n-grams.
    """
    apart = np.setxor1d(head, own, assume_unique=True)
    d, n, q, r = len(apart), len(own), 100 - percent, 100 + percent
    linked = r * d <= q * (n + len(head))
    most = q * (n + min(largest, 100 * n // percent)) // r  # n-grams in which a linked set can differ from this one
    fewer, more = min(d, most // 2 + 1), min(d, most + 1)
    if linked:  # the other one is not linked with the head, so it differs more
        enough = d - max(1, (r * d + q * (len(head) - n)) // (2 * r) + 1) + 1
        fewer, more = min(fewer, enough), min(more, enough)
    found, copies = ranks[apart & (SLOTS - 1)], np.median(ranks[head & (SLOTS - 1)])
    differing = np.where(np.isin(apart, head, assume_unique=True), np.maximum(copies - found, 0), found)
    order = np.lexsort((apart, differing))[: max(fewer, more)]
    return {"linked": linked, "d": d, "fewer": fewer, "more": more, "rare": apart[order]}


def _compared_with_heads(pairs: DataFrame, docs: DataFrame, slots: np.ndarray, width: int, percent: int) -> DataFrame:
    """For each head and member (a, b, n): whether they are linked, and the member's ``difference_keys``."""
    kind = pa.struct(
        [("linked", pa.bool_()), ("d", pa.int32()), ("fewer", pa.int32()), ("more", pa.int32()), ("rare", pa.list_(pa.int64()))]
    )

    @F.arrow_udf("struct<linked: boolean, d: int, fewer: int, more: int, rare: array<long>>")
    def compare(heads: pa.Array, texts: pa.Array, largest: pa.Array) -> pa.Array:
        out, last, head = [], None, None
        for text, own, most in zip(heads, texts, largest.to_pylist(), strict=True):
            if text != last:  # a head's pairs follow each other
                last, head = text, shingles(text.as_py(), width).astype(np.int64)
            out.append(difference_keys(head, shingles(own.as_py(), width).astype(np.int64), most, slots, percent))
        return pa.array(out, kind)

    largest = pairs.groupBy("a").agg(F.max("n").alias("largest"))
    both = _with_texts(pairs, docs).join(largest, "a")
    return both.select("a", "b", "n", compare("left", "right", "largest").alias("x")).select("a", "b", "n", "x.*")


def _shared_differences(compared: DataFrame, known: DataFrame) -> DataFrame:
    """Members (id, of component c) by ``head`` and each ``gram`` in which they and another component differ from it."""
    rows = (
        compared.join(known.withColumnRenamed("id", "b"), "b", "left")
        .select(
            F.col("a").alias("head"), F.col("b").alias("id"), F.coalesce("component_id", "b").alias("c"),
            "n", "d", "fewer", "more", F.posexplode("rare").alias("place", "gram"),
        )
    )
    # Most of these n-grams are a single component's own.
    several = rows.groupBy("head", "gram").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high")
    return materialize(rows.join(several.select("head", "gram"), ["head", "gram"], "left_semi"))


def _meeting(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share one of the differences that ``rows`` lists."""
    less, more = (
        rows.where(F.col("place") < F.col(role)).select("head", "gram", *(F.col(x).alias(x + side) for x in ("id", "c", "n", "d")))
        for role, side in (("fewer", "1"), ("more", "2"))
    )
    return (
        less.join(more, ["head", "gram"])
        .where("c1 <> c2")
        .where(F.struct("d1", "id1") < F.struct("d2", "id2"))
        .where((100 + percent) * (F.col("d2") - F.col("d1")) <= (100 - percent) * (F.col("n1") + F.col("n2")))
        .select(F.least("id1", "id2").alias("a"), F.greatest("id1", "id2").alias("b"))
        .distinct()
    )


def _links_by_heads(
    near: DataFrame, links: DataFrame, docs: DataFrame, slots: np.ndarray, width: int, percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare each head with its members (a, b, n).

    Returns all links known then, their components, and the pairs (a, b) of members of
    the same head that may still be linked.
    """
    alike = []
    for left in reversed(range(HEADS)):
        compared = materialize(_compared_with_heads(near, docs, slots, width, percent))
        links = materialize(links.unionByName(compared.where("linked").select("a", "b")).distinct())
        known = components(links)
        rows = _shared_differences(compared, known)
        # The member closest to the old head is the next one: it has the fewest edits of its own.
        crowds = rows.groupBy("head", "gram").agg(F.min(F.struct("d", "id")).alias("next"), F.count("*").alias("m"))
        crowds = crowds.where(F.col("m") > CROWD).select("head", "gram", F.col("next.id").alias("a"))
        near = materialize(
            rows.join(crowds, ["head", "gram"]).where("id <> a").select("a", F.col("id").alias("b"), "n").distinct()
        )
        if not left or near.isEmpty():
            return links, known, reduce(DataFrame.unionByName, [*alike, _meeting(rows, percent)])
        alike.append(_meeting(rows.join(crowds, ["head", "gram"], "left_anti"), percent))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document (doc_id, text).

    Two documents are linked if their sets of distinct ``width``-word n-grams share at
    least ``percent`` of their union; component_id is the smallest doc_id that links
    lead to. Null texts and texts without words have no n-grams and are linked with
    nothing. ``doc_id`` is an integer; a null one stands alone, and of rows that repeat one
    each gives a row. Other columns
    are ignored. N-grams are compared by 64-bit hashes.
    """
    survey = materialize(_survey(docs, width))
    signed = survey.where("block IS NULL").drop("block")
    linkable = signed.where("digest IS NOT NULL AND doc_id IS NOT NULL")
    first = (
        linkable.groupBy("digest", "n")  # finer than the join below, which can then split a large group of copies
        .agg(F.min("doc_id").alias("first_id"))
    )
    members = materialize(linkable.join(first.drop("n"), "digest").drop("digest"))

    # Of equal sets only the first goes on, and of rows repeated with their doc_id a single one. Both
    # are few or found by the filter, so hardly any other signature has to be moved to tell them apart.
    copies = members.where("doc_id <> first_id").select("doc_id")
    repeats = members.groupBy("doc_id").count().where("count > 1").select("doc_id")
    copies = copies.unionByName(repeats).select(F.xxhash64("doc_id").alias("key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL").withColumn("key", F.xxhash64("id"))
    texts = bloom.probe(texts, "key", bloom.build(copies, "key"), "maybe")
    counts = _frequencies(survey)
    firsts = members.select(F.col("first_id").alias("id")).distinct()
    leaders = materialize(
        _signatures(texts.where("NOT maybe"), *counts, width, percent).unionByName(
            _signatures(texts.where("maybe"), *counts, width, percent).join(firsts, "id", "left_semi").dropDuplicates(["id"])
        )
    )

    # Small sets: of those that hold the same subset, the smallest is linked with every one that has any link there.
    listed = leaders.select("id", "n", F.explode("subsets").alias("s")).select("id", "n", "s.key", "s.size")
    smallest = listed.groupBy("key", "size").agg(F.min(F.struct("n", "id")).alias("least"), F.count("*").alias("m")).where("m > 1")
    small = (
        listed.join(smallest, ["key", "size"])
        .where(F.col("id") != F.col("least.id"))
        .where(100 * F.col("size") >= percent * (F.col("n") + F.col("least.n") - F.col("size")))
        .select(F.col("least.id").alias("a"), F.col("id").alias("b"))
    )

    # Large sets, first turn: each list's smallest member against the others.
    # N-grams that no other set has are left out before anything is grouped by them.
    lists = leaders.select("id", "n", "last", F.size("rare").alias("listed"), F.explode("rare").alias("gram"))
    shared = bloom.build(lists.groupBy("gram").count().where("count > 1"), "gram", LIST_BLOCKS)
    lists = bloom.probe(lists, "gram", shared, "maybe", LIST_BLOCKS).where("maybe").drop("maybe")
    # Each list is headed by the member that shares most of its n-grams: of a text and its
    # edited copies that is the text itself, with which the copies are linked if at all.
    # The others of its n-grams bound the size of a set that it can be linked with.
    kept = F.col("n") - F.col("listed") + F.col("common")
    lists = materialize(
        lists.withColumn("common", F.count("*").over(Window.partitionBy("id")))
        .withColumn("reach", F.floor((100 + percent) * kept / percent) - F.col("n"))
        .drop("listed")
    )
    heads = (
        lists.withColumn("part", F.lit(0))
        .groupBy("gram", "part")
        .agg(F.max(F.struct("common", "n", "id")).alias("head"), F.count("*").alias("m"))
        .where("m > 1")
        .select("gram", F.col("head.id").alias("head"), "m")
    )
    frequent_first = Window.partitionBy("id").orderBy(F.desc("m"), "gram")
    # What is the same in all entries of a set is left behind while they are moved.
    owners = lists.select("id", "n", "reach", "last").distinct()
    lists = materialize(
        lists.select("id", "gram").join(heads, "gram")
        .withColumn("place", F.row_number().over(frequent_first))
        .join(owners, "id")
        .where(F.col("place") > spared(F.col("n"), percent))
        .select("id", "n", "reach", "last", "gram", "head")
    )
    near = materialize(
        lists.where(F.col("id") != F.col("head")).groupBy(F.col("head").alias("a"), F.col("id").alias("b"), "n").count()
        # Others share little with the head; they are compared among each other below.
        .where(2 * F.col("count") >= meetings_of(F.col("n")) - spared(F.col("n"), percent))
        .drop("count")
    )
    links, known, alike = _links_by_heads(near, small, docs, counts[0], width, percent)

    # Second turn: in each list, members of different components, for each pair of components that meets there,
    # unless both were compared with the list's head.
    placed = (
        lists.withColumnRenamed("head", "a")
        .join(near.select("a", F.col("b").alias("id"), F.lit(True).alias("near")), ["a", "id"], "left")
        .withColumn("near", F.coalesce("near", F.col("id") == F.col("a")))
        .join(known, "id", "left")
        .withColumn("c", F.coalesce("component_id", "id"))
    )
    placed = materialize(placed.drop("component_id", "a"))
    kinds = placed.groupBy("gram", "c", "near").agg(
        F.min("n").alias("low"), F.max("n").alias("high"), F.max("reach").alias("far"),
        F.min("last").alias("first_end"), F.max("last").alias("last_end"),
    )
    left, right = (kinds.withColumnsRenamed({x: x + side for x in kinds.columns if x != "gram"}) for side in "12")
    meet = left.join(right, "gram").where(
        (F.col("c1") < F.col("c2"))
        & ~(F.col("near1") & F.col("near2"))
        & (100 * F.col("high1") >= percent * F.col("low2"))
        & (100 * F.col("high2") >= percent * F.col("low1"))
        & (
            ((F.col("first_end1") <= F.col("last_end2")) & (F.col("low2") <= F.col("far1")))
            | ((F.col("first_end2") <= F.col("last_end1")) & (F.col("low1") <= F.col("far2")))
        )
    )
    one, two = (
        placed.withColumnsRenamed({"id": name} | {x: x + side for x in ("c", "near", "n", "reach", "last")}) for name, side in ("a1", "b2")
    )
    pairs = (
        meet.join(one, ["gram", "c1", "near1"])
        .where((100 * F.col("n1") >= percent * F.col("low2")) & (100 * F.col("high2") >= percent * F.col("n1")))
        .where(
            ((F.col("last1") <= F.col("last_end2")) & (F.col("low2") <= F.col("reach1")))
            | ((F.col("first_end2") <= F.col("last1")) & (F.col("n1") <= F.col("far2")))
        )
        .join(two, ["gram", "c2", "near2"])
        .where((100 * F.col("n1") >= percent * F.col("n2")) & (100 * F.col("n2") >= percent * F.col("n1")))
        .where(may_link(*(F.col(x + side) for side in "12" for x in ("reach", "last", "n"))))
        .groupBy("a", "b", "n1", "n2")
        .count()
        .where(
            F.col("count")
            >= F.least(
                meetings_of(F.col("n1")),
                meetings_of(F.col("n2")),
                F.ceil(percent * (F.col("n1") + F.col("n2")) / (100 + percent)),  # members that linked sets share
            )
            - F.greatest(spared(F.col("n1"), percent), spared(F.col("n2"), percent))
        )
        .select("a", "b")
    )
    more = materialize(_linked(materialize(pairs.unionByName(alike).distinct()), docs, width, percent))
    if not more.isEmpty():
        known = components(links.unionByName(more))
    grouped = members.join(known.withColumnRenamed("id", "first_id"), "first_id", "left")
    return grouped.select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "first_id").alias("component_id")
    ).unionByName(
        signed.where("digest IS NULL OR doc_id IS NULL").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    )


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of similar ones, that with the smallest doc_id; columns as they are."""
    dropped = similar_groups(docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
