"""The trie of what conversations have in common from their start.

Conversations that begin with the same turns share a path from the root. Training on
the trie reads shared turns once; the totals of each subtree say how much that saves.

A subtree's totals come from an Euler tour: each node is entered and left once, the
tour is a linked list of these arcs, and ranking it gives running sums at every arc. The
difference between leaving and entering a node is its subtree's total, however deep
or wide the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storecast.llm.list_ranking import rank_lists
from storecast.session import materialize

#: Range of conversation numbers whose siblings are ordered in one task.
SIBLINGS = 1 << 16
#: Range of conversation numbers that are joined to one string at a time.
JOINED = 1 << 12
PREFIX = ["depth", "key_1", "key_2"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every conversation's prefixes, from none of its turns (depth 0) to all of them.

    ``turns`` has conv_id, turn, role and text. Turns are taken in the order of
    ``turn``, null first, equal ones by a hash of their content. Null roles and texts
    count as empty, and turns without conv_id are left out. ``conversations``
    (conv_id) adds conversations that have no turn.

    Returns conv_id, depth, key_1 and key_2 (with depth, the prefix's identity),
    parent_1 and parent_2 (those of the prefix one turn shorter), chars (code points of
    the last turn's text) and is_end (whether the conversation has no further turn).
    Texts are compared by 128-bit hashes, so none is moved.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    told = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(*said).alias("h1"), F.xxhash64(F.lit(1), *said).alias("h2"),
        F.char_length(said[1]).cast("long").alias("chars"), F.lit(1).alias("spoken"),
    )
    ids = told.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")))
    zero = F.lit(0).cast("long")
    starts = ids.distinct().select(
        "conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), zero.alias("h1"), zero.alias("h2"), zero.alias("chars"), F.lit(0).alias("spoken")
    )
    order = Window.partitionBy("conv_id").orderBy("spoken", F.asc_nulls_first("turn"), "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    depth = (F.row_number().over(order) - 1).cast("long")
    # A turn's hash depends on its place, so the exclusive or of all so far tells sequences apart.
    placed = starts.unionByName(told).withColumn("depth", depth).withColumn("is_end", F.lead("spoken").over(order).isNull())
    for i in "12":
        placed = placed.withColumn(f"h{i}", F.when(F.col("depth") == 0, zero).otherwise(F.xxhash64("depth", f"h{i}")))
    for i in "12":
        placed = placed.withColumn(f"key_{i}", F.bit_xor(f"h{i}").over(so_far))
    parents = (F.col(f"key_{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"parent_{i}") for i in "12")
    return placed.select("conv_id", *PREFIX, *parents, "chars", "is_end")


def _nodes(of: DataFrame) -> DataFrame:
    """One row for each distinct prefix, with its parent, its first child and its next sibling."""
    nodes = materialize(
        of.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
            F.first("parent_1").alias("parent_1"), F.first("parent_2").alias("parent_2"),
        )
    )
    up = ["up", "parent_1", "parent_2"]
    below = nodes.where("depth > 0").withColumn("up", F.col("depth") - 1)
    children = below.groupBy(*up).agg(F.count("*").alias("n_children"), F.min("conv_id").alias("first_child"))
    parents = nodes.join(
        children.withColumnsRenamed(dict(zip(up, PREFIX, strict=True))), PREFIX, "left"
    ).withColumn("n_children", F.coalesce("n_children", F.lit(0)))

    # Siblings follow each other by conv_id. A node can have any number of children, so they are
    # ordered in ranges of conv_id; the last of a range is followed by the first of the next one.
    ranged = below.withColumn("range", F.floor(F.col("conv_id") / SIBLINGS))
    ranges = ranged.groupBy(*up, "range").agg(F.min("conv_id").alias("first_in_range"))
    further = F.lead("first_in_range").over(Window.partitionBy(*up).orderBy("range"))
    siblings = (
        ranged.withColumn("sibling", F.lead("conv_id").over(Window.partitionBy(*up, "range").orderBy("conv_id")))
        .join(ranges.withColumn("further", further), [*up, "range"])
        .select(*PREFIX, F.coalesce("sibling", "further").alias("next_sibling"))
    )
    owners = nodes.select(*(F.col(p).alias(u) for p, u in zip(PREFIX, up, strict=True)), F.col("conv_id").alias("parent_conv_id"))
    return (
        parents.withColumn("up", F.col("depth") - 1)
        .join(siblings, PREFIX, "left")
        .join(owners, up, "left")
        .drop(*up)
    )


def prefix_trie(of: DataFrame) -> DataFrame:
    """The nodes of the trie over ``prefixes``.

    A node is a distinct prefix and is named by its depth and conv_id, the smallest
    conversation that starts with it. Returns conv_id, depth, parent_conv_id (null for
    the root), n_convs (conversations that start with it), n_children, n_leaves
    (childless nodes in its subtree, itself included), saved_chars (over its subtree,
    the characters of each node's last text times the conversations but one that share
    it), key_1 and key_2. Without conversations there are no nodes.
    """
    nodes = materialize(_nodes(of))
    # The arc that enters a node has an even number, the one that leaves it the odd one after it.
    enter, leave = 2 * F.col("depth"), 2 * F.col("depth") + 1
    leaf = F.col("n_children") == 0
    zero = F.lit(0).cast("long")
    arcs = nodes.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("conv_id").alias("a"), enter.alias("b"),
                    F.when(leaf, F.col("conv_id")).otherwise(F.col("first_child")).alias("next_a"),
                    F.when(leaf, leave).otherwise(enter + 2).alias("next_b"),
                    leaf.cast("long").alias("leaves"),
                    ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
                ),
                F.struct(
                    F.col("conv_id").alias("a"), leave.alias("b"),
                    F.coalesce("next_sibling", "parent_conv_id").alias("next_a"),
                    F.when(F.col("next_sibling").isNotNull(), enter).otherwise(leave - 2).alias("next_b"),
                    zero.alias("leaves"), zero.alias("saved"),
                ),
            )
        ).alias("arc")
    ).select("arc.*")
    # Most of a conversation's own turns follow each other in the tour.
    ranked = rank_lists(arcs, ["leaves", "saved"], near="a")
    sign = F.when(F.col("b") % 2 == 0, -1).otherwise(1)
    totals = ranked.groupBy(F.col("a").alias("conv_id"), F.floor(F.col("b") / 2).alias("depth")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_chars")
    )
    return nodes.join(totals, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "key_1", "key_2"
    )


def end_digests(of: DataFrame) -> DataFrame:
    """SHA-256 (key_1, key_2, ends_sha256) of the conversations that end at each node of ``prefixes``.

    It is taken over their conv_ids in rising order, joined by commas. Ids are joined in
    ranges first. A node's ranges then pass one after the other through a running
    hash, so no node's ids are ever held at once.
    """
    joined = (
        of.where("is_end")
        .groupBy("key_1", "key_2", F.floor(F.col("conv_id") / JOINED).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids"))
        .repartition("key_1", "key_2")
        .sortWithinPartitions("key_1", "key_2", "range")
    )

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        names = ["key_1", "key_2", "ends_sha256"]
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], pa.schema(
            [("key_1", pa.int64()), ("key_2", pa.int64()), ("ends_sha256", pa.string())]
        ))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("key_1", "key_2", "ids")), strict=True):
                if (a, b) == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = (a, b), hashlib.sha256(ids.encode())
            yield rows(done)
        if node:
            yield rows([(*node, running.hexdigest())])

    return joined.mapInArrow(digest, "key_1 long, key_2 long, ends_sha256 string")
