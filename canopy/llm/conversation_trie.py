"""Prefix trie of conversations, measured by the Euler-tour technique.

Conversations that begin with the same turns share a path of the trie, so a model's cache or a training
sequence needs those turns only once. Steps, each a Spark job over tables:

1. Every turn gets its place in its conversation and a fingerprint of all turns up to there, both as
   running totals. Equal fingerprints are one node; the fingerprint without the last turn is the parent's.
2. Each node becomes two arcs, one to enter it and one to leave it, linked into one tour of the trie.
3. The tour is ranked: in each round, arcs that are the smallest among their neighbours by a random
   order (a third of them) are bridged, until few are left; these are walked, and the bridged arcs
   then take their places round by round. All rounds together handle a few times as many arcs as there are.
4. Running totals along the tour give sums over subtrees: what had been counted when a node was left,
   less what had been counted when it was entered.

No step gathers a conversation, the children of a node or the conversations of a node in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.running import add_running_totals, running_totals, sort_into_ranges
from canopy.sinks.tables import cut_lineage

#: Tour arcs that one task walks once the rest are bridged.
WALKED_ARCS = 1 << 15
#: Ids joined to one piece of text before hashing.
IDS_PER_PIECE = 512
_HALF = 0xFFFFFFFF


@dataclass
class ConversationTrie:
    """``nodes``: a row per distinct run of first turns. ``ends``: the ``node`` at which each ``conv_id`` ends.

    A node's columns: ``node`` (its id), ``conv_id`` (smallest conversation that begins with it), ``depth``
    (turns), ``parent_conv_id`` (the parent's conv_id, NULL for the root), ``n_convs`` (conversations that
    begin with it), ``n_children``, ``n_leaves`` (nodes without children in its subtree) and ``saved_bytes``
    (over its subtree: UTF-8 bytes of the last turn's text for every conversation but the first).
    """

    nodes: DataFrame
    ends: DataFrame


def _fingerprint(sums: list[Column], depth: Column) -> list[Column]:
    return [F.xxhash64(depth, *sums[:2]), F.xxhash64(depth, *sums[2:])]


def _prefixes(conversations: DataFrame) -> DataFrame:
    """A row per conversation and number of first turns: both fingerprints, the parent's and the turn's bytes."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("turn"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"))
    order = ["turn", "a", "b"]
    placed = cut_lineage(add_running_totals(sort_into_ranges(turns, ["conv_id"], order), ["conv_id"], order, {"depth": F.lit(1).cast("long")}))
    # Sums of 32-bit halves cannot overflow, and together they tell sequences apart, as each turn's value depends on its place.
    marks = [F.xxhash64("depth", "a", "b"), F.xxhash64("b", "depth", "a")]
    halves = [part for m in marks for part in (m.bitwiseAND(F.lit(_HALF)), F.shiftrightunsigned(m, 32))]
    summed = add_running_totals(placed, ["conv_id"], order, {f"s{i}": half for i, half in enumerate(halves)})
    own = _fingerprint([F.col(f"s{i}") for i in range(4)], F.col("depth"))
    parent = _fingerprint([F.col(f"s{i}") - half for i, half in enumerate(halves)], F.col("depth") - 1)
    return summed.select("conv_id", "depth", "bytes", own[0].alias("key_a"), own[1].alias("key_b"),
                         parent[0].alias("parent_a"), parent[1].alias("parent_b"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance of every arc of one linked list from the list's end."""
    before: dict[int, tuple[int | None, int]] = {}
    at, rank, ranks = None, 0, []
    for batch in batches:
        for arc, prev, following, step in zip(*(batch.column(c).to_pylist() for c in ("arc", "prev", "next", "step"))):
            before[arc] = prev, step
            at = arc if following is None else at
    while at is not None:
        ranks.append((at, rank))
        at = before[at][0]
        rank += 0 if at is None else before[at][1]
    yield pa.record_batch({"arc": pa.array([a for a, _ in ranks], pa.int64()), "rank": pa.array([r for _, r in ranks], pa.int64())})


def list_ranks(links: DataFrame, walked: int = WALKED_ARCS) -> DataFrame:
    """(arc, rank) of a linked list ``arc, prev, next`` (longs, NULL at the ends): steps to the last arc."""
    left = cut_lineage(links.select("arc", "prev", "next", F.lit(1).cast("long").alias("step")))
    bridged: list[DataFrame] = []
    while left.count() > walked:
        draw = [F.xxhash64(c, F.lit(len(bridged))) for c in ("arc", "prev", "next")]
        inner = F.col("prev").isNotNull() & F.col("next").isNotNull()
        goes = inner & (draw[0] < draw[1]) & (draw[0] < draw[2])
        gone = left.where(goes)
        none = F.lit(None).cast("long")
        news = (left.where(~goes).select("arc", "prev", "next", "step", none.alias("new_prev"), none.alias("new_next"))
                .union(gone.select("prev", none, none, "step", none, "next"))
                .union(gone.select("next", none, none, F.lit(0).cast("long"), "prev", none)))
        left = cut_lineage(news.groupBy("arc").agg(
            F.coalesce(F.max("new_prev"), F.max("prev")).alias("prev"), F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
            F.sum("step").alias("step")))
        bridged.append(gone)
    ranks = cut_lineage(left.coalesce(1).mapInArrow(_walk, "arc long, rank long"))
    for gone in reversed(bridged):
        after = ranks.select(F.col("arc").alias("next"), "rank")
        ranks = cut_lineage(ranks.union(gone.select("arc", "next", "step").join(after, "next").select("arc", F.col("rank") + F.col("step"))))
    return ranks


def _tour(tree: DataFrame) -> DataFrame:
    """The Euler tour of ``node, parent, n_children`` as a linked list; node n is entered by arc 2n and left by 2n + 1."""
    placed = cut_lineage(running_totals(tree.where("parent is not null").select("node", "parent"), ["parent"], ["node"],
                                        {"place": F.lit(1).cast("long")}))
    enter, leave = (lambda c: F.col(c) * 2), (lambda c: F.col(c) * 2 + 1)
    last = placed.groupBy("parent").agg(F.max_by("node", "place").alias("node"))
    after = placed.select("parent", (F.col("place") - 1).alias("place"), F.col("node").alias("sibling"))
    links = (placed.where("place = 1").select(enter("parent").alias("a"), enter("node").alias("b"))
             .union(last.select(leave("node"), leave("parent")))
             .union(tree.where("n_children = 0").select(enter("node"), leave("node")))
             .union(placed.join(after, ["parent", "place"]).select(leave("node"), enter("sibling"))))
    none = F.lit(None).cast("long")
    return (links.select(F.col("a").alias("arc"), none.alias("prev"), F.col("b").alias("next")).union(links.select("b", "a", none))
            .groupBy("arc").agg(F.max("prev").alias("prev"), F.max("next").alias("next")))


def build_trie(conversations: DataFrame, conv_ids: DataFrame | None = None, walked: int = WALKED_ARCS) -> ConversationTrie:
    """The trie of ``conv_id, turn, role, text``; ``conv_ids`` may name conversations that have no turns.

    Turns are ordered by ``turn``, NULL first, and rows of one turn by a digest of their role and text.
    A NULL role or text is empty; rows without a conv_id take no part. Without conversations there is no
    node, else at least the root of depth 0. Other columns are not used. ``walked`` bounds the arcs that
    one task walks.
    """
    prefixes = cut_lineage(_prefixes(conversations))
    zero = F.lit(0).cast("long")
    root = _fingerprint([zero] * 4, zero)
    ends = prefixes.select("conv_id", "depth", "key_a", "key_b")
    if conv_ids is not None:
        named = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        ends = ends.union(named.select("conv_id", zero, *root))
    ends = cut_lineage(ends.groupBy("conv_id").agg(F.max(F.struct("depth", "key_a", "key_b")).alias("end")).select("conv_id", "end.key_a", "end.key_b"))
    none = F.lit(None).cast("long")
    top = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root[0].alias("key_a"), root[1].alias("key_b"), "conv_id", zero.alias("depth"), "n_convs", zero.alias("bytes"),
        none.alias("parent_a"), none.alias("parent_b"))
    below = prefixes.groupBy("key_a", "key_b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    nodes = cut_lineage(top.union(below).withColumn("node", F.monotonically_increasing_id()))

    parents = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.join(parents, ["parent_a", "parent_b"], "left")
    counts = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = cut_lineage(tree.join(counts, "node", "left").select(
        "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))

    arcs = list_ranks(_tour(tree), walked).select(
        F.shiftright("arc", 1).alias("node"), (F.col("arc") % 2 == 0).alias("enters"), (-F.col("rank")).alias("place"))
    counted = (arcs.join(tree.select("node", "n_children", "saved"), "node")
               .withColumns({"leaf": F.when(F.col("enters") & (F.col("n_children") == 0), 1).otherwise(0).cast("long"),
                             "amount": F.when(F.col("enters"), F.col("saved")).otherwise(0).cast("long")}))
    along = running_totals(counted.select("node", "enters", "place", "leaf", "amount"), [], ["place"],
                           {"leaves": F.col("leaf"), "amounts": F.col("amount")})

    def within(total: str, own: str) -> Column:
        return F.sum(F.when(F.col("enters"), F.col(own) - F.col(total)).otherwise(F.col(total)))

    sums = along.groupBy("node").agg(within("leaves", "leaf").alias("n_leaves"), within("amounts", "amount").alias("saved_bytes"))
    return ConversationTrie(
        tree.join(sums, "node").select("node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        ends.join(nodes.select("key_a", "key_b", "node"), ["key_a", "key_b"]).select("conv_id", "node"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        node, ids = batch.column("node").to_numpy(), batch.column("conv_id")
        starts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        ends = np.append(starts[1:], len(node))
        cuts = np.concatenate([np.arange(a, b, IDS_PER_PIECE) for a, b in zip(starts, ends)])
        lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(node)), pa.int32()), ids.cast(pa.string()))
        yield pa.record_batch({"node": node[cuts], "first": ids.to_numpy()[cuts], "ids": pc.binary_join(lists, ",")})


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done: list[tuple[int, str]] = []
        for at, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if at == node:
                digest.update(b"," + ids.encode())
                continue
            if digest is not None:
                done.append((node, digest.hexdigest()))
            node, digest = at, hashlib.sha256(ids.encode())
        yield pa.record_batch({"node": pa.array([n for n, _ in done], pa.int64()), "ends_sha256": pa.array([d for _, d in done], pa.string())})
    if digest is not None:
        yield pa.record_batch({"node": pa.array([node], pa.int64()), "ends_sha256": [digest.hexdigest()]})


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending decimal conv_ids that end at each node, joined by commas.

    Ids are sorted and written out in ranges; only joined pieces of them meet in one task, which hashes
    them as they come, since SHA-256 has to read a node's ids in order.
    """
    pieces = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(_join_ids, "node long, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_pieces, "node long, ends_sha256 string"))
