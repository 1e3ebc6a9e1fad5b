"""Near-duplicate documents by SuperMinHash signatures, banding and union-find grouping.

Steps, each a Spark job over tables:

1. Every text becomes a set of word shingles, a fingerprint of that set and a SuperMinHash
   signature cut into bands. Documents with equal sets form one *class*, so a group of exact
   copies, however large, is one row from here on.
2. Classes that share a band with each other are joined into *families* (connected components of
   the links from each class to the smallest class of its band bucket).
3. The full shingle sets of a family's classes are compared exactly, in blocks of bounded size. A task
   group keeps a union-find over its members and skips pairs already grouped; only the links that
   joined two groups are returned. A family of several blocks first compares each block by itself and with
   the family's first class. That mostly leaves one large group of near copies and a few classes apart,
   and only these are then compared with every block.
4. Components of these links are the near-duplicate groups.

With 32 bands of 5 rows, two sets of similarity 0.8 miss every band with probability 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.components import connected_components
from canopy.llm.textbatch import hash_shingles, hash_words, mix64, text_runs
from canopy.operators.joins import sized_side
from canopy.sinks.tables import cut_lineage

_U = np.uint64
BANDS, ROWS = 32, 5
#: Shingles in a block of a family; a pair of blocks is compared in one task group.
BLOCK_SHINGLES = 1 << 17


def super_minhash(sets: list[np.ndarray], slots: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures (one row of ``slots`` values per set) of sets of 64-bit hashes.

    Each element deals its ranks to the slots in a random order of its own: in step ``j`` it
    offers ``j`` plus a random fraction to its ``j``-th slot, and a slot keeps the smallest offer.
    All elements take a step together; a set stops as soon as no later offer can win. Values are
    the step in the upper bits and the fraction in the lower 56. An empty set keeps the largest value.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    best = np.full(len(sets) * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    if sizes.sum() == 0:
        return best.reshape(len(sets), slots)
    element, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = None
    for step in range(slots):
        draw = mix64(element + _U((step + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1)))
        pick = step + ((draw >> _U(40)) * _U(slots - step) >> _U(24)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(element))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, step]
        offer = (mix64(draw) >> _U(8)) | _U(step << 56)
        np.minimum.at(best, owner * slots + slot, offer)
        open_sets = (best.reshape(len(sets), slots).max(axis=1) >> _U(56)) > step
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint8), (int(going.sum()), 1))
            rows = np.arange(len(order))
            order[rows, slot[going]] = 0
        else:
            order = order[going]
        element, owner = element[going], owner[going]
    return best.reshape(len(sets), slots)


def _sketch(words: int, with_bands: bool):
    """Per text: its set's size and fingerprint, then the band keys or the set itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_runs(batch.column("text")):
                sets = hash_shingles(*hash_words(data, offsets), words)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                marks = np.array([[int(s.sum(dtype=np.uint64)), int(mix64(s ^ _U(0x5851F42D4C957F2D)).sum(dtype=np.uint64))]
                                  for s in sets], dtype=np.uint64).view(np.int64)
                if with_bands:
                    signature = super_minhash(sets).reshape(len(sets), BANDS, ROWS)
                    keys = np.zeros((len(sets), BANDS), dtype=np.uint64)
                    for row in range(ROWS):
                        keys = mix64(keys * _U(0xD6E8FEB86659FD93) + signature[:, :, row])
                    flat, ends = keys.view(np.int64).ravel(), np.arange(len(sets) + 1) * BANDS
                else:
                    flat = np.concatenate(sets).view(np.int64)
                    ends = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, len(sets)),
                    "n_shingles": sizes, "mark_a": marks[:, 0], "mark_b": marks[:, 1],
                    "hashes": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))})

    return run


_SKETCH_SCHEMA = "doc_id long, n_shingles long, mark_a long, mark_b long, hashes array<long>"
_CLASS = ["n_shingles", "mark_a", "mark_b"]


def _link_block(similarity_pct: int):
    """Exact links among the members of one task group, as a spanning forest."""

    def run(members: pd.DataFrame) -> pd.DataFrame:
        members = members.drop_duplicates(["class_id", *_CLASS[1:]]).sort_values("class_id")
        ids = members["class_id"].to_numpy()
        group = np.unique(members["known"], return_inverse=True)[1]
        sizes = members["n_shingles"].to_numpy()
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        known, codes = np.unique(np.concatenate(members["hashes"].to_list()), return_inverse=True)
        marked = np.zeros(len(known), dtype=bool)
        links = []
        for i in range(len(ids)):
            open_pairs = (group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= similarity_pct * np.maximum(sizes, sizes[i]))
            if not open_pairs[i + 1:].any():
                continue
            own = codes[starts[i]:starts[i] + sizes[i]]
            marked[own] = True
            shared = np.add.reduceat(marked[codes], starts, dtype=np.int64)
            marked[own] = False
            near = open_pairs & (100 * shared >= similarity_pct * (sizes + sizes[i] - shared))
            for other in np.flatnonzero(near):
                if group[other] != group[i]:
                    links.append((ids[i], ids[other]))
                    group[group == group[other]] = group[i]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _blocks(members: DataFrame, by: list[str]) -> DataFrame:
    """``by`` and ``n_blocks``: the blocks that each group of members is cut into."""
    return members.groupBy(*by).agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))


def _family_links(texts: DataFrame, members: DataFrame, words: int, similarity_pct: int) -> DataFrame:
    """Links (a, b) that connect the near duplicates among ``class_id, family`` and the columns of a class."""
    link = _link_block(similarity_pct)

    def compare(dealt: DataFrame) -> DataFrame:
        """``dealt`` has members with ``known`` (their group so far) and the ``left`` and ``right`` block of each task group."""
        ids = sized_side(dealt.select(F.col("class_id").alias("doc_id")).distinct())  # texts stay in place if it is small
        sets = (texts.join(ids, "doc_id").select("doc_id", "text")
                .mapInArrow(_sketch(words, False), _SKETCH_SCHEMA).withColumnRenamed("doc_id", "class_id"))
        # An id that several texts share is a class only with its own text.
        return (sets.join(dealt, ["class_id", *_CLASS]).select("family", "left", "right", "class_id", "known", *_CLASS, "hashes")
                .groupBy("family", "left", "right").applyInPandas(link, "a long, b long"))

    spread = F.xxhash64("class_id")
    cut = cut_lineage(members.join(_blocks(members, ["family"]), "family"))
    large = cut.where("n_blocks > 1")
    block = F.pmod(spread, F.col("n_blocks")).cast("int")
    # The family's first class goes to every block.
    own = F.when(F.col("class_id") == F.col("family"), F.sequence(F.lit(0), F.col("n_blocks") - 1)).otherwise(F.array(block))
    zero = F.lit(0)
    first = cut_lineage(compare(
        cut.withColumn("known", F.col("class_id")).withColumn("left", F.explode(own)).withColumn("right", zero)))
    if large.isEmpty():
        return first

    found = connected_components(first).select(F.col("node").alias("class_id"), F.col("component").alias("known"))
    grouped = large.drop("n_blocks").join(found, "class_id", "left").withColumn("known", F.coalesce("known", "class_id"))
    grouped = cut_lineage(grouped)
    main = (grouped.groupBy("family", "known").agg(F.sum("n_shingles").alias("n"))
            .groupBy("family").agg(F.max_by("known", F.struct("n", "known")).alias("main")))
    parted = cut_lineage(grouped.join(main, "family").withColumn("apart", F.col("known") != F.col("main")).drop("main"))
    # Blocks of what stays apart come first; every pair of blocks with one of them is compared.
    counts = _blocks(parted, ["family", "apart"]).groupBy("family").agg(
        F.coalesce(F.max(F.when(F.col("apart"), F.col("n_blocks"))), zero).alias("n_apart"),
        F.coalesce(F.max(F.when(~F.col("apart"), F.col("n_blocks"))), zero).alias("n_main")).where("n_apart > 0")
    place = (F.when(F.col("apart"), F.pmod(spread, F.col("n_apart"))).otherwise(F.col("n_apart") + F.pmod(spread, F.col("n_main")))).cast("int")
    others = F.when(F.col("apart"), F.col("n_apart") + F.col("n_main")).otherwise(F.col("n_apart"))
    again = (parted.join(counts, "family").withColumn("own", place).withColumn("other", F.explode(F.sequence(zero, others - 1)))
             .withColumns({"left": F.least("own", "other"), "right": F.greatest("own", "other")}))
    return first.union(compare(again))


def near_duplicate_groups(docs: DataFrame, words: int = 2, similarity_pct: int = 80) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents link when their sets of ``words``-word shingles (A-Z lower-cased, split at ASCII
    white space) have 100 * intersection >= ``similarity_pct`` * union. ``component_id`` is the
    smallest doc_id reachable over links, ``kept`` marks that document. A text with fewer words is
    one shingle; a null, empty or blank text has none and links with nothing. Rows that repeat a
    doc_id with one text are all returned; a null doc_id never links and is its own (null)
    component, kept. Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = cut_lineage(texts.mapInArrow(_sketch(words, True), _SKETCH_SCHEMA))
    classes = cut_lineage(sketches.where("n_shingles > 0 and doc_id is not null")
                          .groupBy(*_CLASS).agg(F.min("doc_id").alias("class_id"), F.first("hashes").alias("bands")))

    in_band = classes.select("class_id", F.posexplode("bands").alias("band", "key"))
    buckets = in_band.groupBy("band", "key").agg(F.min("class_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(in_band.join(buckets, ["band", "key"]).select(F.col("class_id").alias("a"), "b"))

    members = cut_lineage(families.join(classes.withColumnRenamed("class_id", "node"), "node").select(
        F.col("node").alias("class_id"), F.col("component").alias("family"), *_CLASS))
    links = _family_links(texts, members, words, similarity_pct)
    groups = connected_components(links).select(F.col("node").alias("class_id"), "component")

    labels = classes.select(*_CLASS, "class_id").join(groups, "class_id", "left").select(
        *_CLASS, F.coalesce("component", "class_id").alias("component"))
    own = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (sketches.select("doc_id", *_CLASS).join(labels, _CLASS, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce(own, "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
