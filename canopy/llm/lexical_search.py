"""Ranked lexical search by MaxScore with bounds for pairs of terms.

A document's score for an item is the sum of its terms' *impacts*, a whole number per term and document.
MaxScore skips documents that cannot reach an item's best ones, from the largest impact of every term.
Those maxima seldom meet in one document, so their sum promises too much. Here an item's terms are paired,
and each pair has a list of the documents holding both, with their largest joint impact. The bound of a
pair is the most that one document gets from it, and the bounds of an item's pairs are added.

The first pass over the documents counts terms, for the weights. The second reads them in blocks: it
builds a block's postings and pair bounds, skips items whose bound is below their tenth best score so far,
and scores the others' documents pair by pair until no document can still get into the best.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.llm.textbatch import hash_words, text_runs
from canopy.sinks.tables import cut_lineage

#: Items searched for in one pass over the documents.
ITEMS_AT_ONCE = 4096
#: ASCII letters and digits, and all bytes of other characters.
_TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass
class Items:
    """Items as pairs of their terms: item ``i`` has ``pairs[first[i]:first[i + 1]]``, two places in ``terms`` each.

    A term left over is paired with the place after the last term, which no document holds.
    """

    ids: np.ndarray
    terms: np.ndarray
    pairs: np.ndarray
    first: np.ndarray


def _read_items(rows: list) -> Items:
    """Items from ``item_id`` and ``texts``; terms that many items share are paired first, so pairs are shared, too."""
    found = []
    for row in rows:
        hashes = [hash_words(data, offsets, _TERM_BYTES)[0] for _, data, offsets in text_runs(pa.array(row["texts"], pa.string()))]
        found.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes])))
    terms, places, items = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_inverse=True, return_counts=True)
    by_use = np.argsort(-items, kind="stable")
    order = np.empty(len(terms), np.int64)
    order[by_use] = np.arange(len(terms))
    pairs, start = [np.zeros((0, 2), np.int64)], 0
    for hashes in found:
        own = places[start:start + len(hashes)]
        own = np.append(own[np.argsort(order[own])], np.full(len(own) % 2, len(terms)))
        pairs.append(own.reshape(-1, 2))
        start += len(hashes)
    return Items(np.array([row["item_id"] for row in rows], np.int64), terms, np.concatenate(pairs),
                 np.cumsum([0, *(len(p) for p in pairs[1:])]))


def _postings(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a run of texts: terms in each (with repeats), then term, text and occurrences of each posting by term and text."""
    hashes, first = hash_words(data, offsets, _TERM_BYTES)
    n_terms = np.diff(first)
    place = np.searchsorted(terms, hashes)
    asked = np.flatnonzero(terms[np.minimum(place, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, np.int64)
    text = np.searchsorted(first, asked, side="right") - 1
    keys, tf = np.unique(place[asked] * len(n_terms) + text, return_counts=True)
    return n_terms, keys // len(n_terms), keys % len(n_terms), tf


def _count(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents holding each term; as terms -1 and -2, documents with a term and the terms they have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, total, df = 0, 0, np.zeros(len(terms), np.int64)
        for batch in batches:
            for _, data, offsets in text_runs(batch.column("text")):
                n_terms, term, _, _ = _postings(data, offsets, terms)
                docs += int((n_terms > 0).sum())
                total += int(n_terms.sum())
                df += np.bincount(term, minlength=len(terms))
        used = np.flatnonzero(df)
        yield pa.record_batch({"term": np.concatenate([[-1, -2], used]), "n": np.concatenate([[docs, total], df[used]])})
    return run


class _Block:
    """Impacts of a run of texts, and bounds of term pairs."""

    def __init__(self, term: np.ndarray, text: np.ndarray, impact: np.ndarray, n_texts: int, n_terms: int) -> None:
        self.first = np.searchsorted(term, np.arange(n_terms + 2))
        self.text, self.impact, self.n_texts = text, impact, n_texts
        self.largest = np.zeros(n_terms + 1, np.int64)
        np.maximum.at(self.largest, term, impact)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.first[term], self.first[term + 1])
        return self.text[own], self.impact[own]

    def pair_bounds(self, pairs: np.ndarray) -> np.ndarray:
        """The most that one text gets from each pair of terms."""
        bounds = self.largest[pairs].max(axis=1)
        for i in np.flatnonzero(self.largest[pairs].all(axis=1)):
            (text_a, a), (text_b, b) = self.postings(pairs[i, 0]), self.postings(pairs[i, 1])
            at = np.searchsorted(text_b, text_a)
            both = np.flatnonzero(text_b[np.minimum(at, len(text_b) - 1)] == text_a)
            if len(both):
                bounds[i] = max(bounds[i], (a[both] + b[at[both]]).max())
        return bounds

    def candidates(self, pairs: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Texts that score ``least`` or more, with their scores."""
        order = np.argsort(-bounds, kind="stable")
        rest = np.cumsum(bounds[order][::-1])[::-1]
        scores, alive = np.zeros(self.n_texts, np.int64), None
        for pair, left in zip(pairs[order], rest):
            if left < least:  # no other text can get there any more
                alive = np.flatnonzero(scores + left >= least) if alive is None else alive[scores[alive] + left >= least]
                if not len(alive):
                    return alive, alive
            for term in pair:
                text, impact = self.postings(term)
                if alive is None:
                    scores[text] += impact
                elif len(text):
                    at = np.minimum(np.searchsorted(text, alive), len(text) - 1)
                    scores[alive] += np.where(text[at] == alive, impact[at], 0)
        near = np.flatnonzero(scores >= least) if alive is None else alive[scores[alive] >= least]
        return near, scores[near]


def _search(items: Items, weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The ``k`` best documents of each item among those of a task."""
    distinct, pair_of = np.unique(items.pairs, axis=0, return_inverse=True)
    filled = np.flatnonzero(np.diff(items.first))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {int(i): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for i in filled}
        least = np.ones(len(items.ids), np.int64)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for at, data, offsets in text_runs(batch.column("text")):
                n_terms, term, text, tf = _postings(data, offsets, items.terms)
                length = 10 + 90 * n_terms.astype(np.int64) * n_docs // max(all_terms, 1)
                impact = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[text]))
                block = _Block(term, text, impact, len(n_terms), len(items.terms))
                # Independent maxima first: only pairs of items that they let through get their joint bounds.
                single = np.add.reduceat(block.largest[items.pairs].sum(axis=1), items.first[filled]) if len(filled) else filled
                open_items = filled[single >= least[filled]]
                wanted = np.unique(np.concatenate([np.zeros(0, np.int64), *(pair_of[items.first[i]:items.first[i + 1]] for i in open_items)]))
                bounds = np.zeros(len(distinct), np.int64)
                bounds[wanted] = block.pair_bounds(distinct[wanted])
                for i in open_items.tolist():
                    own = slice(items.first[i], items.first[i + 1])
                    bound = bounds[pair_of[own]]
                    if bound.sum() < least[i]:
                        continue
                    near, scores = block.candidates(items.pairs[own], bound, int(least[i]))
                    docs, scores = np.append(best[i][0], ids[at + near]), np.append(best[i][1], scores)
                    top = np.lexsort((docs, -scores))[:k]
                    best[i] = docs[top], scores[top]
                    least[i] = max(1, best[i][1][-1]) if len(top) == k else 1
        for i, (docs, scores) in best.items():
            if len(docs):
                yield pa.record_batch({"item_id": np.full(len(docs), items.ids[i]), "doc_id": docs, "score": scores})
    return run


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest score above 0 for each item.

    Terms are the longest runs of ASCII letters and digits and of all other characters beyond ASCII, with
    A-Z lower-cased; an item's repeated terms count once. A term's weight falls with the documents that hold
    it, and its impact rises with its occurrences and falls with the document's length. Equal scores are
    ranked by ascending doc_id. Texts without terms, NULL ones included, match nothing. Rows without an id
    take no part; items that share an id are one item; documents that share an id are ranked each. Other
    columns are not used. The documents are read twice for every ``items_at_once`` items.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = items.where("item_id is not null").groupBy(F.col("item_id").cast("long")).agg(F.collect_list(F.col("text").cast("string")).alias("texts"))
    parts = max(1, math.ceil(asked.count() / items_at_once))
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for part in range(parts):
        group = _read_items(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).orderBy("item_id").collect())
        sums = texts.select("text").mapInArrow(_count(group.terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = {r["term"]: r["n"] for r in sums.collect()}
        n_docs, all_terms = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(group.terms))], np.int64)
        hits = texts.mapInArrow(_search(group, weights, n_docs, all_terms, k), "item_id long, doc_id long, score long")
        found = found.union(cut_lineage(hits) if parts > 1 else hits)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
