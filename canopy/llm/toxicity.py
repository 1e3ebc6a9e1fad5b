"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, as insults also occur inside compounds. A first pass over the
training sample counts in how many toxic and other documents each hashed term occurs and keeps the
most telling ones; a second one adds terms that tell something only beside one of those. A factorization
machine is then fitted to both. Besides a weight per term it learns
a vector per term, whose products give a weight to every pair, such as an insult next to the mention
of a group, which no sum of single weights can express. Its size is fixed by parameters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.sampling import training_sample
from canopy.llm.textbatch import hash_words, text_runs, word_starts
from canopy.sinks.tables import cut_lineage

_U = np.uint64
TERM_BITS = 20
#: Lengths in bytes of the word beginnings that are terms.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Letters and digits of ASCII and all bytes of other characters.
_WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def document_terms(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed terms of a run of texts (A-Z lower-cased), kind by kind: (terms, text of each)."""
    begin = word_starts(data, offsets, _WORD_BYTES)
    if len(begin) == 0:
        return
    owner = np.searchsorted(offsets, begin, side="right") - 1
    shift = _U(64 - TERM_BITS)
    yield (hash_words(data, offsets, _WORD_BYTES, begin)[0] >> shift).astype(np.int64), owner
    inside = np.append(_WORD_BYTES[data], np.zeros(max(BEGINNINGS), dtype=bool))
    lower = np.append(np.where((data >= 0x41) & (data <= 0x5A), data | 0x20, data), np.zeros(max(BEGINNINGS), np.uint8)).astype(np.uint64)
    whole, packed = np.ones(len(begin), dtype=bool), np.zeros(len(begin), np.uint64)
    for i in range(max(BEGINNINGS)):
        whole &= inside[begin + i] & (begin + i < offsets[owner + 1])
        packed = packed << _U(8) | lower[begin + i]
        if i + 1 in BEGINNINGS:
            yield ((packed[whole] * _U(0x9E3779B97F4A7C15) + _U(i)) * _U(0xBF58476D1CE4E5B9) >> shift).astype(np.int64), owner[whole]


@dataclass
class FactorizationMachine:
    """Weights and vectors of the chosen ``terms`` (sorted hashes)."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def choose(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chosen terms of a run of texts, each once per text: (text, place among the terms)."""
        place = np.full(1 << TERM_BITS, -1, dtype=np.int32)
        place[self.terms] = np.arange(len(self.terms))
        found = [np.zeros(0, np.int64)]
        for terms, owner in document_terms(data, offsets):
            at = place[terms]
            found.append(owner[at >= 0] * len(self.terms) + at[at >= 0])
        pairs = np.unique(np.concatenate(found))
        return pairs // max(len(self.terms), 1), pairs % max(len(self.terms), 1)

    def logits(self, n: int, text: np.ndarray, term: np.ndarray) -> np.ndarray:
        """Log odds of ``n`` texts: bias, weights of their terms, and products of the vectors of all pairs."""
        total = self.bias + np.bincount(text, self.weights[term], n)
        for vector in self.vectors.T:
            x = vector[term]
            total += (np.bincount(text, x, n) ** 2 - np.bincount(text, x * x, n)) / 2
        return total

    def fit(self, n: int, text: np.ndarray, term: np.ndarray, label: np.ndarray, steps: int, penalty: float) -> None:
        """Minimise the penalised logistic loss over ``n`` texts with Adam."""
        size = len(self.terms)
        values = np.concatenate([[self.bias], self.weights, self.vectors.ravel()])
        mean, square = np.zeros_like(values), np.zeros_like(values)
        for step in range(1, steps + 1):
            error = (1 / (1 + np.exp(-np.clip(self.logits(n, text, term), -30, 30))) - label) / n
            slope = np.zeros_like(values)
            slope[0] = error.sum()
            slope[1:size + 1] = np.bincount(term, error[text], size)
            for f, vector in enumerate(self.vectors.T):
                x = vector[term]
                slope[size + 1 + f::self.vectors.shape[1]] = np.bincount(term, error[text] * (np.bincount(text, x, n)[text] - x), size)
            slope[1:] += penalty * values[1:]
            mean = 0.9 * mean + 0.1 * slope
            square = 0.999 * square + 0.001 * slope**2
            values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
            self.bias, self.weights, self.vectors = values[0], values[1:size + 1], values[size + 1:].reshape(self.vectors.shape)


def _count_terms(beside: FactorizationMachine | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Toxic and other documents holding each term; only documents that hold a term of the model ``beside``, if given.

    Term -1 counts all documents that were looked at.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros((2, 1 << TERM_BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for first, data, offsets in text_runs(batch.column("text")):
                texts = np.arange(len(offsets) - 1) if beside is None else np.unique(beside.choose(data, offsets)[0])
                seen = [np.zeros(0, np.int64), *(owner << TERM_BITS | terms for terms, owner in document_terms(data, offsets))]
                pairs = np.unique(np.concatenate(seen))
                pairs = pairs[np.isin(pairs >> TERM_BITS, texts)]
                np.add.at(counts, (toxic[first + (pairs >> TERM_BITS)], pairs & (1 << TERM_BITS) - 1), 1)
                docs += np.bincount(toxic[first + texts], minlength=2)
        for label in (0, 1):
            used = np.flatnonzero(counts[label])
            yield pa.record_batch({"label": np.full(len(used) + 1, label), "term": np.append(used, -1), "n": np.append(counts[label][used], docs[label])})
    return run


def _telling_terms(counts: DataFrame, n_terms: int, known: np.ndarray, least_docs: int = 5) -> np.ndarray:
    """``known`` and up to ``n_terms`` other terms whose documents are most surely more often toxic than the rest.

    With known terms, terms whose documents are less often toxic are telling as well.
    """
    per_term = cut_lineage(counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("toxic")))
    docs = per_term.where("term = -1").first()
    if not docs or not 0 < docs["toxic"] < docs["n"]:
        return known
    share = docs["toxic"] / docs["n"]
    surplus = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share)))  # in standard deviations
    best = (per_term.where((F.col("term") >= 0) & (F.col("n") >= least_docs) & ~F.col("term").isin(known.tolist()))
            .withColumn("surplus", F.abs(surplus) if len(known) else surplus).where("surplus > 4")
            .orderBy(F.desc("surplus"), "term").limit(n_terms).select("term"))
    return np.array(sorted([*known.tolist(), *(r["term"] for r in best.collect())]), dtype=np.int64)


def train_toxicity_model(labelled: DataFrame, sample_docs: int = 40_000, n_terms: int = 2048, factors: int = 4,
                         steps: int = 150, penalty: float = 1e-5) -> FactorizationMachine:
    """Fit to ``text, toxic`` (0 or 1) of about ``sample_docs`` rows at most.

    Rows with another or no label are ignored; a null text has no terms. Without rows of both labels the
    model gives every text the same score: their share of toxic rows, or 0.
    """
    rows = training_sample(labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("long")), "text", sample_docs).cache()
    docs = np.zeros(2)
    for row in rows.groupBy("toxic").count().collect():
        docs[row["toxic"]] = row["count"]
    model = FactorizationMachine(np.zeros(0, np.int64), -30.0 if docs[1] == 0 else 30.0, np.zeros(0), np.zeros((0, factors)))
    if docs.all():
        # A quarter of the places is for words that are harmless by themselves and matter only beside a telling one.
        for places, beside in ((n_terms - n_terms // 4, None), (n_terms // 4, model)):
            counts = rows.mapInArrow(_count_terms(beside), "label long, term long, n long")
            model.terms = _telling_terms(counts, places, model.terms)
        size = len(model.terms)
        model.bias, model.weights = float(np.log(docs[1] / docs[0])), np.zeros(size)
        model.vectors = np.random.default_rng(1).normal(0, 0.01, (size, factors))

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, data, offsets in text_runs(batch.column("text")):
                    text, term = model.choose(data, offsets)
                    ends = np.searchsorted(text, np.arange(len(offsets)))
                    yield pa.record_batch({"toxic": batch.column("toxic").slice(first, len(offsets) - 1),
                                           "terms": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(term, pa.int64()))})

        sample = rows.mapInArrow(chosen, "toxic long, terms array<long>").toPandas()
        sizes = sample["terms"].map(len).to_numpy()
        model.fit(len(sample), np.repeat(np.arange(len(sample)), sizes), np.concatenate(sample["terms"].to_list()).astype(np.int64),
                  sample["toxic"].to_numpy(dtype=float), steps, penalty)
    rows.unpersist()
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) added or replaced.

    Whole texts are scored; null and empty ones have no terms and get the score of the bias.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            logits = [np.zeros(0)]
            for _, data, offsets in text_runs(column):
                logits.append(model.logits(len(offsets) - 1, *model.choose(data, offsets)))
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -700, 700))))

    return (docs.withColumn("score", F.arrow_udf(run, "double")(F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
