"""Text quality by a factorization machine over words, structure statistics and metadata.

A text's features are its distinct words, hashed to a fixed number of buckets, and the bin into which each of
its statistics falls: shares of letters, digits, punctuation and the like, word and line lengths, how
much repeats, and numeric metadata columns. Besides a weight, each feature has a short vector; the
product of two vectors is the weight of that pair. All pairs are summed in linear time, as half of the
squared sum less the sum of squares. The model's size depends on parameters only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.llm.sampling import training_sample
from canopy.llm.textbatch import hash_words, sum_per_text, text_runs

WORD_BITS = 14
#: Bins of each statistic; their edges are quantiles of the training rows.
BINS = 12
#: Kinds of bytes whose share of a text is a statistic, and all bytes but line feeds.
_KINDS = [np.array([test(b) for b in range(256)], dtype=np.float32) for test in (
    lambda b: chr(b).islower() and b < 0x80, lambda b: chr(b).isupper() and b < 0x80, lambda b: 0x30 <= b <= 0x39,
    lambda b: b in b".,;:!?'\"()-", lambda b: b < 0x80 and chr(b).isprintable() and not chr(b).isalnum() and b not in b" .,;:!?'\"()-",
    lambda b: b == 0x20, lambda b: b == 0x0A, lambda b: b >= 0x80)]
_IN_LINE = np.arange(256) != 0x0A


def _distinct(hashes: np.ndarray, first: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of the upper ``bits`` of each text's hashes: (values, first of each text)."""
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.unique(owner << bits | (hashes >> np.uint64(64 - bits)).astype(np.int64))
    return pairs & (1 << bits) - 1, np.searchsorted(pairs >> bits, np.arange(len(first)))


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a run of texts: word buckets, where each text's buckets begin, and statistics (a row per text)."""
    size = np.diff(offsets)
    words, first_word = hash_words(data, offsets)
    lines, first_line = hash_words(data, offsets, _IN_LINE)
    buckets, first = _distinct(words, first_word, WORD_BITS)
    n_words, n_lines = np.diff(first_word), np.diff(first_line)
    full = np.maximum(size, 1)
    statistics = [sum_per_text(kind[data], offsets) / full for kind in _KINDS]
    statistics += [np.log1p(size), size / np.maximum(n_words, 1), size / np.maximum(n_lines, 1),
                   np.diff(_distinct(words, first_word, 32)[1]) / np.maximum(n_words, 1),
                   np.diff(_distinct(lines, first_line, 32)[1]) / np.maximum(n_lines, 1)]
    return buckets, first, np.stack(statistics, axis=1)


@dataclass
class QualityModel:
    """Weights and vectors: first of the word buckets, then of the bins of each statistic."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    edges: np.ndarray

    def features(self, buckets: np.ndarray, first: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(feature, value, first of each text); words share a length of 1, so long texts do not outweigh short ones."""
        n, per_text = len(statistics), np.diff(first)
        bins = np.stack([np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, statistics.T)], axis=1)
        places = (1 << WORD_BITS) + np.arange(bins.shape[1]) * BINS + bins
        feature = np.concatenate([buckets, places.ravel()])
        value = np.concatenate([np.repeat(1 / np.sqrt(np.maximum(per_text, 1)), per_text), np.full(places.size, 0.5)])
        owner = np.concatenate([np.repeat(np.arange(n), per_text), np.repeat(np.arange(n), bins.shape[1])])
        order = np.argsort(owner, kind="stable")
        return feature[order], value[order], np.append(0, np.cumsum(per_text + bins.shape[1]))

    def logits(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and the sums of its features' vectors."""
        scaled = self.vectors[feature] * value[:, None]
        sums = np.add.reduceat(scaled, first[:-1], axis=0)
        squares = np.add.reduceat((scaled * scaled).sum(axis=1), first[:-1])
        return self.bias + np.add.reduceat(self.weights[feature] * value, first[:-1]) + ((sums * sums).sum(axis=1) - squares) / 2, sums

    def fit(self, feature: np.ndarray, value: np.ndarray, first: np.ndarray, label: np.ndarray, steps: int, penalty: float, batch: int = 256) -> None:
        """Minimise the penalised logistic loss with Adam, in the same random order every time."""
        rng = np.random.default_rng(2)
        table = np.column_stack([self.weights, self.vectors])
        mean, square, order = np.zeros_like(table), np.zeros_like(table), np.zeros(0, np.int64)
        for step in range(1, steps + 1):
            if not len(order):
                order = rng.permutation(len(label))
            texts, order = order[:batch], order[batch:]
            sizes = first[texts + 1] - first[texts]
            starts = np.append(0, np.cumsum(sizes))
            at = np.arange(starts[-1]) + np.repeat(first[texts] - starts[:-1], sizes)
            used, x = feature[at], value[at]
            logits, sums = self.logits(used, x, starts)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - label[texts]) / len(texts)
            pull = np.repeat(error, sizes) * x
            slope = penalty * table
            slope[:, 0] += np.bincount(used, pull, len(table))
            around = np.repeat(sums, sizes, axis=0) - self.vectors[used] * x[:, None]
            for f in range(self.vectors.shape[1]):
                slope[:, f + 1] += np.bincount(used, pull * around[:, f], len(table))
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            table -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.bias -= 0.02 * error.sum()
            self.weights, self.vectors = table[:, 0], table[:, 1:]


def _numbers(metadata: list[str]) -> Column:
    """Metadata as one array of logarithms; NULL and NaN count as 0."""
    values = [F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)) for c in metadata]
    return F.array(*[F.signum(v) * F.log1p(F.abs(v)) for v in values]).cast("array<double>")


def _with_metadata(statistics: np.ndarray, numbers: pa.Array, width: int) -> np.ndarray:
    extra = pa.array(numbers).flatten().to_numpy(zero_copy_only=False) if width else np.zeros(0)
    return np.hstack([statistics, np.asarray(extra, dtype=float).reshape(len(statistics), width)])


def train_quality_model(labelled: DataFrame, metadata: list[str] = (), sample_docs: int = 20_000, factors: int = 4,
                        steps: int = 600, penalty: float = 1e-5) -> QualityModel:
    """Fit to ``text, quality`` (0 or 1) and numeric ``metadata`` columns of about ``sample_docs`` rows at most.

    Rows with another or no label are ignored; a NULL text counts as empty. Without rows of both labels the
    model gives every text the same score: 1 if all rows have label 1, else 0.
    """
    width = len(metadata)
    rows = training_sample(labelled.where("quality in (0, 1)").select(F.col("quality").cast("double"), "text", _numbers(list(metadata)).alias("numbers")),
                           "text", sample_docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_runs(batch.column("text")):
                buckets, first, statistics = text_features(data, offsets)
                statistics = _with_metadata(statistics, batch.column("numbers").slice(at, len(statistics)), width)
                ends = pa.array(np.arange(len(statistics) + 1) * statistics.shape[1], pa.int32())
                yield pa.record_batch({"quality": batch.column("quality").slice(at, len(statistics)),
                                       "buckets": pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets, pa.int32())),
                                       "statistics": pa.ListArray.from_arrays(ends, pa.array(statistics.ravel()))})

    sample = rows.mapInArrow(run, "quality double, buckets array<int>, statistics array<double>").toArrow().combine_chunks()
    label = sample["quality"].to_numpy()
    n_statistics = len(_KINDS) + 5 + width
    size = (1 << WORD_BITS) + n_statistics * BINS
    if len(set(label)) < 2:
        return QualityModel(30.0 if label.any() else -30.0, np.zeros(size), np.zeros((size, factors)), np.zeros((n_statistics, BINS - 1)))
    statistics = sample["statistics"].combine_chunks().flatten().to_numpy().reshape(len(label), n_statistics)
    edges = np.quantile(statistics, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    vectors = np.random.default_rng(1).normal(0, 0.05, (size, factors))
    model = QualityModel(float(np.log(label.mean() / (1 - label.mean()))), np.zeros(size), vectors, edges)
    per_text = sample["buckets"].combine_chunks().value_lengths().to_numpy()
    buckets = sample["buckets"].combine_chunks().flatten().to_numpy().astype(np.int64)
    model.fit(*model.features(buckets, np.append(0, np.cumsum(per_text)), statistics), label, steps, penalty)
    return model


def score_quality(docs: DataFrame, model: QualityModel, metadata: list[str] = (), threshold: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from ``threshold`` on) added or replaced.

    Whole texts are scored; NULL ones count as empty. ``metadata`` must be what the model was trained with.
    """
    width = len(metadata)

    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, numbers in columns:
            logits = [np.zeros(0)]
            for at, data, offsets in text_runs(texts):
                buckets, first, statistics = text_features(data, offsets)
                statistics = _with_metadata(statistics, numbers.slice(at, len(statistics)), width)
                logits.append(model.logits(*model.features(buckets, first, statistics))[0])
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(logits), -700, 700))))

    return (docs.withColumn("score", F.arrow_udf(run, "double")(F.col("text"), _numbers(list(metadata))))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
