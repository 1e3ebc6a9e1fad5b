"""Language identification by error-correcting output codes.

Every language has a codeword of bits, rows of a Hadamard matrix, so any two differ in half of
their bits. One binary classifier per bit, linear in hashed letter trigrams, says how strongly a text
speaks for 1 or 0. Decoding sums a logistic loss per bit, weighted by how well that bit's
classifier separates its languages, and takes the codeword with the least; a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.llm.sampling import training_sample
from canopy.llm.textbatch import sum_per_text, text_runs

BUCKET_BITS = 16
UNDETERMINED = "und"
#: Letters in small form; every other ASCII byte is a word boundary.
_LETTERS = np.array([b if b >= 0x80 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], dtype=np.uint32)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash bucket of the three bytes from each position on, with blanks past the end of each text."""
    letters = np.append(_LETTERS[data], np.full(2, 32, np.uint32))
    second, third = letters[1:-1].copy(), letters[2:].copy()
    ends = offsets[1:]
    second[ends[ends > 0] - 1] = 32
    third[ends[ends > 0] - 1] = 32
    third[ends[ends > 1] - 2] = 32
    packed = letters[:-2] | second << np.uint32(8) | third << np.uint32(16)
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)


#: Bucket of trigrams without a letter, which say nothing about a language.
_BLANK = int(_trigrams(np.full(1, 32, np.uint8), np.array([0, 1]))[0])


def codewords(n: int) -> np.ndarray:
    """Codewords of +1 and -1 for ``n`` languages (rows), without bits that are equal for all."""
    if n < 2:
        return np.zeros((n, 0))
    width = 1 << n.bit_length()
    bits = np.array([[(i & j).bit_count() & 1 for j in range(1, width)] for i in range(1, n + 1)])
    return np.where(bits[:, (bits.min(axis=0) != bits.max(axis=0))], 1.0, -1.0)


@dataclass
class LanguageModel:
    """``weights`` has a row per bit and a column per trigram bucket."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted loss of each text (row) for each language, from its mean margin per bit."""
        signed = margins[:, None, :] * self.codes[None]
        return (np.logaddexp(0, -signed) * self.bit_weights).sum(axis=2)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for first, data, offsets in text_runs(batch.column("text")):
            buckets = _trigrams(data, offsets)
            for i, lang in enumerate(batch.column("lang").slice(first, len(offsets) - 1).to_pylist()):
                total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                total += np.bincount(buckets[offsets[i]:offsets[i + 1]], minlength=len(total))
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": total[used]})


def train_language_model(labelled: DataFrame, sample_docs: int = 20_000) -> LanguageModel:
    """Fit the bit classifiers on ``text, lang`` of about ``sample_docs`` rows at most.

    Rows without a text or language are ignored. A bit's classifier is the log ratio of trigram
    frequencies between the languages with 1 and those with 0, each language counting alike.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang")
    counts = (training_sample(rows, "text", sample_docs).mapInArrow(_count_trigrams, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    table[np.searchsorted(languages, counts["lang"].to_numpy(dtype=str)) if languages else [], counts["bucket"]] += counts["n"]
    table[:, _BLANK] = 0.5
    share = table / table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((codes.shape[1], 1 << BUCKET_BITS))
    for bit, side in enumerate(codes.T > 0):
        weights[bit] = np.log(share[side].mean(axis=0)) - np.log(share[~side].mean(axis=0))
    weights[:, _BLANK] = 0
    expected = share @ weights.T * codes  # mean margin of each language for its own bits
    scale = np.maximum(expected.min(axis=0), 1e-3) if len(languages) else np.ones(0)
    return LanguageModel(languages, codes, (4 * weights / np.maximum(expected.mean(axis=0), 1e-3)[:, None]).astype(np.float32),
                         scale / max(scale.sum(), 1e-9) * len(scale))


def predict_languages(docs: DataFrame, model: LanguageModel, ambiguity: float = 0.55) -> DataFrame:
    """``docs`` with ``lang_pred, score, ambiguous`` added (columns of these names are replaced).

    ``score`` is the probability that decoding gives the chosen codeword; a text is ``ambiguous``
    if that is below ``ambiguity``, as for one in two languages. Null texts and texts without a
    letter are ``und`` with score 0 and not ambiguous; with no learned language, all are ``und``.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for first, data, offsets in text_runs(column):
                buckets = _trigrams(data, offsets)
                margins = np.stack([sum_per_text(w[buckets], offsets) for w in model.weights], axis=1) if len(model.weights) else np.zeros((len(offsets) - 1, 0))
                lettered = sum_per_text((buckets != _BLANK).astype(np.float32), offsets)
                loss = model.losses(margins / np.maximum(lettered, 1)[:, None])
                if not model.languages:
                    best.append(np.zeros(len(loss), np.int64))
                    score.append(np.zeros(len(loss)))
                    continue
                chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
                best.append(loss.argmin(axis=1))
                score.append(1 / chance.sum(axis=1))
            worded = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.where(worded, np.concatenate(best), -1), np.where(worded, np.concatenate(score), 0.0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    found = F.arrow_udf(run, "lang_pred string, score double")(F.col("text"))
    return (docs.withColumn("_found", found)
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
            .withColumn("ambiguous", (F.col("score") < ambiguity) & (F.col("lang_pred") != UNDETERMINED)))
