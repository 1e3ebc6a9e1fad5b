"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two: as many of the full
sequence length as fit, then one for each binary digit of the rest. Every piece is a sequence of its own,
so no sequence crosses documents and none needs padding; batches are drawn from one length bucket
at a time (``write_length_buckets``). Documents are packed where they lie, without a shuffle.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canopy.llm.textbatch import NOT_SPACE, hash_words, text_runs, word_starts

#: Slots for words whose token ids a task remembers; all are forgotten when the ids of this many are stored.
REMEMBERED_WORDS = 1 << 21


class WordTokenizer:
    """Token ids of texts, remembering words.

    For tokenizers that lower-case, drop white space and treat punctuation apart from letters: the
    ids of a text are then those of its words in turn, and a word is tokenized once per worker.
    Words are recognised by a 64-bit hash.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        whole, *parts = [x.ids for x in self.tokenizer.encode_batch(["Ab,\nc", "ab", ",", "c"], add_special_tokens=False)]
        if whole != sum(parts, []):
            raise ValueError("the tokenizer must lower-case and split at white space and punctuation")
        # How the model sees the small letters of Western Europe, of which most words consist.
        self.letters = {ord(x): self.tokenizer.pre_tokenizer.pre_tokenize_str(x)[0][0]
                        for x in "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(REMEMBERED_WORDS, np.uint64)
        self.place = np.zeros(REMEMBERED_WORDS, np.int32)
        self.ids, self.starts = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)]

    def _learn(self, words: list[str]) -> None:
        # A word of these letters alone goes straight to the model, at a third of the cost.
        model, letters = self.tokenizer.model.tokenize, self.letters
        coded = [[t.id for t in model(w.translate(letters))] if self.plain(w) else None for w in map(str.lower, words)]
        rest = [i for i, ids in enumerate(coded) if ids is None]
        for i, x in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            coded[i] = x.ids
        ends = np.cumsum([len(x) for x in coded], dtype=np.int64) + self.starts[-1][-1]
        self.ids = [np.concatenate([*self.ids, np.array(list(chain.from_iterable(coded)), np.uint32)])]
        self.starts = [np.concatenate([*self.starts, ends])]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a run of texts in a row, and how many each text has."""
        if len(self.starts[0]) > REMEMBERED_WORDS:
            self._forget()
        begin = self._word_starts(data, offsets)
        hashes, first = hash_words(data, offsets, begin=begin)
        slot = (hashes & np.uint64(REMEMBERED_WORDS - 1)).astype(np.int64)
        place = self.place[slot]
        new = np.flatnonzero((self.known[slot] != hashes) | (place == 0))
        if len(new):
            _, example, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            example, raw = new[example], data.tobytes()
            ends = np.append(begin[1:], len(data))
            ends = np.minimum(ends, offsets[np.searchsorted(offsets, begin, side="right")])[example]
            places = np.arange(len(example), dtype=np.int32) + len(self.starts[0])
            self._learn([raw[a:b].rstrip().decode("utf-8", "replace") for a, b in zip(begin[example].tolist(), ends.tolist())])
            self.known[slot[example]], self.place[slot[example]] = hashes[example], places
            place[new] = places[which]
        starts = self.starts[0]
        sizes = starts[place] - starts[place - 1]
        ends = np.cumsum(sizes)
        ids = self.ids[0][np.repeat(starts[place] - ends, sizes) + np.arange(int(sizes.sum()))]
        return ids, np.diff(np.append(0, ends)[first])

    @staticmethod
    def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of words, and of a comma or full stop between an ASCII letter and a space."""
        begin = word_starts(data, offsets, NOT_SPACE)
        if len(data) < 3:
            return begin
        marks = np.flatnonzero((data[1:-1] == 0x2C) | (data[1:-1] == 0x2E)) + 1
        before = data[marks - 1] | 0x20
        marks = marks[(before >= 0x61) & (before <= 0x7A) & ~NOT_SPACE[data[marks + 1]]]
        starts = np.sort(np.concatenate([begin, marks]))
        return starts[np.diff(starts, prepend=-1) > 0]  # a text may start with such a mark


@lru_cache(maxsize=1)
def _word_tokenizer(tokenizer_json: str) -> WordTokenizer:
    """The worker's tokenizer, kept from task to task."""
    return WordTokenizer(tokenizer_json)


def piece_lengths(tokens: int, sequence_length: int) -> list[int]:
    """Cut a count into full sequences and the powers of two that make up the rest, longest first."""
    full, rest = divmod(tokens, sequence_length)
    return [sequence_length] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def _pack(tokenizer_json: str, sequence_length: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(tokenizer_json)
        for batch in batches:
            for first, data, offsets in text_runs(batch.column("text")):
                ids, counts = tokenizer.encode(data, offsets)
                ends = np.cumsum(counts)
                ids = np.insert(ids, ends, end_id).astype("<u4")
                counts = counts + 1
                lengths = [piece_lengths(n, sequence_length) for n in counts.tolist()]
                owner = np.repeat(np.arange(len(counts)), [len(x) for x in lengths])
                length = np.fromiter((n for x in lengths for n in x), np.int64, len(owner))
                place = np.cumsum(length) - length
                start = place - (np.cumsum(counts) - counts)[owner]
                content = pa.Array.from_buffers(pa.large_binary(), len(length), [
                    None, pa.py_buffer(np.append(place, len(ids)) * 4), pa.py_buffer(ids)])
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(first, len(counts)).take(pa.array(owner)),
                                       "start": start, "length": length, "ids": content.cast(pa.binary()),
                                       "doc_tokens": counts[owner]})

    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, sequence_length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``tokenizer_json`` is the content of a tokenizer file whose tokenizer treats white space as a
    boundary and drops it. ``end_id`` follows each document, so a null or empty text still gives one
    piece. ``ids`` are little-endian unsigned 32-bit values; ``start`` counts the document's ids before
    the piece. A piece fills its sequence, so ``offset`` is 0. Repeated rows are packed once each.
    Other columns are not used.
    """
    if sequence_length < 1 or sequence_length & (sequence_length - 1):
        raise ValueError("sequence_length must be a power of two")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = texts.mapInArrow(_pack(tokenizer_json, sequence_length, end_id),
                              "doc_id long, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_length_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, so a reader can batch equal lengths."""
    pieces.write.partitionBy("length").parquet(path)
