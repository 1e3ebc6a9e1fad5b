"""Word hashing over Arrow batches of text, vectorised with numpy.

Tasks receive texts as Arrow batches. These helpers work on the UTF-8 bytes of a run of texts at
once, so no Python object is made per word. Runs are kept near ``RUN_BYTES`` (one longer text
forms its own run), which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

_U = np.uint64
#: All bytes but ASCII white space: blank and the controls tab to carriage return.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
_LOWER_AZ = np.arange(256, dtype=np.uint8)
_LOWER_AZ[0x41:0x5B] += 32
#: A random 64-bit value per byte, and an odd base whose powers weigh a byte's place in its word.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser), a bijection."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, RUN_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs: (index of the first text, its bytes, text offsets in them).

    A null text has no bytes.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if len(texts) == 0:
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_starts(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> np.ndarray:
    """Where words begin in a run of texts; words are the longest spans of bytes in ``word_bytes``."""
    inside = word_bytes[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    starts[heads] = inside[heads]
    return np.flatnonzero(starts)


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray = NOT_SPACE,
               begin: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a run of texts; returns (64-bit hashes, first word of each text).

    Words are the longest spans of bytes marked in ``word_bytes`` (default: all but ASCII white
    space), with A-Z lower-cased; ``begin`` gives other starts. The second array has one entry
    more than there are texts, so text ``i`` owns ``hashes[first[i]:first[i + 1]]``.
    """
    if begin is None:
        begin = word_starts(data, offsets, word_bytes)
    if len(begin) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _power_tables(len(data))
    values = np.where(word_bytes, _BYTE_VALUES[_LOWER_AZ], _U(0))[data]
    values *= up[:len(data)]
    hashes = mix64(np.add.reduceat(values, begin) * down[begin])
    return hashes, np.searchsorted(begin, offsets)


def hash_shingles(hashes: np.ndarray, first: np.ndarray, words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` adjacent words.

    A text with fewer words has its whole word sequence as the only element; one without words
    has none. Takes what ``hash_words`` returns.
    """
    if len(hashes) == 0:
        return [hashes] * (len(first) - 1)

    def chain(parts: list[np.ndarray]) -> np.ndarray:
        total = parts[0]
        for part in parts[1:]:
            total = total * _U(0xD6E8FEB86659FD93) + part
        return mix64(total)

    n = len(hashes)
    runs = chain([hashes[i:n - words + 1 + i] for i in range(words)]) if n >= words else hashes[:0]
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a:b - words + 1]))
        else:
            out.append(chain([hashes[i:i + 1] for i in range(a, b)]) if b > a else hashes[:0])
    return out


def sum_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets; 0 for an empty stretch."""
    out = np.zeros(len(offsets) - 1, dtype=np.result_type(values.dtype, np.float64))
    filled = np.flatnonzero(np.diff(offsets) > 0)
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], dtype=out.dtype)[:len(filled)]
    return out
