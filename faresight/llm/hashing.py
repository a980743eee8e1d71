"""Hashes of words and word shingles, computed on whole Arrow batches.

A word is a maximal run of bytes other than space and ``\\t`` to ``\\r``. Words
are hashed straight from the UTF-8 bytes with array operations, so that no
Python object is made per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACES = b" \t\n\x0b\x0c\r"
# Bytes that are hashed at a time; bounds the memory of the 8-byte arrays.
SLICE = 1 << 20
# Text that one call of a batch function sees, so that long documents do not
# pile up in a worker.
GROUP_BYTES = 2 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15 | 1


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _letters(lower: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_IS_SPACE] = 0
    return values


_LETTERS = {lower: _letters(lower) for lower in (False, True)}


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = {"up": _powers(_BASE, 2), "down": _powers(pow(_BASE, -1, 2**64), 2)}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS["up"]) < n:
        n = max(n, SLICE + 4096)
        _POWERS["up"] = _powers(_BASE, n)
        _POWERS["down"] = _powers(pow(_BASE, -1, 2**64), n)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(texts: Sequence[bytes | None], lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the word count of each text.

    With ``lower``, A to Z count as a to z. A null text has no words.
    """
    joined = b"\n".join([t or b"" for t in texts] + [b""])
    if not texts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    data, letters = np.frombuffer(joined, np.uint8), _LETTERS[lower]
    hashes, places, at = [], [], 0
    while at < len(data):
        end = min(at + SLICE, len(data))
        if end < len(data):
            end = _SPACE.search(joined, end).end()
        part = data[at:end]
        word = ~_IS_SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = _power_tables(len(part))
            sums = np.add.reduceat(letters[part] * up[: len(part)], starts)
            hashes.append(mixed(sums * down[starts]))
            places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    counts = np.diff(np.searchsorted(np.concatenate(places), ends), prepend=0)
    return np.concatenate(hashes), counts


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of each ``n`` consecutive words; the whole text if it is shorter."""
    n = min(n, len(words))
    if n == 0:
        return words[:0]
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = mixed(out * np.uint64(_BASE) + words[i : len(words) - n + 1 + i] + np.uint64(n))
    return out


def text_groups(batch: pa.RecordBatch, column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of a batch that hold about GROUP_BYTES of text, with their texts."""
    texts = batch.column(column)
    sizes = np.cumsum(np.asarray(pc.binary_length(texts).fill_null(0), np.int64)) // GROUP_BYTES
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a), texts.slice(a, b - a).to_pylist()
