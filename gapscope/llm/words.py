"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a maximal run of bytes other than the ASCII space characters; texts are
compared after lower-casing A-Z.  Whole Arrow columns are hashed with array
operations, so no Python code runs per word.  The hash of a word depends on its
bytes alone, never on the batch or the executor it is read by.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"
# Bytes hashed in one step; keeps the working arrays within a few dozen MB.
STEP_BYTES = 1 << 20

_RNG = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)

AS_WRITTEN = np.arange(256, dtype=np.uint8)
_LOWER = AS_WRITTEN.copy()
_LOWER[65:91] += 32
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SPACES)] = False
LETTERS_ONLY = np.zeros(256, dtype=bool)
LETTERS_ONLY[65:91] = LETTERS_ONLY[97:123] = LETTERS_ONLY[128:] = True


def _powers(base: int) -> np.ndarray:
    factors = np.full(STEP_BYTES, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_BASE)
_INVERSE_POWERS = _powers(_INVERSE_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts
    (one more entry than texts).  Null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(flat: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words never span two texts."""
    inside = in_word[flat]
    edges = np.zeros(len(flat) + 1, dtype=bool)
    edges[:-1] = inside
    edges[1:] ^= inside
    # A text border inside a run ends one word and starts another.
    borders = bounds[1:-1]
    borders = np.unique(borders[(borders > 0) & (borders < len(flat))])
    split = borders[inside[borders] & inside[borders - 1]]
    points = np.flatnonzero(edges)
    if len(split):
        points = np.sort(np.concatenate([points, split, split]))
    return points[0::2], points[1::2]


def hash_ranges(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = _LOWER) -> np.ndarray:
    """Hash of each byte range, A-Z lower-cased unless ``letters`` says otherwise; ranges
    are ordered and disjoint."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + STEP_BYTES, side="right")))
        size = int(ends[to - 1] - base)
        if size > STEP_BYTES:  # a single huge word
            digest = hashlib.blake2b(letters[flat[base : base + size]].tobytes(), digest_size=8).digest()
            out[at] = int.from_bytes(digest, "little")
        else:
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(_BYTE_CODES[letters[flat[base : base + size]]] * _POWERS[:size], out=sums[1:])
            begin = starts[at:to] - base
            out[at:to] = (sums[ends[at:to] - base] - sums[begin]) * _INVERSE_POWERS[begin]
        at = to
    return mix(out)


def lower_ranges(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The text of each byte range, A-Z lower-cased."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])
    data = pa.py_buffer(_LOWER[flat[places]])
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), data).cast(pa.string())


def hash_words(texts: pa.Array, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts in order, and where each text's words start (one
    more entry than texts)."""
    flat, bounds = text_bytes(texts)
    starts, ends = word_bounds(flat, bounds, in_word)
    return hash_ranges(flat, starts, ends), np.searchsorted(starts, bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of one text.  A shorter
    text counts as one run; a text without words has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(_BASE) + words[i : len(words) - size + 1 + i])
    return np.unique(total)
