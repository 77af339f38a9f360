"""Array operations on whole columns of texts inside Spark tasks.

A word is a run of bytes other than space and the ASCII characters 0x09-0x0D;
comparisons ignore the case of A-Z.  All functions work on the UTF-8 bytes of
many texts at once, in slices of bounded size, so one task never expands more
than a slice (or one longer text) in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_RANDOM = np.random.default_rng(20240101)
_BYTE_CODES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _BYTE_CODES[_LOWER]
_PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes of text, or one longer text."""
    sizes = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.binary_length(texts).fill_null(0), out=sizes[1:])
    at = 0
    while at < len(texts):
        upto = max(at + 1, int(np.searchsorted(sizes, sizes[at] + limit, "right")) - 1)
        yield at, upto
        at = upto


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins and the
    last ends.  A null counts as an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(raw: np.ndarray, offsets: np.ndarray,
               separator: np.ndarray = _SEPARATOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin, end and text number of every word, or of every run of bytes that
    ``separator``, a flag for each of the 256 byte values, does not hold."""
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~separator[raw]
    before = np.empty(len(raw), bool)
    before[0], before[1:] = False, inside[:-1]
    after = np.empty(len(raw), bool)
    after[-1], after[:-1] = False, inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(raw))]
    before[cuts] = False
    after[cuts - 1] = False
    begins = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return begins, ends, np.searchsorted(offsets, begins, "right") - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, _BASE_INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``codes``, from running sums over all of them."""
    if not len(begins):
        return np.zeros(0, np.uint64)
    up, down = _powers(max(SLICE_BYTES, 1 << int(len(codes)).bit_length()))
    sums = np.empty(len(codes) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(codes * up[:len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins])


def word_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray, with_case: bool = False) -> np.ndarray:
    """A hash of each word, unless ``with_case`` without regard to the case of A-Z."""
    return span_hashes((_BYTE_CODES if with_case else _LOWER_CODES)[raw], begins, ends)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none."""
    for lo, hi in text_slices(texts):
        raw, offsets = text_bytes(texts.slice(lo, hi - lo))
        begins, ends, owner = word_spans(raw, offsets)
        words = word_hashes(raw, begins, ends)
        first = np.searchsorted(owner, np.arange(hi - lo + 1))
        runs = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
        for place, code in enumerate(_PLACES):
            runs += words[place:place + len(runs)] * code
        runs = mixed(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                own = np.sort(runs[a:b - SHINGLE_WORDS + 1])
                fresh = np.empty(len(own), bool)
                fresh[0] = True
                np.not_equal(own[1:], own[:-1], out=fresh[1:])
                yield own[fresh]
            elif b > a:
                yield mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
