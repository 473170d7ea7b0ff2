"""Words and shingles of many texts at once, as numpy arrays over an Arrow column's own bytes.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return; a term is a maximal run of digits, letters
A to Z and characters beyond ASCII. Texts are never copied into Python
strings: a lookup table marks the separators in the column's UTF-8 bytes, and
one running sum gives every word's 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SEPARATORS = b"\t\n\x0b\x0c\r "
# Bytes of text handled at once; a longer text forms a block of its own.
BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _letter_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix(codes, 7)


_VALUES = {lower: _letter_values(lower) for lower in (False, True)}
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[list(SEPARATORS)] = False
IN_TERM = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_powers: dict[np.uint64, np.ndarray] = {}


def _powers_of(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the usual block's length is kept for the next block."""
    if n > BLOCK_BYTES:
        return _cumulated(base, n)
    if base not in _powers:
        _powers[base] = _cumulated(base, BLOCK_BYTES)
    return _powers[base][:n]


def _cumulated(base: np.uint64, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


@dataclass
class Words:
    """The words of a block of texts: byte positions, hashes and the text that each belongs to."""

    data: np.ndarray  # bytes of the block
    offsets: np.ndarray  # texts' byte offsets in data, one more than texts
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_of: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of an Arrow text column that hold about ``BLOCK_BYTES`` each."""
    sizes = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(sizes, int(sizes[start]) + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, start + 1), len(texts), start + 4000)
        yield start, stop
        start = stop


def words_of(texts: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD) -> Words:
    """The words of an Arrow string array without nulls. ``lower`` folds A-Z before hashing.

    ``in_word`` tells for each byte value whether it belongs to a word. A very long text is read in pieces that
    end with a word, so that memory beyond the text itself grows with the number of its words.
    """
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0]:offsets[-1]] if raw else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    cuts = [0]
    while len(data) - cuts[-1] > 2 * BLOCK_BYTES:
        cuts.append(_after_word(data, cuts[-1] + BLOCK_BYTES, in_word))
    found = [
        _places(data[start:stop], offsets[(offsets >= start) & (offsets <= stop)] - start, lower, in_word, start)
        for start, stop in zip(cuts, [*cuts[1:], len(data)])
    ]
    starts, ends, hashes = found[0] if len(found) == 1 else map(np.concatenate, zip(*found))
    return Words(data, offsets, starts, ends, hashes, np.searchsorted(offsets[1:], starts, side="right"))


def _after_word(data: np.ndarray, start: int, in_word: np.ndarray) -> int:
    """The first place from ``start`` on that is not inside a word."""
    for at in range(start, len(data), BLOCK_BYTES):
        outside = np.flatnonzero(~in_word[data[at:at + BLOCK_BYTES]])
        if len(outside):
            return at + int(outside[0])
    return len(data)


def _places(data: np.ndarray, edges: np.ndarray, lower: bool, in_word: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word; texts begin and end at ``edges``."""
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]  # a word also begins with its text
    starts = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    last = edges[edges > 0] - 1
    closes[last] = inside[last]
    ends = np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[lower][data] * _powers_of(_BASE, n), out=sums[1:])
    return starts + shift, ends + shift, mix((sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, n)[starts])


def shingles_of(words: Words, size: int, short_whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, and the index of the word that each begins with.

    With ``short_whole`` a text of fewer words gives its whole sequence as one shingle.
    """
    n = len(words.hashes) - size + 1
    if n > 0:
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(size):
            rolled = rolled * np.uint64(0xC2B2AE3D27D4EB4F) + words.hashes[k:n + k]
        first = np.flatnonzero(words.text_of[:n] == words.text_of[size - 1:])
        rolled = mix(rolled[first], size)
    else:
        rolled, first = np.empty(0, np.uint64), np.empty(0, np.int64)
    if not short_whole:
        return rolled, first
    counts = words.counts()
    begin = np.cumsum(counts) - counts
    extra_hash, extra_first = [], []
    for length in range(1, size):
        at = begin[counts == length]
        whole = np.zeros(len(at), dtype=np.uint64)
        for k in range(length):
            whole = whole * np.uint64(0xC2B2AE3D27D4EB4F) + words.hashes[at + k]
        extra_hash.append(mix(whole, length))
        extra_first.append(at)
    return np.concatenate([rolled, *extra_hash]), np.concatenate([first, *extra_first])


def char_shingles_of(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters inside one text, in order, and the text of each; a shorter text has none."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    begins = np.flatnonzero((data & 0xC0) != 0x80)  # of characters
    if len(begins) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[False][data] * _powers_of(_BASE, len(data)), out=sums[1:])
    sums = sums[np.append(begins, len(data))]
    owner = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(begins, offsets - offsets[0])))
    whole = owner[:len(owner) - size + 1] == owner[size - 1:]
    hashes = (sums[size:] - sums[:-size]) * _powers_of(_BASE_INVERSE, len(data))[begins[:len(whole)]]
    return mix(hashes[whole]), owner[:len(whole)][whole]
