"""Words of whole Arrow text columns as 64-bit codes, computed without a loop per word.

A batch of texts is treated as one byte array. Which bytes belong to words is a
256-entry table, so every rule used here (words between ASCII white space, or
runs of letters and digits) holds for UTF-8 as it is. A word's code is a
polynomial hash of its bytes with A-Z read as a-z, taken from running sums and
mixed afterwards; equal words have equal codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Every byte but ASCII white space.
NOT_SPACE = ~_byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = _byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: ASCII letters, and every byte of a character beyond ASCII.
LETTERS = _byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a one-to-one map)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return _LOWER[data]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
_EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTE_CODES = _EXACT_CODES[_LOWER]


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    factors = np.ones((2, length + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = _BASE, _BASE_INVERSE
    return tuple(np.cumprod(factors, axis=1, dtype=np.uint64))


class Passages:
    """Codes of any passages of a byte array; equal bytes have equal codes."""

    def __init__(self, data: np.ndarray, byte_codes: np.ndarray = _EXACT_CODES):
        up, self._down = _powers(BLOCK_BYTES if len(data) <= BLOCK_BYTES else 1 << len(data).bit_length())
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_codes[data] * up[: len(data)], dtype=np.uint64, out=self._sums[1:])

    def codes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def all_of(self, length: int) -> np.ndarray:
        """The codes of the passages of ``length`` bytes that start at each byte."""
        n = max(0, len(self._sums) - length)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n]) if n else np.zeros(0, np.uint64)


@dataclass
class Words:
    """The words of texts ``first`` to ``first + len(counts) - 1`` of a batch, in order."""

    first: int
    data: np.ndarray  # the bytes of these texts
    codes: np.ndarray  # one code per word
    start: np.ndarray  # byte offsets in data
    end: np.ndarray
    text_start: np.ndarray  # byte offsets in data, one more than texts
    bounds: np.ndarray  # word offsets, one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and the offset at which each text begins; null texts are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), starts


def words(texts: pa.Array, word_bytes: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[Words]:
    """All words of a text column, in blocks of whole texts of about ``block_bytes``."""
    for first, data, text_start in blocks(texts, block_bytes):
        yield _block(first, data, text_start, word_bytes)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in blocks: the first text, the bytes, and where each text begins and the last one ends."""
    data, starts = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + block_bytes, "right")) - 1)
        yield first, data[starts[first] : starts[last]], starts[first : last + 1] - starts[first]
        first = last


def _block(first: int, data: np.ndarray, text_start: np.ndarray, word_bytes: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[text_start] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | cut[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | cut[1:])) + 1
    codes = Passages(data, _BYTE_CODES).codes(start, end)
    return Words(first, data, codes, start, end, text_start, np.searchsorted(start, text_start))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``width`` words, and their bounds per text.

    A text with fewer words, but at least one, has its whole sequence as one shingle.
    """
    counts = found.counts
    lengths = np.minimum(counts, width)
    n = np.where(counts == 0, 0, counts - lengths + 1)
    bounds = np.concatenate(([0], np.cumsum(n)))
    text = np.repeat(np.arange(len(n)), n)
    at = found.bounds[:-1][text] + np.arange(bounds[-1]) - bounds[:-1][text]
    length = lengths[text]
    codes = length.astype(np.uint64)
    for k in range(width):
        word = found.codes[np.minimum(at + k, max(0, len(found.codes) - 1))] if len(found.codes) else codes
        codes = np.where(k < length, mix(codes * np.uint64(_BASE) + word), codes)
    return codes, bounds


def distinct_per_text(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's codes sorted and without repeats, and the new bounds."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(codes)
    order = order[np.argsort(text[order], kind="stable")]
    codes, text = codes[order], text[order]
    fresh = np.ones(len(codes), bool)
    fresh[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
    codes, text = codes[fresh], text[fresh]
    return codes, np.searchsorted(text, np.arange(len(bounds)))
