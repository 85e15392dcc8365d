"""Words of Arrow text columns as arrays: bounds, 64-bit hashes and n-gram hashes.

A word is a run of bytes other than space and the control characters tab to
carriage return. Whole batches are split and hashed with array arithmetic, so
no Python object is made per word. Hashes depend on the bytes alone, so they
agree between tasks, executors and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, so that the arrays
#: beside them stay small; one longer text is a slice of its own.
SLICE_BYTES = 1_000_000
#: Bytes hashed at a time within a slice.
HASH_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93
_FOLD = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
#: Which byte values are white space between words.
IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
#: Byte values for hashes that tell white space apart, and for those of single words.
WITH_SPACES = _BYTE_VALUE.copy()
_BYTE_VALUE[IS_SPACE] = 0


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, as far as asked for."""

    def __init__(self, base: int) -> None:
        self._bases = base, pow(base, -1, 1 << 64)
        self._tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            for k, base in enumerate(self._bases):
                steps = np.full(max(n, 4096), base, np.uint64)
                steps[0] = 1
                self._tables[k] = np.cumprod(steps)
        return self._tables[0][:n], self._tables[1][:n]


_byte_powers, _gram_powers = _Powers(_BASE), _Powers(_GRAM_BASE)


class Words(NamedTuple):
    """The words of a slice of texts, in order of place."""

    data: np.ndarray  #: the bytes of all texts, end to end
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: number of the first word of each text, and one more entry with the number of words
    hash: np.ndarray  #: 64-bit hash of each word

    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``most`` bytes, each with its first row's number."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
        yield row, texts.slice(row, stop - row)
        row = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a large_string array without nulls, and where each text begins (and the last ends)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of a slice from :func:`text_slices`; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _FOLD[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """64-bit hashes of disjoint, non-empty byte ranges in ascending order."""
    out = np.empty(len(start), np.uint64)
    done = 0
    while done < len(start):
        base = start[done]
        upto = max(done + 1, int(np.searchsorted(end, base + HASH_BYTES, side="right")))
        part, at = data[base : end[upto - 1]], start[done:upto] - base
        powers, inverse = _byte_powers.upto(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * powers, out=sums[1:])
        out[done:upto] = (sums[end[done:upto] - base] - sums[at]) * inverse[at]
        done = upto
    return mix(out)


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive word hashes: entry i covers words i to i + n - 1."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    powers, inverse = _gram_powers.upto(len(words))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers, out=sums[1:])
    return mix((sums[n:] - sums[:-n]) * inverse[: len(words) - n + 1])


def whole_grams(words: Words, n: int) -> np.ndarray:
    """For each entry of :func:`gram_hashes`, whether the gram lies within one text."""
    if len(words.hash) < n:
        return np.zeros(0, bool)
    text = words.text_of()
    return text[n - 1 :] == text[: len(text) - n + 1]
