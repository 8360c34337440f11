"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than the ASCII blanks (space, tab, newline, vertical tab, form
feed, carriage return). Texts come as Arrow binary arrays and are handled in blocks of bounded
size, so a batch needs memory for one block (or for one text, if that is longer).

Every word gets a 64-bit hash of its bytes. The hash of ``n`` words in a row follows from prefix
sums over the word hashes, so windows of any length cost the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A block's arrays take some 100 bytes for each of its bytes.
BLOCK_BYTES = 1 << 16

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, np.uint64(base))
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, out=out)


class _Rolling:
    """Polynomial hashes of slices, from prefix sums modulo 2**64 (the base is odd, so it has an inverse)."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.zeros(0, np.uint64)

    def slices(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self.up) < len(values) + 1:
            n = max(len(values) + 1, 2 * BLOCK_BYTES)
            self.up, self.down = _powers(self.base, n), _powers(self.inverse, n)
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=total[1:])
        return mix((total[end] - total[start]) * self.down[start] + (end - start).astype(np.uint64) * _ODD)


_BYTES, _WORDS = _Rolling(0xD1342543DE82EF95), _Rolling(0xAF251AF3B0F025B5)
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER = _VALUE.copy()
_LOWER[65:91] = _VALUE[97:123]


class Block(NamedTuple):
    """Words of the texts ``first`` to ``first + len(bounds) - 2`` of a batch.

    Text ``i`` of the block has the words ``bounds[i]`` to ``bounds[i + 1]``; word ``w`` lies at
    the bytes ``start[w]`` to ``end[w]`` of ``data``.
    """

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[Block]:
    """The words of a binary array, block after block; null texts have none. lower: A-Z count as a-z."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        part, own = data[at[first] : at[last]], at[first : last + 1] - at[first]
        blank = _BLANK[part]
        begins, ends_ = ~blank, ~blank
        begins[1:] &= blank[:-1]
        ends_[:-1] &= blank[1:]
        for edge in own[1:-1]:  # a text's end also ends its last word
            if 0 < edge < len(part) and not blank[edge] and not blank[edge - 1]:
                begins[edge] = ends_[edge - 1] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends_) + 1
        values = (_LOWER if lower else _VALUE)[part]
        yield Block(first, part, start, end, _BYTES.slices(values, start, end), np.searchsorted(start, own))
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words in a row; none if there are fewer words."""
    start = np.arange(max(0, len(hashes) - size + 1))
    return _WORDS.slices(hashes, start, start + size)
