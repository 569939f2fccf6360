"""Words of a column of texts as 64-bit hashes, computed over whole Arrow batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, which in UTF-8 never cuts a character.
The hash of any byte or word range comes from running sums of a polynomial
modulo 2**64, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_WHITE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))
_SLICE_BYTES = 4 << 20
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        # Workers keep this table, so it is only a little longer than the longest slice so far.
        steps = np.full(size + size // 8, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values over the whole range; another ``salt`` gives another order."""
    x = values + np.uint64((salt * 0xD1342543DE82EF95 + _BASE) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions."""
    up = _power_table(_BASE, len(values) + 1)
    down = _power_table(pow(_BASE, -1, 2**64), len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values + np.uint64(1)) * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` owns words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def owner(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``length`` words inside one text."""
        begin = np.arange(max(0, len(self.hashes) - length + 1))
        begin = begin[begin + length <= self.first[1:][self.owner()[begin]]]
        return range_hashes(self.hashes, begin, begin + length), begin


def text_slices(texts: pa.Array | pa.ChunkedArray, size: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(row of the first text, offsets, bytes)`` for slices of about ``size`` bytes of text.

    NULL counts as an empty text. A slice holds whole texts, so one longer
    than a slice makes a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        to = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        to = min(max(to, row + 1), len(texts))
        yield row, offsets[row:to + 1] - offsets[row], data[offsets[row]:offsets[to]]
        row = to


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = _SLICE_BYTES) -> Iterator[tuple[int, Words]]:
    """Yield ``(row of the first text, words)`` for slices of ``texts``; ``lower`` folds A-Z."""
    for row, offsets, data in text_slices(texts, size):
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_WHITE[data]
        begins = inside[1:-1] & ~inside[:-2]
        stops = inside[1:-1] & ~inside[2:]
        # Texts touch in the buffer, so their edges part words as well.
        edges = np.unique(offsets)
        begins[edges[:-1]] = inside[1:-1][edges[:-1]]
        stops[edges[1:] - 1] = inside[1:-1][edges[1:] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        hashes = range_hashes(data.astype(np.uint64), starts, ends)
        yield row, Words(hashes, np.searchsorted(starts, offsets), starts, ends, data)


class HashTable:
    """Values of a bounded set of hashes; most others are passed over by one look at a bit filter."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, bits: int = 22) -> None:
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], values[order]
        self.shift = np.uint64(64 - bits)
        self.known = np.zeros(1 << bits, dtype=bool)
        self.known[mix(self.hashes) >> self.shift] = True

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """The value of each hash, 0 where it has none."""
        out = np.zeros(len(hashes), dtype=self.values.dtype)
        if len(self.hashes):
            some = np.flatnonzero(self.known[mix(hashes) >> self.shift])
            at = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
            out[some] = np.where(self.hashes[at] == hashes[some], self.values[at], 0)
        return out
