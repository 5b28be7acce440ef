"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than ASCII white space (0x20 and 0x09-0x0D), which in UTF-8
is the same as a run of characters other than these. Hashes do not depend on the process,
so those of different tasks can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A column is hashed in pieces of about so many bytes (a longer text is one piece), which bounds the memory.
PIECE_BYTES = 1 << 18

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CASELESS_VALUES = _BYTE_VALUES.copy()
_CASELESS_VALUES[65:91] = _BYTE_VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least count of them."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
        if count > 4 * PIECE_BYTES:  # a very long text: not kept
            del _powers[base]
    return known


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that all bits of a hash are equally good."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """The words of consecutive rows: hashes, the row of each word, and rows covered [first, last)."""

    hashes: np.ndarray
    rows: np.ndarray
    first: int
    last: int

    def starts(self) -> np.ndarray:
        """Position of each row's first word, with the end appended."""
        return np.searchsorted(self.rows, np.arange(self.first, self.last + 1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; NULL counts as empty."""
    column = column.fill_null("") if column.null_count else column
    large = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), edges.astype(np.int64)


def pieces(edges: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each."""
    row = 0
    while row < len(edges) - 1:
        after = max(row + 1, int(np.searchsorted(edges, edges[row] + size, "right")) - 1)
        yield row, after
        row = after


def word_bounds(inside: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last + 1 place of each run of true values; a run also ends at a border."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = borders[(borders > 0) & (borders < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def range_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range of 64-bit values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[: len(values)], out=sums[1:])
    return mixed((sums[end] - sums[begin]) * powers(_BASE_INVERSE, len(values) + 1)[begin])


def hashed_ranges(text: np.ndarray, begin: np.ndarray, end: np.ndarray, caseless: bool = False) -> np.ndarray:
    """Hash of each range of bytes. caseless: A-Z count as a-z."""
    return range_hashes((_CASELESS_VALUES if caseless else _BYTE_VALUES)[text], begin, end)


def hashed_words(column: pa.Array, caseless: bool = False) -> Iterator[Words]:
    """Words of a string column, piece by piece. caseless: A-Z count as a-z."""
    data, edges = text_bytes(column)
    for first, last in pieces(edges):
        low, high = int(edges[first]), int(edges[last])
        text = data[low:high]
        if not len(text):
            yield Words(np.zeros(0, np.uint64), np.zeros(0, np.int64), first, last)
            continue
        begin, end = word_bounds(~SPACE[text], edges[first + 1 : last] - low)
        hashes = hashed_ranges(text, begin, end, caseless)
        rows = np.searchsorted(edges[first : last + 1], begin + low, "right") - 1 + first
        yield Words(hashes, rows, first, last)


def shingle_hashes(words: np.ndarray, size: int, salt: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hash of each run of `size` consecutive words (runs may cross rows; the caller drops those)."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for place in range(size):
        total = total * np.uint64(salt) + words[place : place + count]
    return mixed(total)
