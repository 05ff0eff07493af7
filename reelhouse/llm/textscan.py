"""Vectorised scanning of UTF-8 text inside Arrow batches.

Texts of a batch lie one after another in a single byte buffer.  Words are
maximal runs of the bytes that a 256-entry table marks, so one numpy pass
finds the words of many documents.  Every byte above 0x7F belongs to a
character outside ASCII, which makes byte tables exact for ASCII-based rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes scanned at once: small enough that the 8-byte arrays stay near the processor's cache.
CHUNK_BYTES = 1 << 20

BLANKS = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(marked: bytes, rest: bool) -> np.ndarray:
    """A lookup table that is ``not rest`` for the marked bytes and ``rest`` for all others."""
    table = np.full(256, rest)
    table[np.frombuffer(marked, np.uint8)] = not rest
    return table


def _codes() -> np.ndarray:
    """A random 64-bit code for each byte; capitals share the code of their small letter."""
    codes = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64, endpoint=False)
    return codes


EXACT = _codes()
LOWER = EXACT.copy()
LOWER[65:91] = EXACT[97:123]


def texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into chunks of whole texts: (first row, end row, bytes, offsets).

    Null counts as empty.  A text longer than a chunk is a chunk of its own.
    """
    column = pa.concat_arrays([pc.fill_null(column, "").cast(pa.large_string())])
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, "right")) - 1)
        yield at, to, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches all output bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for many runs, by one polynomial over all values."""
    n = len(values)
    if len(_powers[0]) <= n:
        size = 1 << int(n).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            powers = np.full(size, base, np.uint64)
            powers[0] = 1
            _powers[k] = np.multiply.accumulate(powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers[0][:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers[1][starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a chunk: byte ranges, and for each text the range of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word number at which each text begins, plus the end

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_starts(self, size: int) -> np.ndarray:
        """Word numbers at which ``size`` words of one text begin."""
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        skipped = np.repeat(self.first[:-1] - (np.cumsum(counts) - counts), counts)
        return np.arange(int(counts.sum())) + skipped


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """Find the maximal runs of bytes marked by ``inside`` that stay within one text."""
    n = len(data)
    marked = np.zeros(n + 2, bool)
    marked[1:-1] = inside[data]
    opens, closes = marked[1:-1] & ~marked[:-2], marked[1:-1] & ~marked[2:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    opens[cuts] |= marked[1:-1][cuts]
    closes[cuts - 1] |= marked[1:-1][cuts - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def covered(starts: np.ndarray, sizes: np.ndarray | int, n: int) -> np.ndarray:
    """Mark the positions of 0..n that lie in any of the ranges ``start .. start + size``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    return np.cumsum(change[:-1]) > 0
