"""Vectorised scan of whole texts into words, shared by the text operators.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. The scan works on the UTF-8 bytes of many texts at once, so no Python
object is made per word; each word gets a 64-bit fingerprint of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are scanned in blocks of about this many bytes; a longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A random value for each byte; blanks count as zero.
_BYTE_VALUES = np.where(_IS_WORD, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` or more powers of ``base`` modulo 2**64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, BLOCK_BYTES + (1 << 16)), base, dtype=np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n <= 16 * BLOCK_BYTES:  # tables for a rare huge text are not kept
            _powers[base] = table
    return table


@dataclass
class Scan:
    """Words of a block of texts; word positions are byte positions in ``data``."""

    first_row: int
    data: np.ndarray  # bytes of all texts of the block, one after the other
    offsets: np.ndarray  # start of each text in data, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray  # first word of each text, and the number of words

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.word_offsets))

    def hashes(self) -> np.ndarray:
        """A 64-bit fingerprint of each word."""
        if not len(self.starts):
            return np.empty(0, dtype=np.uint64)
        values = _BYTE_VALUES[self.data]
        values *= powers(_BASE, len(self.data))[: len(self.data)]
        sums = np.add.reduceat(values, self.starts)
        # A word reaching to the next word's start without a blank ends its text, so the
        # sum over [start, next start) never holds bytes of another word.
        return mix(sums * powers(_BASE_INVERSE, len(self.data))[self.starts])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data, at.astype(np.int64)


def scan(column: pa.Array, lower: bool = False) -> Iterator[Scan]:
    """Scan a string column block by block; ``lower`` folds A-Z to a-z first."""
    if not len(column):
        return
    data, offsets = text_bytes(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1)
        block, at = data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        yield _scan_block(row, _LOWER[block] if lower else block, at)
        row = last


def _scan_block(row: int, data: np.ndarray, at: np.ndarray) -> Scan:
    is_word = _IS_WORD[data]
    first, last = is_word.copy(), is_word.copy()
    first[1:] &= ~is_word[:-1]
    last[:-1] &= ~is_word[1:]
    filled = np.diff(at) > 0
    first[at[:-1][filled]] = is_word[at[:-1][filled]]
    last[at[1:][filled] - 1] = is_word[at[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return Scan(row, data, at, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at))


def windows(values: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every run of ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    # Doubling: the fingerprint of 2k values joins two of k values.
    out, done, step, at = None, 0, values, 1
    while at <= length:
        if length & at:
            part = step[done : done + n]
            out = part.copy() if out is None else mix(out * np.uint64(3) + part)
            done += at
        step = mix(step[:-at] * np.uint64(5) + step[at:]) if 2 * at <= length else step
        at *= 2
    return out


def covered(hits: np.ndarray, length: int) -> np.ndarray:
    """Positions covered by runs of ``length`` that start at the hits (a boolean array
    over run starts), as a boolean array over positions."""
    change = np.zeros(len(hits) + length, dtype=np.int32)
    change[: len(hits)] += hits
    change[length:] -= hits
    return np.cumsum(change[:-1]) > 0
