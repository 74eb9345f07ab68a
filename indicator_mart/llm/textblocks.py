"""Words, lines and rolling hashes of many texts at once, as NumPy arrays.

Spark hands a Python worker Arrow batches; :func:`text_blocks` cuts them into
blocks of whole texts with a bounded number of bytes, so that memory does not
depend on how many rows a batch holds.  A text longer than the bound is a block
of its own.  All positions are byte positions in the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_ODD_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD1342543DE82EF95 | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the SplitMix64 finaliser)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", self.base), ("down", self.inverse)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors, dtype=np.uint64))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_ODD_BASE), _Powers(_WORD_BASE)


def _prefix(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=out[1:])
    return out


class TextBlock:
    """Whole texts laid end to end: ``data`` bytes, text ``i`` at ``offsets[i]:offsets[i+1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int):
        self.data, self.offsets, self.first_row = data, offsets, first_row
        self.n = len(offsets) - 1

    @cached_property
    def _space(self) -> np.ndarray:
        return _SPACE[self.data]

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word (a run of bytes other than ASCII white space)."""
        inside = ~self._space
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= self._space[:-1]
        ends[:-1] &= self._space[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        begins[cuts] = inside[cuts]
        ends[cuts - 1] = inside[cuts - 1]
        return np.flatnonzero(begins), np.flatnonzero(ends) + 1

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; the last entry is the number of words."""
        return np.searchsorted(self.words[0], self.offsets)

    @cached_property
    def word_text(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.first_word))

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every line (split at newlines; a text has at least one)."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]), kind="stable")
        per_text = self.per_text(breaks) + 1
        return starts, ends, np.repeat(np.arange(self.n), per_text)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions each text holds."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask marks."""
        return self.per_text(np.flatnonzero(mask))

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """64-bit content hash of every byte span."""
        codes = _BYTE_CODES[LOWER] if fold_case else _BYTE_CODES
        up, down = _BYTE_POWERS.upto(len(self.data) + 1)
        sums = _prefix(codes[self.data] * up[:-1])
        return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive values; shorter input gives none."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS.upto(len(values))
    sums = _prefix(values * up)
    return mix((sums[width:] - sums[:n]) * down[:n])


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES,
                block_rows: int = 100_000) -> Iterator[TextBlock]:
    """Cut a string column into blocks; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    n = len(column)
    if not n:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        stop = min(stop, n, row + block_rows)
        yield TextBlock(data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row], row)
        row = stop


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the values in every ``starts:ends``."""
    up, down = _WORD_POWERS.upto(len(values) + 1)
    sums = _prefix(values * up[:-1])
    return mix((sums[ends] - sums[starts]) * down[starts])
