"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

Working on whole slices of a batch keeps Python out of the per-word work. A
slice holds about ``SLICE_BYTES`` of text, or one text if that is longer, so
temporary arrays stay small whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C13 | 3  # odd, and not 1 modulo 4, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 1 << 64)

#: Space and the control characters from tab to carriage return end a word.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(33))) * _M2
    return x ^ (x >> np.uint64(33))


def constants(name: str, n: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values belonging to ``name``."""
    seed = np.uint64(int.from_bytes(name.encode()[:8].ljust(8, b"."), "little"))
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ seed) | np.uint64(1)


_BYTE_VALUES = constants("bytes", 256)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs that begin at ``starts`` and have ``lengths``, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first row, bytes, bounds)``: text ``i`` of a slice is ``bytes[bounds[i]:bounds[i + 1]]``.

    A null text counts as an empty one.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of words before it.

    ``between`` tells of each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~between[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True
    starts = np.flatnonzero(inside & (~before | edges))
    ends = np.flatnonzero(before & (~inside | edges))
    return starts, ends, np.searchsorted(starts, bounds)


def word_slices(column: pa.Array | pa.ChunkedArray, between: np.ndarray = IS_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``text_slices``, but with the row of each text, and a long text comes in parts cut between two words.

    Memory doesn't grow with the longest text, only with the longest word.
    """
    for first, data, bounds in text_slices(column):
        if len(bounds) > 2 or len(data) <= SLICE_BYTES:
            yield np.arange(first, first + len(bounds) - 1), data, bounds
            continue
        a = 0
        while a < len(data):
            b = a + SLICE_BYTES
            while b < len(data) and not between[data[b : b + SLICE_BYTES]].any():
                b += SLICE_BYTES
            b = min(len(data), b + int(np.argmax(between[data[b : b + SLICE_BYTES]]))) if b < len(data) else len(data)
            yield np.array([first]), data[a:b], np.array([0, b - a])
            a = b


class Prefixes:
    """Polynomial prefix hashes of a byte array: the hash of any range costs one lookup at each end."""

    _powers = _inverse = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray, ignore_case: bool = False):
        cls = type(self)
        if len(cls._powers) <= len(data):
            size = max(SLICE_BYTES + 1, len(data) + 1)
            for name, base in (("_powers", _BASE), ("_inverse", _UNBASE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps))
        values = (_LOWER_VALUES if ignore_case else _BYTE_VALUES)[data]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * cls._powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])


def word_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(word_spans(data, bounds)[2])


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal ``key`` together, from batches in which they follow one another."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        table = pa.Table.from_batches([batch])
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for a, b in zip(cuts, cuts[1:]):
            if held and values[a] != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(a, b - a))
            last = values[a]
    if held:
        yield pa.concat_tables(held)
