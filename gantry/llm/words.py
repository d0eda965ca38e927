"""Vectorised splitting and hashing of the words in Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space and the control characters 0x09 to 0x0D part words.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SALT = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def slices(column: pa.Array, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: UTF-8 bytes, and where each row starts in them.

    A run has at most ``most`` bytes unless it is a single longer text.  Null
    texts count as empty.  The second array has one entry more than the run has rows.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_SALT[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one entry more than texts)."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    solid = np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~BLANK[data]
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | edge[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words, A-Z lower-cased.

    A text with fewer words has one hash, of its whole word sequence; a text
    without words has none.
    """
    for data, offsets in slices(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * np.uint64(2 * k + 3)
            runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(runs[a : b - words + 1])
            elif b > a:
                short = np.full(1, b - a, np.uint64)
                for k in range(a, b):
                    short = mix(short + hashes[k : k + 1])
                yield short
            else:
                yield np.zeros(0, np.uint64)
