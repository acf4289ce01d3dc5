"""Words, word hashes and shingles of whole batches of texts, as NumPy arrays.

The functions work on the UTF-8 bytes of an Arrow string column, so that no
Python object is made for a single word. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20260101)
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_PLACE = _random.integers(1, 2**64, 16, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts one after another, and the n + 1 bounds between them; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of `batches` in runs whose texts hold about `size` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        length = pc.fill_null(pc.binary_length(batch.column(column).cast(pa.large_string())), 0)
        run = np.cumsum(length.to_numpy(zero_copy_only=False)) // size
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-the-end byte of every word, and the number of words of each text."""
    word = ~SPACE[data]
    filled = bounds[1:] > bounds[:-1]
    before = np.zeros(len(data), bool)
    before[1:] = word[:-1]
    before[bounds[:-1][filled]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    after[bounds[1:][filled] - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same wherever the span stands."""
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def shingles(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, text after text, and how many each text has.

    A text with fewer words has one shingle of all its words, a text without words none.
    """
    ends = np.cumsum(counts)
    left = np.repeat(ends, counts) - np.arange(len(hashes))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(width):
        inside = left > k
        total[: len(hashes) - k] += np.where(inside, np.roll(hashes, -k) * _PLACE[k], np.uint64(0))[: len(hashes) - k]
    first = np.zeros(len(hashes), bool)
    first[(ends - counts)[counts > 0]] = True
    return mixed(total[(left >= width) | first]), np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
