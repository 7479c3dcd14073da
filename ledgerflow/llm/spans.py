"""Words, lines and their hashes from Arrow text columns, in whole-array steps.

A batch of texts is looked at as one run of UTF-8 bytes. A 256-entry table
folds each byte to what it counts as (0 for a separator, ``a`` for ``A``), and
a running polynomial sum over the folded bytes gives the 64-bit hash of any
span from two look-ups. No Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 500_000
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_GRAM_BASE = 0xD6E8FEB86659FD93
_WRAP = (1 << 64) - 1
_PRIMES = ((1 << 31) - 1, (1 << 31) - 19)


def byte_fold(separators: bytes = SPACES, lower: bool = True) -> np.ndarray:
    """What each byte counts as: 0 in ``separators``, else itself, A-Z as a-z if ``lower``."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = 0
    return table


def mix(value: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every result bit depends on every input bit."""
    value = (value ^ (value >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    value = (value ^ (value >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return value ^ (value >> np.uint64(31))


@lru_cache(maxsize=16)
def _powers(base: int, size: int, prime: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse modulo a prime; ``size`` is a power of two."""
    both = []
    for step in (base % prime, pow(base, -1, prime)):
        powers = np.ones(1, np.uint64)
        while len(powers) < size:
            powers = np.append(powers, powers * np.uint64(pow(step, len(powers), prime)) % np.uint64(prime))
        both.append(powers)
    return both[0], both[1]


class Rolling:
    """Hashes of any span of a run of values.

    They are polynomials modulo two primes below 2**31. Unlike sums modulo
    2**64, these do not collide on texts built from two alternating parts.
    """

    def __init__(self, values: np.ndarray, base: int) -> None:
        size = 1 << max(17, int(len(values)).bit_length())
        self.parts = []
        for prime in _PRIMES:
            up, down = _powers(base, size, prime)
            largest = int(values.max(initial=0))
            terms = (values if largest < 1 << 33 else values % np.uint64(prime)) * up[: len(values)]
            if largest * prime * len(values) > _WRAP:
                terms %= np.uint64(prime)
            sums = np.zeros(len(values) + 1, np.uint64)
            np.cumsum(terms, out=sums[1:])
            self.parts.append((np.uint64(prime), sums, down))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        one, other = ((sums[end] - sums[start]) % prime * down[start] % prime for prime, sums, down in self.parts)
        return mix(one << np.uint64(32) | other)


class Texts:
    """A slice of rows: ``data`` holds the bytes, row i ends at ``ends[i]``."""

    def __init__(self, column: pa.Array) -> None:
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
        raw = column.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
        self.bounds = offsets - offsets[0]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes, cut at row bounds, and each row's first run."""
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
        start = np.flatnonzero(inside & (~before | edge[:-1]))
        after = np.concatenate((inside[1:], [False])) if len(inside) else inside
        end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        return start, end, np.searchsorted(start, self.bounds)


class Words(Texts):
    """The words of a slice of rows: byte spans, 64-bit hashes, and each row's first word.

    ``first`` has one entry more than there are rows; row i owns the words
    from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, fold: np.ndarray) -> None:
        super().__init__(column)
        folded = fold[self.data]
        self.start, self.end, self.first = self.runs(folded != 0)
        self.hash = Rolling(folded.astype(np.uint64), _BASE).hashes(self.start, self.end)
        self.counts = np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def rolling(self) -> Rolling:
        """Hashes of any run of words, from its first word to the one after its last."""
        return Rolling(self.hash, _GRAM_BASE)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one row."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hash))
        at = np.flatnonzero(left >= size)
        return at, self.rolling.hashes(at, at + size)


def line_keys(texts: Texts, fold: np.ndarray) -> tuple[np.ndarray, ...]:
    r"""Lines of each row, split at \n: start, end, row, key hash and key length in code points.

    A key is the line without white space at its ends, letters folded by
    ``fold`` (which must keep inner white space). A row has one line more
    than it has line ends.
    """
    data = texts.data
    breaks = np.flatnonzero(data == 10)
    row = np.searchsorted(texts.bounds, breaks, side="right") - 1
    start = np.sort(np.concatenate((texts.bounds[:-1], breaks + 1)))
    end = np.sort(np.concatenate((texts.bounds[1:], breaks)))
    row = np.sort(np.concatenate((np.arange(len(texts.bounds) - 1), row)))
    spaces = np.zeros(256, bool)
    spaces[list(SPACES)] = True
    solid = np.flatnonzero(~spaces[data])
    lo, hi = np.searchsorted(solid, start), np.searchsorted(solid, end)
    filled = hi > lo
    key_start, key_end = start.copy(), start.copy()
    key_start[filled], key_end[filled] = solid[lo[filled]], solid[hi[filled] - 1] + 1
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    hashes = Rolling(fold[data].astype(np.uint64) + np.uint64(1), _BASE).hashes(key_start, key_end)
    return start, end, row, hashes, points[key_end] - points[key_start]


def cut_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as a string column."""
    sizes = end - start
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    joined = data[np.repeat(start - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(
        pa.string(), len(start), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(joined)]
    )


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of text, whole rows at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total, begin = np.cumsum(sizes), 0
    while begin < batch.num_rows:
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + size, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def signed(values: np.ndarray) -> pa.Array:
    """64-bit hashes as a column of longs."""
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def lists(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    """A list column whose i-th row takes the next ``counts[i]`` values."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), values)
