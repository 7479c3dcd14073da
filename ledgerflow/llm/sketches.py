"""Paired Bloom filters for "seen once" and "seen twice", built by Spark tasks.

The two filters have a fixed size, whatever the number of keys, so they can be
broadcast: ``2 * 8 * 2**log_words`` bytes. Fuller filters only let more keys
through to the exact step behind them; no key is ever missed.

Each task fills its own pair and emits the words that are not zero. The pairs
are joined segment by segment: a bit set by two tasks counts as seen twice.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerflow.llm.tables import keep

LOG_WORDS = 22
_SEGMENT = 14
_SCHEMA = "segment int, at binary, once binary, twice binary"


@dataclass
class SeenFilters:
    """Each key owns three bits of one 64-bit word. Filters travel packed, as most words may be zero."""

    once: np.ndarray
    twice: np.ndarray

    def __getstate__(self) -> tuple[bytes, bytes]:
        return zlib.compress(self.once, 1), zlib.compress(self.twice, 1)

    def __setstate__(self, packed: tuple[bytes, bytes]) -> None:
        self.once, self.twice = (np.frombuffer(zlib.decompress(part), np.uint64) for part in packed)

    @classmethod
    def empty(cls, log_words: int) -> SeenFilters:
        return cls(np.zeros(1 << log_words, np.uint64), np.zeros(1 << log_words, np.uint64))

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        one, low = np.uint64(1), np.uint64(63)
        bits = (one << (keys & low)) | (one << ((keys >> np.uint64(6)) & low)) | (one << ((keys >> np.uint64(12)) & low))
        words = max(len(self.once), len(self.twice))
        return (keys >> np.uint64(65 - words.bit_length())).astype(np.int64), bits

    def has(self, keys: np.ndarray, twice: bool = False) -> np.ndarray:
        """Which keys may have been seen, or seen twice."""
        at, bits = self._place(keys)
        return ((self.twice if twice else self.once)[at] & bits) == bits

    def add(self, keys: np.ndarray) -> None:
        """Count each entry of ``keys`` as one more sighting."""
        keys = np.sort(keys)
        fresh = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
        again = np.concatenate((keys[~fresh], keys[fresh][self.has(keys[fresh])]))
        _merge(self.twice, *self._place(np.sort(again)))
        _merge(self.once, *self._place(keys[fresh]))


def _merge(words: np.ndarray, at: np.ndarray, bits: np.ndarray) -> None:
    if len(at):
        first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
        words[at[first]] |= np.bitwise_or.reduceat(bits, first)


def seen_filters(
    rows: DataFrame,
    keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    log_words: int = LOG_WORDS,
    needed: tuple[str, ...] = ("once", "twice"),
) -> Broadcast[SeenFilters]:
    """Filters over the keys that ``keys`` yields for each batch of ``rows``, ready for use in tasks.

    A key should be yielded once for each thing it is seen in. Only the filters
    named in ``needed`` are sent to the tasks.
    """
    segment = min(_SEGMENT, log_words)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SeenFilters.empty(log_words)
        for batch in batches:
            for found in keys(batch):
                own.add(found)
        used = np.flatnonzero(own.once)
        cuts = np.flatnonzero(np.diff(used >> segment, prepend=-1))
        for at in np.split(used, cuts[1:]) if len(used) else []:
            yield _row(int(at[0]) >> segment, at.astype(np.int32), own.once[at], own.twice[at])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, SeenFilters] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = parts.setdefault(row["segment"], SeenFilters.empty(segment))
                at = np.frombuffer(row["at"], np.int32) & ((1 << segment) - 1)
                once, twice = (np.frombuffer(zlib.decompress(row[name]), np.uint64) for name in names)
                part.twice[at] |= twice | (part.once[at] & once)
                part.once[at] |= once
        for number, part in parts.items():
            yield _row(number, np.zeros(0, np.int32), *(getattr(part, name) if name in needed else nothing for name in names))

    names, nothing = ("once", "twice"), np.zeros(0, np.uint64)
    filters = SeenFilters(*(np.zeros(1 << log_words, np.uint64) if name in needed else nothing for name in names))
    parts = rows.mapInArrow(fill, _SCHEMA).repartition("segment").mapInArrow(join, _SCHEMA)
    for row in keep(parts, "filters").collect():
        for name in needed:
            words = np.frombuffer(zlib.decompress(row[name]), np.uint64)
            getattr(filters, name)[row["segment"] << segment : (row["segment"] + 1) << segment] = words
    return rows.sparkSession.sparkContext.broadcast(filters)


def _row(segment: int, at: np.ndarray, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
    values = [[segment], [at.tobytes()], [zlib.compress(once, 1)], [zlib.compress(twice, 1)]]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays(
        [pa.array(v, t) for v, t in zip(values, types, strict=True)], names=["segment", "at", "once", "twice"]
    )
