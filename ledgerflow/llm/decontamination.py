"""Search for benchmark passages in documents, by winnowed fingerprints.

Of every ``window`` consecutive words, the ``gram``-word run with the smallest
hash is kept as fingerprint, in benchmark items and documents alike. A passage
of ``window`` words that both share therefore always has a fingerprint in
common. Fingerprints are joined and each hit is extended word by word.

Items shorter than a window are one passage of their own length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sketches import seen_filters
from ledgerflow.llm.spans import Words, byte_fold, lists, mix, signed, slices
from ledgerflow.llm.tables import keep

# Words are runs of letters, digits and bytes outside ASCII.
_FOLD = byte_fold(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
_FILTER_WORDS = 18


def _fingerprints(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and key of the smallest gram in each window."""
    at, hashes = words.grams(gram)
    if not len(at):
        return at, hashes
    spread = np.full(len(words.hash), np.iinfo(np.uint64).max, np.uint64)
    spread[at] = hashes
    starts, _ = words.grams(window)
    best = starts.copy()
    for shift in range(1, window - gram + 1):
        lower = spread[starts + shift] <= spread[best]
        best[lower] = (starts + shift)[lower]
    best = np.unique(best)
    return best, spread[best]


def _around(words: Words, at: np.ndarray, places: np.ndarray) -> pa.ListArray:
    """Hashes of the words at these distances from ``at``, 0 outside the text."""
    lo, hi = (np.repeat(edge, words.counts)[at, None] for edge in (words.first[:-1], words.first[1:]))
    there = at[:, None] + places[None, :]
    known = np.append(words.hash, np.uint64(0))
    values = known[np.where((there >= lo) & (there < hi), there, len(words.hash))]
    return lists(signed(values.ravel()), np.full(len(at), len(places)))


def _keys(words: Words, sizes: list[int], window: int, gram: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Size, first words and keys: of the fingerprints (size 0), and of all runs as long as a short item."""
    at, hashes = _fingerprints(words, window, gram)
    yield 0, at, mix(hashes)
    for size in sizes:
        at, hashes = words.grams(size)
        yield size, at, mix(hashes + np.uint64(size))


def _rows(words: Words, ids: pa.Array, size: int, at: np.ndarray, keys: np.ndarray, window: int, gram: int) -> list[pa.Array]:
    """Columns id, n_words, at, key, size, left and right; fingerprints carry the words around them."""
    reach = np.arange(1, window - gram + 1) if not size else np.zeros(0, np.int64)
    own = words.row[at]
    return [
        ids.take(pa.array(own)),
        pa.array(words.counts[own]),
        pa.array(at - words.first[own]),
        signed(keys),
        pa.array(np.full(len(at), size)),
        _around(words, at, -reach),
        _around(words, at, gram - 1 + reach),
    ]


_NAMES = ["id", "n_words", "at", "key", "size", "left", "right"]
_COLUMNS = "n_words long, at long, key long, size long, left array<long>, right array<long>"


def _benchmark_keys(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Fingerprints of the items, and one key for each item that is shorter than a window."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                short = np.unique(words.counts[(words.counts > 0) & (words.counts < window)]).tolist()
                for size, at, found in _keys(words, short, window, gram):
                    use = (words.counts[words.row[at]] == size) | (size == 0)
                    columns = _rows(words, part.column("id"), size, at[use], found[use], window, gram)
                    yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text")
    found = items.mapInArrow(keys, f"id string, {_COLUMNS}").drop("n_words", "at").distinct()
    return keep(found.withColumnsRenamed({"id": "item_id", "left": "item_left", "right": "item_right"}), "benchmark-keys")


def _same(own: str, other: str) -> Column:
    """How many words agree from the fingerprint outwards."""
    agree = F.zip_with(own, other, lambda a, b: (a == b) & (a != 0))
    miss = F.array_position(agree, F.lit(False))
    return F.when(miss == 0, F.size(own)).otherwise(miss - 1)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Benchmark passages in every document.

    A passage is ``window`` consecutive words of an item's ``text``, or a
    shorter item as a whole. One row per document: ``doc_id``, ``n_words``,
    ``n_hit`` (words inside any passage) and ``items`` (sorted item_ids, as
    strings, of items with a passage in it; a null item_id is left out). Words
    are runs of letters, digits and non-ASCII characters, A-Z as a-z; null and
    empty texts have none. Rows with one doc_id count as one document.
    """
    items = _benchmark_keys(benchmark, window, gram)
    # At most window - 1 different sizes.
    sizes = [row[0] for row in items.where("size > 0").select("size").distinct().collect()]

    def item_keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column("key").to_numpy().view(np.uint64)

    known = seen_filters(items.select("key"), item_keys, _FILTER_WORDS, ("once",))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                ids, count = part.column("id"), part.num_rows
                # One row for every document, under a key that no item has, so that none is lost in the join.
                nothing = lists(pa.array([], pa.int64()), np.zeros(count, np.int64))
                blank = [pa.array(np.full(count, -1))] * 2
                own = signed(mix(np.arange(count, dtype=np.uint64) + words.bounds[1:].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(words.counts), blank[0], own, blank[1], nothing, nothing], names=_NAMES
                )
                for size, at, found in _keys(words, sizes, window, gram):
                    use = known.value.has(found)
                    columns = _rows(words, ids, size, at[use], found[use], window, gram)
                    yield pa.RecordBatch.from_arrays(columns, names=_NAMES)

    found = documents.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(keys, f"id long, {_COLUMNS}")
    left, right = _same("left", "item_left"), _same("right", "item_right")
    first = F.when(F.col("size") == 0, F.col("at") - left).otherwise(F.col("at"))
    last = F.when(F.col("size") == 0, F.col("at") + gram + right).otherwise(F.col("at") + F.col("size"))
    hit = F.col("item_key").isNotNull() & ((F.col("size") > 0) | (left + gram + right >= window))
    joined = found.join(
        items.withColumnsRenamed({"key": "item_key", "size": "item_size"}),
        (F.col("key") == F.col("item_key")) & (F.col("size") == F.col("item_size")),
        "left",
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.when(hit, F.struct(first.alias("first"), last.alias("last"))).alias("span"),
        F.when(hit, F.col("item_id")).alias("item_id"),
    )
    start = F.struct(F.lit(0).cast("long").alias("last"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(
        F.sort_array("spans"),
        start,
        lambda done, span: F.struct(
            F.greatest(done["last"], span["last"]).alias("last"),
            (done["words"] + F.greatest(F.lit(0), span["last"] - F.greatest(done["last"], span["first"]))).alias("words"),
        ),
        lambda done: done["words"],
    )
    return (
        joined.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"), F.collect_set("item_id").alias("items"))
        .select("doc_id", "n_words", covered.alias("n_hit"), F.sort_array("items").alias("items"))
    )
