"""Removal of passages that an earlier document already holds.

Every window is known by one mark: the smallest hash among the short runs of words
within it. Equal windows have equal marks, wherever they stand, and neighbouring
windows mostly share theirs, so a document is cut into a few stretches of windows with one
mark each. A window can only be repeated if another document has its mark too.

Whole stretches are compared first, which settles copies at once; then single windows,
but only where documents share a mark and not the stretch. A filter of fixed size
leaves out marks seen in one document alone. When it is too full to do so, the
table of stretches is still far smaller than the texts.

Texts are moved between tasks only if their document is listed in the table that they are
joined with; a filter over its ids finds the others where they are read. These joins never
broadcast: else one task would filter and cut texts in two Python workers at once, and an
executor would hold twice as many of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.sketches import LOG_WORDS, SeenFilters, seen_filters
from ledgerflow.llm.spans import Words, byte_fold, lists, mix, signed, slices
from ledgerflow.llm.tables import keep, short_lived

_FOLD = byte_fold(lower=False)


def _stretches(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with one mark: first word, number of windows and the mark."""
    size = (window + 1) // 2
    at, least = words.grams(size)
    start = np.flatnonzero(np.repeat(words.first[1:], words.counts) - np.arange(len(words.hash)) >= window)
    if not len(start):
        return start, start, least[:0]
    # Smallest of ever more neighbours, up to all that lie in a window.
    width, wanted = 1, window - size + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.append(np.minimum(least[:-step], least[step:]), least[-step:])
        width += step
    marks, row = least[np.searchsorted(at, start)], words.row[start]
    first = np.flatnonzero(np.append(True, (marks[1:] != marks[:-1]) | (row[1:] != row[:-1])))
    return start[first], np.diff(np.append(first, len(start))), marks[first]


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return mix(pc.fill_null(batch.column("doc_id").cast(pa.int64()), 0).to_numpy().view(np.uint64))


def _listed(table: DataFrame, log_words: int) -> Broadcast[SeenFilters]:
    """A filter over the doc_ids of ``table``, smaller than that of the marks, as a document has many."""
    return seen_filters(table.select("doc_id"), lambda batch: iter([_ids(batch)]), max(log_words - 3, 5), ("once",))


def _chosen(batches: Iterator[pa.RecordBatch], listed: Broadcast[SeenFilters], inside: bool = True) -> Iterator[pa.RecordBatch]:
    """Rows of documents that may be listed, or those of all others."""
    for batch in batches:
        yield batch.filter(pa.array(listed.value.has(_ids(batch)) == inside))


def repeated_passages(documents: DataFrame, window: int = 50, log_words: int = LOG_WORDS) -> DataFrame:
    """Words to remove: ``doc_id``, ``first`` and ``last`` (exclusive, in words from 0), possibly overlapping.

    They are all words in windows of ``window`` consecutive words that also
    stand in a document with a smaller doc_id. Words lie between white space.
    Rows with a null doc_id neither lose words nor count as earlier.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")

    def marks(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for part in slices(batch, "text"):
            words = Words(part.column("text"), _FOLD)
            first, _, mark = _stretches(words, window)
            # Each mark counts once for each row.
            yield mark[np.unique(mix(mark ^ mix(words.row[first].astype(np.uint64) + np.uint64(1))), return_index=True)[1]]

    seen = seen_filters(texts, marks, log_words, ("twice",))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                first, count, mark = _stretches(words, window)
                again = seen.value.has(mark, twice=True)
                first, count, mark = first[again], count[again], mark[again]
                row = words.row[first]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(pa.array(row)),
                        pa.array((first - words.first[row]).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        signed(mark),
                        signed(words.rolling.hashes(first, first + count + window - 1)),
                    ],
                    names=["doc_id", "first", "count", "mark", "stretch"],
                )

    found = keep(texts.mapInArrow(stretches, "doc_id long, first int, count int, mark long, stretch long"), "stretches")
    # Tables of what is shared are written before they are joined: Spark broadcasts them if they are small,
    # and else can split a passage that very many documents hold.
    earliest = found.groupBy("stretch").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    earliest = keep(earliest.where("earliest < latest").drop("latest"), "shared-stretches")
    copy = F.coalesce(F.col("doc_id") > F.col("earliest"), F.lit(False))
    placed = found.join(earliest, "stretch", "left").select("doc_id", "first", "count", "mark", copy.alias("copy"))
    placed = keep(placed, "placed-stretches")
    copies = placed.where("copy").select(
        F.col("doc_id"), F.col("first").cast("long"), (F.col("first") + F.col("count") - 1 + window).cast("long").alias("last")
    )
    # Any document that holds a window first also holds the stretch around it first, so later copies can be left out.
    single = _windows(texts, placed.where("not copy"), window, log_words)
    origin = single.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    origin = keep(origin.drop("high"), "shared-windows")
    rest = single.join(origin, "window").where("doc_id > low").select("doc_id", "first", (F.col("first") + window).alias("last"))
    return copies.union(rest)


def _windows(texts: DataFrame, stretches: DataFrame, window: int, log_words: int) -> DataFrame:
    """``doc_id``, ``first`` word and hash of each ``window`` in stretches whose mark several documents have."""
    shared = stretches.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = keep(shared.select("mark"), "shared-marks")
    wanted = stretches.join(shared, "mark").groupBy("doc_id").agg(F.collect_set(F.struct("first", "count")).alias("wanted"))
    wanted = keep(wanted, "wanted-stretches")
    listed = _listed(wanted, log_words)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                spans, sizes = part.column("wanted").flatten(), part.column("wanted").value_lengths().to_numpy()
                row, first, count = np.repeat(np.arange(len(sizes)), sizes), *(spans.field(i).to_numpy() for i in (0, 1))
                # Rows that share a doc_id can differ in length.
                count = np.clip(words.counts[row] - window + 1 - first, 0, count)
                ends = np.cumsum(count)
                start = np.repeat(words.first[row] + first - ends + count, count) + np.arange(count.sum())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(row)), pa.array(first), lists(signed(words.rolling.hashes(start, start + window)), count)],
                    names=["doc_id", "first", "windows"],
                )

    few = texts.mapInArrow(lambda batches: _chosen(batches, listed), texts.schema)
    found = few.join(wanted.hint("merge"), "doc_id").mapInArrow(hashes, "doc_id long, first int, windows array<long>")
    return keep(found, "windows").select("doc_id", "first", F.posexplode("windows").alias("place", "window")).select(
        "doc_id", (F.col("first") + F.col("place")).cast("long").alias("first"), "window"
    )


def drop_repeated_passages(documents: DataFrame, window: int = 50, log_words: int = LOG_WORDS) -> DataFrame:
    """All documents without the words that ``repeated_passages`` names.

    The words that stay are joined by single spaces. Adds ``n_words`` (before)
    and ``n_removed``. A null text becomes an empty one; other columns stay.
    """
    rest = documents.drop("passages", "n_words", "n_removed")
    with short_lived(documents.sparkSession):
        passages = repeated_passages(documents, window, log_words).groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "last")).alias("passages")
        )
        passages = keep(passages, "passages", lasting=True)
        listed = _listed(passages, log_words)
    few = rest.mapInArrow(lambda batches: _chosen(batches, listed), rest.schema)
    joined = few.join(passages.hint("merge"), few["doc_id"] == passages["doc_id"], "left").drop(passages["doc_id"])
    whole = rest.withColumn("passages", F.lit(None).cast(passages.schema["passages"].dataType))
    names = rest.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                passages = part.column("passages")
                spans = passages.flatten()
                counts = passages.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                base = np.repeat(words.first[:-1], counts)
                edges = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(edges, base + spans.field("first").to_numpy(), 1)
                np.add.at(edges, base + spans.field("last").to_numpy(), -1)
                stay = np.cumsum(edges)[:-1] == 0
                kept = np.concatenate(([0], np.cumsum(stay)))[words.first]
                # Each kept word is copied with one space before it; the space before a row's first word is left out.
                start, sizes = words.start[stay], (words.end - words.start)[stay] + 1
                offsets = np.concatenate(([0], np.cumsum(sizes)))
                places = np.repeat(start - 1 - offsets[:-1], sizes) + np.arange(offsets[-1])
                joined = words.data[np.maximum(places, 0)] if len(places) else np.zeros(0, np.uint8)
                joined[offsets[:-1]] = 32
                data, bounds = joined.tobytes(), offsets[kept].tolist()
                texts = [data[a + 1 : b] for a, b in zip(bounds, bounds[1:], strict=False)]
                columns = {name: part.column(name) for name in names}
                columns["text"] = pa.array(texts, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*columns.values(), pa.array(words.counts), pa.array(words.counts - np.diff(kept))],
                    names=[*names, "n_words", "n_removed"],
                )

    schema = rest.selectExpr("*", "0L n_words", "0L n_removed").schema
    return joined.mapInArrow(cut, schema).union(whole.mapInArrow(lambda batches: cut(_chosen(batches, listed, False)), schema))
