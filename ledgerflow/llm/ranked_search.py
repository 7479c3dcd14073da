"""The highest-scoring documents for each item of a query set, by the terms they share.

One pass over the texts keeps, for every document, only the terms that some
item asks for. A second pass goes through these in slices. A slice has one bitmap
for each term; those of an item's terms, read across, give every document a mask
of the terms it matches. Documents with one mask share one upper bound. Masks are
scored from the highest bound down, until no further one can reach the item's
list. Each task returns its best documents for each item, and these are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.spans import Words, byte_fold, lists, signed, slices
from ledgerflow.llm.tables import keep

# Everything in ASCII that is neither letter nor digit parts terms.
_FOLD = byte_fold(bytes(c for c in range(128) if not chr(c).isalnum()))
_SLICE = 4096
_PARTS = 256
_FOUND = "item long, doc_id long, score long"


@dataclass
class Queries:
    """Items and their terms: item i asks for ``term[first[i]:first[i + 1]]``, places in ``keys``, each ``times`` often."""

    keys: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray


@dataclass
class Best:
    """An item's best documents so far, highest first; of equal scores the lowest doc_id."""

    size: int
    score: np.ndarray
    doc: np.ndarray

    @property
    def least(self) -> int:
        """What a document must reach to enter."""
        return int(self.score[-1]) if len(self.score) == self.size else 1

    def add(self, score: np.ndarray, doc: np.ndarray) -> None:
        use = score >= self.least
        score, doc = np.append(self.score, score[use]), np.append(self.doc, doc[use])
        order = np.lexsort((doc, -score))[: self.size]
        self.score, self.doc = score[order], doc[order]


class Slice:
    """The matched terms of some documents, with what each adds to a score for a weight of 1."""

    def __init__(self, doc: np.ndarray, length: np.ndarray, counts: np.ndarray, term: np.ndarray, times: np.ndarray) -> None:
        self.doc, self.bounds = doc, np.concatenate(([0], np.cumsum(counts)))
        row = np.repeat(np.arange(len(doc)), counts)
        self.term, self.value = term, 1_000_000_000 * times // (1000 * times + 12 * length[row])
        # One bitmap for each term that occurs; a term and a document meet once, so their bits add up.
        order = np.lexsort((row, term))
        self.present, begin = np.unique(term[order], return_index=True)
        self.highest = np.maximum.reduceat(self.value[order], begin) if len(begin) else self.value
        width = -(-len(doc) // 8)
        place = np.searchsorted(self.present, term[order]) * width + (row[order] >> 3)
        bit = (128 >> (row[order] & 7)).astype(np.uint8)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.bitmaps = np.zeros((len(self.present), width), np.uint8)
        if len(first):
            self.bitmaps.ravel()[place[first]] = np.add.reduceat(bit, first)

    def search(self, term: np.ndarray, weight: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Enter the documents that reach ``best``. ``weights`` has room for every term, all 0."""
        at = np.minimum(np.searchsorted(self.present, term), max(len(self.present) - 1, 0))
        use = self.present[at] == term if len(self.present) else np.zeros(len(term), bool)
        at, term, weight = at[use], term[use], weight[use]
        limits = weight * self.highest[at]
        if limits.sum() < best.least:
            return
        masks = np.packbits(np.unpackbits(self.bitmaps[at], axis=1, count=len(self.doc)), axis=0)
        words = np.zeros((len(self.doc), -(-len(masks) // 8) * 8), np.uint8)
        words[:, : len(masks)] = masks.T
        codes = words.view(np.uint64)
        same = codes[:, 0]
        for other in codes.T[1:]:
            same = np.unique(same, return_inverse=True)[1] * len(codes) + np.unique(other, return_inverse=True)[1]
        _, sample, member, sizes = np.unique(same, return_index=True, return_inverse=True, return_counts=True)
        matched = np.unpackbits(words[sample], axis=1, count=len(term))
        bounds = matched.astype(np.int64) @ limits
        order = np.argsort(-bounds, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        queue = np.argsort(rank[member], kind="stable")
        covered = np.cumsum(sizes[order])
        weights[term] = weight
        done, ready = 0, 0
        while done < len(order) and bounds[order[done]] >= best.least:
            # Whole masks, for about twice as many documents as before.
            done = min(len(order), int(np.searchsorted(covered, 2 * ready + best.size)) + 1)
            rows, ready = queue[ready : covered[done - 1]], int(covered[done - 1])
            sizes_of = self.bounds[rows + 1] - self.bounds[rows]
            ends = np.cumsum(sizes_of)
            entries = np.repeat(self.bounds[rows] - ends + sizes_of, sizes_of) + np.arange(ends[-1])
            sums = np.append(0, np.cumsum(weights[self.term[entries]] * self.value[entries]))
            best.add(sums[ends] - sums[ends - sizes_of], self.doc[rows])
        weights[term] = 0


def _terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` (its hash) and ``times``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(words.row)), signed(words.hash)], names=["item_id", "term"]
                )

    items = items.select("item_id", "text")
    schema = items.selectExpr("item_id", "0L term").schema
    return items.mapInArrow(read, schema).groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _matches(documents: DataFrame, keys: np.ndarray) -> DataFrame:
    """Documents with a term: ``doc_id``, ``n``, and which of ``keys`` they hold, how often."""
    shared = documents.sparkSession.sparkContext.broadcast(keys)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"), _FOLD)
                at = np.minimum(np.searchsorted(keys, words.hash), len(keys) - 1)
                hit = keys[at] == words.hash
                pairs, times = np.unique(words.row[hit] * len(keys) + at[hit], return_counts=True)
                counts = np.bincount(pairs // len(keys), minlength=part.num_rows)
                columns = [lists(pa.array(values.astype(np.int32)), counts) for values in (pairs % len(keys), times)]
                found = pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.counts), *columns], names=["doc_id", "n", "terms", "times"]
                )
                yield found.filter(pa.array(words.counts > 0))

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return keep(texts.mapInArrow(match, "doc_id long, n long, terms array<int>, times array<int>"), "matched-terms")


def _holders(matches: DataFrame, size: int) -> np.ndarray:
    """Number of documents with each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten(), minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    found = matches.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    holders = np.zeros(size, np.int64)
    holders[found["term"]] = found["n"]
    return holders


def _search(documents: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Best documents of each item by task; ``item`` is its place in ``queries``."""
    matches = _matches(documents, queries.keys)
    count, total = matches.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = _holders(matches, len(queries.keys)).tolist()
    rarity = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * own + 1))) for own in holders], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((queries, rarity))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, rarity = shared.value
        weights, asked = np.zeros(len(rarity), np.int64), rarity[queries.term] * queries.times
        none = np.zeros(0, np.int64)
        best = [Best(top, none, none) for _ in queries.first[1:]]
        for batch in batches:
            for begin in range(0, batch.num_rows, _SLICE):
                part = batch.slice(begin, _SLICE)
                doc, n, counts = (x.to_numpy(zero_copy_only=False) for x in (part.column("doc_id"), part.column("n"), part.column("terms").value_lengths()))
                # Python integers, as the product can pass 64 bits.
                length = np.array([75 + 25 * own * count // total for own in n.tolist()], np.int64)
                term, times = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                own = Slice(doc, length, counts, term, times)
                for item, (a, b) in enumerate(zip(queries.first, queries.first[1:], strict=False)):
                    own.search(queries.term[a:b], asked[a:b], weights, best[item])
        item = np.repeat(np.arange(len(best)), [len(own.doc) for own in best])
        columns = [item, *(np.concatenate([none, *(getattr(own, name) for own in best)]) for name in ("doc", "score"))]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["item", "doc_id", "score"])

    return matches.where("doc_id is not null").mapInArrow(search, _FOUND)


def ranked_search(documents: DataFrame, items: DataFrame, top: int = 20, terms_at_once: int = 50_000) -> DataFrame:
    """For each item, its ``top`` documents with a score above 0: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII,
    A-Z as a-z. A term weighs ``w = floor(1000 * ln((2 N + 2) / (2 df + 1)))``, of N
    documents with a term and df with this one. It adds ``w * (10**9 tf div (1000 tf
    + 12 m))`` for each time the item names it, where tf is how often the document
    has it, and ``m = 75 + 25 n N div L`` compares its n terms with the mean. Of equal
    scores the lower doc_id comes first.

    Rows with one item_id are one item, with the terms of all. Rows with one
    doc_id are documents of their own; one without counts in N, df and L but is not returned.
    Items are taken in blocks of about ``terms_at_once`` terms, each with its own passes
    over the documents, so that what tasks are sent is bounded.
    """
    spark = documents.sparkSession
    asked = keep(_terms(items), "item-terms")
    blocks = -(-asked.count() // terms_at_once)
    block = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = spark.createDataFrame([], asked.selectExpr("item_id", "0L doc_id", "0L score").schema)
    for number in range(blocks):
        own = asked.where(block == number).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        ids = own.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
        item = ids.indices.to_numpy()
        order = np.argsort(item, kind="stable")
        keys, term = np.unique(own.column("term").to_numpy().view(np.uint64)[order], return_inverse=True)
        first, times = np.concatenate(([0], np.cumsum(np.bincount(item)))), own.column("times").to_numpy()[order]
        best = _search(documents, Queries(keys, first, term, times), top)
        # An item's lists are merged in parts first, so that no task gets those of all tasks.
        part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))).orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
        names = spark.createDataFrame(pa.table({"item": np.arange(len(ids.dictionary)), "item_id": ids.dictionary}))
        found = found.union(best.join(names, "item").select("item_id", "doc_id", "score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")
