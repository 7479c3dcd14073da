"""Quality scores from the labelled documents that are most alike.

A text's terms are its words and the shapes of its words (``Aa,`` for
``Hello,``), hashed to a fixed number of columns. A singular value decomposition
over labelled texts turns them into latent vectors. The labelled vectors are
broadcast, and every text is held against all of them, block by block; the
closest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.spans import Rolling, Words, byte_fold, slices

_FOLD = byte_fold()
_SHAPES = byte_fold(lower=False)
_SHAPES[[*range(97, 123), *range(128, 256)]] = ord("a")
_SHAPES[65:91] = ord("A")
_SHAPES[48:58] = ord("0")
TERMS = 1024
_BASE = 0xE7037ED1A0B428DB


def term_counts(column: pa.Array) -> np.ndarray:
    """One row per text: how often terms fall in each column, damped; the first half is for shapes."""
    words = Words(column, _FOLD)
    classes = _SHAPES[words.data]
    turns = np.append(True, classes[1:] != classes[:-1]) if len(classes) else np.zeros(0, bool)
    turns[words.start] = True
    place = np.concatenate(([0], np.cumsum(turns)))
    shapes = Rolling(classes[turns].astype(np.uint64), _BASE).hashes(place[words.start], place[words.end])
    half, row = TERMS // 2, words.row
    terms = np.concatenate((shapes % np.uint64(half), words.hash % np.uint64(half) + np.uint64(half))).astype(np.int64)
    counts = np.bincount(np.tile(row, 2) * TERMS + terms, minlength=len(words.counts) * TERMS)
    counts = counts.reshape(-1, TERMS) / np.maximum(1, words.counts)[:, None]
    return np.sqrt(counts).astype(np.float32)


@dataclass
class Neighbours:
    """Labelled vectors and the projection that makes such vectors from term counts."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    votes: int

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, size: int, votes: int) -> Neighbours:
        spread = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        _, _, axes = np.linalg.svd(counts * spread, full_matrices=False)
        projection = (spread[:, None] * axes[:size].T).astype(np.float32)
        return cls(projection, _unit(counts @ projection), labels.astype(np.float32), min(votes, len(labels)))

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the closest labelled texts' votes that are for label 1; without terms, that of all labels."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        alike = _unit(counts @ self.projection) @ self.vectors.T
        nearest = np.argpartition(-alike, self.votes - 1, axis=1)[:, : self.votes]
        weights = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0).astype(np.float64) ** 4
        total = weights.sum(axis=1)
        scores = (weights * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.where(total > 0, np.clip(scores, 0, 1), self.labels.mean())


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    training: Column,
    per_label: int = 2_000,
    size: int = 64,
    votes: int = 25,
) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: quality 1 likelier) for every document.

    Learns from at most ``per_label`` labelled documents of each quality for
    which ``training`` (a condition on ``doc_id``) holds, chosen by a hash of
    doc_id. Null qualities are left out. Only texts enter a score. Empty texts
    get the mean label of that sample; without any labels all scores are 0.5.
    """
    known = labels.where(training & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = None
    for quality in (0, 1):
        part = known.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
        chosen = part if chosen is None else chosen.union(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = [row.tobytes() for row in term_counts(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(counts, pa.binary())], names=["quality", "counts"])

    # The sample has a fixed size, so it can go to every task.
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("quality").cast("int"), "text")
    rows = sample.mapInArrow(count, "quality int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), np.float32).reshape(-1, TERMS)
    model = Neighbours.fit(counts, rows.column("quality").to_numpy(), size, votes)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                scores = shared.value.score(term_counts(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
