"""Log probability of texts under a subword model and under word counts.

The subword model takes the pieces of an existing vocabulary. Their first
weights come from the vocabulary's scores; the corpus's own words then weigh
them anew by how often each piece is expected over all ways to cut them. A
word's probability is the sum over all those ways.

Every distinct word is counted and scored once. The most frequent words, a fixed
number, are broadcast for scoring; all others meet their documents in a join,
where no single word can be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ledgerflow.llm.lattice import Vocabulary
from ledgerflow.llm.spans import Words, byte_fold, cut_strings, mix, signed, slices
from ledgerflow.llm.tables import keep

_FOLD = byte_fold()
_SLICE = 1 << 22
_SMOOTHING = 0.1


def read_pieces(model_path: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a vocabulary file and a log weight for each, and one for raw bytes at the end.

    Scores of vocabularies built by merging are ranks from 0 downwards; a piece
    then weighs as much as one over its rank.
    """
    model = SentencePieceProcessor(model_file=model_path)
    plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 - scores)
    return [model.id_to_piece(i) for i in plain], np.append(scores, scores.min())


def _word_counts(documents: DataFrame, training: Column) -> DataFrame:
    """Every distinct word: ``key`` (its hash), ``word``, and ``n``, its count in training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                words = Words(part.column("text"), _FOLD)
                codes, keys = pd.factorize(words.hash)
                sample = np.empty(len(keys), np.int64)
                sample[codes] = np.arange(len(codes))
                use = part.column("training").to_numpy(zero_copy_only=False)[words.row]
                counts = np.bincount(codes, use, minlength=len(keys)).astype(np.int64)
                strings = cut_strings(byte_fold(b"")[words.data], words.start[sample], words.end[sample])
                yield pa.RecordBatch.from_arrays([signed(keys), strings, pa.array(counts)], names=["key", "word", "n"])

    texts = documents.select("text", training.alias("training"))
    return texts.mapInArrow(count, "key long, word string, n long").groupBy("key").agg(F.first("word").alias("word"), F.sum("n").alias("n"))


def _fit(words: DataFrame, pieces: list[str], scores: np.ndarray, rounds: int) -> Broadcast[Vocabulary]:
    """Weigh the pieces by the training words; what comes back is one number per piece."""
    context = words.sparkSession.sparkContext
    vocabulary = Vocabulary.from_pieces(pieces, scores)
    for _ in range(rounds):
        shared = context.broadcast(vocabulary)

        def expect(batches: Iterator[pa.RecordBatch], shared: Broadcast[Vocabulary] = shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.scores))
            for batch in batches:
                total += shared.value.read(batch.column("word").to_pylist(), batch.column("n").to_numpy())[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        expected = words.where("n > 0").select("word", "n").mapInArrow(expect, "piece long, n double")
        counts = expected.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
        weights = np.full(len(vocabulary.scores), _SMOOTHING)
        weights[counts["piece"]] += counts["n"]
        vocabulary = Vocabulary(vocabulary.keys, np.log(weights / weights.sum()), vocabulary.longest)
    return context.broadcast(vocabulary)


def _least_count(words: DataFrame, most: int) -> int:
    """The count from which a word is frequent, so that no more than ``most`` words are.

    Words are counted by the size of their counts first, in steps of a
    sixteenth; only these few hundred sums leave the tasks.
    """
    scale = F.floor(16 * F.log2(F.col("n").cast("double"))).alias("scale")
    sizes = words.where("n > 0").groupBy(scale).agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least"))
    found, least = 0, 1 << 62
    for row in sizes.orderBy(F.desc("scale")).collect():
        found += row["words"]
        if found > most:
            break
        least = row["least"]
    return least


def score_texts(
    documents: DataFrame, training: Column, model_path: str, rounds: int = 1, frequent_words: int = 200_000
) -> DataFrame:
    """Score every whole text by a subword model and by smoothed word counts, both learned from rows where ``training`` holds.

    Tokens are the words between white space, A-Z as a-z, and one end per text.
    One row per document: ``doc_id``, ``n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens``, ``base_score`` and ``score``,
    both log10 probabilities of the text. ``base_score`` adds 0.1 to each count.
    A null text is an end alone. Rows with one doc_id count as one text.
    ``rounds`` is how often pieces are weighed anew; ``frequent_words`` bounds
    what is broadcast.
    """
    training = F.coalesce(training, F.lit(False))
    counted = keep(_word_counts(documents, training), "word-counts")
    vocabulary = _fit(counted, *read_pieces(model_path), rounds)
    totals = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    ends = documents.where(training).count()
    tokens, floor = totals[0] + ends, _SMOOTHING
    scale = tokens + floor * (totals[1] + (ends > 0) + 1)
    go_on = math.log10((totals[0] + 1) / (tokens + 2))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = vocabulary.value.read(batch.column("word").to_pylist())
            n = batch.column("n").to_numpy()
            columns = [batch.column("key"), pa.array(n), pa.array(np.log10((n + floor) / scale)), pa.array(found / math.log(10) + go_on)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "base", "lattice"])

    scored = keep(counted.mapInArrow(score, "key long, n long, base double, lattice double"), "word-scores")
    top = scored.where(F.col("n") >= _least_count(scored, frequent_words)).toPandas().sort_values("key")
    frequent = documents.sparkSession.sparkContext.broadcast({name: top[name].to_numpy() for name in top})
    end = (ends, math.log10((ends + floor) / scale), math.log10((ends + 1) / (tokens + 2)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        known_keys = np.append(table["key"], np.iinfo(np.int64).max)
        for batch in batches:
            for part in slices(batch, "text"):
                words, count = Words(part.column("text"), _FOLD), part.num_rows
                keys, row = words.hash.view(np.int64), words.row
                place = np.searchsorted(known_keys, keys)
                there = (known_keys[place] == keys) & (place < len(table["key"]))
                place, own = place[there], row[there]
                sums = [np.bincount(own, table[name][place], minlength=count) for name in ("base", "lattice")]
                known = np.bincount(own, table["n"][place] > 0, minlength=count).astype(np.int64) + (end[0] > 0)
                # The frequent words of a document are one row, under a key that no word has to meet.
                blank = signed(mix(np.arange(count, dtype=np.uint64) + words.bounds[1:].astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), blank, pa.array(np.zeros(count, np.int64)), pa.array(words.counts + 1), pa.array(known), pa.array(sums[0] + end[1]), pa.array(sums[1] + end[2])],
                    names=_PARTS,
                )
                rare = pd.DataFrame({"row": row[~there], "key": keys[~there]}).value_counts(sort=False).reset_index()
                zeros = [pa.array(np.zeros(len(rare), kind)) for kind in (np.int64, np.int64, np.float64, np.float64)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rare["row"])), pa.array(rare["key"]), pa.array(rare["count"].to_numpy(np.int64)), *zeros],
                    names=_PARTS,
                )

    schema = "doc_id long, key long, times long, n_tokens long, n_known long, base_score double, score double"
    parts = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(look_up, schema)
    times = F.col("times")
    return (
        parts.join(scored, "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n") > 0, times).otherwise(0)).alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum(F.col("base_score") + F.when(times > 0, times * F.col("base")).otherwise(0)).alias("base_score"),
            F.sum(F.col("score") + F.when(times > 0, times * F.col("lattice")).otherwise(0)).alias("score"),
        )
    )


_PARTS = ["doc_id", "key", "times", "n_tokens", "n_known", "base_score", "score"]
