"""Number of tokens of every text, without making the tokens and without moving the texts.

A first pass finds the words that are frequent in the whole corpus. A word is
frequent if it makes up at least a given share of all words, so their number is
bounded by that share alone. How many tokens each of their pieces has goes into
a compact hash table that all tasks get. The second pass cuts texts into pieces
and looks each piece up there; a piece that is missing is encoded once in every
Python worker and kept in the worker's own cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.pieces import ENCODED_BYTES, piece_keys, piece_starts
from ledgerflow.llm.spans import Words, byte_fold, cut_strings, slices
from ledgerflow.llm.tables import keep

_FOLD = byte_fold(lower=False)
_SLICE = 1 << 20
_LOG_SLOTS = 18
_CACHED = 200_000


class Pieces:
    """The pieces that an encoder looks at one by one: where they lie in a run of texts, their hashes, and each text's first."""

    def __init__(self, texts: list[str]) -> None:
        self.joined = "".join(texts)
        bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
        points = np.frombuffer(self.joined.encode("utf-32-le"), np.uint32)
        self.start = piece_starts(points, bounds[:-1][np.diff(bounds) > 0])
        self.end = np.append(self.start[1:], len(points)) if len(points) else self.start
        self.hash = piece_keys(points, self.start, self.end)
        self.first = np.searchsorted(self.start, bounds)

    def strings(self, at: np.ndarray) -> list[str]:
        return [self.joined[a:b] for a, b in zip(self.start[at].tolist(), self.end[at].tolist(), strict=True)]


@dataclass
class KnownLengths:
    """Hash table with one entry in each slot: 9 bytes a slot, 2.4 MB in all. Length 0 marks an empty slot."""

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, lengths: np.ndarray) -> KnownLengths:
        """Of entries that meet in a slot, the first one stays; the others are left to the workers' caches."""
        table = cls(np.zeros(1 << _LOG_SLOTS, np.uint64), np.zeros(1 << _LOG_SLOTS, np.uint8))
        fits = np.flatnonzero(lengths < 256)[::-1]
        slots = cls.slots(keys[fits])
        table.keys[slots], table.lengths[slots] = keys[fits], lengths[fits]
        return table

    @staticmethod
    def slots(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - _LOG_SLOTS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Length of each piece, 0 where it is not known."""
        slots = self.slots(keys)
        return np.where(self.keys[slots] == keys, self.lengths[slots], 0).astype(np.int64)


class TokenCounter:
    """Counts tokens as the tokenizer would. Keeps the lengths of at most about twice ``limit`` pieces."""

    def __init__(self, tokenizer_json: bytes, limit: int = _CACHED) -> None:
        added = json.loads(tokenizer_json)["added_tokens"]
        if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError("special tokens that depend on their neighbours are not supported")
        names = sorted((token["content"] for token in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names)) or r"(?!)")
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json.decode()), limit
        self.young: dict[int, int] = {}
        self.old: dict[int, int] = {}

    def encode(self, pieces: list[str]) -> list[int]:
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def __call__(self, texts: list[str], known: KnownLengths) -> np.ndarray:
        """Tokens of each text. The string of a special token counts as one and parts the text around it."""
        parts, owner, counts = texts, np.arange(len(texts)), np.zeros(len(texts), np.int64)
        if any(self.special.search(text) for text in texts):
            cut = [self.special.split(text) for text in texts]
            counts = np.array([len(own) - 1 for own in cut], np.int64)
            parts, owner = [part for own in cut for part in own], np.repeat(owner, counts + 1)
        pieces = Pieces(parts)
        lengths = known.find(pieces.hash)
        missing = np.flatnonzero(lengths == 0)
        lengths[missing] = self._cached(pieces, missing)
        done = np.concatenate(([0], np.cumsum(lengths)))[pieces.first]
        np.add.at(counts, owner, np.diff(done))
        return counts

    def _cached(self, pieces: Pieces, at: np.ndarray) -> np.ndarray:
        if len(self.young) > self.limit:
            self.young, self.old = {}, self.young
        same, distinct = pd.factorize(pieces.hash[at])
        sample = np.empty(len(distinct), np.int64)
        sample[same] = at
        keys = distinct.tolist()
        found = [self.young.get(key) or self.old.get(key, 0) for key in keys]
        fresh = [i for i, length in enumerate(found) if not length]
        for i, length in zip(fresh, self.encode(pieces.strings(sample[fresh])) if fresh else (), strict=True):
            found[i] = length
        self.young.update(zip(keys, found, strict=True))
        return np.array(found, np.int64)[same]


@lru_cache(maxsize=2)
def _counter(tokenizer_json: bytes) -> TokenCounter:
    """One for each tokenizer and Python worker; it serves all tasks that the worker runs."""
    return TokenCounter(tokenizer_json)


def frequent_words(documents: DataFrame, share: float) -> list[str]:
    """Words between white space that make up at least ``share`` of all words, at most 1 / ``share``; most frequent first.

    A word is counted in every stretch of about 1 MB in which it stands twice
    or more, and reaches ``share``. So counts may fall short for words that
    are frequent in few places.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE):
                words = Words(part.column("text"), _FOLD)
                codes, keys = pd.factorize(words.hash)
                sample = np.empty(len(keys), np.int64)
                sample[codes] = np.arange(len(codes))
                counts = np.bincount(codes, minlength=len(keys))
                often = np.flatnonzero(counts >= max(2, share * len(codes)))
                strings = cut_strings(words.data, words.start[sample[often]], words.end[sample[often]])
                yield pa.RecordBatch.from_arrays([strings, pa.array(counts[often])], names=["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.string()), pa.array([len(codes)])], names=["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted = keep(counted, "frequent-words")
    total = counted.where("word is null").agg(F.sum("n")).first()[0] or 0
    found = counted.where(F.col("word").isNotNull() & (F.col("n") >= share * total)).toPandas()
    return found.sort_values(["n", "word"], ascending=[False, True])["word"].tolist()


def count_tokens(documents: DataFrame, tokenizer_path: str, share: float = 1e-5) -> DataFrame:
    """Every document with ``n_tokens`` in place of ``text``; other columns stay.

    Counts equal those of the tokenizer file's own library for whole texts,
    without begin, end or padding. The file must describe a byte-level BPE
    tokenizer. A null or empty text has no tokens. ``share`` is the share of all
    words from which a word is frequent.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    if json.loads(tokenizer_json)["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError("not a byte-level tokenizer")
    pieces = Pieces([f" {word}" for word in frequent_words(documents, share)])
    keys, sample = np.unique(pieces.hash, return_index=True)
    order = np.argsort(sample)
    lengths = np.array(TokenCounter(tokenizer_json).encode(pieces.strings(sample[order])), np.int64)
    context = documents.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_json, KnownLengths.build(keys[order], lengths)))
    others = [name for name in documents.columns if name not in ("text", "n_tokens")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = shared.value
        counter = _counter(tokenizer)
        for batch in batches:
            for part in slices(batch, "text", ENCODED_BYTES):
                counts = counter([text or "" for text in part.column("text").to_pylist()], known)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in others), pa.array(counts)], names=[*others, "n_tokens"]
                )

    schema = documents.select(*others).selectExpr("*", "0L n_tokens").schema
    return documents.select(*others, "text").mapInArrow(count, schema)
