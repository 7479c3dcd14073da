"""Byte-level BPE: whole texts to token ids and back.

Texts are cut into pieces by array scans (see ``pieces``); every distinct
piece is merged once, lowest rank first, and kept. The ends of the tokens in
the text's bytes are kept beside the ids, so decoding places each token's
bytes without a pass over the tokens before it.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from ledgerflow.llm.pieces import ENCODED_BYTES, PieceEncoder
from ledgerflow.llm.spans import slices


LONG_PIECE = 64
NO_RANK = np.iinfo(np.int64).max


class Merger:
    """Merges pieces by the ranks of a rank file: base64 token, a space and the id on each line."""

    def __init__(self, rank_file: bytes) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.size = max(self.ranks.values()) + 1
        self.bytes = np.array([self.ranks[bytes([value])] for value in range(256)])
        pairs = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pairs = np.array(sorted(pairs))
        self.pair_ranks = np.array([pairs[pair] for pair in self.pairs.tolist()])

    def __call__(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as the bytes of unsigned 32-bit integers."""
        raw = [piece.encode() for piece in pieces]
        out = [b"" if len(piece) <= LONG_PIECE else self.merge_long(piece) for piece in raw]
        short = [i for i, piece in enumerate(raw) if len(piece) <= LONG_PIECE]
        ids, sizes = self.merge_short([raw[i] for i in short])
        store, at = ids.astype(np.uint32).tobytes(), 0
        for i, size in zip(short, (sizes * 4).tolist(), strict=True):
            out[i] = store[at : at + size]
            at += size
        return out

    def merge_short(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge all pieces side by side: each round joins the best pair of every piece, the leftmost of equals."""
        ids = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces])
        done = []
        while len(ids):
            pairs = ids[:-1] * self.size + ids[1:]
            found = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
            ranks = np.where((self.pairs[found] == pairs) & (owner[1:] == owner[:-1]), self.pair_ranks[found], NO_RANK)
            ranks = np.append(ranks, NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ids))))
            over = best == NO_RANK
            done.append((owner[over], ids[over]))
            at = np.flatnonzero((ranks == best) & ~over)
            at = at[np.append(True, owner[at][1:] != owner[at][:-1])] if len(at) else at
            ids[at] = ranks[at]
            over[at + 1] = True
            ids, owner = ids[~over], owner[~over]
        owner = np.concatenate([part[0] for part in done] or [owner])
        order = np.argsort(owner, kind="stable")
        return np.concatenate([part[1] for part in done] or [ids])[order], np.bincount(owner, minlength=len(pieces))

    def merge_long(self, piece: bytes) -> bytes:
        """The same for one long piece, with a queue of its pairs."""
        ranks, size = self.ranks, len(piece)
        ends, before = list(range(1, size + 1)), list(range(-1, size))

        def rank(at: int) -> int | None:
            return ranks.get(piece[at : ends[ends[at]]]) if ends[at] < size else None

        queue = [(r, at, at + 1, at + 2) for at in range(size - 1) if (r := rank(at)) is not None]
        heapq.heapify(queue)
        while queue:
            _, at, middle, end = heapq.heappop(queue)
            if ends[at] != middle or ends[middle] != end:
                continue
            ends[at], ends[middle] = end, -1
            if end < size:
                before[end] = at
            for left in (before[at], at):
                if left >= 0 and (r := rank(left)) is not None:
                    heapq.heappush(queue, (r, left, ends[left], ends[ends[left]]))
        ids, at = [], 0
        while at < size:
            ids.append(ranks[piece[at : ends[at]]])
            at = ends[at]
        return np.array(ids, np.uint32).tobytes()


@lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> tuple[Merger, PieceEncoder]:
    """One for each rank file and Python worker; it serves all tasks that the worker runs."""
    merger = Merger(rank_file)
    return merger, PieceEncoder(merger)


def encode_texts(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` and ``token_ends`` to every document.

    Both are binary columns of little-endian unsigned 32-bit integers: the ids
    of the whole text, and for each token where it ends in the text's UTF-8
    bytes. A null or empty text has no tokens. Other columns stay; columns of
    these two names are replaced. ``ranks_path`` is a file on the machine that
    calls; Spark hands it to the executors.
    """
    kept = documents.drop("token_ids", "token_ends")
    rank_file = _share(documents, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, encoder = _encoder(rank_file.value)
        lengths = np.zeros(merger.size, np.int64)
        lengths[list(merger.ranks.values())] = [len(token) for token in merger.ranks]
        for batch in batches:
            for part in slices(batch, text, ENCODED_BYTES):
                ids, first = encoder([value or "" for value in part.column(text).to_pylist()])
                ends = np.concatenate(([0], np.cumsum(lengths[ids])))
                ends = (ends[1:] - np.repeat(ends[first[:-1]], np.diff(first))).astype(np.uint32)
                columns = [_binaries(values, first) for values in (ids, ends)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, *columns], names=[*part.schema.names, "token_ids", "token_ends"]
                )

    schema = kept.selectExpr("*", "cast(null as binary) token_ids", "cast(null as binary) token_ends").schema
    return kept.mapInArrow(encode, schema)


def decode_texts(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Replace ``token_ids`` and ``token_ends`` by ``decoded``, the UTF-8 bytes the ids stand for.

    Null ids give null bytes.
    """
    others = [name for name in encoded.columns if name not in ("token_ids", "token_ends", "decoded")]
    rank_file = _share(encoded, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, _ = _encoder(rank_file.value)
        tokens = {rank: token for token, rank in merger.ranks.items()}
        table = [tokens.get(rank, b"") for rank in range(merger.size)]
        store = np.frombuffer(b"".join(table), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(token) for token in table])))
        for batch in (part for whole in batches for part in slices(whole, "token_ids")):
            out = []
            for ids, ends in zip(batch.column("token_ids"), batch.column("token_ends"), strict=True):
                if not ids.is_valid:
                    out.append(None)
                    continue
                ends = np.frombuffer(ends.as_buffer(), np.uint32).astype(np.int64)
                begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
                starts = offsets[np.frombuffer(ids.as_buffer(), np.uint32)]
                out.append(store[np.repeat(starts - begins, ends - begins) + np.arange(ends[-1] if len(ends) else 0)].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(other) for other in others), pa.array(out, pa.binary())], names=[*others, "decoded"]
            )

    schema = encoded.select(*others).selectExpr("*", "cast(null as binary) decoded").schema
    return encoded.mapInArrow(decode, schema)


def _share(frame: DataFrame, path: str) -> Broadcast[bytes]:
    """Hand the content of a vocabulary file, which has a fixed size, to the executors."""
    return frame.sparkSession.sparkContext.broadcast(Path(path).read_bytes())


def _binaries(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per row: the bytes of its stretch of ``values``."""
    offsets = (first * values.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])
