r"""Pre-tokenisation for byte-level BPE without a regular expression.

Cuts text exactly where this pattern would:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Every character becomes a symbol: its code point's class, with a look at its
next neighbours for white space and contractions. A symbol is a function from
"what is open before the character" to "what is open after it". Functions
compose associatively, so the state at every character comes from a blocked
prefix scan over whole arrays: all blocks advance together, then their totals
are scanned in the same way.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd

from ledgerflow.llm.spans import mix

# Symbols: letter, digit, other, apostrophe opening a contraction of one or of
# two letters, white space before white space or the end, space before text,
# other white space before text.
LETTER, DIGIT, OTHER, SHORT, LONG, BLANKS, SPACE, BREAK = range(8)
# States: nothing open, run of letters, of digits, of others, a space that
# joins what follows, run of white space, one and two letters of a contraction
# still to come.
NONE, LETTERS, DIGITS, OTHERS, JOINED, WHITE, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8

_WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_BLOCK = 64
ENCODED_BYTES = 1_000_000
_POINT_BASE = 0xC2B2AE3D27D4EB4F
# Sums modulo 2**64 can be made to collide only by pieces several times as long.
_LONG = 256


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """Class of every code point: letter, digit, white space or other."""
    kinds = {"L": LETTER, "N": DIGIT}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[_WHITE_SPACE] = BLANKS
    return table


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """State after a symbol, and whether a piece starts at it."""
    run = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS, SHORT: OTHERS, LONG: OTHERS}
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (NONE if state == ONE_LEFT else ONE_LEFT), False
    if symbol in run and state in (run[symbol], JOINED):
        return run[symbol], False
    if symbol == BLANKS and state == WHITE:
        return WHITE, False
    return {SHORT: ONE_LEFT, LONG: TWO_LEFT, BLANKS: WHITE, SPACE: JOINED, BREAK: NONE}.get(symbol, run.get(symbol)), True


@lru_cache(maxsize=1)
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols can compose to.

    Returns each function's results by state, the number of every composed
    pair (first, then second), the function of each symbol, and where a piece
    starts by state and symbol. Entry 8 + s of the third is symbol s at the
    start of a text, which forgets the state before.
    """
    own = [tuple(_step(state, symbol)[0] for state in range(STATES)) for symbol in range(8)]
    found = list(dict.fromkeys(own + [(f[NONE],) * STATES for f in own]))
    basis = own + [(f[NONE],) * STATES for f in own]
    for f in found:
        found += [h for g in basis if (h := tuple(g[x] for x in f)) not in found]
    numbers = {f: i for i, f in enumerate(found)}
    compose = np.array([[numbers[tuple(g[x] for x in f)] for g in found] for f in found], np.uint16)
    starts = np.array([[_step(state, symbol)[1] for symbol in range(8)] for state in range(STATES)])
    return np.array(found, np.uint8), compose, np.array([numbers[f] for f in basis], np.uint16), starts


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Each function composed with all before it."""
    if len(functions) <= _BLOCK:
        out = functions.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    size, flat = compose.shape[0], compose.ravel()
    blocks = -(-len(functions) // _BLOCK)
    padded = np.zeros(blocks * _BLOCK, np.uint16)
    padded[: len(functions)] = functions
    rows = np.ascontiguousarray(padded.reshape(blocks, _BLOCK).T).astype(np.int32)
    for i in range(1, _BLOCK):
        rows[i] = flat[rows[i - 1] * size + rows[i]]
    before = _scan(rows[-1].astype(np.uint16), compose)[:-1].astype(np.int32)
    rows[:, 1:] = flat[before * size + rows[:, 1:]]
    return rows.T.ravel()[: len(functions)].astype(np.uint16)


def piece_starts(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which pieces start in a run of texts.

    ``points`` holds the code points of all texts, ``first`` where each text
    that is not empty starts.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    results, compose, numbers, starts = _functions()
    symbols = _classes()[points]
    opens = np.zeros(len(points) + 1, bool)
    opens[first] = opens[-1] = True
    white = symbols == BLANKS
    text_next = ~opens[1:] & ~np.append(white[1:], True)
    symbols[white & text_next] = BREAK
    symbols[text_next & (points == 32)] = SPACE
    for at in np.flatnonzero(points == 39):
        tail = "".join(map(chr, points[at + 1 : at + 3]))
        if tail[:1] in ("s", "t", "m", "d") and tail and not opens[at + 1]:
            symbols[at] = SHORT
        elif tail in ("re", "ve", "ll") and not opens[at + 1 : at + 3].any():
            symbols[at] = LONG
    functions = numbers[symbols + 8 * opens[:-1].astype(np.uint8)]
    after = results[_scan(functions, compose), NONE]
    before = np.concatenate(([NONE], after[:-1]))
    before[opens[:-1]] = NONE
    return np.flatnonzero(starts[before, symbols])


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    both = (np.full(size, base, np.uint64) for base in (_POINT_BASE, pow(_POINT_BASE, -1, 1 << 64)))
    up, down = (np.multiply.accumulate(np.append(np.uint64(1), powers[1:])) for powers in both)
    return up, down


def piece_keys(points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of pieces: from one running sum for nearly all, by a digest for each long one."""
    up, down = _powers(1 << max(17, int(len(points)).bit_length()))
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points + np.uint64(1)) * up[: len(points)], out=sums[1:])
    keys = mix((sums[end] - sums[start]) * down[start])
    for at in np.flatnonzero(end - start > _LONG).tolist():
        digest = blake2b(points[start[at] : end[at]].tobytes(), digest_size=8).digest()
        keys[at] = int.from_bytes(digest, "little")
    return keys


class PieceEncoder:
    """Encodes texts piece by piece; each distinct piece is encoded once and kept.

    ``encode`` takes distinct pieces and returns the ids of each as the bytes
    of an array of ``kind``. Keeps at most about twice ``limit`` pieces: when the
    younger half is full the older one is forgotten, so pieces in use stay.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], kind: type = np.uint32, limit: int = 200_000) -> None:
        self.encode, self.kind, self.limit = encode, kind, limit
        self.young: dict[str, bytes] = {}
        self.old: dict[str, bytes] = {}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (one entry more at the end)."""
        joined = "".join(texts)
        bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts], dtype=np.int64)))
        if not joined:
            return np.zeros(0, self.kind), np.zeros(len(bounds), np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = piece_starts(points, bounds[:-1][np.diff(bounds) > 0])
        ends = np.append(starts[1:], len(points))
        keys = piece_keys(points, starts, ends)
        same, distinct = pd.factorize(keys)
        sample = np.empty(len(distinct), np.int64)
        sample[same[::-1]] = np.arange(len(keys))[::-1]
        known = self._ids([joined[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist(), strict=True)])
        flat = np.frombuffer(b"".join(known), self.kind)
        sizes = np.array([len(ids) for ids in known]) // np.dtype(self.kind).itemsize
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        counts = sizes[same]
        done = np.concatenate(([0], np.cumsum(counts)))
        ids = flat[np.repeat(offsets[same] - done[:-1], counts) + np.arange(done[-1])]
        return ids, done[np.searchsorted(starts, bounds)]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        if len(self.young) > self.limit:
            self.young, self.old = {}, self.young
        found = [self.young.get(piece) or self.old.get(piece) for piece in pieces]
        fresh = [piece for piece, ids in zip(pieces, found, strict=True) if ids is None]
        made = iter(self.encode(fresh) if fresh else [])
        found = [next(made) if ids is None else ids for ids in found]
        self.young.update(zip(pieces, found, strict=True))
        return found
