"""Probability of words over all ways to cut them into vocabulary pieces.

Words are handled side by side: all words of one length move through the same
steps, from the first character to the last, in log space.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = np.uint64(0xA0761D6478BD642F)
WORD_START = "▁"


def _points(words: list[str]) -> np.ndarray:
    """Code points of words of one length, counted from 1: a row for each word."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return flat.reshape(len(words), -1).astype(np.uint64) + np.uint64(1)


@dataclass
class Vocabulary:
    """Piece hashes in ascending order, their log probabilities, and the log probability of one raw byte.

    The last entry of ``scores`` belongs to raw bytes, which stand for
    characters that are no piece.
    """

    keys: np.ndarray
    scores: np.ndarray
    longest: int

    @classmethod
    def from_pieces(cls, pieces: list[str], scores: np.ndarray) -> Vocabulary:
        """``scores`` has one log weight per piece and one more for raw bytes; they are made to sum to 1."""
        lengths, keys = np.array([len(piece) for piece in pieces]), np.zeros(len(pieces), np.uint64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            for column in _points([pieces[i] for i in at]).T:
                keys[at] = keys[at] * _BASE + column
        order = np.argsort(keys)
        scores = np.append(np.asarray(scores[:-1])[order], scores[-1])
        return cls(keys[order], scores - np.logaddexp.reduce(scores), int(lengths.max()))

    def read(self, words: list[str], weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Natural log probability of each word; with ``weights``, also how often each piece is expected."""
        found, expected = np.zeros(len(words)), np.zeros(len(self.scores))
        lengths = np.array([len(word) for word in words])
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(words) else []:
            own = None if weights is None else weights[group]
            found[group] = self._read([words[i] for i in group], own, expected)
        return found, expected

    def _read(self, words: list[str], weights: np.ndarray | None, expected: np.ndarray) -> np.ndarray:
        count, size = len(words), len(words[0]) + 1
        points = _points([WORD_START + word for word in words])
        width = np.digitize(points, (0x81, 0x801, 0x10001)) + 1
        columns, hashes = np.ascontiguousarray(points.T), np.zeros((size, count), np.uint64)
        ahead = np.full((size + 1, count), -np.inf)
        ahead[0] = 0
        steps = []
        for end in range(1, size + 1):
            first = max(0, end - self.longest)
            # Row ``start`` holds the hashes of the characters from there on; each step adds one character to all.
            hashes[first:end] = hashes[first:end] * _BASE + columns[end - 1]
            for start in range(first, end):
                keys = hashes[start]
                place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                known = self.keys[place] == keys
                score = np.where(known, self.scores[place], -np.inf)
                if start == end - 1:
                    score = np.where(known, score, self.scores[-1] * width[:, start])
                    place = np.where(known, place, len(self.keys))
                    known = np.ones(count, bool)
                if known.any():
                    ahead[end] = np.logaddexp(ahead[end], ahead[start] + score)
                    at = np.flatnonzero(known)
                    steps.append((start, end, at, place[at], score[at]))
        if weights is not None:
            behind = np.full((size + 1, count), -np.inf)
            behind[size] = 0
            for start, end, at, place, score in reversed(sorted(steps, key=lambda step: step[0])):
                behind[start, at] = np.logaddexp(behind[start, at], behind[end, at] + score)
            for start, end, at, place, score in steps:
                share = np.exp(ahead[start, at] + score + behind[end, at] - ahead[size, at]) * weights[at]
                share *= np.where(place == len(self.keys), width[at, start], 1)
                expected += np.bincount(place, share, minlength=len(expected))
        return ahead[size]
