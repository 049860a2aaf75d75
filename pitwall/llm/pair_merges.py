"""Byte-pair merging of many pre-tokens at once.

Pre-tokens are held as one flat symbol array plus the length of each.  In every
step each pre-token applies its own lowest-rank pair (the leftmost on ties),
all of them in the same few numpy calls.  A pre-token leaves the working arrays
when no pair of its symbols can merge, so a step costs only what is still
active.  The outcome is that of merging each pre-token alone.
"""

from __future__ import annotations

import numpy as np

NONE = np.int64(1) << 30
POSITION = (np.int64(1) << 32) - 1
WORDS_PER_STEP = 50_000


def ragged_take(flat: np.ndarray, lengths: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Concatenate the ragged rows ``index`` of ``flat`` (rows have ``lengths``)."""
    starts = np.cumsum(lengths) - lengths
    taken = lengths[index]
    before = np.cumsum(taken) - taken
    return flat[np.repeat(starts[index] - before, taken) + np.arange(int(taken.sum()))]


class PairMerges:
    """Mergeable symbol pairs with their rank and the symbol they become."""

    def __init__(self, left, right, rank, merged) -> None:
        key = (np.asarray(left, np.int64) << 32) | np.asarray(right, np.int64)
        order = np.argsort(key)
        self.key = np.append(key[order], np.iinfo(np.int64).max)
        self.rank = np.append(np.asarray(rank, np.int64)[order], NONE)
        self.merged = np.append(np.asarray(merged, np.int64)[order], 0)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of each pair; rank ``NONE`` where it can't merge."""
        key = (left << 32) | right
        at = np.searchsorted(self.key, key)
        return np.where(self.key[at] == key, self.rank[at], NONE), self.merged[at]

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every pre-token fully; returns surviving symbols and their number."""
        ends = np.cumsum(lengths)
        flat, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first in range(0, len(lengths), WORDS_PER_STEP):
            some = lengths[first : first + WORDS_PER_STEP]
            start = ends[first] - lengths[first]
            done = self._merge(symbols[start : start + int(some.sum())], some)
            flat.append(done[0])
            counts.append(done[1])
        return np.concatenate(flat), np.concatenate(counts)

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, lengths = symbols.astype(np.int64), lengths.astype(np.int64)
        word = np.flatnonzero(lengths)
        out = [(np.flatnonzero(lengths == 0), lengths[lengths == 0], symbols[:0])]
        lengths = lengths[word]
        rank, merged = self.look_up(symbols, np.append(symbols[1:], 0))
        rank[np.cumsum(lengths) - 1] = NONE
        while len(word):
            starts = np.cumsum(lengths) - lengths
            best = np.minimum.reduceat((rank << 32) | np.arange(len(rank)), starts)
            at, final = best & POSITION, best >> 32 >= NONE
            if final.any():
                leaving = np.repeat(final, lengths)
                out.append((word[final], lengths[final], symbols[leaving]))
                going_on = ~leaving
                at = (np.cumsum(going_on) - 1)[at[~final]]
                symbols, rank, merged = symbols[going_on], rank[going_on], merged[going_on]
                word, lengths = word[~final], lengths[~final]
                if not len(word):
                    break
            symbols[at] = merged[at]
            rank[at] = rank[at + 1]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            symbols, rank, merged = symbols[kept], rank[kept], merged[kept]
            at = at - np.arange(len(at))
            lengths = lengths - 1
            ends = np.cumsum(lengths)
            for left in (at[at < ends - 1], at[at > ends - lengths] - 1):
                rank[left], merged[left] = self.look_up(symbols[left], symbols[left + 1])
            rank[ends - 1] = NONE
        word, lengths, symbols = (np.concatenate(x) for x in zip(*out))
        order = np.argsort(word)
        return ragged_take(symbols, lengths, order), lengths[order]
