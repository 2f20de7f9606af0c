"""An FM-index over word ids: suffix order, wavelet matrix and sampled positions, all in numpy."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the text are kept for locating occurrences.
SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by sorting on doubled prefix lengths."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.concatenate(([0], np.cumsum(np.diff(symbols[order]) != 0)))
    length = 1
    while rank[order[-1]] < n - 1:
        after = np.zeros(n, np.int64)
        after[: n - length] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        length *= 2
    return order


class BitRank:
    """Ones before a position of a bit array: a running count per 64 bits and a population count within."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]))

    def ones(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Rank of any symbol before any position, one bit array per bit of the symbols."""

    def __init__(self, symbols: np.ndarray, n_bits: int) -> None:
        self.levels: list[tuple[int, BitRank, int]] = []
        for bit in range(n_bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(np.uint8)
            self.levels.append((bit, BitRank(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[ones == 0], symbols[ones == 1]))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol[i]`` stands before position ``at[i]``."""
        start = np.zeros_like(at)
        for bit, ranks, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            ones_start, ones_at = ranks.ones(start), ranks.ones(at)
            start = np.where(one, zeros + ones_start, start - ones_start)
            at = np.where(one, zeros + ones_at, at - ones_at)
        return at - start


class FMIndex:
    """Index of a text of word ids 1..n_words, in which 0 separates runs that no phrase may cross.

    Each separator sorts before all words and by its place, so equal runs keep one
    order everywhere and a step back from a suffix is always well defined.
    """

    def __init__(self, text: np.ndarray, n_words: int) -> None:
        text = np.concatenate(([0], text, [0])).astype(np.int64)
        gaps = text == 0
        unique = np.where(gaps, np.cumsum(gaps), text + gaps.sum())
        order = suffix_order(unique)
        self.before_text = text[order - 1]  # of the first suffix: the closing separator
        self.first = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=n_words + 2))))
        self.ranks = WaveletMatrix(self.before_text, int(n_words + 1).bit_length())
        kept = (order % SAMPLE_EVERY == 0) | (self.before_text == 0)
        self.sampled = BitRank(kept.astype(np.uint8))
        self.is_sampled, self.positions = kept, order[kept] - 1  # without the separator put in front

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each phrase, extended backwards from its last word."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before_text), np.int64)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            if not len(live):
                break
            word = phrases[live, lengths[live] - 1 - step].astype(np.int64)
            low[live] = self.first[word] + self.ranks.rank(word, low[live])
            high[live] = self.first[word] + self.ranks.rank(word, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: steps back to the nearest kept position."""
        rows, steps, found = rows.copy(), np.zeros(len(rows), np.int64), np.full(len(rows), -1, np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            hit = self.is_sampled[rows[open_]]
            done = open_[hit]
            found[done] = self.positions[self.sampled.ones(rows[done])] + steps[done]
            open_ = open_[~hit]
            word = self.before_text[rows[open_]]
            rows[open_] = self.first[word] + self.ranks.rank(word, rows[open_])
            steps[open_] += 1
        return found
