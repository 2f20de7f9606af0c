"""Two-stage suffix sorting and common prefixes of adjacent suffixes, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a text of small integers in order of their first ``depth`` symbols or more; its last symbol must be its smallest, once.

    Only suffixes smaller than their successors are sorted directly. Every other
    suffix is larger than its successor, so one scan over the buckets of first
    symbols, in rising order, finds it behind a suffix that is already placed.
    """
    n = len(text)
    differs = np.flatnonzero(text[:-1] != text[1:])
    following = np.searchsorted(differs, np.arange(n - 1))
    next_change = differs[np.minimum(following, len(differs) - 1)]
    small = np.append(text[next_change] < text[next_change + 1], True)
    direct = _sort_directly(text, np.flatnonzero(small), depth)
    heads = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))))
    n_direct = np.bincount(text[direct], minlength=len(heads) - 1)
    starts = np.concatenate(([0], np.cumsum(n_direct)))
    order = np.empty(n, np.int64)
    filled = heads[:-1].copy()
    symbols_of = text.astype(np.uint16)  # symbols are below 512, and numpy sorts short integers by counting

    def induce(placed: np.ndarray) -> None:
        before = placed[placed > 0] - 1
        before = before[~small[before]]
        first = symbols_of[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first)
        symbols = np.flatnonzero(counts)
        ends = np.cumsum(counts[symbols])
        for symbol, begin, end in zip(symbols.tolist(), (ends - counts[symbols]).tolist(), ends.tolist()):
            order[filled[symbol] : filled[symbol] + end - begin] = before[begin:end]
            filled[symbol] += end - begin

    for symbol in np.flatnonzero(np.diff(heads)).tolist():
        done = heads[symbol]
        while done < filled[symbol]:  # runs of one symbol place their own predecessors
            batch = order[done : filled[symbol]].copy()
            done = filled[symbol]
            induce(batch)
        own = direct[starts[symbol] : starts[symbol + 1]]
        order[heads[symbol + 1] - len(own) : heads[symbol + 1]] = own
        induce(own)
    return order


def _pack(text: np.ndarray, depth: int) -> np.ndarray:
    """Seven symbols (below 512) from each position on as one number; zeros follow the text."""
    one = np.concatenate((text, np.zeros(depth + 8, text.dtype))).astype(np.uint64)
    n = len(one) - 7
    two = one[:-1] << np.uint64(9) | one[1:]
    four = two[:-2] << np.uint64(18) | two[2:]
    return four[:n] << np.uint64(27) | two[4 : 4 + n] << np.uint64(9) | one[6 : 6 + n]


def _sort_directly(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort the given suffixes by seven symbols at a time, going on only where suffixes are still equal."""
    packed = _pack(text, depth)
    order = positions[np.argsort(packed[positions], kind="stable")]
    key = packed[order]
    tied = np.concatenate(([False], key[1:] == key[:-1]))
    group = np.cumsum(~tied)
    for at in range(7, depth + 7, 7):
        open_ = np.flatnonzero(tied | np.append(tied[1:], False))
        if not len(open_):
            break
        ahead = packed[np.minimum(order[open_] + at, len(packed) - 1)]
        resorted = np.lexsort((ahead, group[open_]))
        order[open_], ahead = order[open_][resorted], ahead[resorted]
        same = np.concatenate(([False], (group[open_][1:] == group[open_][:-1]) & (ahead[1:] == ahead[:-1])))
        tied = np.zeros(len(order), bool)
        tied[open_] = same
        group = np.cumsum(~tied)
    return order


def adjacent_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Whether each suffix in order shares its first ``depth`` symbols with the one before it."""
    packed = _pack(text, depth)
    equal = np.ones(len(order), bool)
    equal[0] = False
    for at in [*range(0, depth - 7, 7), depth - 7]:
        live = np.flatnonzero(equal)
        equal[live] = packed[order[live] + at] == packed[order[live - 1] + at]
    return equal
