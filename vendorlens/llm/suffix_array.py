"""Suffix arrays by induced sorting, with numpy.

Suffixes are classified as smaller or larger than their right neighbour. The substrings between
leftmost-smaller positions are sorted first and named; pairs of names are named again, and so on
recursively, until all names differ or they span the wanted depth. From the sorted
leftmost-smaller suffixes, two sweeps over the buckets of first symbols induce the order of all
others. Each sweep handles a bucket's suffixes together, so its work is linear.

Suffixes are ordered by their first ``depth`` symbols at least; beyond that, ties may stand in
any order.
"""

from __future__ import annotations

import numpy as np


def _spread(sa: np.ndarray, symbols: np.ndarray, at: np.ndarray, free: np.ndarray, step: int) -> None:
    """Put suffixes ``at``, in order, into the next free places of their buckets."""
    order = np.argsort(symbols, kind="stable")
    symbols, at = symbols[order], at[order]
    first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    count = np.diff(np.r_[first, len(symbols)])
    sa[free[symbols] + step * (np.arange(len(symbols)) - np.repeat(first, count))] = at
    free[symbols[first]] += step * count


def _induce(s: np.ndarray, smaller: np.ndarray, left: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The suffix array, given the leftmost-smaller suffixes ``left`` in order.

    ``ends[c]`` is the end of bucket c; bucket 0 holds the end mark alone.
    """
    sa = np.full(len(s), -1)
    starts = np.r_[0, ends[:-1]]
    symbols = np.flatnonzero(ends > starts)
    bound = np.searchsorted(s[left], np.arange(len(ends) + 1))
    head = starts.copy()
    for c in symbols:
        done = starts[c]
        while done < head[c]:
            before = sa[done:head[c]] - 1
            done = head[c]
            before = before[(before >= 0) & ~smaller[before]]
            if len(before):
                _spread(sa, s[before], before, head, 1)
        before = left[bound[c]:bound[c + 1]] - 1
        if len(before):
            _spread(sa, s[before], before, head, 1)
    larger_end, tail = head.copy(), ends - 1
    sa[0], tail[0] = len(s) - 1, -1
    for c in symbols[::-1]:
        done = ends[c] - 1
        while c and done > tail[c]:
            before = sa[tail[c] + 1:done + 1][::-1] - 1
            done = tail[c]
            before = before[(before >= 0) & smaller[before]]
            if len(before):
                _spread(sa, s[before], before, tail, -1)
        before = sa[starts[c]:larger_end[c]][::-1] - 1
        before = before[(before >= 0) & smaller[before]]
        if len(before):
            _spread(sa, s[before], before, tail, -1)
    return sa


def _named(s: np.ndarray, left: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Names of the leftmost-smaller substrings, in text order: equal substrings, equal names."""
    length = np.diff(np.r_[left, left[-1]]) + 1
    place = np.searchsorted(left, order)
    a, b = order[:-1], order[1:]
    same = length[place[:-1]] == length[place[1:]]
    open_, k = np.flatnonzero(same), 0
    while len(open_):
        equal = s[a[open_] + k] == s[b[open_] + k]
        same[open_[~equal]] = False
        k += 1
        open_ = open_[equal & (k < length[place[open_]])]
    names = np.empty(len(left), np.int64)
    names[place] = np.r_[0, np.cumsum(~same)]
    return names


def _ranked(names: np.ndarray, depth: int, reach: int = 1) -> np.ndarray:
    """Ranks of the name sequence's suffixes by their first ``depth`` names, pairing names recursively."""
    if reach >= depth or names.max() == len(names) - 1:
        return names
    after = np.zeros(len(names), np.int64)
    after[:-reach or None] = names[reach:] + 1
    pairs = np.unique(names * (len(names) + 1) + after, return_inverse=True)[1]
    return _ranked(pairs, depth, 2 * reach)


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (small whole numbers from 0), in order."""
    s = np.r_[symbols.astype(np.int64) + 1, 0]
    n = len(s)
    turns = np.flatnonzero(s[1:] != s[:-1])
    turn = turns[np.searchsorted(turns, np.arange(n - 1))] if n > 1 else turns
    smaller = np.r_[s[turn] < s[turn + 1], True]
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ends = np.cumsum(np.bincount(s))
    if len(left) > 1:
        rough = _induce(s, smaller, left[np.argsort(s[left], kind="stable")], ends)
        is_left = np.zeros(n, bool)
        is_left[left] = True
        names = _named(s, left, rough[is_left[rough]])
        left = left[np.argsort(_ranked(names, depth // 2 + 2), kind="stable")]
    return _induce(s, smaller, left, ends)[1:]


def octets(data: np.ndarray) -> np.ndarray:
    """The eight bytes that start at each position, as one number; zeros follow the end."""
    padded = np.r_[data, np.zeros(8, np.uint8)]
    out = np.empty(len(data), np.uint64)
    for k in range(min(8, len(data))):
        view = padded[k:k + (len(padded) - k) // 8 * 8].view(np.uint64)
        out[k::8] = view[:len(out[k::8])]
    return out


def offsets(length: int) -> list[int]:
    """Offsets of the eight-byte words that cover a string of ``length`` >= 8 bytes."""
    return [*range(0, length - 8, 8), length - 8]


def shares_prefix(data: np.ndarray, array: np.ndarray, length: int) -> np.ndarray:
    """Permuted common prefixes, cut at ``length``: by text position, whether the suffix shares
    its first ``length`` bytes with the suffix before it in the suffix array."""
    before = np.full(len(data), -1)
    before[array[1:]] = array[:-1]
    words = octets(data)
    shared = np.zeros(len(data), bool)
    at = np.flatnonzero((before >= 0) & (np.arange(len(data)) <= len(data) - length) & (before <= len(data) - length))
    for k in offsets(length):
        at = at[words[at + k] == words[before[at] + k]]
    shared[at] = True
    return shared
