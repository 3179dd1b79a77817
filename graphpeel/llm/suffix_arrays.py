"""Suffix arrays and common prefixes of byte strings, in numpy."""

from __future__ import annotations

import numpy as np


def leading_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros after the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for at in range(8):
        words = words << np.uint64(8) | padded[at : at + len(data)]
    return words


def suffix_array(data: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``data`` (Larsson and Sadakane, 2007).

    Suffixes are sorted by their first eight bytes; then only groups that are
    still equal are sorted again, by the rank of what follows, which doubles the
    sorted depth each time.
    """
    n = len(data)
    order = np.argsort(words)
    new = np.ones(n, bool)
    new[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    depth = 8
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_):
        at = order[open_]
        follow = at + depth
        # A suffix that ends here is smaller, the shorter the smaller.
        then = np.where(follow < n, rank[np.minimum(follow, n - 1)] + n, n - at)
        both = rank[at] * (2 * n + 1) + then
        by = np.argsort(both)
        both, at = both[by], at[by]
        order[open_] = at
        new = np.ones(len(at), bool)
        new[1:] = both[1:] != both[:-1]
        rank[at] = np.maximum.accumulate(np.where(new, open_, 0))
        open_ = open_[~(new & np.append(new[1:], True))]
        depth *= 2
    return order


def common_prefixes(data: np.ndarray, words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it.

    Kasai's observation: going one byte on in the text shortens a common
    prefix by one at most.  So it is counted only where the bytes before both
    suffixes differ, and follows from the last such place elsewhere.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    counted = (before <= 0) | (at == 0)
    counted[1:] |= data[:-1] != data[before[1:] - 1]
    first = np.flatnonzero(counted & (before >= 0))
    second = before[first]
    most = n - np.maximum(first, second)
    length = np.zeros(len(first), np.int64)
    going = np.arange(len(first))
    while len(going):
        a, b = first[going] + length[going], second[going] + length[going]
        inside = length[going] < most[going]
        differ = words[np.minimum(a, n - 1)] ^ words[np.minimum(b, n - 1)]
        same = inside & (differ == 0)
        for bytes_ in range(1, 8):
            length[going] += inside & ~same & (differ >> np.uint64(64 - 8 * bytes_) == 0)
        length[going[same]] += 8
        going = going[same]
    reach = np.zeros(n, np.int64)
    reach[first] = np.minimum(length, most) + first
    return np.maximum(np.maximum.accumulate(reach) - at, 0)[order]
