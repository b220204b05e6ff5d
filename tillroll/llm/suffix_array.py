"""Suffix arrays of byte texts by induced sorting, on whole numpy arrays.

A suffix is S-type if it is smaller than the one behind it, else L-type.
Sorted leftmost S-type suffixes place all L-type ones, and those all S-type
ones, in one pass each over the buckets of first characters. Here a pass
moves a whole bucket at a time. The leftmost S-type suffixes are sorted by
the names of their substrings, and by names of pairs of names in turn, until
names tell all suffixes apart or reach the wanted depth.
"""

from __future__ import annotations

import numpy as np


#: Byte values and one more to part texts.
SYMBOLS = 257


def _is_smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are S-type; the last one, before the end, is L-type."""
    step = np.diff(text.astype(np.int16), append=-1)
    place = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    # Equal characters take the type of the first different one behind them.
    ahead = np.minimum.accumulate(place[::-1])[::-1]
    return step[ahead] > 0


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def _sort_leftmost(text: np.ndarray, smaller: np.ndarray, left: np.ndarray, depth: int) -> np.ndarray:
    """Leftmost S-type positions in the order of their suffixes, to ``depth`` characters."""
    lengths = np.diff(left, append=len(text)) + 1
    names = np.zeros(len(left), np.int64)
    # Of equal characters, the one that starts an S-type suffix is larger.
    padded = np.concatenate([text.astype(np.int64) * 2 + smaller + 1, np.zeros(int(lengths.max()) + 8, np.int64)])
    # Substrings are named by a few characters at a time; one that has ended adds nothing more.
    width = 4 if len(left) < 1 << 23 else 3
    for start in range(0, min(depth, int(lengths.max())), width):
        open_ = np.flatnonzero(lengths > start)
        word = np.zeros(len(left), np.int64)
        for i in range(start, start + width):
            within = open_[lengths[open_] > i]
            word[within] |= padded[left[within] + i] << (10 * (width - 1 - i + start))
        names = _ranks(names << (10 * width) | word)
    covered = 1
    while covered * 2 < depth and names.max() < len(left) - 1:
        behind = np.zeros_like(names)
        behind[:-covered] = names[covered:] + 1
        finer = _ranks(names * (len(left) + 1) + behind)
        if finer.max() == names.max():
            break  # a step that tells no more apart is followed by no other that does
        names, covered = finer, covered * 2
    return left[np.argsort(names, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes of an array of values below SYMBOLS, in order.

    The order is that of their first ``depth`` characters at least; suffixes
    equal so far may come in any order.
    """
    size = len(text)
    if size < 2:
        return np.arange(size)
    smaller = _is_smaller(text)
    leftmost = smaller.copy()
    leftmost[0] = False
    leftmost[1:] &= ~smaller[:-1]
    left = np.flatnonzero(leftmost)
    left = _sort_leftmost(text, smaller, left, depth) if len(left) else left
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=SYMBOLS))])
    order = np.full(size, -1, np.int64)
    heads, tails = bounds[:-1].copy(), bounds[1:].copy()
    seeds = np.split(left, np.cumsum(np.bincount(text[left], minlength=SYMBOLS))[:-1])

    def place(found: np.ndarray, forward: bool) -> None:
        """Put suffixes, in the order found, at the open ends of their buckets."""
        first = text[found]
        by_bucket = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=SYMBOLS)
        within = np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        if forward:
            order[heads[first[by_bucket]] + within] = found[by_bucket]
            heads[:] += counts
        else:
            order[tails[first[by_bucket]] - 1 - within] = found[by_bucket]
            tails[:] -= counts

    place(np.array([size - 1]), True)  # the end comes before everything and places the last suffix
    for bucket in np.flatnonzero(np.diff(bounds)):
        at = bounds[bucket]
        while at < heads[bucket]:
            found, at = order[at : heads[bucket]] - 1, heads[bucket]
            found = found[found >= 0]
            place(found[~smaller[found]], True)
        found = seeds[bucket] - 1
        place(found[~smaller[found]], True)
    for bucket in np.flatnonzero(np.diff(bounds))[::-1]:
        at = bounds[bucket + 1]
        while at > tails[bucket]:
            found, at = order[tails[bucket] : at][::-1] - 1, tails[bucket]
            found = found[found >= 0]
            place(found[smaller[found]], False)
        found = order[bounds[bucket] : heads[bucket]][::-1] - 1
        found = found[found >= 0]
        place(found[smaller[found]], False)
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, end: int, limit: int) -> np.ndarray:
    """In text order, how many characters each suffix shares with the one before it in ``order``.

    A common prefix stops before the character ``end`` and at ``limit``. Where a
    suffix and its neighbour also have the same character before them, the
    value is one less than that of the position before; only the others are
    compared character by character.
    """
    size = len(text)
    before = np.full(size, -1, np.int64)
    before[order[1:]] = order[:-1]
    inner = np.flatnonzero(before > 0)
    inner = inner[inner > 0]
    derived = np.zeros(size, bool)
    derived[inner] = (text[inner - 1] == text[before[inner] - 1]) & (text[inner - 1] != end)
    open_ = np.flatnonzero(~derived & (before >= 0))
    shared = np.zeros(size, np.int64)
    for length in range(limit):
        a, b = open_ + length, before[open_] + length
        fits = np.maximum(a, b) < size
        open_, a, b = open_[fits], a[fits], b[fits]
        open_ = open_[(text[a] == text[b]) & (text[a] != end)]
        if not len(open_):
            break
        shared[open_] += 1
    source = np.maximum.accumulate(np.where(derived, 0, np.arange(size)))
    return np.maximum(shared[source] - (np.arange(size) - source), 0)
