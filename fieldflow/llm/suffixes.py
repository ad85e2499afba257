"""Suffix arrays by induced sorting, and their permuted common prefixes, in numpy.

Induced sorting compares few suffixes directly. A suffix is *larger* or *smaller* than the
one after it; the leftmost of each run of smaller ones are sorted by recursion, and the order
of all others follows from them in two sweeps over the buckets of first symbols. Here each
sweep moves a whole bucket at a time.
"""

from __future__ import annotations

import numpy as np

from fieldflow.llm.texts import eight_bytes


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (small non-negative integers), sorted.

    A suffix that is a prefix of another one comes first.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    kinds = int(symbols.max()) + 1
    # The sweeps cost a few steps per bucket; with few symbols in each, doubling is faster.
    if kinds > 1024 or kinds > n:
        return _by_doubling(symbols)
    symbols = symbols.astype(np.uint8 if kinds <= 256 else np.uint16)
    smaller = _smaller(symbols)
    left = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(left):
        return _induce(symbols, smaller, left, kinds)
    # First sweep: sorts the substrings from one leftmost smaller suffix to the next.
    order = _induce(symbols, smaller, left, kinds)
    is_left = np.zeros(n, dtype=bool)
    is_left[left] = True
    order = order[is_left[order]]
    names = np.empty(n, dtype=np.int64)
    names[order] = np.cumsum(_differs_from_previous(symbols, order, left)) - 1
    # Their order as suffixes is that of the suffixes of the string of names.
    sorted_left = left[suffix_array(names[left])]
    return _induce(symbols, smaller, sorted_left, kinds)


def _smaller(symbols: np.ndarray) -> np.ndarray:
    """For each suffix: is it smaller than the one that starts one place later?"""
    n = len(symbols)
    up = np.zeros(n, dtype=bool)
    up[:-1] = symbols[:-1] < symbols[1:]
    # Equal neighbours share the answer of the next unequal pair; the end is smallest.
    decided = np.ones(n, dtype=bool)
    decided[:-1] = symbols[:-1] != symbols[1:]
    at = np.where(decided, np.arange(n), n)
    return up[np.minimum.accumulate(at[::-1])[::-1]]


def _differs_from_previous(symbols: np.ndarray, order: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Whether each substring in ``order`` differs from the one sorted before it.

    A substring runs up to and with the next start in ``left``; the last one to the end.
    """
    n = len(symbols)
    ends = np.full(n, n, dtype=np.int64)
    ends[left[:-1]] = left[1:] + 1
    lengths = ends[order] - order
    differs = np.ones(len(order), dtype=bool)
    open_ = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    # The last substring ends with the text, which no other one does.
    open_ = open_[(order[open_] != left[-1]) & (order[open_ - 1] != left[-1])]
    step = 0
    while len(open_):
        same = symbols[order[open_] + step] == symbols[order[open_ - 1] + step]
        open_ = open_[same]
        step += 1
        done = lengths[open_] == step
        differs[open_[done]] = False
        open_ = open_[~done]
    return differs


def _induce(symbols: np.ndarray, smaller: np.ndarray, left: np.ndarray, kinds: int) -> np.ndarray:
    """All suffixes in the order that follows from the order of the leftmost smaller ones."""
    n = len(symbols)
    sizes = np.bincount(symbols, minlength=kinds)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    result = np.zeros(n, dtype=np.int64)
    buckets = np.flatnonzero(sizes).tolist()
    seeds = left[np.argsort(symbols[left], kind="stable")]
    seed_ends = np.cumsum(np.bincount(symbols[left], minlength=kinds))
    seed_starts = seed_ends - np.bincount(symbols[left], minlength=kinds)

    def spread(found: np.ndarray, free: np.ndarray, step: int, want_smaller: bool) -> None:
        """Put the suffixes one place before ``found`` into the next free places."""
        before = found[found > 0] - 1
        before = before[smaller[before] == want_smaller]
        if not len(before):
            return
        first = symbols[before]
        order = np.argsort(first, kind="stable")
        counts = np.bincount(first, minlength=kinds)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        result[np.repeat(free, counts) + step * rank] = before[order]
        free += step * counts

    # Larger suffixes, from the front of each bucket, in ascending order.
    free = starts.copy()
    spread(np.array([n]), free, 1, False)
    for b in buckets:
        at = starts[b]
        while at < free[b]:
            found = result[at:free[b]]
            at = free[b]
            spread(found, free, 1, False)
        spread(seeds[seed_starts[b]:seed_ends[b]], free, 1, False)
    larger_ends = free
    # Smaller suffixes, from the back of each bucket, in descending order.
    free = ends - 1
    for b in reversed(buckets):
        at = ends[b] - 1
        while at > free[b]:
            found = result[free[b] + 1:at + 1][::-1]
            at = free[b]
            spread(found, free, -1, True)
        spread(result[starts[b]:larger_ends[b]][::-1], free, -1, True)
    return result


def _by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Suffix array of a text with many different symbols, by doubling the compared length."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranks = np.empty(n, dtype=np.int64)
    new = np.concatenate([[True], symbols[order][1:] != symbols[order][:-1]])
    ranks[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    length = 1
    while True:
        # Only suffixes that still share their rank are sorted on.
        alone = np.append(new[1:], True) & new
        places = np.flatnonzero(~alone)
        if not len(places):
            return order
        tied = order[places]
        later = np.zeros(len(tied), dtype=np.int64)
        inside = tied + length < n
        later[inside] = ranks[tied[inside] + length] + 1
        keys = ranks[tied] * (n + 1) + later
        by_key = np.argsort(keys, kind="stable")
        tied, keys = tied[by_key], keys[by_key]
        order[places] = tied
        new[places] = np.concatenate([[True], keys[1:] != keys[:-1]])
        heads = np.where(new, np.arange(n), 0)
        ranks[tied] = np.maximum.accumulate(heads)[places]
        length *= 2


def permuted_common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in a byte text, the length its suffix shares with the one sorted before.

    Only places where the two suffixes follow different bytes are compared, eight bytes at a
    time; at every other one the length is that of the place before, less one.
    """
    n = len(data)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    compare = np.ones(n, dtype=bool)
    inner = np.flatnonzero(before[1:] > 0) + 1
    compare[inner] = data[inner - 1] != data[before[inner] - 1]
    numbers = eight_bytes(data)
    shared = np.zeros(n, dtype=np.int64)
    open_ = np.flatnonzero(compare & (before >= 0))
    step = 0
    while len(open_):
        other = before[open_]
        unlike = numbers[open_ + step] ^ numbers[other + step]
        # The lowest set bit lies in the first byte that differs.
        _, bit = np.frexp((unlike & (~unlike + np.uint64(1))).astype(np.float64))
        equal = np.where(unlike == 0, 8, (bit - 1) // 8)
        left = n - step - np.maximum(open_, other)
        shared[open_] += np.minimum(equal, left)
        step += 8
        open_ = open_[(equal == 8) & (left > 8)]
    last = np.maximum.accumulate(np.where(compare, np.arange(n), 0))
    return shared[last] - (np.arange(n) - last)
