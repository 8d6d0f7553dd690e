"""Suffix arrays by induced sorting, and permuted common prefixes, over numpy arrays.

The induced order is built bucket by bucket (a bucket holds the suffixes with
the same first byte), so each step moves many suffixes at once.
"""

from __future__ import annotations

import numpy as np

from siteprofile.llm.common import substring_hashes


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one that follows; the last one is not."""
    n = len(text)
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    at = differs[np.searchsorted(differs, np.arange(n))]
    return (at < n - 1) & (text[at] < text[np.minimum(at + 1, n - 1)])


class _Buckets:
    """Bounds of the suffixes with the same first byte, and how many of each are larger than their successor."""

    def __init__(self, text: np.ndarray, small: np.ndarray):
        self.text, self.small = text, small
        size = np.bincount(text, minlength=256)
        self.end = np.cumsum(size)
        self.start = self.end - size
        self.n_large = np.bincount(text[~small], minlength=256)
        self.used = np.flatnonzero(size)

    def spread(self, found: np.ndarray, small: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The predecessors of ``found`` of the type asked for, grouped by bucket with their order kept, and their places in the groups."""
        before = found[found > 0] - 1
        before = before[self.small[before] == small]
        first = self.text[before]
        order = np.argsort(first, kind="stable")
        count = np.bincount(first, minlength=256)
        first = first[order]
        return before[order], first, np.arange(len(order)) - (np.cumsum(count) - count)[first], count


def induce(buckets: _Buckets, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in theirs."""
    text, start, end = buckets.text, buckets.start, buckets.end
    order = np.zeros(len(text), np.int64)
    first = text[leftmost]
    grouped = np.argsort(first, kind="stable")
    n_left = np.bincount(first, minlength=256)
    order[(end - np.cumsum(n_left))[first[grouped]] + np.arange(len(leftmost))] = leftmost[grouped]
    head = start.copy()
    order[head[text[-1]]] = len(text) - 1
    head[text[-1]] += 1

    def push_large(found: np.ndarray) -> None:
        before, first, place, count = buckets.spread(found, False)
        order[head[first] + place] = before
        head[:] += count

    for b in buckets.used:
        done = start[b]
        while done < head[b]:
            upto = head[b]
            push_large(order[done:upto])
            done = upto
        push_large(order[end[b] - n_left[b] : end[b]].copy())
    tail = end.copy()

    def push_small(found: np.ndarray) -> None:
        before, first, place, count = buckets.spread(found, True)
        order[tail[first] - 1 - place] = before
        tail[:] -= count

    for b in buckets.used[::-1]:
        done = end[b]
        while done > tail[b]:
            downto = tail[b]
            push_small(order[downto:done][::-1])
            done = downto
        push_small(order[start[b] : start[b] + buckets.n_large[b]][::-1])
    return order


def sort_by_names(rank: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a sequence of names, where a name is the number of smaller ones.

    Sorts runs of 1, 2, 4, ... names, each from two runs of half the length, and only while they are tied.
    """
    n, width = len(rank), 1
    rank = np.append(rank, -1)
    tied = np.flatnonzero(np.bincount(rank[:-1], minlength=n)[rank[:-1]] > 1)
    while len(tied):
        follower = rank[np.minimum(tied + width, n)] + 1
        key = rank[tied] * (n + 1) + follower
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        group = key // (n + 1)
        new_group = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        new_key = np.append(True, key[1:] != key[:-1])
        starts = np.flatnonzero(new_key)
        sizes = np.diff(np.append(starts, len(key)))
        group_start = np.repeat(new_group, np.diff(np.append(new_group, len(key))))
        rank[tied] = group + np.repeat(starts, sizes) - group_start
        tied = tied[np.repeat(sizes, sizes) > 1]
        width *= 2
    order = np.empty(n, np.int64)
    order[rank[:-1]] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array, smallest suffix first."""
    if len(text) < 2:
        return np.arange(len(text))
    small = smaller_than_next(text)
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    buckets = _Buckets(text, small)
    if len(leftmost) < 2:
        return induce(buckets, leftmost)
    # A first pass sorts the substrings between leftmost smaller positions; equal ones get the same name.
    index = np.full(len(text), -1)
    index[leftmost] = np.arange(len(leftmost))
    by_substring = index[induce(buckets, leftmost)]
    by_substring = by_substring[by_substring >= 0]
    ends = np.append(leftmost[1:] + 1, len(text))
    hashes = substring_hashes(text, leftmost, ends)
    hashes[-1] += np.uint64(1)
    hashes = hashes[by_substring]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    names = np.empty(len(leftmost), np.int64)
    names[by_substring] = np.repeat(new, np.diff(np.append(new, len(leftmost))))
    return induce(buckets, leftmost[sort_by_names(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the next smaller suffix.

    Where both suffixes are preceded by the same byte, the value is that of the position before, less one. Only the
    other positions are compared, eight bytes at a time.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    carried = (at > 0) & (before > 0) & (text[at - 1] == text[np.maximum(before, 1) - 1])
    compared = np.flatnonzero(~carried & (before >= 0))
    padded = np.append(text, np.zeros(16, np.uint8)).astype(np.uint64)
    eight = np.zeros(n + 8, np.uint64)
    for k in range(8):
        eight |= padded[k : k + n + 8] << np.uint64(8 * k)
    shared = np.zeros(n, np.int64)
    i, j, length = compared, before[compared], 0
    while len(i):
        differ = eight[np.minimum(i + length, n)] ^ eight[np.minimum(j + length, n)]
        same = differ == 0
        lowest = differ & (~differ + np.uint64(1))
        shared[i[~same]] = length + (np.log2(lowest[~same].astype(float)).astype(np.int64) >> 3)
        length += 8
        on = same & (np.maximum(i, j) + length < n)
        shared[i[same & ~on]] = length
        i, j = i[on], j[on]
    shared[compared] = np.minimum(shared[compared], n - np.maximum(compared, before[compared]))
    source = np.maximum.accumulate(np.where(carried, 0, at))
    return np.maximum(shared[source] - (at - source), 0)
