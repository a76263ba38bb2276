"""Suffix arrays of short texts laid end to end, and the common prefixes of neighbours, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in sorted order.

    Larsson and Sadakane's refinement: suffixes sorted by their first ``h`` bytes are sorted by twice as many by
    looking up where the suffixes ``h`` bytes further stand; groups of one are finished and are left alone.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    first = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        first = first << np.uint64(8) | padded[i : i + n]
    order = np.argsort(first, kind="stable")
    changes = np.flatnonzero(np.diff(first[order], prepend=first[order[:1]] + np.uint64(1)))
    group = np.zeros(n + 1, dtype=np.int64)  # where a suffix's group begins; the empty suffix comes first
    sizes = np.diff(changes, append=n)
    group[order] = np.repeat(changes, sizes) + 1
    open_at = np.flatnonzero(np.repeat(sizes > 1, sizes))
    h = 8
    while len(open_at):
        suffixes = order[open_at]
        key = group[suffixes] << 32 | group[np.minimum(suffixes + h, n)]
        sort = np.argsort(key, kind="stable")
        suffixes, key = suffixes[sort], key[sort]
        order[open_at] = suffixes
        changes = np.flatnonzero(np.diff(key, prepend=-1))
        sizes = np.diff(changes, append=len(key))
        group[suffixes] = np.repeat(open_at[changes], sizes) + 1
        open_at = open_at[np.repeat(sizes > 1, sizes)]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """For each suffix, how many bytes (at most ``most``) it shares with the one before it in ``order``.

    Kasai's rule: the suffix one byte further shares at least one byte less with its own neighbour.  The texts laid end to end
    (``starts``, ``lengths``) are walked side by side.
    """
    n = len(text)
    before = np.full(n, n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(most + 1, dtype=np.uint8)])
    shared = np.zeros(n, dtype=np.int32)
    by_length = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[by_length], lengths[by_length]
    known = np.zeros(len(starts), dtype=np.int64)
    for step in range(int(lengths[0]) if len(lengths) else 0):
        alive = int(np.searchsorted(-lengths, -step, side="left"))  # texts longer than the step
        here = starts[:alive] + step
        known = np.maximum(known[:alive] - 1, 0)
        other = before[here]
        growing = np.flatnonzero((other < n) & (known < most))
        while len(growing):
            at = known[growing]
            growing = growing[padded[here[growing] + at] == padded[np.minimum(other[growing] + at, n + most)]]
            known[growing] += 1
            growing = growing[known[growing] < most]
        shared[here] = known
    return shared
