"""Suffix arrays and common prefixes of many short byte strings at once, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(raw: np.ndarray) -> np.ndarray:
    """Positions of all suffixes of ``raw`` (uint8) in ascending order, by Larsson-Sadakane refinement.

    Suffixes are first sorted by eight bytes.  Each round doubles the sorted
    depth: only suffixes in groups that are still tied are sorted again, by
    the rank of the suffix that far behind them.
    """
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(8, dtype="uint8")]).astype("uint64")
    word = np.zeros(n, dtype="uint64")
    for k in range(8):
        word = word << np.uint64(8) | padded[k : k + n]
    # A suffix shorter than eight bytes must not tie with one that goes on in zero bytes.
    order = np.argsort(word, kind="stable")
    if (raw == 0).any():
        order = order[np.lexsort((np.minimum(n - order, 8), word[order]))]
    short = np.minimum(n - order, 8)
    new = np.concatenate([[True], (word[order][1:] != word[order][:-1]) | (short[1:] != short[:-1])])[:n]
    rank = np.empty(n, dtype="int64")
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied = np.flatnonzero(~(new & np.concatenate([new[1:], [True]])))
    depth = 8
    while len(tied):
        at = order[tied]
        behind = np.where(at + depth < n, rank[np.minimum(at + depth, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + behind
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[tied] = at
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[at] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.concatenate([new[1:], [True]]))]
        depth *= 2
    return order


def common_prefixes(raw: np.ndarray, before: np.ndarray, starts: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Bytes, at most ``most``, that each listed suffix shares with the one before it in order.

    ``before[p]`` is the suffix sorted before p, or -1 if p is not listed or
    is the first.  The listed suffixes are ``counts[i]`` in a row from each
    ``starts[i]``.  Kasai's rule: the suffix after p shares at least one byte
    less than p does.  All rows advance in step.
    """
    out = np.zeros(len(raw), dtype="int64")
    listed = np.zeros(len(raw) + 1, dtype=bool)
    for k in range(int(counts.max(initial=0))):
        listed[starts[counts > k] + k] = True
    at, end, shared = starts.copy(), starts + counts, np.zeros(len(starts), dtype="int64")
    while len(at):
        other = before[at]
        far = np.maximum(at, other) + shared
        on = (other >= 0) & (shared < most) & (far < len(raw))
        on[on] = raw[at[on] + shared[on]] == raw[other[on] + shared[on]]
        out[at[~on]] = shared[~on]
        # The rule needs the other suffix's successor to be listed as well.
        shared = np.where(on, shared + 1, np.where((other >= 0) & listed[other + 1], np.maximum(shared - 1, 0), 0))
        at = at + ~on
        left = at < end
        at, end, shared = at[left], end[left], shared[left]
    return out
