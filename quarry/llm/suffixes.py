"""Sort the suffixes of an array by the difference-cover algorithm, with numpy.

Suffixes at two of every three positions are sorted by triples of symbols. If
triples repeat, their names form a shorter array whose suffixes are sorted the
same way. The remaining suffixes follow from their first symbol and the sorted
suffix after it, and are merged in.
"""

from __future__ import annotations

import numpy as np


def _joined(columns: list[np.ndarray], size: int) -> np.ndarray:
    """One number for each row of ``columns`` (values below ``size``) that sorts like the row."""
    key, top = columns[0], size
    for column in columns[1:]:
        if top * size >= 1 << 63:
            values, key = np.unique(key, return_inverse=True)
            top = len(values)
        key, top = key * size + column, top * size
    return key


def sorted_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``symbols`` (positive integers) in ascending order."""
    n = len(symbols)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), np.int64)
    s = np.concatenate((symbols, np.zeros(4, np.int64))).astype(np.int64)
    size = int(s.max()) + 2
    # A position past the end keeps the two halves of the shorter array apart.
    first, second = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate((first, second))
    values, names = np.unique(_joined([s[sample], s[sample + 1], s[sample + 2]], size), return_inverse=True)
    if len(values) < len(sample):
        order = sorted_suffixes(names + 1)
    else:
        order = np.argsort(names, kind="stable")
    rank = np.zeros(n + 4, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    size = max(size, len(sample) + 2)

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_joined([s[rest], rank[rest + 1]], size), kind="stable")]
    ordered = sample[order]
    ordered = ordered[ordered < n]
    before = np.arange(len(rest))
    for offset in (1, 2):
        # Both sides are compared by as many symbols as it takes to reach a sorted suffix on each.
        others = ordered[ordered % 3 == offset]
        both = np.concatenate((others, rest))
        keys = _joined([*(s[both + i] for i in range(offset)), rank[both + offset]], size)
        before += np.searchsorted(keys[:len(others)], keys[len(others):])
    result, merged = np.empty(n, np.int64), np.ones(n, bool)
    result[before], merged[before] = rest, False
    result[merged] = ordered
    return result
