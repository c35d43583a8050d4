"""BK-trees over 64-bit fingerprints, built and searched as NumPy arrays.

A BK-tree keeps the children of a node by their integer Hamming distance to it. By the
triangle inequality, everything within ``radius`` of a query that stands at distance d from
a node lies under the edges d - radius .. d + radius. Many small trees (one per group of
fingerprints) form one forest, so that no group costs a Python call of its own.
"""

from __future__ import annotations

import numpy as np

_EDGES = 65  # distances 0..64


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def build(roots: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Children of every node as (sorted keys ``node * 65 + distance``, child indexes).

    ``roots[i]``: index of the root of the tree that point i belongs to. Points of a tree
    differ from each other. All points sink one level a step; the first to arrive at a free
    edge becomes the child there, the others sink below it.
    """
    at = roots.copy()
    rest = np.flatnonzero(roots != np.arange(len(prints)))
    keys, children = [], []
    while len(rest):
        key = at[rest] * _EDGES + _distance(prints[rest], prints[at[rest]])
        new, first, where = np.unique(key, return_index=True, return_inverse=True)
        keys.append(new)
        children.append(rest[first])
        at[rest] = rest[first][where]
        rest = np.delete(rest, first)
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys, children = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(keys)
    return keys[order], children[order]


def search(queries: np.ndarray, roots: np.ndarray, prints: np.ndarray, tree, radius: int):
    """Pairs (query index, index of a point within ``radius`` of it), the query itself aside."""
    keys, children = tree
    asked, node = queries, roots[queries]
    found_q, found_n = [], []
    while len(asked):
        d = _distance(prints[asked], prints[node])
        hit = (d <= radius) & (asked != node)
        found_q.append(asked[hit])
        found_n.append(node[hit])
        low = np.searchsorted(keys, node * _EDGES + np.maximum(d - radius, 0))
        high = np.searchsorted(keys, node * _EDGES + np.minimum(d + radius, _EDGES - 1), side="right")
        n = high - low
        start = np.repeat(low - (np.cumsum(n) - n), n)
        asked, node = np.repeat(asked, n), children[start + np.arange(len(start))]
    return np.concatenate(found_q), np.concatenate(found_n)


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of a[i] and b[i]; ``label`` names each point's set by its lowest member."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != (up := label[label])).any():
            label = up


def linked_sets(groups: np.ndarray, prints: np.ndarray, radius: int, block: int = 2048) -> np.ndarray:
    """For each point, the lowest index it is linked to within its group, directly or by steps.

    ``groups`` is sorted. Queries run in blocks, so memory stays bounded in a dense group.
    """
    label = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    roots = np.repeat(starts, np.diff(np.r_[starts, len(prints)]))
    tree = build(roots, prints)
    for i in range(0, len(prints), block):
        label = unite(label, *search(np.arange(i, min(i + block, len(prints))), roots, prints, tree, radius))
    return label
