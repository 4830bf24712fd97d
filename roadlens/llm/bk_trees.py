"""BK-trees of 64-bit fingerprints under the Hamming distance, many at once as arrays.

Every node hangs under its parent by its distance to it, and a parent has at most
one child for each distance.  By the triangle inequality, what lies within
``radius`` of a query hangs under edges within ``radius`` of the query's own
distance to the parent, so a search follows no others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Places under a parent: distances 0 to 64.
_PLACES = 65
#: Nodes that a search may reach at once, which bounds its memory.
_REACHED = 4_000_000


@dataclass(frozen=True)
class Forest:
    values: np.ndarray
    roots: np.ndarray  # of each value's tree
    sizes: np.ndarray  # of each value's tree
    slots: np.ndarray  # parent * _PLACES + distance of each edge, sorted
    children: np.ndarray


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int64)


def planted(values: np.ndarray, trees: np.ndarray) -> Forest:
    """One tree for each run of equal numbers in ``trees``."""
    starts = np.flatnonzero(np.r_[True, trees[1:] != trees[:-1]]) if len(trees) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(trees)])
    roots = np.repeat(starts, sizes)
    left = np.setdiff1d(np.arange(len(values)), starts, assume_unique=True)
    at, slots, children = roots[left], [], []
    while len(left):  # all that is left goes down one edge, and the first to arrive somewhere stays there
        slot, first, place = np.unique(at * _PLACES + distances(values[left], values[at]), return_index=True, return_inverse=True)
        slots.append(slot)
        children.append(left[first])
        at = left[first][place]
        going = at != left
        left, at = left[going], at[going]
    slot = np.concatenate(slots) if slots else np.zeros(0, np.int64)
    order = np.argsort(slot)
    return Forest(values, roots, np.repeat(sizes, sizes), slot[order], (np.concatenate(children) if children else slot)[order])


def linked(forest: Forest, radius: int) -> np.ndarray:
    """For each value the first of those that it is linked with over steps of at most ``radius``."""
    label = np.arange(len(forest.values))
    ends = np.cumsum(forest.sizes)
    start = 0
    while start < len(label):
        end = max(int(np.searchsorted(ends, (ends[start - 1] if start else 0) + _REACHED)), start + 1)
        query = np.arange(start, end)
        node = forest.roots[start:end]
        while len(query):
            away = distances(forest.values[query], forest.values[node])
            near = away <= radius
            label = _merged(label, query[near], node[near])
            low = np.searchsorted(forest.slots, node * _PLACES + np.maximum(away - radius, 0))
            high = np.searchsorted(forest.slots, node * _PLACES + np.minimum(away + radius, _PLACES - 1), side="right")
            times = high - low
            edge = np.arange(times.sum()) + np.repeat(low - np.cumsum(times) + times, times)
            query, node = np.repeat(query, times), forest.children[edge]
        start = end
    return label


def _merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking a[k] with b[k]; a label is the smallest member of its group."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        label = label.copy()
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(label, higher := label[label]):
            label = higher
