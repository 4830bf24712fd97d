"""Merging the Burrows-Wheeler transforms of shards of short strings."""

from __future__ import annotations

import numpy as np

#: Ends every string; no UTF-8 text has this byte or the one below it.
END = 0xFF
#: Bytes that leave room for a place beside them in one number for sorting.
PACK = 5


def _sides(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes of its string stand before each place, and how many from there on."""
    last = np.flatnonzero(text == END)
    sizes = np.diff(last, prepend=-1)
    left = np.repeat(last, sizes) - np.arange(len(text))
    return np.repeat(sizes, sizes) - 1 - left, left


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of a shard in the order of the suffixes that begin there, each up to the end of its string.

    Equal suffixes stand in the order of their places.
    """
    places, left = np.arange(len(text)), _sides(text)[1]
    bits = len(text).bit_length() + 1
    symbols = np.append(np.minimum(text, END - 1).astype(np.int64) + 1, np.zeros(PACK, np.int64))
    key, width = np.zeros(len(text), np.int64), PACK
    for k in range(PACK):
        key = key << 8 | np.where(left >= k, symbols[k:k + len(text)], 0)
    while True:
        filed = np.sort(key << bits | places)  # much faster than sorting places by key
        order = filed & ((1 << bits) - 1)
        if width >= left.max(initial=0):
            return order
        filed >>= bits
        rank = np.zeros(len(text), np.int64)
        rank[order] = np.cumsum(np.append(False, filed[1:] != filed[:-1]))
        beyond = np.zeros(len(text), np.int64)
        inside = np.flatnonzero(left >= width)
        beyond[inside] = rank[inside + width] + 1
        key = rank << bits | beyond
        width *= 2


def merged_intervals(shards: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleaves the suffixes of all shards that have ``depth`` bytes by these bytes.

    Returns their places, in all shards laid end to end, in merged order, and for
    each the number of its interval: suffixes of one interval agree in ``depth``
    bytes.  Only the shards themselves are sorted by suffixes.  The transforms
    hold blocks of a few bytes as their symbols.  A round goes through the
    transforms in the order so far and files each entry under the symbol before
    it, which orders the suffixes by one symbol more; an interval ends where that
    symbol, or the interval that the entry came from, changes.  A round has only
    the entries that the later ones lead from to a suffix of ``depth`` bytes.
    """
    block = max(k for k in range(1, PACK + 1) if depth % k == 0)
    text = np.concatenate(shards)
    starts = np.cumsum([0, *map(len, shards)])
    order = np.concatenate([suffix_order(t) + start for t, start in zip(shards, starts, strict=False)])
    symbols = np.zeros(len(text), np.int64)
    for k in range(block, 0, -1):
        symbols = symbols << 8 | np.roll(text, k)  # those that reach beyond their string are never used
    symbols = np.unique(symbols, return_inverse=True)[1].astype(np.int64) << 32
    before, left = (side[order] for side in _sides(text))

    def entries(done: int) -> np.ndarray:
        """Places in the order of each shard whose first ``done`` bytes end a string of ``depth`` bytes."""
        return order[(left >= done) & (before >= depth - done)]

    places = entries(0)
    turn = np.arange(len(places), dtype=np.int64)
    interval = np.zeros(len(places), np.int32)
    owner = (np.searchsorted(starts, places, "right") - 1).astype(np.uint8)
    new = np.zeros(len(places), bool)
    for done in range(block, depth + 1, block):
        filed = np.sort(symbols[places] | turn)
        symbol, filed = filed >> 32, filed & 0xFFFFFFFF
        interval, owner = interval[filed], owner[filed]
        np.not_equal(interval[1:], interval[:-1], out=new[1:])
        new[1:] |= symbol[1:] != symbol[:-1]
        interval = np.cumsum(new, dtype=np.int32)
        # entries of one shard keep their order, so they take its places in turn
        places = np.empty(len(places), np.int64)
        places[np.argsort(owner, kind="stable")] = entries(done)
    return places, interval
