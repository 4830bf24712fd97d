"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a worker remembers; beyond that it starts anew.
KEPT_WORDS = 100_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_known: dict[bytes, int] = {}


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads them evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A
    text of fewer words is one shingle; without words the set is empty.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    if len(_known) > KEPT_WORDS:
        _known.clear()
    codes = list(map(_known.get, words))
    if None in codes:
        for k, code in enumerate(codes):
            if code is None:
                codes[k] = _known[words[k]] = xxhash.xxh3_64_intdigest(words[k])
    codes = np.array(codes, np.uint64)
    width = min(width, len(codes))
    size = len(codes) - width + 1
    total = np.full(size, width, np.uint64)
    for k in range(width):
        total = mixed(total * _MULTIPLIER + codes[k:k + size])
    return np.unique(total)
