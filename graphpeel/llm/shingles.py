"""Sets of word shingles as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from graphpeel.llm.words import Words, mix

_FACTORS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text, as sorted hashes.

    A text with fewer words has one shingle, all of its words; one without
    words has none.
    """
    h = words.hashes
    n = max(len(h) - size + 1, 0)
    total = np.zeros(n, np.uint64)
    for at in range(size):
        total += h[at : at + n] * _FACTORS[at]
    total = mix(total)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= size:
            own = np.sort(total[first : last - size + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif last > first:
            short = (h[first:last] * _FACTORS[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
