"""Words of many texts at once, as 64-bit hashes, with numpy alone.

A word is the longest run of bytes other than space and 0x09-0x0D, with A-Z
in lower case.  The hash of a short word is a polynomial in an odd number,
modulo 2^64, taken from running sums over the whole buffer, so it does not
become a Python object.  Polynomials of long words can agree whatever the
number is, so words over ``SHORT`` bytes get a keyed digest.  Both depend on a
seed.  Jobs that take equal hashes for equal words draw it anew for each run
(:func:`new_seed`), so no text can be written to collide.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
#: Bytes of the longest word whose hash is a polynomial.
SHORT = 32
_powers: dict[int, list[np.ndarray]] = {}  # of a base and of its inverse
#: Which bytes stand between words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: The same with all other ASCII characters that are neither letters nor digits.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


def new_seed() -> int:
    """A seed for one run of a job; its tasks must all get the same."""
    return int.from_bytes(os.urandom(8), "little")


def power_tables(size: int, base: int = BASE) -> list[np.ndarray]:
    """Powers of ``base`` and of its inverse; a process remembers those of its last base."""
    tables = _powers.pop(base, None)
    if tables is None or len(tables[0]) < size:
        tables = []
        for factor in (base, pow(base, -1, 2**64)):
            steps = np.full(max(size, 1 << 19), factor, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
    _powers.clear()
    _powers[base] = tables
    return tables


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: where each lies in ``data`` and its hash."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Words ``bounds[i]`` to ``bounds[i + 1]`` are those of text i.
    bounds: np.ndarray
    #: Where each text starts in ``data``.
    offsets: np.ndarray


def hash_words(texts: list[bytes], between: np.ndarray = SPACES, seed: int = 0) -> Words:
    """All words of ``texts``; ``between`` tells which bytes separate them."""
    data = (b"\n".join([b"", *texts, b""])).lower()
    values = np.frombuffer(data, np.uint8)
    space = between[values]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1  # data starts and ends with white space
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = power_tables(len(data) + 1, BASE ^ seed | 1)
    running = np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(data)])
    hashes = mix((running[ends - 1] - running[starts - 1]) * inverses[starts])
    key = seed.to_bytes(8, "little")
    for at in np.flatnonzero(ends - starts > SHORT).tolist():
        word = data[starts[at] : ends[at]]
        hashes[at] = int.from_bytes(hashlib.blake2b(word, digest_size=8, key=key).digest(), "little")
    offsets = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets), offsets[:-1])


def code_points(words: Words, at: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words of text ``at``, in code points of it."""
    own = slice(words.bounds[at], words.bounds[at + 1])
    first = words.offsets[at]
    if first == len(words.data) or own.start == own.stop:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    last = words.ends[own.stop - 1]
    heads = (np.frombuffer(words.data, np.uint8)[first:last] & 0xC0) != 0x80
    points = np.concatenate([[0], np.cumsum(heads)])
    return points[words.starts[own] - first], points[words.ends[own] - first]


def texts_of(column: pa.Array, rows_at_once: int = 256) -> Iterator[str | None]:
    """The texts of an Arrow column, of which few are Python objects at a time."""
    for at in range(0, len(column), rows_at_once):
        yield from column.slice(at, rows_at_once).to_pylist()


def in_groups(
    texts: Iterable[str | None], between: np.ndarray = SPACES, bytes_at_once: int = 500_000, seed: int = 0
) -> Iterator[Words]:
    """The words of all texts, in groups of bounded size; a longer text is a group of its own."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        own = (text or "").encode("utf-8", "replace")
        if group and size + len(own) > bytes_at_once:
            yield hash_words(group, between, seed)
            group, size = [], 0
        group.append(own)
        size += len(own)
    if group:
        yield hash_words(group, between, seed)
