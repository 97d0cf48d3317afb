"""Words of many texts at once, as 64-bit hashes.

Works on the bytes of an Arrow column: letters A-Z are lowered, words are the
runs between blanks, and a word's hash is a polynomial over its bytes. No word
becomes a Python object, so a task handles some hundred megabytes a second.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Texts are taken in groups of about this many bytes.
BLOCK = 1 << 20


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random number per byte; capital letters have their small ones', blanks 0."""
    values = np.random.default_rng(20240501).integers(1, 2**64, 256, np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[BLANK] = 0
    return values


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the odd multiplier modulo 2**64, and their inverses."""
    return _powers(1 << max(21, (size - 1).bit_length()))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(int(MULTIPLIER), -1, 2**64)
    return tuple(np.cumprod(np.full(size, x, np.uint64)) for x in (MULTIPLIER, np.uint64(inverse)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit number over all its bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of consecutive groups of texts, and how many words each text has. Null is read as empty."""
    texts = pa.array(texts.to_pylist(), pa.large_string()) if texts.offset else texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        last = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK, side="right")) - 1)
        yield _hashes(data[ends[at] : ends[last]], ends[at : last + 1] - ends[at])
        at = last


def _hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    blank = BLANK[data]
    first = np.ones(len(data), bool)
    first[1:] = blank[:-1]
    first[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & ~blank)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends) - 1, np.int64)
    up, down = powers(len(data))
    sums = np.add.reduceat(_byte_values()[data] * up[: len(data)], starts)
    return mixed(sums * down[starts]), np.diff(np.searchsorted(starts, ends))
