"""Document fingerprints by consistent weighted sampling.

A text is a set of word shingles, each weighted by how often it occurs. For
every sample, each shingle draws two gamma variates and a uniform one from its
hash; from them and the weight follows a score, and the shingle with the lowest
score is the sample. Two texts agree in a sample with the probability of their
generalised Jaccard similarity: shared weight over joint weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from keyrail.llm.tokens import MULTIPLIER, mixed, word_hashes

#: Number of prepared draws; a shingle picks one for each sample by its hash.
DRAWS = 1 << 16
#: Shingles are scored in groups of this size, which bounds memory for very long texts.
GROUP = 1 << 15


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, ...]:
    """r and ln c (gamma variates of shape 2), a uniform b, and the score that weight 1 gives."""
    random = np.random.default_rng(7)
    r, c, b = random.gamma(2, size=DRAWS), random.gamma(2, size=DRAWS), random.random(DRAWS)
    return r, np.log(c), b, (np.log(c) - r * (1 - b)).astype(np.float32)


@lru_cache(maxsize=4)
def _sample_seeds(samples: int) -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**63, samples, np.uint64) * np.uint64(2) + np.uint64(1)


def sample(shingles: np.ndarray, samples: int) -> np.ndarray:
    """The signature of one text's shingle hashes: 16 bits for each sample."""
    terms, weights = np.unique(shingles, return_counts=True)
    r, log_c, b, single = _draws()
    seeds = _sample_seeds(samples)
    best, found = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for at in range(0, len(terms), GROUP):
        own, weight = terms[at : at + GROUP], weights[at : at + GROUP]
        draw = (own[:, None] * seeds) >> np.uint64(48)
        score = single[draw]
        level = np.zeros(0, np.int64)
        heavy = np.flatnonzero(weight > 1)
        if len(heavy):
            d = draw[heavy]
            level = np.floor(np.log(weight[heavy])[:, None] / r[d] + b[d])
            score[heavy] = log_c[d] - r[d] * (level - b[d]) - r[d]
        least = score.argmin(axis=0)
        lowest = score[least, np.arange(samples)]
        names = own[least]
        if len(heavy):
            place = np.searchsorted(heavy, least)
            is_heavy = (place < len(heavy)) & (heavy[np.minimum(place, len(heavy) - 1)] == least)
            steps = level[np.minimum(place, len(heavy) - 1), np.arange(samples)]
            names = names + np.where(is_heavy, steps, 0).astype(np.int64).astype(np.uint64) * MULTIPLIER
        better = lowest < best
        best[better], found[better] = lowest[better], names[better]
    return (mixed(found) >> np.uint64(48)).astype(">u2")


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one run."""
    size = min(size, len(words))
    if not size:
        return words
    runs = np.lib.stride_tricks.sliding_window_view(words, size)
    factors = np.array([pow(int(MULTIPLIER), k, 2**64) for k in range(size)], np.uint64)
    return mixed((runs * factors).sum(axis=1, dtype=np.uint64))


def fingerprint(shingle_words: int = 5, samples: int = 64) -> Callable[[Column], Column]:
    """A function from a text column to its fingerprint: 4 hexadecimal digits for each sample.

    Letters A-Z count as small ones; words lie between blanks. A text with
    fewer words than a shingle is one shingle. Null, empty and blank texts share
    the fingerprint of the text without words. Equal texts have equal
    fingerprints.
    """

    @F.arrow_udf("string")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = []
            for words, counts in word_hashes(texts):
                ends = np.cumsum(counts)
                found += [sample(shingle_hashes(words[e - n : e], shingle_words), samples).tobytes().hex() for e, n in zip(ends, counts)]
            yield pa.array(found, pa.string())

    return of_text


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of samples in which two fingerprints agree: an estimate of the texts' similarity, 0 to 1."""
    pairs = ((np.frombuffer(bytes.fromhex(x), "u2"), np.frombuffer(bytes.fromhex(y), "u2")) for x, y in zip(a.to_pylist(), b.to_pylist()))
    return pa.array([float((x == y).mean()) for x, y in pairs], pa.float64())
