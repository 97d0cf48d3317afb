"""Best-two-fit packing: greedy filling, then a swap of each bin's smallest piece for two that fill it better."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from keyrail.llm.packing import Pattern, pack, token_pieces


def best_two_fit(lengths: list[int], capacity: int) -> list[Pattern]:
    """Patterns for ``lengths[n]`` pieces of length n, for n up to ``capacity``.

    Swaps fill bins well but use up short pieces early. Where that costs more
    bins in the end than it saves, the plan without swaps is taken.
    """
    return min((fill(lengths, capacity, swap) for swap in (True, False)), key=lambda patterns: sum(times for times, _ in patterns))


def fill(lengths: list[int], capacity: int, swap: bool) -> list[Pattern]:
    """Fill bin after bin until no piece is left.

    A bin takes the largest piece that fits until none does. If a gap is left,
    its smallest piece goes back, and of all pairs of unpacked pieces the one
    that fills the wider gap most tightly takes its place, if it fills more. The
    same bin is repeated as often as the pieces last, so the work depends on the
    number of different lengths and not on the number of pieces.
    """
    left = np.array(lengths, np.int64)
    patterns: list[Pattern] = []
    while (largest := _largest(left, capacity)) > 0:
        members, gap = [], capacity
        while largest > 0:
            members.append(largest)
            left[largest] -= 1
            gap -= largest
            largest = _largest(left, gap)
        if swap and gap and (pair := _best_pair(left, gap + members[-1], members[-1])):
            left[members.pop()] += 1
            members += pair
            left[pair] -= 1
            if pair[0] == pair[1]:
                left[pair[0]] -= 1
        needed = np.bincount(members, minlength=capacity + 1)
        more = int((left[needed > 0] // needed[needed > 0]).min())
        left -= more * needed
        patterns.append((more + 1, members))
    return patterns


def _largest(left: np.ndarray, most: int) -> int:
    found = np.flatnonzero(left[1 : most + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _best_pair(left: np.ndarray, gap: int, least: int) -> list[int] | None:
    """The two lengths with the largest sum up to ``gap`` and over ``least``."""
    sizes = np.arange(len(left))
    upto = np.maximum.accumulate(np.where(left > 0, sizes, 0))
    first = np.flatnonzero(left[: gap + 1])
    first = first[first > 0]
    second = upto[np.minimum(gap - first, first)]
    # A length can pair with itself only if two such pieces are left.
    alone = (second == first) & (left[first] < 2)
    second[alone] = upto[first[alone] - 1]
    sums = np.where(second > 0, first + second, 0)
    if not len(sums) or sums.max() <= least:
        return None
    best = int(sums.argmax())
    return [int(first[best]), int(second[best])]


def pack_two_fit(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns the pieces of ``token_pieces`` with their ``sequence_id`` and
    ``offset``. Rows with equal ids and texts are packed each; ties in length
    are interchangeable. An empty table gives no pieces.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity), capacity, best_two_fit)
