"""Best-fit-decreasing packing into rows of token ids for training."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyrail.llm.packing import Pattern, pack, token_pieces


class CapacityTree:
    """A segment tree over remaining capacities that finds the smallest one in use from a given one on."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.bins = [0] * (2 * self.leaves)

    def add(self, capacity: int, bins: int) -> None:
        node = self.leaves + capacity
        while node:
            self.bins[node] += bins
            node //= 2

    def tightest(self, least: int) -> int | None:
        node = self.leaves + least
        # Climb until a subtree to the right has bins, then go down to its leftmost one.
        while not self.bins[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.bins[node]
        return node - self.leaves


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Pattern]:
    """Patterns of best-fit-decreasing packing for ``lengths[n]`` pieces of length n.

    Pieces go from long to short into the fullest bin that still takes them.
    Bins with the same contents are handled together.
    """
    tree, groups = CapacityTree(capacity), defaultdict(list)

    def put(bins: int, members: list[int], room: int) -> None:
        if bins:
            groups[room].append((bins, members))
            tree.add(room, bins)

    for length in range(capacity, 0, -1):
        count = lengths[length]
        while count:
            room = tree.tightest(length)
            if room is None:
                each = capacity // length
                put(count // each, [length] * each, capacity - each * length)
                rest = count % each
                put(min(rest, 1), [length] * rest, capacity - rest * length)
                break
            bins, members = groups[room].pop()
            tree.add(room, -bins)
            each = min(room // length, count)
            taken = min(bins, count // each)
            put(bins - taken, members, room)
            put(taken, members + [length] * each, room - each * length)
            count -= taken * each
    return [group for same in groups.values() for group in same]


def packed_rows(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, padding_id: int = 0) -> DataFrame:
    """The documents' tokens as rows of ``capacity`` ids, ready to be written.

    Documents longer than a row are cut without loss. Returns per row
    ``sequence_id``, ``n_tokens`` (without padding), ``doc_ids`` and ``pieces``
    in order, ``cumulative_lengths`` (0, then the end of each segment),
    ``input_ids`` (little-endian unsigned 32-bit, padded with ``padding_id``)
    and ``position_ids`` (likewise; they start again at 0 in every segment and
    in the padding). Null and empty texts take one token. An empty table gives
    no rows.
    """
    placed = pack(token_pieces(docs, tokenizer_path, capacity), capacity, best_fit_decreasing)
    # A row holds at most ``capacity`` segments, so the lists are bounded.
    segments = placed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids"))).alias("segments"))
    schema = "sequence_id long, n_tokens int, doc_ids array<long>, pieces array<int>, cumulative_lengths array<int>, input_ids binary, position_ids binary"
    types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary()]
    names = [column.split()[0] for column in schema.split(", ")]
    steps, padding = np.arange(capacity, dtype="<u4"), np.full(capacity, padding_id, "<u4")

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for sequence, found in zip(batch["sequence_id"].to_pylist(), batch["segments"].to_pylist()):
                ends = np.cumsum([0] + [len(x["ids"]) // 4 for x in found])
                room = capacity - int(ends[-1])
                ids = b"".join(x["ids"] for x in found) + padding[:room].tobytes()
                positions = b"".join(steps[:n].tobytes() for n in [*np.diff(ends), room])
                rows.append((sequence, int(ends[-1]), [x["doc_id"] for x in found], [x["piece"] for x in found], ends.tolist(), ids, positions))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], names)

    return segments.mapInArrow(lay_out, schema)
