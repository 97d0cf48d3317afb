"""Near-duplicate lines by MinHash over character shingles, keeping one line of each kind.

Each different line gets a signature: the smallest hashes of its shingles in a
number of bins. Lines that agree in a band of the signature meet in a group.
There the shingle sets are compared exactly, and similar lines are linked. The
connected components of the links are the kinds of line; the first line of each
stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from keyrail.llm.components import connected_components
from keyrail.llm.tables import keep, shared_join
from keyrail.llm.tokens import MULTIPLIER, mixed, powers

#: Characters in a shingle of lines under 160 characters and of lines of 128 or more. Each changed character costs a
#: line so many of its shingles, which short lines can't afford; long lines share many short shingles by chance.
#: Lines whose length lies in both ranges are compared either way, so lines of similar length always have a way in common.
SHINGLES = (4, 8)
MOST_SHORT, LEAST_LONG = 159, 128
#: Lines with a similarity of 0.8 share at least one of 10 bands of 4 bins with a probability of 0.995.
BANDS, BAND_BINS = 10, 4
BINS = BANDS * BAND_BINS
EMPTY = np.uint64(2**64 - 1)
#: About so many lines are brought together in one task; larger groups are linked without that.
MOST_TOGETHER = 5_000
#: So many lines in turn stand for a large group, and what they leave is split again so often.
TURNS, SPLITS = 6, 3
GROUP_CHARACTERS = 500_000


def shingles_of(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all character shingles of the lines, and the number of each line's. A shorter line is one shingle."""
    padded = [line if len(line) >= size else line.ljust(size, "\0") for line in lines]
    sizes = np.array([len(line) for line in padded], np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    up, down = powers(len(codes) + 1)
    # A shingle's hash is the difference of two running sums, scaled back to where it begins.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * up[: len(codes)])])
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    for k in range(1, size):
        inside[ends - k] = False
    starts = np.flatnonzero(inside)
    return mixed((sums[starts + size] - sums[starts]) * down[starts]), sizes - size + 1


def _groups(lines: list[str]) -> Iterator[list[str]]:
    """The lines in groups of some hundred thousand characters."""
    group, held = [], 0
    for line in lines:
        group.append(line)
        held += len(line)
        if held > GROUP_CHARACTERS:
            yield group
            group, held = [], 0
    if group:
        yield group


def band_keys(lines: list[str], way: int) -> np.ndarray:
    """One key per line and band; lines that agree in a band's bins have the same key there. Its last bit is the ``way`` of comparison."""
    hashes, counts = shingles_of(lines, SHINGLES[way])
    bins = np.full(len(lines) * BINS, EMPTY)
    cells = np.repeat(np.arange(len(lines)), counts) * BINS + ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    np.minimum.at(bins, cells, hashes & np.uint64(0xFFFFFFFF))
    bins = bins.reshape(-1, BINS)
    # An empty bin takes the value of the next one that has any, marked by the distance.
    place = np.where(bins == EMPTY, 2 * BINS, np.arange(BINS))
    turned = np.concatenate([place, place + BINS], axis=1)
    source = np.minimum.accumulate(turned[:, ::-1], axis=1)[:, :BINS - 1 : -1]
    filled = np.take_along_axis(bins, source % BINS, axis=1) + ((source - np.arange(BINS)).astype(np.uint64) << np.uint64(32))
    bands, keys = filled.reshape(-1, BANDS, BAND_BINS), np.arange(BANDS, dtype=np.uint64)
    for k in range(BAND_BINS):
        keys = mixed(keys * MULTIPLIER + bands[:, :, k])
    return (keys & ~np.uint64(1) | np.uint64(way)).view(np.int64)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of all lines (``id``, ``line``), one row each."""
    for batch in batches:
        ids, lengths = batch["id"].to_numpy(), pc.utf8_length(batch["line"]).to_numpy()
        for way, chosen in enumerate((lengths <= MOST_SHORT, lengths >= LEAST_LONG)):
            lines, at = batch["line"].filter(pa.array(chosen)).to_pylist(), 0
            for group in _groups(lines):
                keys = band_keys(group, way)
                own = ids[chosen][at : at + len(group)]
                at += len(group)
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel()), pa.array(np.repeat(own, BANDS))], ["key", "id"])


def _way(key: Column) -> Column:
    return key.bitwiseAND(1).cast("int")


def _new_key(key: str, *parts: Column) -> Column:
    """A key for a part of a group; lines are compared there in the same way."""
    return F.xxhash64(key, *parts).bitwiseAND(-2).bitwiseOR(_way(F.col(key)).cast("long"))


def _shared_groups(grouped: DataFrame) -> DataFrame:
    """Rows (``key``, ``id``, group size ``n``) whose group has several lines; of groups with the same lines one is left."""
    group = Window.partitionBy("key")
    members = grouped.select("key", "id", *(f.over(group).alias(c) for c, f in (("n", F.count("*")), ("least", F.min("id")), ("all", F.bit_xor(F.xxhash64("id"))))))
    members = keep(members.filter("n > 1"), "line-groups")
    chosen = members.filter("id = least").groupBy("n", "least", "all").agg(F.min("key").alias("key")).select("key")
    return members.select("key", "id", "n").join(chosen, "key", "left_semi")


def line_links(lines: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Links ``a``, ``b`` between the ids of similar lines (``id``, ``line``; all different)."""
    return group_links(lines.select("id", "line").mapInArrow(_banded, "key long, id long"), lines, similarity)


def group_links(grouped: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Links between similar lines that share a group (``key``, ``id``)."""
    groups = keep(_shared_groups(grouped), "line-groups")
    texts = groups.join(lines.select("id", "line"), "id").select("key", "id", "line", "n")
    links = _links_together(texts.filter(F.col("n") <= MOST_TOGETHER), similarity)
    if groups.filter(F.col("n") > MOST_TOGETHER).isEmpty():
        return links
    return links.unionByName(_crowded_links(texts.filter(F.col("n") > MOST_TOGETHER), similarity, SPLITS))


def _link_groups(sizes: np.ndarray, ids: pa.Array, lines: pa.Array, shingle: int, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links within groups of so many lines each; the groups of some hundred thousand characters are compared at once."""
    ends = np.cumsum([0, *sizes])
    characters = np.concatenate([[0], np.cumsum(pc.utf8_length(lines).to_numpy())])[ends]
    first = 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(characters, characters[first] + GROUP_CHARACTERS)))
        last = min(last, len(sizes))
        start, end = int(ends[first]), int(ends[last])
        pairs = pairs_in_groups(sizes[first:last], *shingles_of(lines[start:end].to_pylist(), shingle), similarity)
        yield pa.RecordBatch.from_arrays([ids[start:end].take(pa.array(side)) for side in pairs], ["a", "b"])
        first = last


def _links_together(parts: DataFrame, similarity: float) -> DataFrame:
    """Links within each ``key``, whose lines are brought together."""
    together = parts.groupBy("key").agg(F.collect_list(F.struct("id", "line")).alias("members")).filter(F.size("members") > 1)
    together = together.select(_way(F.col("key")).alias("way"), "members")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for way, size in enumerate(SHINGLES):
                members = batch["members"].filter(pc.equal(batch["way"], way))
                ids, lines = (members.flatten().field(i) for i in (0, 1))
                yield from _link_groups(members.value_lengths().to_numpy(), ids, lines, size, similarity)

    return together.mapInArrow(link, "a long, b long")


def _crowded_links(rows: DataFrame, similarity: float, splits: int) -> DataFrame:
    """Links that join what similar lines reach within large groups (``key``, ``id``, ``line``, size ``n``).

    One line stands for its group, and the lines similar to it are linked to it.
    Some of these then stand for the group in turn, which soon reaches nearly all
    lines of one template. The lines left over form a smaller group. They may
    still be similar to a linked line, so they meet those in blocks. Only lines
    whose similarity to each that stood for the group is under
    2 * ``similarity`` - 1 need not: by the triangle inequality of the Jaccard
    distance they are similar to none of the linked lines.
    """
    if not splits:
        return _links_together(_blocks(rows, _half_blocks("n")), similarity)
    rest, linked, links = keep(rows.withColumn("nearest", F.lit(0.0)), "crowded-lines"), None, []
    for turn in range(TURNS):
        # Ids are hashes, so the least one after a change of bits is a random line.
        salt = F.xxhash64(F.lit(turn))
        pool = rest if linked is None else linked
        chosen = pool.groupBy("key").agg(F.min(F.col("id").bitwiseXOR(salt)).alias("id")).select("key", F.col("id").bitwiseXOR(salt).alias("id"))
        models = pool.join(chosen, ["key", "id"]).select("key", F.col("id").alias("model_id"), F.col("line").alias("model"))
        compared = keep(shared_join(rest, models, ["key"], "id").withColumn("now", _resemblance("line", "model", _way(F.col("key")))).drop("model"), "compared-lines")
        reached = compared.filter(F.col("now") >= similarity)
        links.append(reached.select(F.col("model_id").alias("a"), F.col("id").alias("b")))
        linked = reached.select("key", "id", "line") if linked is None else linked.unionByName(reached.select("key", "id", "line"))
        rest = compared.filter(F.col("now") < similarity).select("key", "id", "line", "n", F.greatest("nearest", "now").alias("nearest"))
        if rest.isEmpty():
            return reduce(DataFrame.unionByName, links)
    near = rest.filter(F.col("nearest") >= 2 * similarity - 1 - 1e-9)
    links.append(_links_together(_facing_blocks(linked, near), similarity))
    left = keep(shared_join(rest.select("key", "id", "line"), rest.groupBy("key").agg(F.count("*").alias("n")), ["key"], "id"), "left-lines")
    links.append(_links_together(left.filter(F.col("n") <= MOST_TOGETHER), similarity))
    crowded = left.filter(F.col("n") > MOST_TOGETHER)
    if not crowded.isEmpty():
        links.append(_crowded_links(crowded, similarity, splits - 1))
    return reduce(DataFrame.unionByName, links)


def _half_blocks(size: str) -> Column:
    """Number of blocks of which two can be brought together."""
    return F.ceil(F.col(size) * 2 / MOST_TOGETHER).cast("int")


def _blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """The rows dealt into blocks and repeated, so that any two blocks of a ``key`` meet under a new one."""
    dealt = rows.withColumn("own", F.pmod("id", blocks)).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select(_new_key("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "id", "line")


def _facing_blocks(some: DataFrame, others: DataFrame) -> DataFrame:
    """The same for two tables, where each block of one meets each of the other."""
    sizes = [rows.groupBy("key").agg(F.count("*").alias(n)).select("key", _half_blocks(n).alias(n)) for rows, n in ((some, "n_some"), (others, "n_others"))]
    sizes = sizes[0].join(sizes[1], "key")

    def dealt(rows: DataFrame, own: str, facing: str) -> DataFrame:
        rows = shared_join(rows.select("key", "id", "line"), sizes, ["key"], "id")
        return rows.withColumn(own, F.pmod("id", F.col(own))).withColumn(facing, F.explode(F.sequence(F.lit(0), F.col(facing) - 1)))

    both = dealt(some, "n_some", "n_others").unionByName(dealt(others, "n_others", "n_some"))
    return both.select(_new_key("key", F.col("n_some").cast("int"), F.col("n_others").cast("int")).alias("key"), "id", "line")


def _shingle_sets(lines: list[str], size: int) -> list[frozenset[int]]:
    hashes, counts = shingles_of(lines, size)
    hashes, ends = hashes.tolist(), np.cumsum(counts).tolist()
    return [frozenset(hashes[a:b]) for a, b in zip([0, *ends], ends)]


@F.arrow_udf(DoubleType())
def _resemblance(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Jaccard similarity of the shingles of two lines; the second ones recur."""
    for lines, models, ways in batches:
        recurring = list(zip(models.to_pylist(), ways.to_pylist()))
        sets = {(model, way): _shingle_sets([model], SHINGLES[way])[0] for model, way in set(recurring)}
        own = (_shingle_sets([line], SHINGLES[way])[0] for line, (_, way) in zip(lines.to_pylist(), recurring))
        yield pa.array([len(a & sets[m]) / len(a | sets[m]) for a, m in zip(own, recurring, strict=True)], pa.float64())


def similar_pairs(ids: list[int], sets: list[frozenset[int]], similarity: float) -> list[tuple[int, int]]:
    """Links that join what lines with similar shingle sets reach within a group; a line already reached is not compared again."""
    links, left, waiting = [], list(range(len(ids))), []
    while left or waiting:
        one = waiting.pop() if waiting else left.pop()
        own, rest = sets[one], []
        for other in left:
            shared = len(own & sets[other]) if min(len(own), len(sets[other])) >= similarity * max(len(own), len(sets[other])) else 0
            if shared >= similarity * (len(own) + len(sets[other]) - shared):
                links.append((ids[one], ids[other]))
                waiting.append(other)
            else:
                rest.append(other)
        left = rest
    return links


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start on, as many as its count says, and where each start's places end."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(counts.sum()), ends


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before."""
    return np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])


def pairs_in_groups(sizes: np.ndarray, hashes: np.ndarray, counts: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """What ``similar_pairs`` finds in each of many groups of ``sizes`` lines, as two arrays of places.

    ``hashes`` are the shingles of all lines and ``counts`` the number of each
    line's. In every turn one line of each group meets the lines of its group
    that are not reached yet, in all groups at once. Reached lines have their turn first.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    line = np.repeat(np.arange(len(counts)), counts)
    # A shingle has a number of its own in each group, and each line has it once.
    hashes = hashes + group[line].astype(np.uint64) * MULTIPLIER
    order = np.argsort(hashes)
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(_changes(hashes[order]))
    once = np.sort(line << 32 | numbers)
    once = once[_changes(once)]
    shingles, counts = once & 0xFFFFFFFF, np.bincount(once >> 32, minlength=len(counts))
    starts = np.cumsum(counts) - counts
    marked, turn = np.zeros(len(order) + 1, bool), np.zeros(len(sizes), np.int64)
    left, waiting, links = np.arange(len(counts)), np.zeros(0, np.int64), []
    while len(left):
        turn[:] = -1
        turn[group[left]] = left
        waiting = waiting[turn[group[waiting]] >= 0]
        turn[group[waiting]] = waiting
        ones = turn[turn >= 0]
        left, waiting = (lines[lines != turn[group[lines]]] for lines in (left, waiting))
        own = shingles[_ranges(starts[ones], counts[ones])[0]]
        marked[own] = True
        one = turn[group[left]]
        near = np.minimum(counts[one], counts[left]) >= similarity * np.maximum(counts[one], counts[left])
        one, other = one[near], left[near]
        places, ends = _ranges(starts[other], counts[other])
        shared = np.diff(np.concatenate([[0], np.cumsum(marked[shingles[places]])])[np.concatenate([[0], ends])])
        marked[own] = False
        similar = shared >= similarity * (counts[one] + counts[other] - shared)
        links.append((one[similar], other[similar]))
        near[near] = similar
        left, waiting = left[~near], np.concatenate([waiting, left[near]])
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*links)) if links else (left, left)


def fuzzy_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every line of every text: ``doc_id``, ``line_no`` (from 0), ``kind`` and ``kept``.

    Lines end at line feeds. Two lines are similar if their character shingles
    have a Jaccard similarity of ``similarity`` or more, or if they are equal;
    long lines are compared by longer shingles (``SHINGLES``).
    ``kind`` is the same for all lines that similar ones connect; only the first
    of them, by ``doc_id`` and ``line_no``, is kept. Empty lines are kept and have
    no kind, also those of null and empty texts. Rows without a ``doc_id`` come
    last. Rows that repeat a ``doc_id`` and line number are kept alike.
    """
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line_no", "line"))
    filled = F.col("line") != ""
    position = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "line_no")
    different = lines.filter(filled).groupBy("line").agg(F.min(position).alias("first"))
    different = keep(different.select(F.xxhash64("line").alias("id"), "line", "first"), "different-lines")
    found = connected_components(line_links(different, similarity)).withColumnRenamed("node", "id")
    kinds = different.select("id", "first").join(found, "id", "left").select("id", "first", F.coalesce("component", "id").alias("kind"))
    kinds = keep(kinds, "line-kinds")
    firsts = kinds.groupBy("kind").agg(F.min("first").alias("first"))
    # Both sides of the next join come from a scan, so Spark can split the lines that recur most.
    named = keep(kinds.select("id", "kind").join(firsts, "kind"), "named-lines")
    all_lines = lines.select("doc_id", "line_no", F.when(filled, F.xxhash64("line")).alias("id"))
    judged = all_lines.filter("id is not null").join(named, "id")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("line_no") == F.col("first.line_no"))
    empty = all_lines.filter("id is null").select("doc_id", "line_no", F.lit(None).cast("long").alias("kind"), F.lit(True).alias("kept"))
    return judged.select("doc_id", "line_no", "kind", is_first.alias("kept")).unionByName(empty)


def drop_repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The input rows, with only the kept lines in ``text``. ``doc_id`` must be unique; null texts stay null."""
    dropped = fuzzy_lines(docs, similarity).filter("not kept").groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    dropped = dropped.select(F.col("doc_id").alias("dropped_from"), "lines")
    rows = docs.select(F.struct("*").alias("row")).join(dropped, F.expr("row.doc_id <=> dropped_from"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("lines", i))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n")).alias("text")
    return rows.select(*(text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
