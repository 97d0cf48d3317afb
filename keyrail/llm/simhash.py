"""Near duplicates by SimHash, with pivot tables to find fingerprints a few bits apart.

Fingerprints that differ in few bits agree in at least one of several blocks of
bits, so only those with an equal block meet. There each fingerprint has its
distances to a set of fixed pivots. Two fingerprints can't be closer than the
largest difference between their distances, so most pairs are discarded by the
table alone; the rest are compared bit by bit. Nothing is approximated: every
pair within the distance is linked, directly or through others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.components import connected_components
from keyrail.llm.tables import keep

SEED = 42
PIVOTS = np.random.default_rng(3).integers(0, 2**64, 16, np.uint64)
#: A group of more fingerprints is split by a further block of bits.
MOST_TOGETHER = 50_000


def text_fingerprint(text: str, shingle_words: int) -> int:
    """The 64 majority bits of the XXH64 hashes of a text's word shingles."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[: len(words) - size])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :])], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(shingle_words: int = 4) -> Callable[[Column], Column]:
    """A function from a text column to its fingerprint as a (signed) long.

    Letters A-Z count as small ones; words lie between blanks. Repeated
    shingles count each time; fewer words than a shingle make one. Null and
    empty texts have the fingerprint 0.
    """

    @F.arrow_udf("long")
    def of_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return of_text


def _split(rows: DataFrame, blocks: int) -> DataFrame:
    """Each row once for every block of its ``rest`` of ``bits`` bits; the block joins the key and leaves the rest."""
    first, last = F.expr(f"cast(block * bits / {blocks} as int)"), F.expr(f"cast((block + 1) * bits / {blocks} as int)")
    parts = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("first", first).withColumn("last", last)
    value = F.expr("shiftrightunsigned(rest, first) & (shiftleft(1L, last - first) - 1)")
    above = F.expr("if(last >= 64, 0L, shiftleft(shiftrightunsigned(rest, last), first))")
    return parts.select(
        "fingerprint",
        F.xxhash64("key", "block", value).alias("key"),
        (above.bitwiseOR(F.expr("rest & (shiftleft(1L, first) - 1)"))).alias("rest"),
        F.expr("bits - (last - first)").alias("bits"),
    )


def near_pairs(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``most_bits`` apart.

    Within a group, a linked fingerprint is not compared again with those
    already reached, so a large group of near copies gives few links.
    """
    rows = fingerprints.select("fingerprint", F.lit(0).cast("long").alias("key"), F.col("fingerprint").alias("rest"), F.lit(64).alias("bits"))
    done = []
    while True:
        rows = keep(_split(rows, most_bits + 1), "fingerprint-blocks")
        crowded = rows.groupBy("key").agg(F.count("*").alias("n"), F.min("bits").alias("bits")).filter((F.col("n") > MOST_TOGETHER) & (F.col("bits") > 16)).select("key")
        if crowded.isEmpty():
            done.append(rows)
            break
        crowded = keep(crowded, "crowded-blocks")
        done.append(rows.join(crowded, "key", "left_anti"))
        rows = rows.join(crowded, "key", "left_semi")
    together = done[0]
    for part in done[1:]:
        together = together.unionByName(part)
    groups = together.groupBy("key").agg(F.collect_list("fingerprint").alias("members")).filter(F.size("members") > 1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, ends = batch["members"].flatten().to_numpy().view(np.uint64), np.cumsum(batch["members"].value_lengths().to_numpy())
            pairs = [pair for group in np.split(members, ends[:-1]) for pair in _links(group, most_bits)]
            a, b = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return groups.select("members").mapInArrow(link, "a long, b long")


def _links(group: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join what can be reached within a group."""
    table = np.bitwise_count(group[:, None] ^ PIVOTS).astype(np.int8)
    if len(group) <= 64:
        first, second = np.nonzero(np.triu(np.abs(table[:, None] - table).max(axis=2) <= most_bits, 1))
        near = np.bitwise_count(group[first] ^ group[second]) <= most_bits
        return list(zip(group[first[near]], group[second[near]]))
    links, waiting = [], []
    while len(group):
        if not waiting:
            waiting.append((group[0], table[0]))
            group, table = group[1:], table[1:]
        one, distances = waiting.pop()
        survivors = np.flatnonzero(np.abs(table - distances).max(axis=1, initial=0) <= most_bits)
        near = survivors[np.bitwise_count(group[survivors] ^ one) <= most_bits]
        if len(near):
            links += [(one, other) for other in group[near]]
            waiting += zip(group[near], table[near])
            left = np.ones(len(group), bool)
            left[near] = False
            group, table = group[left], table[left]
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row.

    Rows are linked if their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to. It is null
    only where all rows of a component lack a ``doc_id``. Rows without words are
    linked like any others. An empty table gives an empty result.
    """
    rows = keep(docs.select("doc_id", simhash(shingle_words)("text").alias("fingerprint")), "fingerprints")
    distinct = keep(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    found = connected_components(near_pairs(distinct, most_bits)).withColumnRenamed("node", "fingerprint")
    roots = distinct.join(found, "fingerprint", "left").select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    roots = keep(roots, "fingerprint-roots")
    firsts = roots.groupBy("component").agg(F.min("first").alias("component_id"))
    # Both sides of the last join come from a scan, so Spark can split a fingerprint with many copies.
    named = keep(roots.select("fingerprint", "component").join(firsts, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_representatives(docs: DataFrame) -> DataFrame:
    """The input rows that stand for their component: the one with the smallest ``doc_id``."""
    kept = near_duplicates(docs).filter("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
