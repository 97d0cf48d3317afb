"""Ranked search for many items at once, where what items have in common is scored once.

A document's score for an item is a sum over the item's terms. Items share many
of their terms, above all the frequent ones. So the terms are ordered by how
many items hold them, and neighbouring ones are joined in pairs, then pairs of
pairs, and so on. A set of terms that several items have becomes one node, and
an item is the node that holds all its terms. For a group of documents each node
is one addition of two earlier ones; no set is scored twice.

Each task keeps its best documents per item, so few rows are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyrail.llm.tables import keep

#: A term is a run of ASCII letters and digits and any other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The same by bytes: small letters for A-Z, blanks for what parts terms.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
#: Bytes of text split at once; items' terms handled at once; cells of a task's score table.
SLICE, BLOCK_TERMS, CELLS = 1 << 22, 1_000_000, 4_000_000
#: Slices of an item's candidates that are ranked apart before the last ranking.
SLICES = 64


def text_terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text, some megabytes at a time."""
    data, at = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


@dataclass(frozen=True)
class SharingPlan:
    """How the items' scores are added up.

    Node i below ``len(leaves)`` is term ``leaves[i][0]`` taken ``leaves[i][1]``
    times. Each level adds nodes that are the sum of two earlier ones.
    ``roots`` has the node of each of ``items``.
    """

    terms: list[str]
    leaves: np.ndarray
    levels: list[np.ndarray]
    items: list[int]
    roots: np.ndarray


def sharing_plan(item_terms: dict[int, dict[str, int]]) -> SharingPlan:
    """Find the term sets that items share; ``item_terms`` has each item's terms and how often it repeats them."""
    held = Counter(term for terms in item_terms.values() for term in terms)
    terms = sorted(held, key=lambda t: (-held[t], t))
    place = {t: i for i, t in enumerate(terms)}
    leaves: dict[tuple[int, int], int] = {}
    parts = {item: {place[t]: leaves.setdefault((place[t], n), len(leaves)) for t, n in own.items()} for item, own in item_terms.items()}
    levels, nodes = [], len(leaves)
    while any(len(own) > 1 for own in parts.values()):
        made: dict[tuple[int, int], int] = {}
        for item, own in parts.items():
            joined: dict[int, int] = {}
            for at in sorted(own):
                other = joined.get(at // 2)
                joined[at // 2] = own[at] if other is None else made.setdefault((other, own[at]), nodes + len(made))
            parts[item] = joined
        nodes += len(made)
        levels.append(np.array(list(made), np.int64).reshape(-1, 2).T)
    items = list(parts)
    return SharingPlan(terms, np.array(list(leaves), np.int64).reshape(-1, 2), levels, items, np.array([next(iter(parts[i].values())) for i in items], np.int64))


def add_up(plan: SharingPlan, scores: np.ndarray) -> np.ndarray:
    """Scores per item and document from ``scores`` per term and document."""
    nodes = np.empty((len(plan.leaves) + sum(x.shape[1] for x in plan.levels), scores.shape[1]), np.int64)
    at = len(plan.leaves)
    nodes[:at] = scores[plan.leaves[:, 0]] * plan.leaves[:, 1:]
    for left, right in plan.levels:
        np.add(nodes[left], nodes[right], out=nodes[at : at + len(left)])
        at += len(left)
    return nodes[plan.roots]


def _postings(docs: DataFrame, terms: list[str]) -> DataFrame:
    """Per document its number of terms ``n`` and, for those in ``terms``, their places there and their counts."""
    places = {term.encode(): i for i, term in enumerate(terms)}
    types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found, n = Counter(), 0
                for some in text_terms(text.as_py()):
                    found.update(map(places.get, some))
                    n += len(some)
                found.pop(None, None)
                rows.append((doc, n, list(found), list(found.values())))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 4, types)], ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return keep(rows.mapInArrow(count, "doc_id long, n long, terms array<int>, times array<long>"), "postings")


def _leading(found: list[np.ndarray], most: int) -> np.ndarray:
    """The ``most`` best of the candidates (item, score, doc_id) of each item, ties by ``doc_id``."""
    rows = np.concatenate(found, axis=1)
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < most]


def _best(postings: DataFrame, plan: SharingPlan, weights: np.ndarray, count: int, total: int, most: int) -> DataFrame:
    """The best documents per item of each task."""
    together = 1 + CELLS // (1 + len(plan.terms) + len(plan.leaves) + sum(x.shape[1] for x in plan.levels))

    def score(batch: pa.RecordBatch) -> np.ndarray:
        n, sizes = batch["n"].to_numpy(), np.diff(batch["terms"].offsets.to_numpy())
        place, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
        doc = np.repeat(np.arange(len(n)), sizes)
        length = 100 - 25 + 25 * n * count // total
        by_term = np.zeros((len(plan.terms), len(n)), np.int64)
        by_term[place, doc] = weights[place] * (1_000_000_000 * times // (1000 * times + 12 * length[doc]))
        return add_up(plan, by_term)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, least = np.zeros((3, 0), np.int64), np.ones(len(plan.items), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, together):
                part = batch.slice(at, together)
                scores, ids = score(part), part["doc_id"].to_numpy()
                item, doc = np.nonzero(scores >= least[:, None])
                best = _leading([best, np.stack([item, scores[item, doc], ids[doc]])], most)
                # What is below an item's last place can't enter any more.
                full, size = np.unique(best[0], return_counts=True)
                last = np.cumsum(size) - 1
                least[full[size == most]] = best[1][last[size == most]]
        items = np.array(plan.items, np.int64)[best[0]]
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(best[2]), pa.array(best[1])], ["item_id", "doc_id", "score"])

    return postings.filter("doc_id is not null and n > 0").mapInArrow(rank, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``items`` has ``item_id`` and ``text``. Only A-Z are read as small letters.
    A term weighs floor(1000 ln((2N + 2) / (2d + 1))) for N documents with terms,
    d of them with this one. It adds weight * (10^9 t div (1000 t + 12 m)) for t
    occurrences, where m = 75 + 25 n N div L grows with the document's share of
    all L terms; an item's repeated terms add as often. Only scores above 0 are
    listed, ties by ``doc_id``. Repeated rows of ``items`` count once, and
    different ones with one id are one item. Items and documents without terms
    or id are not listed, though documents without id count in N, d and L.

    Items are taken in blocks of about a million terms, each with a pass over the texts.
    """
    terms = F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, CAPITALS.lower()), F.lit(TERM), F.lit(0))).alias("term")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("item_id is not null").distinct()
    asked = keep(asked.select("item_id", terms).groupBy("item_id", "term").agg(F.count("*").alias("times")), "item-terms")
    blocks, found = 1 + asked.count() // BLOCK_TERMS, None
    for block in range(blocks):
        own: dict[int, dict[str, int]] = {}
        for row in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            own.setdefault(row["item_id"], {})[row["term"]] = row["times"]
        best = _block_results(docs, sharing_plan(own), most)
        found = best if found is None else found.unionByName(best)
    found = found.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    for keys in (["item_id", "slice"], ["item_id"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")


def _block_results(docs: DataFrame, plan: SharingPlan, most: int) -> DataFrame:
    postings = _postings(docs, plan.terms)
    count, total = postings.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(plan.terms), np.int64)
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    for row in held.select("term", F.floor(1000 * F.log((2 * F.lit(count) + 2) / (2 * F.col("held") + 1))).alias("weight")).collect():
        weights[row["term"]] = row["weight"]
    return _best(postings, plan, weights, count, total or 1, most)
