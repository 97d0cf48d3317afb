"""Language-model scores from word pairs whose counts are kept in log-frequency Bloom filters.

A filter stores no words. A pair seen c times is entered once for each power of
two up to c; to read its count, the filter is probed with growing powers until
one is missing. That takes some 12 bits for a pair.

The number of pairs grows with the corpus, and so does the filter. It is
therefore cut into segments by hash, each for a bounded amount of text, and a
segment goes to the task that holds its questions; no task needs all of it. The
texts are kept in blocks. A block asks once for each of its different words and
pairs and gets the counts back in the same order.

The probability of a word is its share among the words that followed the word
before it, or, if the pair is new, the reserved share of that context times the
word's own probability. What is reserved for new pairs is learned per size of
context from how often a pair occurs only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyrail.llm.tables import keep
from keyrail.llm.tokens import MULTIPLIER, mixed, word_hashes

#: Stands for the end of a text and for what precedes its first word.
END = np.uint64(1)
#: Words in a block; bytes of text for each segment of the filter.
BLOCK_WORDS, SEGMENT_BYTES = 1_500_000, 32 << 20
BITS, PROBES = 12, 8
#: Pairs or words worked on at once where each needs many times its own size in memory.
TOGETHER = 1 << 16
#: Contexts are grouped by the binary logarithm of their count.
CONTEXTS = 40
#: Share of each word's count that is reserved for new words.
ADDED = 0.1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Row ids, words per text and word hashes, each text closed by END, for some million words at a time."""
    ids, counts, words, held = [], [], [], 0
    for batch in batches:
        at, rows = 0, batch["doc_id"].to_pylist()
        for found, sizes in word_hashes(batch["text"]):
            ids += rows[at : at + len(sizes)]
            counts.append(sizes + 1)
            words.append(np.insert(found, np.cumsum(sizes), END))
            at += len(sizes)
            held += len(words[-1])
            if held >= BLOCK_WORDS:
                yield ids, np.concatenate(counts), np.concatenate(words)
                ids, counts, words, held = [], [], [], 0
    if ids:
        yield ids, np.concatenate(counts), np.concatenate(words)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Hash of each word with the one before it; a text's first word follows END, as the texts lie in a row."""
    before = np.concatenate([[END], words[:-1]])
    return mixed(before * MULTIPLIER + words)


def _by_segment(words: np.ndarray, pairs: np.ndarray, segments: int) -> Iterator[tuple[int, slice, slice]]:
    """Where each segment's share of sorted words and pairs lies: segments are equal ranges of the upper 32 bits.

    Only segments with a share are listed, so the work doesn't grow with their number.
    """
    owners = [(hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32) for hashes in (words, pairs)]
    present = np.union1d(*owners)
    cuts = [np.searchsorted(own, present, side).tolist() for own in owners for side in ("left", "right")]
    for segment, a, b, c, d in zip(present.tolist(), *cuts):
        yield segment, slice(a, b), slice(c, d)


def _low(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u4")


def _slots(low: np.ndarray, level: int, size: int) -> np.ndarray:
    spread = mixed(low.astype(np.uint64) + np.uint64(level << 32))
    first, step = spread & np.uint64(0xFFFFFFFF), (spread >> np.uint64(32)) | np.uint64(1)
    return (first[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(size)


def build_filter(low: np.ndarray, counts: np.ndarray) -> bytes:
    """The filter of a segment: each pair is entered at every level up to the logarithm of its count."""
    levels = np.frexp(counts.astype(np.float64))[1]
    size = 8 * max(8, int(levels.sum()) * BITS // 8)
    slots = np.zeros(size, bool)
    for at in range(0, len(low), TOGETHER):
        some, reached = low[at : at + TOGETHER], levels[at : at + TOGETHER]
        for level in range(1, int(reached.max()) + 1):
            slots[_slots(some[reached >= level], level, size)] = True
    return np.packbits(slots).tobytes()


def probe_filter(bits: bytes, low: np.ndarray) -> np.ndarray:
    """The level of each pair: 0 if absent, else 1 + log2 of its count, rounded down.

    The bits are read where they lie, so a few pairs cost the same whatever the filter's size.
    """
    packed = np.frombuffer(bits, np.uint8)
    levels = np.zeros(len(low), np.uint8)
    for at in range(0, len(low), TOGETHER):
        left, level = np.arange(at, min(at + TOGETHER, len(low))), 1
        while len(left):
            slots = _slots(low[left], level, 8 * len(packed)).view(np.int64)
            # The first bit of a byte is its highest.
            missing = ~packed[slots >> 3] & (np.uint8(128) >> (slots & 7).astype(np.uint8))
            left = left[~missing.any(axis=1)]
            levels[left] = level
            level += 1
    return levels


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return keys[first], np.add.reduceat(counts, np.flatnonzero(first), dtype="<u8")


def _record(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)


def train(docs: DataFrame, segments: int) -> DataFrame:
    """The model of ``docs``, one row per segment: its words with exact counts, and the filter of its pairs."""
    counted = pa.schema([("segment", pa.int32()), ("words", pa.binary()), ("word_counts", pa.binary()), ("pairs", pa.binary()), ("pair_counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in _blocks(batches):
            (w, n), (p, m) = np.unique(words, return_counts=True), np.unique(_pairs(words), return_counts=True)
            rows = [(s, w[a].tobytes(), n[a].astype("<u4").tobytes(), _low(p[b]).tobytes(), m[b].astype("<u4").tobytes()) for s, a, b in _by_segment(w, p, segments)]
            yield _record(counted, rows)

    def merge(table: pa.Table) -> pa.Table:
        def joined(column: str, kind: str) -> np.ndarray:
            return np.frombuffer(b"".join(table[column].to_pylist()), kind)

        words, n = summed(joined("words", "<u8"), joined("word_counts", "<u4"))
        low, m = summed(joined("pairs", "<u4"), joined("pair_counts", "<u4"))
        row = (table["segment"][0].as_py(), words.tobytes(), n.tobytes(), int(n.sum()), len(n), int((n == 1).sum()), int((n == 2).sum()), build_filter(low, m))
        return pa.table({k: [v] for k, v in zip(("segment", "words", "counts", "tokens", "types", "once", "twice", "filter"), row)}).cast(merged)

    merged = pa.schema([("segment", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), *((c, pa.int64()) for c in ("tokens", "types", "once", "twice")), ("filter", pa.binary())])
    parts = docs.select("doc_id", "text").mapInArrow(count, "segment int, words binary, word_counts binary, pairs binary, pair_counts binary")
    return keep(parts.groupBy("segment").applyInArrow(merge, "segment int, words binary, counts binary, tokens long, types long, once long, twice long, filter binary"), "pair-model")


def _kept_blocks(docs: DataFrame) -> DataFrame:
    """The texts as numbers: per block its different words (frequent ones first) and each text's words by their place there."""
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("learned", pa.binary()), ("sizes", pa.binary()), ("words", pa.binary()), ("places", pa.binary())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, learned = [], []

        def noted() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                parts.extend(batch["part"][:1].to_pylist())
                learned.append(batch["learned"].to_numpy(zero_copy_only=False).astype(np.uint8))
                yield batch

        done = 0
        for number, (ids, sizes, words) in enumerate(_blocks(noted())):
            unique, place, counts = np.unique(words, return_inverse=True, return_counts=True)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), "<u4")
            rank[order] = np.arange(len(order))
            flags = np.concatenate(learned)[done : done + len(ids)]
            done += len(ids)
            # Low and high bytes lie apart, which compresses far better.
            places = np.ascontiguousarray(rank[place].view(np.uint8).reshape(-1, 4).T)
            yield _record(schema, [((parts[0] << 24) + number, ids, flags.tobytes(), sizes.astype("<u4").tobytes(), unique[order].tobytes(), places.tobytes())])

    return keep(docs.mapInArrow(write, "block long, doc_ids array<long>, learned binary, sizes binary, words binary, places binary"), "text-blocks")


def _sequence(words: bytes, places: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A block's different words, and the place of each of its words in turn."""
    planes = np.frombuffer(places, np.uint8).reshape(4, -1)
    return np.frombuffer(words, "<u8"), np.ascontiguousarray(planes.T).view("<u4").ravel()


def language_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text by a model of the texts for which ``learn`` is true.

    Letters A-Z count as small ones; words lie between blanks; the end of a text
    is a word too. Returns ``doc_id``, ``n_tokens``, ``n_known`` (words that the
    model has seen), ``train_tokens``, ``base_score`` (log10 probability by word
    counts alone, each raised by 0.1) and ``score`` (log10 probability by the
    pair model). A null text is read as empty and has its end alone. Each row is
    scored for itself, whatever its ``doc_id``. Without texts to learn from all
    words are new; an empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learned"), F.spark_partition_id().cast("long").alias("part"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    segments = 1 + size // SEGMENT_BYTES
    model = train(rows.filter("learned"), segments)
    tokens, types, once, twice = (x or 0 for x in model.agg(*(F.sum(c) for c in ("tokens", "types", "once", "twice"))).first())
    blocks = _kept_blocks(rows)
    answers = _answers(blocks, model, segments)
    discount = once / (once + 2 * twice) if once and twice else 0.5
    counts = keep(_block_scores(blocks, answers, tokens, types, discount), "text-counts")
    # Of a context's words, those in pairs seen once would have been new had they been left out.
    sums = counts.filter("learned").agg(*(F.sum(F.col(c)[i]).alias(f"{c}{i}") for c in ("seen", "once") for i in range(CONTEXTS))).first()
    new = [((sums[f"once{i}"] or 0) + 0.5) / ((sums[f"seen{i}"] or 0) + 1) for i in range(CONTEXTS)]

    def weighted(column: str, shares: list[float]) -> Column:
        logs = F.array(*(F.lit(float(np.log10(x))) for x in shares))
        return F.aggregate(F.zip_with(column, logs, lambda n, x: n * x), F.lit(0.0), lambda a, x: a + x)

    # A context that was never seen leaves everything to the word's own probability.
    score = F.col("fixed") + weighted("seen", [1 - x for x in new]) + weighted("unseen", [1.0, *new[1:]])
    return counts.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", score.alias("score"))


ANSWERED = pa.schema([("block", pa.int64()), ("segment", pa.int32()), ("counts", pa.binary()), ("levels", pa.binary())])


def segment_answers(questions: pa.Table, own: pa.Table) -> pa.Table:
    """What a segment of the model (no row if nothing was learned there) knows of each block's words and pairs."""
    known = own.num_rows > 0
    words = np.frombuffer(own["words"][0].as_py(), "<u8") if known else np.zeros(0, "<u8")
    counts = np.append(np.frombuffer(own["counts"][0].as_py(), "<u8") if known else [], 0).astype("<u8")
    # Every block asks every segment, so nothing in the loop may take longer for a larger segment.
    bits, closed, rows = own["filter"][0].as_py() if known else bytes(8), np.append(words, np.uint64(0)), []
    for segment, block, asked_words, pairs in zip(*(questions[c].to_pylist() for c in ("segment", "block", "words", "pairs"))):
        wanted = np.frombuffer(asked_words, "<u8")
        place = np.searchsorted(words, wanted)
        place[closed[place] != wanted] = len(words)
        rows.append((block, segment, counts[place].tobytes(), probe_filter(bits, np.frombuffer(pairs, "<u4")).tobytes()))
    return pa.Table.from_batches([_record(ANSWERED, rows)], ANSWERED)


def _answers(blocks: DataFrame, model: DataFrame, segments: int) -> DataFrame:
    """For each block and segment the counts of its words and the levels of its pairs, in the order of their hashes."""
    asked = pa.schema([("segment", pa.int32()), ("block", pa.int64()), ("words", pa.binary()), ("pairs", pa.binary())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, stored, places in zip(*(batch[c].to_pylist() for c in ("block", "words", "places"))):
                words, sequence = _sequence(stored, places)
                pairs, words = np.unique(_pairs(words[sequence])), np.sort(words)
                yield _record(asked, [(s, block, words[a].tobytes(), _low(pairs[b]).tobytes()) for s, a, b in _by_segment(words, pairs, segments)])

    questions = blocks.select("block", "words", "places").mapInArrow(ask, "segment int, block long, words binary, pairs binary")
    return questions.groupBy("segment").cogroup(model.groupBy("segment")).applyInArrow(segment_answers, "block long, segment int, counts binary, levels binary")


def _block_scores(blocks: DataFrame, answers: DataFrame, tokens: int, types: int, discount: float) -> DataFrame:
    """Per text its counts and the part of its score that does not depend on what is reserved for new pairs."""
    columns = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, fixed double, seen array<int>, once array<int>, unseen array<int>"

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        answer = answer.sort_by("segment")
        words, sequence = _sequence(row["words"], row["places"])
        count = np.empty(len(words), np.float64)
        count[np.argsort(words)] = np.frombuffer(b"".join(answer["counts"].to_pylist()), "<u8")
        _, place = np.unique(_pairs(words[sequence]), return_inverse=True)
        levels = np.frombuffer(b"".join(answer["levels"].to_pylist()), np.uint8)[place]
        sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        ends = np.cumsum(sizes)
        learned, closed = np.frombuffer(row["learned"], np.uint8).astype(bool), count[words == END]

        def texts(a: int, b: int) -> pa.Table:
            """The rows of the block's texts from ``a`` up to ``b``."""
            inside = slice(ends[a] - sizes[a], ends[b - 1])
            own, level = count[sequence[inside]], levels[inside].astype(np.int64)
            context = np.concatenate([closed, own[:-1]])
            level[context == 0] = 0
            single = np.where(own > 0, own - discount, discount * max(types, 1)) / max(tokens, 1)
            pair = np.minimum(np.exp2(level - 1.0), np.maximum(context, 1)) / np.maximum(context, 1)
            fixed = np.log10(np.where(level > 0, pair, single))
            base = np.log10((own + ADDED) / (tokens + ADDED * (types + 1)))
            starts, text = ends[a:b] - sizes[a:b] - inside.start, np.repeat(np.arange(b - a), sizes[a:b])
            cell = text * CONTEXTS + np.minimum(np.frexp(context)[1], CONTEXTS - 1)

            def tally(chosen: np.ndarray) -> pa.Array:
                found = np.bincount(cell[chosen], minlength=(b - a) * CONTEXTS).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * CONTEXTS, pa.int32()), pa.array(found))

            return pa.table(
                {
                    "doc_id": pa.array(row["doc_ids"][a:b], pa.int64()),
                    "learned": pa.array(learned[a:b]),
                    "n_tokens": pa.array(sizes[a:b]),
                    "n_known": pa.array(np.add.reduceat((own > 0).astype(np.int64), starts)),
                    "base_score": pa.array(np.add.reduceat(base, starts)),
                    "fixed": pa.array(np.add.reduceat(fixed, starts)),
                    "seen": tally(level > 0),
                    "once": tally(level == 1),
                    "unseen": tally(level == 0),
                }
            )

        cuts = [0, *(np.flatnonzero(np.diff(ends // TOGETHER)) + 1).tolist(), len(sizes)]
        return pa.concat_tables(texts(a, b) for a, b in zip(cuts, cuts[1:]))

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, columns)
