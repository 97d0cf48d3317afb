"""Packing token pieces into sequences of a fixed capacity.

Only lengths matter for packing, and there are at most ``capacity`` different
ones. So the plan is made from the count of each length: a list of patterns,
each saying how many sequences hold which lengths. Pieces then find their
places by their rank among the pieces of their length. The driver sees the
counts alone, and no task needs more than its own pieces.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyrail.llm.tables import keep

#: (number of sequences, lengths in each of them)
Pattern = tuple[int, list[int]]
END = np.array([0], "<u4").tobytes()

#: Control characters at which Python splits words and the tokenizer does not.
SEPARATORS = re.compile(r"[\x1c-\x1f]")

#: A mark after a letter is encoded by itself, so a word keeps its ids with or without it. Not so after a letter that
#: normalisation turns into a letter and a mark: the marks belong together then.
CLOSING = (".", ",")
#: Characters of the longest words that are worth remembering.
LONGEST_REMEMBERED = 40


class Letters(dict):
    """How the tokenizer's model spells each letter; None for one that normalisation turns into something else."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: str) -> str | None:
        plain = self.tokenizer.normalizer.normalize_str(letter)
        single = len(plain) == 1 and plain.isalpha()
        self[letter] = spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str(plain)[0][0] if single else None
        return spelled


class WordEncoder(dict):
    """Token ids of texts as little-endian 32-bit bytes. Words between blanks are encoded once and remembered."""

    def __init__(self, definition: str, remembered: int = 400_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model, self.letters = self.tokenizer.model, Letters(self.tokenizer)
        self.remembered = remembered

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in CLOSING and word[-2:-1].isalpha() and self.letters[word[-2]] is not None:
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and is_normalized("NFC", word) and None not in (spelled := [self.letters[c] for c in word]):
            # One pre-token, which normalisation changes letter by letter.
            ids = array("I", [token.id for token in self.model.tokenize("".join(spelled))]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > self.remembered:
            self.clear()
        return b"".join(map(self.__getitem__, text.split(" ") if SEPARATORS.search(text) else text.split()))


@lru_cache(maxsize=2)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer definition, loaded once in a worker."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The documents' token ids, each document closed by id 0 and cut where it is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids before it), ``length``
    and ``ids`` (little-endian 32-bit). Null and empty texts give the single id
    0. The table is written once, with each piece's ``part`` (the task that made
    it) and ``place`` among the part's pieces of the same length.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    schema = "doc_id long, piece int, start long, length int, ids binary, part long, place long"
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int64()]
    names = [column.split()[0] for column in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, places = word_encoder(definition), Counter()
        for batch in batches:
            rows = []
            for doc, text, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "part"))):
                ids = encoder.encode(text or "") + END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(own) // 4, own, part, places[len(own)]))
                    places[len(own)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], names)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().cast("long").alias("part"))
    return keep(rows.mapInArrow(cut, schema), "token-pieces")


def pack(pieces: DataFrame, capacity: int, plan: Callable[[list[int], int], list[Pattern]]) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to ``token_pieces``.

    ``plan`` gets the number of pieces of each length (by length, from 0) and
    the capacity. Every piece gets a place; offsets in a sequence have no gaps.
    """
    counts = keep(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-counts")
    lengths = [0] * (capacity + 1)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        lengths[row["length"]] = row["n"]
    place = _placing(plan(list(lengths), capacity), lengths)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("placed", place("length", F.col("before") + F.col("place")))
    return ranked.select("doc_id", "piece", "start", "length", "ids", F.col("placed.sequence_id").alias("sequence_id"), F.col("placed.offset").alias("offset"))


def _placing(patterns: list[Pattern], lengths: list[int]):
    """A function from a piece's length and rank to its sequence and offset."""
    used, rows, sequence = Counter(), [], 0
    for times, members in patterns:
        offset = 0
        for length, copies in sorted(Counter(members).items(), reverse=True):
            rows.append((length, used[length], sequence, copies, offset))
            used[length] += times * copies
            offset += length * copies
        sequence += times
    if any(used[n] != count for n, count in enumerate(lengths)):
        raise AssertionError("the plan does not place every piece once")
    table = np.array(sorted(rows) or [(0, 0, 0, 1, 0)], np.int64).T
    # Intervals of ranks, ordered by length and first rank; one number holds both.
    keys = (table[0] << 48) + table[1]
    kind = pa.struct([("sequence_id", pa.int64()), ("offset", pa.int64())])

    @F.arrow_udf("struct<sequence_id:long,offset:long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, rank = length.to_numpy(zero_copy_only=False).astype(np.int64), rank.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, (size << 48) + rank, side="right") - 1
        _, first, start, copies, offset = table[:, at]
        return pa.StructArray.from_arrays([pa.array(start + (rank - first) // copies), pa.array(offset + size * ((rank - first) % copies))], fields=list(kind))

    return place
