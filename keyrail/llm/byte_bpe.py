"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank file.

The rank file lists the vocabulary: a token's bytes and its rank. From it a
sentencepiece BPE model is serialised directly. Each byte is mapped to one
character, a piece's score is its negative rank, and normalisation is the
identity; so sentencepiece merges the same pairs in the same order as byte-pair
merging by rank does. Nothing is trained.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

#: The split pattern that belongs to the rank files; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte b is written as the character with this code plus b: letters that no rule of sentencepiece touches.
FIRST_CHARACTER = 0x100
AS_CHARACTERS = {b: FIRST_CHARACTER + b for b in range(256)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def piece_of(token: bytes) -> str:
    return token.decode("latin-1").translate(AS_CHARACTERS)


def serialise_model(ranks: dict[bytes, int]) -> bytes:
    """The sentencepiece model with the ranks' vocabulary. Ranks must be 0, 1, 2, ... without gaps; a piece's id is its rank."""
    model = proto.ModelProto()
    for rank, token in enumerate(sorted(ranks, key=ranks.__getitem__)):
        if ranks[token] != rank:
            raise ValueError(f"rank {rank} is missing")
        model.pieces.add(piece=piece_of(token), score=-rank)
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(ranks)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Codec:
    """Encoder and decoder of one model; ids are 32-bit integers, held as arrays or bytes.

    ``remembered`` bounds the table of pre-tokens already encoded.
    """

    def __init__(self, model: bytes, remembered: int = 400_000):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size() - 1
        self.tokens = [bytes(ord(c) - FIRST_CHARACTER for c in self.pieces.id_to_piece(i)) for i in range(size)]
        # White space is what Unicode calls so; the shorthand classes of Python's expressions also take control characters.
        self.split = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.known: dict[str, bytes] = {}
        self.remembered = remembered

    def encode(self, text: str) -> bytes:
        parts = self.split(text)
        new = set(parts).difference(self.known)
        if new:
            if len(self.known) > self.remembered:
                self.known.clear()
                new = set(parts)
            ids = self.pieces.encode([piece_of(p.encode()) for p in new], num_threads=1)
            self.known.update((p, array("i", x).tobytes()) for p, x in zip(new, ids))
        return b"".join(map(self.known.__getitem__, parts))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(model: bytes) -> Codec:
    """The codec of a model, loaded once in a worker."""
    return Codec(model)


def encoder(model: bytes) -> Callable[[Column], Column]:
    """A function from a text column to its ids (array of int). A null text is read as empty; an empty one has no ids."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for texts in batches:
            ids = [own.encode(t.as_py() or "") for t in texts]
            ends = pa.array(accumulate((len(x) // 4 for x in ids), initial=0), pa.int32())
            values = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(ends, values)

    return encode


def decoder(model: bytes) -> Callable[[Column], Column]:
    """A function from a column of ids to the bytes they stand for. Null ids give no bytes."""

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for ids in batches:
            yield pa.array([own.decode(x.values.tolist() if x.is_valid else []) for x in ids], pa.binary())

    return decode
