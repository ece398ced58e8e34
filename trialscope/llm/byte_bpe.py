"""Byte-level BPE encoding and decoding with a sentencepiece model built from a rank file.

The rank file lists one token per line: its bytes in base64 and its rank. The
tokens become the pieces of a sentencepiece BPE model, each byte written as one
printable character and scored by its negative rank, so that the model merges
in rank order. Texts are split into pre-tokens first and never merge across
them.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens whose ids a worker remembers.
REMEMBERED = 100_000

NORMAL, UNKNOWN, BPE = 1, 2, 2


def byte_characters() -> list[str]:
    """One printable character per byte value, none of which sentencepiece treats specially."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in set(printable))
    return [chr(b) if b in set(printable) else chr(0x100 + i) for b, i in zip(range(256), _places(others))]


def _places(others: Iterable[int]) -> Iterator[int]:
    """For each byte value, its place among the unprintable ones before it."""
    rest = set(others)
    seen = 0
    for b in range(256):
        yield seen
        seen += b in rest


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _number(field: int, value: int) -> bytes:
    return _varint(field << 3) + _varint(value)


def _block(field: int, value: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(value)) + value


def read_ranks(data: bytes) -> list[bytes]:
    """The tokens of a rank file in rank order; ranks must run from 0 without gaps."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, data.splitlines()) if token)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks must run from 0 without gaps")
    return [token for _, token in ranked]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    characters = byte_characters()
    pieces = [
        _block(1, "".join(characters[b] for b in token).encode()) + _varint(2 << 3 | 5) + struct.pack("<f", -rank) + _number(3, NORMAL)
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_block(1, b"<unk>") + _number(3, UNKNOWN))
    trainer = _number(3, BPE) + _number(4, len(pieces)) + _number(40, len(tokens)) + b"".join(_number(f, -1) for f in (41, 42, 43))
    normalizer = _block(1, b"identity") + b"".join(_number(f, 0) for f in (3, 4, 5))
    return b"".join(_block(1, p) for p in pieces) + _block(2, trainer) + _block(3, normalizer)


class Codec:
    """Encodes texts to token ids, as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, rank_file: bytes):
        from sentencepiece import SentencePieceProcessor

        self.tokens = read_ranks(rank_file)
        self.processor = SentencePieceProcessor(model_proto=sentencepiece_model(self.tokens))
        self.split = regex.compile(PATTERN).findall
        self.characters = dict(enumerate(byte_characters()))
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        mapped = [piece.encode().decode("latin-1").translate(self.characters) for piece in new]
        for piece, ids in zip(new, self.processor.encode(mapped, num_threads=1) if new else ()):
            self.known[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def encode(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column `ids`: the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text has no ids. Special-token strings are ordinary text.
    Other columns stay as they are, but for one already named `ids`, which is replaced.
    """
    data = _read(rank_file)
    schema = docs.drop(ids).withColumn(ids, F.lit(b"").cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            packed = codec.encode([t or "" for t in part.column(text).to_pylist()])
            yield _with(part, ids, pa.array(packed, pa.binary()))

    return docs.drop(ids).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace column `ids` by `decoded`: the bytes that the ids stand for. Null ids give no bytes."""
    data = _read(rank_file)
    schema = encoded.drop(ids, decoded).withColumn(decoded, F.lit(b"").cast("binary")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [codec.decode(i or b"") for i in part.column(ids).to_pylist()]
                yield _with(part.drop_columns([ids]), decoded, pa.array(texts, pa.binary()))

    return encoded.drop(decoded).mapInArrow(run, schema)


def round_trip(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace the texts by `ids`, as `encode` gives them, and `decoded`, the bytes that the ids stand for.

    One pass does both, so that a task needs one Python worker, not two.
    """
    data = _read(rank_file)
    kept = docs.drop(ids, decoded)
    schema = kept.drop(text).withColumns({ids: F.lit(b"").cast("binary"), decoded: F.lit(b"").cast("binary")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            packed = codec.encode([t or "" for t in part.column(text).to_pylist()])
            part = _with(part.drop_columns([text]), ids, pa.array(packed, pa.binary()))
            yield _with(part, decoded, pa.array(map(codec.decode, packed), pa.binary()))

    return kept.mapInArrow(run, schema)


def _with(part: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])


def _read(rank_file: str) -> bytes:
    with open(rank_file, "rb") as f:
        return f.read()
