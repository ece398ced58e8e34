"""SentencePiece encoding and decoding, each distinct marked word segmented once.

SentencePiece writes white space as a marker before the word that follows. Where
no piece of a model has a marker behind another character, no merge crosses from
one marked word into the next. A text's ids are then those of its marked words
in order. Each worker keeps a table of the distinct marked words that it meets:
the library segments each of them once, and their ids are joined back by position.

Other models encode whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices

MARKER = "▁"

#: A run of markers and the characters up to the next one.
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")

#: Where a marked word begins inside a text.
WORD_START = re.compile(f"(?<!{MARKER}){MARKER}")

#: Characters of a text that are split into marked words at once.
STRETCH = 1_000_000

#: Marked words whose ids a worker remembers from one run of texts to the next.
REMEMBERED = 500_000

#: Letters, spaces and signs that the library's stock normalizers would change.
PROBE = "Aﬁ  Ａ \tⅣ "


class Pieces:
    """Encodes and decodes texts with a serialised sentencepiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        crossing = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        keeps_text = self.processor.normalize(PROBE) == MARKER + PROBE.replace(" ", MARKER)
        self.by_word = keeps_text and not crossing
        self.lone_marker = [self.processor.piece_to_id(MARKER)]
        self.table: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if not self.by_word:
            return [np.array(ids, np.int32) for ids in self.processor.encode(texts, num_threads=1)]
        parts: list[list[bytes]] = [[] for _ in texts]
        for run in _runs(texts):
            self._segment(set(chain.from_iterable(words for _, words in run)))
            for number, words in run:
                parts[number].append(b"".join(map(self.table.__getitem__, words)))
        return [np.frombuffer(b"".join(part), np.int32) for part in parts]

    def _segment(self, words: set[str]) -> None:
        """Add the ids of marked words to the table."""
        if len(self.table) > REMEMBERED:
            self.table.clear()
        new = list(words - self.table.keys())
        # the library puts a marker before each text itself, but not before an empty one
        for word, ids in zip(new, self.processor.encode([word[1:] for word in new], num_threads=1) if new else ()):
            self.table[word] = np.array(ids or self.lone_marker, np.int32).tobytes()

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.processor.decode(ids, num_threads=1) if ids else []


def _runs(texts: list[str]) -> Iterator[list[tuple[int, list[str]]]]:
    """Numbers of texts with their marked words, about `STRETCH` characters at once."""
    run, size = [], 0
    for number, text in enumerate(texts):
        marked = MARKER + text.replace(" ", MARKER) if text else ""
        start = 0
        while start < len(marked):
            cut = WORD_START.search(marked, start + STRETCH)
            end = cut.start() if cut else len(marked)
            run.append((number, MARKED_WORD.findall(marked, start, end)))
            size, start = size + end - start, end
            if size >= STRETCH:
                yield run
                run, size = [], 0
    if run:
        yield run


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids", end: bool = False) -> DataFrame:
    """Add column `ids`: the token ids of each whole text, as the sentencepiece library gives them.

    With `end`, the model's end id follows the ids of each text. A null text
    counts as empty; an empty text has no ids of its own. Other columns stay as
    they are, but for one already named `ids`, which is replaced.
    """
    model = _read(model_file)
    schema = docs.drop(ids).withColumn(ids, F.array(F.lit(0))).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            last = np.array([pieces.processor.eos_id()] if end else [], np.int32)
            found = pieces.encode([t or "" for t in part.column(text).to_pylist()])
            offsets = np.cumsum([0, *(len(i) + len(last) for i in found)])
            values = np.concatenate([a for i in found for a in (i, last)])
            yield _with(part, ids, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32())))

    return docs.drop(ids).mapInArrow(run, schema)


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Replace column `ids` by `decoded`: the text that the library decodes them to. Null ids give an empty text."""
    model = _read(model_file)
    schema = encoded.drop(ids, decoded).withColumn(decoded, F.lit("")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                values = part.column(ids).flatten().to_numpy()
                ends = np.cumsum(part.column(ids).value_lengths().fill_null(0).to_numpy())
                texts = pieces.decode([i.tolist() for i in np.split(values, ends[:-1])])
                yield _with(part.drop_columns([ids]), decoded, pa.array(texts, pa.string()))

    return encoded.drop(decoded).mapInArrow(run, schema)


def _with(part: pa.RecordBatch, name: str, column: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*part.columns, column], names=[*part.schema.names, name])


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()
