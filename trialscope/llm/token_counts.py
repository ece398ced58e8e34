"""Exact token counts, with huge documents encoded in overlapping chunks.

A document longer than a chunk is encoded chunk by chunk, each one beginning
inside the one before. Two neighbours are spliced at a boundary in their common
stretch that is proven stable: it lies at white space, and both encodings hold
the same tokens at the same places on either side of it. Where the common
stretch has no such boundary, it is widened, in the end to the whole rest.

White space always ends a pre-token, so tokens beyond a spliced boundary do not
depend on text before it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices

#: Characters of a chunk, and of the stretch that it first shares with the next one.
CHUNK, OVERLAP = 50_000, 400

#: Tokens that must agree on each side of a boundary.
AGREE = 4

#: Words whose number of tokens a worker remembers.
REMEMBERED = 1_000_000


class Counter:
    """Counts tokens with a tokenizer from its JSON text, without added special tokens."""

    def __init__(self, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.chunk, self.overlap = chunk, overlap
        self.known: dict[str, int] = {}
        self.by_word = self._drops_spaces()

    def _drops_spaces(self) -> bool:
        """Whether spaces only separate words, so that a word counts the same anywhere."""
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        words = ["ab", "b.", "1", "'s", "é", "x"]
        return not ids("  ") and ids(" ".join(words)) == [i for w in words for i in ids(w)] and ids("  ab  b ") == ids("ab b")

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        whole = [text if len(text) <= self.chunk else "" for text in texts]
        counts = self._count_words(whole) if self.by_word else [len(e) for e in self._encode(whole)]
        return [n if len(text) <= self.chunk else self.count_long(text) for text, n in zip(texts, counts)]

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _count_words(self, texts: list[str]) -> list[int]:
        split = [text.split(" ") for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        self.known.update(zip(new, map(len, self._encode(new))))
        return [sum(map(self.known.__getitem__, words)) for words in split]

    def _tokens(self, text: str, start: int, end: int) -> list[tuple[int, int, int]]:
        """Start, end and id of each token of a stretch, by place in the whole text."""
        encoding = self.tokenizer.encode(text[start:end], add_special_tokens=False)
        return [(start + a, start + b, i) for (a, b), i in zip(encoding.offsets, encoding.ids)]

    def count_long(self, text: str) -> int:
        """Count the tokens of a text chunk by chunk."""
        total, start, end = 0, 0, min(self.chunk, len(text))
        left = self._tokens(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(start, end - overlap)
                if begin == start:  # nothing stable in the whole chunk: take it together with the next
                    end = min(end + max(self.chunk, end - start), len(text))
                    left = self._tokens(text, start, end)
                    break
                stop = min(begin + self.chunk + overlap, len(text))
                right = self._tokens(text, begin, stop)
                cut = splice(text, left, right)
                if cut is not None:
                    total += cut[0]
                    left, start, end = right[cut[1] :], right[cut[1]][0], stop
                    break
                overlap *= 2
        return total + len(left)


def splice(text: str, left: list[tuple[int, int, int]], right: list[tuple[int, int, int]]) -> tuple[int, int] | None:
    """Numbers of tokens before a stable common boundary in each encoding, or None if there is none.

    Tokens count as common if id, start and end agree. The boundary has `AGREE`
    common tokens on each side and white space beside it.
    """
    place = {token: i for i, token in enumerate(right)}
    run, found = 0, None
    for i, token in enumerate(left):
        j = place.get(token)
        run = run + 1 if j is not None and (run == 0 or place.get(left[i - 1]) == j - 1) else int(j is not None)
        if run >= 2 * AGREE:
            b = i + 1 - AGREE
            at = left[b][0]
            if text[at : at + 1].isspace() or text[at - 1 : at].isspace():
                found = b, j + 1 - AGREE
                break
    return found


@lru_cache(maxsize=1)
def _counter(tokenizer: str, chunk: int, overlap: int) -> Counter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return Counter(tokenizer, chunk, overlap)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` of each whole text, as the tokenizer file gives them.

    Null and empty texts have 0 of either. Columns of these names are replaced,
    all others stay.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    kept = docs.drop("n_bytes", "n_tokens")
    schema = kept.withColumns({"n_bytes": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer, chunk, overlap)
        for part in chain.from_iterable(slices(b, text) for b in batches):
            texts = [t or "" for t in part.column(text).to_pylist()]
            sizes = pa.array([len(t.encode()) for t in texts], pa.int64())
            counts = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns, sizes, counts], names=[*part.schema.names, "n_bytes", "n_tokens"])

    return kept.mapInArrow(run, schema)
