"""Document fingerprints by consistent weighted sampling.

A text's terms are its overlapping 5-byte strings, weighted by how often they
occur. Each of the fingerprint's samples draws a term with gamma-distributed
numbers that depend on the term and the sample alone. Two texts draw the same term
and level with a probability equal to their generalised Jaccard similarity: the
sum of the smaller weights over that of the larger.

The numbers come from a table. A term reads one of its rows from one of its
columns on, so that the table serves many more terms than it has rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Samples in a fingerprint; each takes four hexadecimal digits.
SAMPLES = 64

#: Weights whose values are worked out once for all terms, without a gap from 1.
COMMON = (1, 2, 3)

#: Runs of neighbouring documents for each task; many short ones spread evenly.
RUNS = 16

#: Bytes of a term, and rows of random numbers; times the samples, as many terms have numbers of their own.
TERM, ROWS = 5, 1 << 15


def _from_any_column(table: np.ndarray) -> np.ndarray:
    """A view whose row `2 * width * i + j` is row i of the table, read in a circle from column j."""
    twice = np.ascontiguousarray(np.hstack([table, table]))
    size, width = twice.itemsize, table.shape[1]
    return np.lib.stride_tricks.as_strided(twice, (twice.size - width + 1, width), (size, size), writeable=False)


class Sampler:
    """Draws the samples of a text."""

    def __init__(self, samples: int = SAMPLES, seed: int = 1):
        draw = np.random.Generator(np.random.PCG64(seed))
        shape = (ROWS, samples)
        self.samples = samples
        r, log_c = draw.gamma(2, 1, shape).astype(np.float32), np.log(draw.gamma(2, 1, shape)).astype(np.float32)
        self.r, self.log_c, self.beta = map(_from_any_column, (r, log_c, draw.random(shape, np.float32)))
        #: What terms of the most common weights take, for every term; the smallest value is drawn.
        rows = np.arange(ROWS) * 2 * samples
        self.common = {weight: _from_any_column(self._values(rows, np.float32(np.log(weight)))) for weight in COMMON}

    def _level(self, at, log_weight):
        return np.floor(log_weight / self.r[at] + self.beta[at])

    def _values(self, terms, log_weight) -> np.ndarray:
        return self.log_c[terms] - self.r[terms] * (self._level(terms, log_weight) - self.beta[terms] + 1)

    def draw(self, text: str) -> np.ndarray | None:
        """One 16-bit number per sample, or None for an empty text."""
        data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
        if not len(data):
            return None
        width = min(TERM, len(data))
        mixed = np.zeros(len(data) - width + 1, np.uint64)
        for i in range(width):
            mixed = (mixed << np.uint64(8)) | data[i : i + len(mixed)]
        names, weights = np.unique((mixed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32), return_counts=True)
        terms = (names % ROWS).astype(np.intp) * (2 * self.samples) + (names // ROWS) % self.samples
        logs = np.log(weights).astype(np.float32)
        columns = np.arange(self.samples)
        least = np.full(self.samples, np.inf, np.float32)
        drawn = np.zeros(self.samples, np.intp)
        for weight in (*COMMON, None):
            own = np.flatnonzero(weights == weight if weight else weights > COMMON[-1])
            if len(own):
                values = self.common[weight][terms[own]] if weight else self._values(terms[own], logs[own, None])
                at = values.argmin(axis=0)
                smaller = values[at, columns] < least
                least = np.where(smaller, values[at, columns], least)
                drawn = np.where(smaller, own[at], drawn)
        level = self._level((terms[drawn], columns), logs[drawn]).astype(np.int64).astype(np.uint64)
        drawn = names[drawn].astype(np.uint64) << np.uint64(32) | level
        return ((drawn + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray | None, b: np.ndarray | None) -> float:
    """The share of equal samples; two empty texts are alike, an empty and another text are not."""
    if a is None or b is None:
        return float(a is b)
    return float((a == b).mean())


def _text(samples: np.ndarray | None) -> str:
    return "" if samples is None else samples.tobytes().hex()


@lru_cache(maxsize=1)
def _sampler() -> Sampler:
    return Sampler()


def edited(text: str, following: str) -> str:
    """A text with its last quarter replaced by as many first characters of another."""
    n = len(text) // 4
    return text[: len(text) - n] + following[:n]


def _in_order(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Rows in runs by ascending id; each run ends with a copy of the row that follows it.

    Runs are ranges of ids with about equally many rows. The last run is followed
    by the first document, and a null id precedes all others.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = RUNS * tasks
    bounds = rows.select("doc_id").dropna().approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.2 / runs)
    bounds = sorted({int(b) for b in bounds})
    run = F.coalesce(F.size(F.filter(F.lit(bounds), lambda b: b <= F.col("doc_id"))), F.lit(0)) if bounds else F.lit(0)
    rows = rows.withColumn("run", run).withColumn("copy", F.lit(False))
    place = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    firsts = rows.groupBy("run").agg(F.min(place).alias("first"))
    order = [r["run"] for r in firsts.select("run").orderBy("run").collect()]  # one number per run
    before = dict(zip(order, order[-1:] + order[:-1]))
    if not before:
        return rows
    heads = rows.groupBy("run").agg(F.min_by("text", place).alias("text"), F.min(place)["doc_id"].alias("doc_id"))
    previous = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("run"))
    copies = heads.select("doc_id", "text", previous.alias("run"), F.lit(True).alias("copy"))
    return (
        rows.unionByName(copies)
        .repartition(tasks, "run")
        .sortWithinPartitions("run", "copy", F.asc_nulls_first("doc_id"), F.xxhash64("text"))
    )


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each whole text and an edited form of it, and compare.

    The edited form ends with the beginning of the next document by id. Returns
    `doc_id`, `n_chars`, `edited_text`, `fingerprint`, `edited_fingerprint`, and
    the likeness to the edited form (`near_edited`) and to the next document
    (`near_next`). Null texts count as empty; an empty text has an empty
    fingerprint. Repeated ids follow each other in a fixed order.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    fields = ["doc_id", "n_chars", "edited_text", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [kind, "long", "string", "string", "string", "double", "double"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, last = _sampler(), None
        for batch in batches:
            ids = batch.column("doc_id")
            out: list[tuple] = []
            size = 0
            for i, (body, copy) in enumerate(zip(batch.column("text"), batch.column("copy"))):
                body = body.as_py()
                own = sampler.draw(body)
                if last is not None:
                    key, before, drawn = last
                    changed = edited(before, body)
                    other = sampler.draw(changed)
                    out.append((key, len(before), changed, _text(drawn), _text(other), likeness(drawn, other), likeness(drawn, own)))
                    size += len(changed)
                last = None if copy.as_py() else (ids[i].as_py(), body, own)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(fields, row)) for row in out], schema)
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(fields, row)) for row in out], schema)

    from pyspark.sql.pandas.types import to_arrow_type

    arrow = [to_arrow_type(docs.schema[doc_id].dataType), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
    schema = pa.schema(list(zip(fields, arrow)))
    return _in_order(docs, doc_id, text).mapInArrow(run, ", ".join(f"{f} {t}" for f, t in zip(fields, types)))
