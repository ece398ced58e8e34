"""Whitening of embeddings: projections on the leading components, each with variance 1.

Entries are rounded down to whole steps, so that sums over any number of rows are
exact. The distinct vectors are centred and reduced block by block to one
triangular factor (QR), whose singular values and vectors give the components
without ever forming a covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.singular import leading_directions
from trialscope.llm.stored import stored

#: Tasks that combine the factors of all blocks, before one combines theirs.
COMBINING = 64

#: Deviations from here on may not fit a long.
LARGEST = 9.2e18


@dataclass(frozen=True)
class Whitening:
    """What the distinct vectors say: their number, sums per dimension and components (columns of `directions`)."""

    steps: int
    n: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean."""
        return vectors - np.array([s / self.n for s in self.sums])

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distances from the mean, times n squared: exact, or None where a long could not hold them."""
        near = np.square(self.centred(vectors) * self.n).sum(1) < LARGEST
        if max(map(abs, self.sums), default=0) >= LARGEST or np.abs(vectors).max(initial=0) * float(self.n) >= LARGEST:
            exact = vectors.astype(object) * self.n - np.array(self.sums, object)
        else:
            exact = np.where(near[:, None], vectors * self.n - np.array(self.sums, np.int64), 0)
        return [int(d) if fits else None for d, fits in zip(np.square(exact).sum(1), near)]


def _in_steps(embeddings: DataFrame, vector: str, steps: int) -> DataFrame:
    """Rows with a usable vector, its entries in whole steps."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    usable = embeddings.where(F.col(vector).isNotNull() & (F.size(vector) > 0)).where(F.forall(vector, finite))
    return usable.withColumn(vector, F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def _matrix(batch: pa.RecordBatch, column: str | int = 0) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def fit(embeddings: DataFrame, vector: str = "embedding", steps: int = 256, components: int = 4) -> Whitening | None:
    """Learn means and leading components from the distinct vectors, or None if there is no usable vector.

    Vectors that are null, empty or hold a null, an infinity or NaN are left
    out, and so are those of another length than most have. There are fewer
    `components` if the vectors vary in fewer directions.
    """
    spark = embeddings.sparkSession
    distinct = stored(_in_steps(embeddings, vector, steps).select(F.col(vector).alias("steps")).distinct(), "whitening")
    common = distinct.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    distinct = distinct.where(F.size("steps") == size)
    entry = F.col("col")
    halves = F.sum(F.shiftright(entry, 32)), F.sum(entry.bitwiseAND(F.lit((1 << 32) - 1)))  # neither can overflow
    sums = distinct.select(F.posexplode("steps")).groupBy("pos").agg(*halves).orderBy("pos").collect()
    sums = tuple((high << 32) + low for _, high, low in sums)
    centred = Whitening(steps, n, sums, np.empty((size, 0)), np.empty(0), 0.0, 0.0)

    def factor(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((size, size))
        for block in blocks:
            r = np.linalg.qr(np.vstack([r, block]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], names=["factor"])

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factor(centred.centred(_matrix(b)) for b in batches if b.num_rows)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return factor(np.frombuffer(f).reshape(size, size) for b in batches for f in b.column(0).to_pylist())

    factors = distinct.mapInArrow(reduce_rows, "factor binary")
    for tasks in (COMBINING, 1):
        factors = factors.repartition(tasks).mapInArrow(combine, "factor binary")
    r = np.frombuffer(factors.first()[0]).reshape(size, size)
    squares, directions = leading_directions(r, components)
    model = Whitening(steps, n, sums, directions, squares / n, float(np.square(r).sum() / n), 0.0)
    return Whitening(**{**model.__dict__, "identity_error": _identity_error(distinct, model)})


def _identity_error(distinct: DataFrame, model: Whitening) -> float:
    """The largest entry, in absolute value, of the whitened vectors' covariance minus the identity."""
    k = len(model.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            z = model.whitened(_matrix(batch))
            total += z.T @ z
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["place", "product"])

    found = distinct.mapInArrow(products, "place long, product double").groupBy("place").agg(F.sum("product"))
    covariance = {place: product / model.n for place, product in found.collect()}
    return max((abs(c - (place % (k + 1) == 0)) for place, c in covariance.items()), default=0.0)


def whiten(embeddings: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """Replace the vectors by `whitened`, their values on the model's components, and add `deviation`.

    `deviation` is the squared distance from the mean, in steps and times the
    square of the number of distinct vectors: a whole number, null where a long
    can't hold it. Rows without a usable vector of the model's length are left
    out. Other columns stay, but for those named `whitened` or `deviation`.
    """
    others = [c for c in embeddings.columns if c not in (vector, "whitened", "deviation")]
    rows = _in_steps(embeddings, vector, model.steps if model else 1).select(*others, vector)
    rows = rows.where(F.size(vector) == len(model.sums)) if model else rows.limit(0)
    schema = rows.drop(vector).withColumns({"whitened": F.array(F.lit(0.0)), "deviation": F.lit(None).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch, vector)
            whitened = pa.array(list(model.whitened(vectors)), pa.list_(pa.float64()))
            columns = [*batch.drop_columns([vector]).columns, whitened, pa.array(model.deviations(vectors), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*others, "whitened", "deviation"])

    return rows.mapInArrow(run, schema)
