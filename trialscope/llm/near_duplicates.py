"""Near-duplicate documents by MinHash, banding and exact confirmation.

1. Each document's set of word shingles is reduced to many universal hash
   minima, and these to bands. Documents with equal sets go on as one.
2. Documents that share a band are linked to the smallest of them. The connected
   components of these links are clusters that no true link leaves.
3. Clusters of many documents mostly arise from a common template that makes none
   of them alike. Their minima are compared first, and only what these link stays a
   cluster.
4. Within a cluster, a document is compared with those that aren't yet known to
   be connected: by their minima, then by their full sets. Large clusters are
   cut into parts, and every pair of parts is compared in a task of its own.
5. Connected components of the confirmed links are the groups.

With the default bands, two documents with a similarity of 0.85 fail to share a
band with a probability below one in a billion, at 0.8 about two in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices, text_bytes
from trialscope.llm.components import connected_components
from trialscope.llm.shingles import mix, shingle_hashes
from trialscope.llm.stored import stored

#: Words of a shingle, and the least similarity in percent.
SHINGLE, PERCENT = 5, 80

#: Bands, and minima in each.
BANDS, ROWS = 56, 7

#: How far the share of equal minima may fall below the similarity: five standard deviations.
MARGIN = 0.1

#: Shingles in a part of a cluster.
PART = 4_000_000

#: Documents from which on a cluster is first compared by minima alone, and those in a part of it then.
MANY = 1_000


class Minima:
    """The smallest values of many universal hash functions over a set."""

    def __init__(self, n: int = BANDS * ROWS, seed: int = 11):
        draw = np.random.Generator(np.random.PCG64(seed))
        self.factors = draw.integers(0, 1 << 31, n, np.uint32) * np.uint32(2) + np.uint32(1)
        self.terms = draw.integers(0, 1 << 32, n, np.uint32)

    def of(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row per set; the sets follow each other from the given starts."""
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        out = np.empty((len(starts), len(self.factors)), np.uint32)
        for k, (a, b) in enumerate(zip(self.factors, self.terms)):
            out[:, k] = np.minimum.reduceat(short * a + b, starts)
        return out


def band_keys(minima: np.ndarray, rows: int = ROWS) -> np.ndarray:
    """A key for each band of each set; equal keys mean equal minima in the same band."""
    bands = minima.reshape(len(minima), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i] + np.uint64(1))
    return keys.astype(np.int64)


def _sketch(docs: DataFrame, shingle: int) -> DataFrame:
    """`doc_id`, `n_shingles`, `set_id` (a digest) and `bands` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = Minima()
        for part in (p for b in batches for p in slices(b)):
            hashes, offsets = shingle_hashes(*text_bytes(part.column("text")), shingle)
            sets = [np.unique(hashes[a:b]) for a, b in zip(offsets, offsets[1:])]
            full = np.flatnonzero(np.diff(offsets))
            bands: list[np.ndarray | None] = [None] * len(sets)
            if len(full):
                for i, keys in zip(full, band_keys(minima.of(hashes, offsets[full]))):
                    bands[i] = keys
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bands, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_id", "bands"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, set_id binary, bands array<long>")


def _clusters(sets: DataFrame) -> DataFrame:
    """`node` and `component` of the sets that share a band with another."""
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    return connected_components(banded.join(shared, "band").where("node > first").select("node", "first"))


def _parts(clusters: DataFrame, weight: Column, most: int) -> DataFrame:
    """Deal each cluster's members to tasks: one task, or one for each pair of its parts, which weigh about `most`."""
    total = clusters.groupBy("component").agg((1 + F.floor(F.sum(weight) / most)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = clusters.join(total, "component").withColumn("part", part)
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: (p != F.col("part")) | (F.col("parts") == 1))
    dealt = dealt.withColumn("other", F.explode(others))
    return dealt.select("node", F.struct("component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")).alias("task"))


def _alike(clusters: DataFrame, rows: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Put in place of each cluster of many members the smaller ones that similar minima make."""
    many = clusters.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") >= MANY).select("component")
    if many.isEmpty():
        return clusters
    full = _full_sets(_with_tasks(rows, _parts(clusters.join(many, "component"), F.lit(1), MANY)), shingle)

    def compare(table: pa.Table) -> pa.Table:
        nodes, minima = _nodes_and_minima(table)
        return pa.table({"node": nodes, "root": grouped(nodes, None, minima, percent)})

    links = full.select("node", F.explode("tasks").alias("task"), "minima").groupBy("task").applyInArrow(compare, "node long, root long")
    rest = clusters.join(many, "component", "left_anti").select("node", "component")
    return stored(rest.union(connected_components(links)), "near_duplicates")


def _with_tasks(rows: DataFrame, dealt: DataFrame) -> DataFrame:
    """The texts of dealt nodes, each with its tasks."""
    tasks = dealt.groupBy("node").agg(F.collect_list("task").alias("tasks"))  # one for each part of a cluster
    return rows.join(tasks.withColumnRenamed("node", "doc_id"), "doc_id").withColumnRenamed("doc_id", "node")


def _full_sets(texts: DataFrame, shingle: int) -> DataFrame:
    """Add the sorted shingle hashes and one byte of each minimum to texts with their tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        minima = Minima()
        for part in (p for b in batches for p in slices(b)):
            hashes, offsets = shingle_hashes(*text_bytes(part.column("text")), shingle)
            rows = minima.of(hashes, offsets[:-1]).astype(np.uint8)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            columns = [part.column("node"), part.column("tasks"), pa.array(sets, pa.binary()), pa.array([r.tobytes() for r in rows], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "tasks", "hashes", "minima"])

    schema = texts.select("node", "tasks").schema.add("hashes", "binary").add("minima", "binary")
    return texts.mapInArrow(run, schema)


def _nodes_and_minima(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    minima = np.frombuffer(b"".join(table.column("minima").to_pylist()), np.uint8)
    return table.column("node").to_numpy(), minima.reshape(table.num_rows, -1)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets, as sorted arrays, share enough of their union."""
    small, large = sorted((a, b), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int((large[at] == small).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def grouped(nodes: np.ndarray, sets: list[np.ndarray] | None, minima: np.ndarray, percent: int) -> np.ndarray:
    """For each set the node of the first set of its group.

    A set is compared only with those that no group holds yet. Without the full
    sets, similar minima are enough.
    """
    roots = nodes.copy()
    free = np.arange(len(nodes))
    sizes = np.array([len(s) for s in sets]) if sets else np.ones(len(nodes))
    while len(free):
        root, waiting, free = nodes[free[0]], [free[0]], free[1:]
        while waiting and len(free):
            own = waiting.pop()
            close = (minima[free] == minima[own]).mean(axis=1) >= percent / 100 - MARGIN
            close &= 100 * np.minimum(sizes[free], sizes[own]) >= percent * np.maximum(sizes[free], sizes[own])
            joined = [i for i in np.flatnonzero(close) if not sets or linked(sets[own], sets[free[i]], percent)]
            roots[free[joined]] = root
            waiting.extend(free[joined].tolist())
            free = np.delete(free, joined)
    return roots


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, percent: int = PERCENT
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every document.

    Two documents are linked if their shingle sets share at least `percent` of
    their union; `component_id` is the smallest id reachable over links. The
    document with that id is kept. A text that is null or has no words is linked
    with nothing. Rows with the same id are one document. A document without an
    id is kept and has no component.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(_sketch(rows, shingle), "near_duplicates")
    named = sketches.where("set_id is not null and doc_id is not null")
    sets = named.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"))
    sets = stored(sets, "near_duplicates")
    banded = sketches.select("set_id", "doc_id", "bands").join(sets, "set_id").where("doc_id = node")
    clusters = _alike(_clusters(banded), rows, shingle, percent).join(sets.select("node", "n_shingles"), "node")
    dealt = stored(_parts(clusters, F.col("n_shingles"), PART), "near_duplicates")
    full = _full_sets(_with_tasks(rows, dealt), shingle)

    def confirm(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in table.column("hashes").to_pylist()]
        nodes, minima = _nodes_and_minima(table)
        return pa.table({"node": nodes, "root": grouped(nodes, sets, minima, percent)})

    links = full.select("node", F.explode("tasks").alias("task"), "hashes", "minima").groupBy("task").applyInArrow(confirm, "node long, root long")
    components = connected_components(links)
    known = sketches.select("doc_id", "n_shingles", "set_id").join(sets.select("set_id", "node"), "set_id", "left")
    component = F.coalesce("component", "node", "doc_id")
    found = known.join(components, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns.

    Of rows that repeat both id and text one stays. An id with several texts keeps
    them all if any of them is kept.
    """
    found = near_duplicates(docs, doc_id, text, **settings)
    kept = found.where("kept and doc_id is not null").select(F.col("doc_id").alias("id")).distinct()
    own = F.struct(*docs.columns).alias("own")  # no column's name can clash
    rows = docs.select(own, F.col(doc_id).cast("long").alias("id"), F.xxhash64(text).alias("hash"))
    place = F.row_number().over(Window.partitionBy("id", "hash").orderBy(F.xxhash64("own")))
    first = rows.join(kept, "id").withColumn("place", place).where("place = 1").select("own.*")
    return first.unionByName(docs.where(F.col(doc_id).isNull()))
