"""Removal of long byte strings that occur more than once in a corpus.

1. Every stretch of `LENGTH` bytes has an anchor, the shorter string in it with
   the smallest hash. Equal stretches have equal anchors, so that only stretches
   with a repeated anchor can repeat. Neighbouring stretches share an anchor and
   form a run.
2. Runs are counted by anchor and content. A run that occurs again as it is
   repeats throughout; one whose anchor is unique does not repeat.
3. What is left are runs with the same anchor in different surroundings. Their
   strings are dealt to tasks by anchor. A task merges the Burrows-Wheeler
   transforms of its shards; suffixes that share `LENGTH` bytes with a neighbour
   are the repeated stretches.
4. An anchor with very many surroundings is split over several tasks. What each
   of them finds once is then compared by its hash over all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.llm.arrow_text import slices, text_bytes
from trialscope.llm.bwt import Hashes, merge, name_words, transform
from trialscope.llm.stored import stored

#: Bytes of a repeated string.
LENGTH = 200

#: Surroundings of one anchor that go to one task, and bytes that a task compares at once.
SURROUNDINGS, BLOCK = 2_000, 500_000

#: Bytes in a shard, whose transform is made before it is merged.
SHARD = 125_000

#: Bytes whose runs are sought at once. A run may be cut anywhere: its parts are then compared as strings.
STRETCH = 1_500_000

#: Bits of a place within a slice of texts.
PLACE_BITS = 28


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring keys."""
    reach = 1
    while reach * 2 <= width:
        keys = np.minimum(keys[:-reach], keys[reach:])
        reach *= 2
    return np.minimum(keys[: len(keys) - (width - reach)], keys[width - reach :]) if width > reach else keys


def runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of stretches with a common anchor, in texts from one offset to the next.

    Returns the text's number, the places in it of the first stretch and after the
    last, and hashes of the anchor and of all bytes that the run covers.
    """
    width = max(length // 3, 1)
    starts = np.arange(len(data) - length + 1)
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    hashes = Hashes(data)
    places = np.arange(len(data) - width + 1)
    keys = (hashes.of(places, places + width) >> np.uint64(PLACE_BITS)) << np.uint64(PLACE_BITS) | places.astype(np.uint64)
    anchors = (_least(keys, length - width + 1) & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[starts]
    inside = starts + length <= offsets[owner + 1]
    starts, anchors, owner = starts[inside], anchors[inside], owner[inside]
    if not len(starts):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    heads = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
    lasts = np.append(heads[1:], len(starts)) - 1
    anchors, first, end, owner = anchors[heads], starts[heads], starts[lasts] + 1, owner[heads]
    anchor = hashes.of(anchors, anchors + width).view(np.int64)
    content = hashes.of(first, end - 1 + length).view(np.int64)
    return owner, first - offsets[owner], end - offsets[owner], anchor, content


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    """The runs of every text, with its `doc`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            data, offsets = text_bytes(part.column("text"))
            for at in range(0, len(data), STRETCH):
                window = data[at : at + STRETCH + length - 1]
                owner, first, end, *found = runs(window, np.clip(offsets - at, 0, len(window)), length)
                before = np.maximum(at - offsets[owner], 0)
                columns = [part.column("doc").take(pa.array(owner)), *map(pa.array, (first + before, end + before, *found))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "start", "end", "anchor", "content"])

    return texts.mapInArrow(run, f"doc {DOC}, start long, end long, anchor long, content long")


#: A text is named by its id and its hash, so that repeated ids don't mix.
DOC = "struct<id:string,hash:bigint>"


def _doc(doc_id: str, text: str) -> Column:
    return F.struct(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.xxhash64(text).alias("hash"))


def _strings(texts: DataFrame, unclear: DataFrame, length: int) -> DataFrame:
    """The bytes of runs whose anchor has several surroundings."""
    wanted = unclear.groupBy("doc").agg(F.collect_list(F.struct("start", "end", "anchor", "part", "parts", "content", "copies")).alias("runs"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b)):
            data, offsets = text_bytes(part.column("text"))
            found = part.column("runs")
            owner = np.repeat(np.arange(len(found)), np.diff(found.offsets.to_numpy()))
            rows = pa.RecordBatch.from_struct_array(found.flatten())
            firsts, ends = (rows.column(c).to_numpy() + offsets[owner] for c in ("start", "end"))
            raw = data.tobytes()
            bodies = pa.array([raw[a : b - 1 + length] for a, b in zip(firsts.tolist(), ends.tolist())], pa.binary())
            names = ["anchor", "part", "parts", "content", "copies"]
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), bodies], names=[*names, "body"])

    joined = texts.join(wanted, "doc").select("text", "runs")
    return joined.mapInArrow(run, "anchor long, part int, parts int, content long, copies long, body binary")


def compare(strings: pa.Table, length: int) -> pa.RecordBatch:
    """The stretches of strings that repeat among them.

    Those from `start` to before `end` in the string with `content` do. Strings whose anchor is split over tasks also give what does not repeat here,
    with a `hash` by which tasks can compare it; a stretch that repeats is then
    listed once more without `content`.
    """
    bodies = strings.column("body").to_pylist()
    data = np.frombuffer(b"\0".join([*bodies, b""]), np.uint8)
    sizes = np.array([len(b) for b in bodies])
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    depth = max(d for d in range(1, 9) if length % d == 0)
    text = name_words(data, starts, ends, length // depth)
    heads = np.append(np.flatnonzero(np.append(True, np.diff(starts // SHARD) > 0)), len(starts))
    cuts = np.append(starts, len(data))[heads]
    shards = [transform(text, a, b, depth) for a, b in zip(cuts, cuts[1:])]
    tails = [int((text.names[a:b] == 0).sum()) for a, b in zip(cuts, cuts[1:])]
    suffixes, shared = merge(shards, tails, depth)

    place_owner = np.repeat(np.arange(len(bodies)), sizes + 1)
    whole = suffixes + length <= ends[place_owner[suffixes]]
    group, suffixes = np.cumsum(shared < depth)[whole], suffixes[whole]
    times = np.bincount(group, strings.column("copies").to_numpy()[place_owner[suffixes]])[group]
    repeated = np.zeros(len(data) + 1, bool)
    repeated[suffixes[times > 1]] = True
    first = np.flatnonzero(repeated[:-1] & ~np.append(False, repeated[:-2]))
    after = np.flatnonzero(repeated[:-1] & ~repeated[1:]) + 1

    split = strings.column("parts").to_numpy()[place_owner[suffixes]] > 1
    single = suffixes[split & (times == 1)]
    known = suffixes[split & (times > 1) & np.append(True, group[1:] != group[:-1])[: len(group)]]
    starts_found = np.concatenate([first, single, known])
    ends_found = np.concatenate([after, single + 1, known + 1])
    owner, number = place_owner[starts_found], np.arange(len(starts_found))
    hashes = Hashes(data).of(starts_found, np.minimum(starts_found + length, len(data))).view(np.int64)
    columns = [
        pa.array(strings.column("anchor").to_numpy()[owner]),
        pa.array(strings.column("content").to_numpy()[owner], mask=number >= len(first) + len(single)),
        pa.array(starts_found - starts[owner]),
        pa.array(ends_found - starts[owner]),
        pa.array(hashes, mask=number < len(first)),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["anchor", "content", "start", "end", "hash"])


def _compare_all(strings: DataFrame, length: int) -> DataFrame:
    """`compare` over all strings, those of an anchor's part together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            keys = batch.column("anchor").to_numpy(), batch.column("part").to_numpy()
            lengths = np.diff(text_bytes(batch.column("body").cast(pa.large_binary()).view(pa.large_string()))[1])
            last = waiting[-1].slice(waiting[-1].num_rows - 1) if waiting else None
            new = np.append(
                last is None or any(last.column(c)[0].as_py() != k[0] for c, k in zip(("anchor", "part"), keys)),
                (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1]),
            )
            start = 0
            for head in np.flatnonzero(new):
                if size + lengths[start:head].sum() >= BLOCK:
                    yield compare(pa.Table.from_batches([*waiting, batch.slice(start, head - start)]), length)
                    waiting, size, start = [], 0, head
            waiting.append(batch.slice(start))
            size += lengths[start:].sum()
        if waiting:
            yield compare(pa.Table.from_batches(waiting), length)

    dealt = strings.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return dealt.mapInArrow(run, "anchor long, content long, start long, end long, hash long")


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, surroundings: int = SURROUNDINGS) -> DataFrame:
    """For each text with repeated strings its `doc` and `spans`: the start and end of bytes they cover."""
    texts = docs.select(_doc(doc_id, text).alias("doc"), F.col(text).alias("text"))
    found = stored(_find_runs(texts, length), "repeats")
    counted = found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "end")).alias("first"))
    anchors = counted.groupBy("anchor").agg(F.sum("copies").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    counted = stored(counted.join(anchors, "anchor").drop("all"), "repeats")

    parts = (1 + F.floor(F.col("kinds") / surroundings)).cast("int")
    unclear = counted.where("kinds > 1").withColumn("parts", parts)
    unclear = unclear.withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int")).select("*", "first.*")
    compared = stored(_compare_all(_strings(texts, unclear, length), length), "repeats")
    again = compared.where("hash is not null").groupBy("anchor", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    across = compared.where("hash is not null and content is not null").join(again, ["anchor", "hash"])
    ranges = compared.where("hash is null").unionByName(across).withColumn("range", F.struct("start", "end"))
    partial = ranges.groupBy("anchor", "content").agg(F.collect_list("range").alias("ranges"))  # at most `length`

    same = counted.where("copies > 1").select("anchor", "content", F.lit(None).cast(partial.schema["ranges"].dataType).alias("ranges"))
    once = partial.join(counted.where("copies = 1").select("anchor", "content"), ["anchor", "content"])
    every = found.join(same.unionByName(once), ["anchor", "content"])
    covered = lambda start, end: F.struct(start.alias("from"), (end - 1 + length).alias("to"))
    whole = F.array(covered(F.col("start"), F.col("end")))
    pieces = F.transform("ranges", lambda r: covered(F.col("start") + r["start"], F.col("start") + r["end"]))
    spans = every.select("doc", F.when(F.col("ranges").isNull(), whole).otherwise(pieces).alias("spans"))
    return spans.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _kept(spans: DataFrame) -> DataFrame:
    """For each `doc` the stretches `keep` between its spans, and how much the spans cover: `n_removed` and `n_spans`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [between(s.values) for s in batch.column("spans")]
            keep = pa.array([k for k, _, _ in found], pa.list_(pa.struct({"at": pa.int32(), "size": pa.int32()})))
            counts = [pa.array(c, pa.int64()) for c in zip(*(f[1:] for f in found))] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc"), keep, *counts], names=["doc", "keep", "n_removed", "n_spans"])

    return spans.mapInArrow(run, f"doc {DOC}, keep array<struct<at:int,size:int>>, n_removed long, n_spans long")


def between(spans: pa.StructArray) -> tuple[list[dict[str, int]], int, int]:
    """The stretches before, between and after spans that may overlap, the bytes covered, and the runs of these."""
    firsts, ends = (spans.field(c).to_numpy() for c in ("from", "to"))
    order = np.argsort(firsts, kind="stable")
    firsts, ends = firsts[order], np.maximum.accumulate(ends[order])
    heads = np.append(True, firsts[1:] > ends[:-1])
    firsts, ends = firsts[heads], ends[np.append(heads[1:], True)]
    starts = np.append(0, ends)
    sizes = np.append(firsts, np.iinfo(np.int32).max) - starts
    keep = [{"at": a, "size": n} for a, n in zip(starts.tolist(), sizes.tolist()) if n]
    return keep, int((ends - firsts).sum()), len(firsts)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, **settings) -> DataFrame:
    """Add to each document `kept`, its bytes without those that a repeated string covers.

    A string of `length` bytes is repeated if it starts anywhere else, in the same
    document or another, overlaps included; all its copies go. Also adds `n_bytes`,
    `n_removed` and `n_spans`, the number of removed runs of bytes. Null texts
    count as empty. Columns of these names are replaced, all others stay.
    """
    own = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    found = _kept(repeated_spans(docs, doc_id, text, length, **settings))
    found = found.select(F.struct("doc", "keep", "n_removed", "n_spans").alias("found"))
    rows = own.select(F.struct(*own.columns).alias("own"), _doc(doc_id, text).alias("doc"))  # no column's name can clash
    joined = rows.join(found, F.col("doc") == F.col("found.doc"), "left")
    data = F.coalesce(F.col("own")[text], F.lit("")).cast("binary")
    pieces = F.transform("found.keep", lambda k: F.substring(data, k["at"] + 1, k["size"]))
    kept = F.aggregate(pieces, F.lit(b""), lambda whole, piece: F.concat(whole, piece))
    count = lambda c: F.coalesce(F.col("found")[c], F.lit(0).cast("long")).alias(c)
    return joined.select(
        "own.*",
        F.octet_length(data).cast("long").alias("n_bytes"),
        count("n_removed"),
        count("n_spans"),
        F.when(F.col("found").isNull(), data).otherwise(kept).alias("kept"),
    )
