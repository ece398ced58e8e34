"""The trie of all conversation prefixes, from grouped sets of turn ids.

Conversations that begin with the same turns share a path in the trie, so a
model can keep what it computed for the common part. Each conversation is laid
out in blocks of `BLOCK` columns, one turn id per column, and one ROLLUP over
these columns aggregates the prefixes of every length at once. A long
conversation continues in further blocks, each keyed by the node that the block
before it ended in.

A node belongs to the smallest conversation below it. A conversation then owns
the nodes of one stretch of its path, down to its end, so that sums over whole
subtrees are sums over conversations: a second ROLLUP gives them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.llm.stored import stored

#: Turns that one row holds side by side.
BLOCK = 6

#: Runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Conversation ids are joined to text by ranges of this many before they are hashed.
RANGE = 10_000

#: A parent with more than this share of all children is looked up in a broadcast table, which so has few rows.
BUSY = 1 / 1000

SLOTS = range(1, BLOCK + 1)


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """`conv_id`, `place` from 1, `role` and `text`, by turn with null first; ties by role and text."""
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return conversations.select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _paths(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: the turn ids in `a1`, `b1` and so on, and the node before the block.

    An id is two hashes of a turn and its place. A prefix is named by the
    exclusive or of its turns' ids, so a block needs no other to be named first.
    """
    said = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.col("place").cast("long")
    slot = F.coalesce((place - 1) % BLOCK + 1, F.lit(0))
    rows = turns.select(
        "conv_id",
        F.coalesce(F.floor((place - 1) / BLOCK), F.lit(0)).alias("block"),
        slot.alias("slot"),
        F.xxhash64(place, *said).alias("a"),
        F.xxhash64(F.lit("turn"), said[1], place, said[0]).alias("b"),
        F.regexp_count(said[1], F.lit(WORD)).alias("w"),
        F.coalesce(place, F.lit(0)).alias("place"),
    )
    at = lambda c, i: F.max(F.when(F.col("slot") == i, F.col(c))).alias(f"{c}{i}")
    both = [F.bit_xor(F.when(F.col("slot") > 0, F.col(c))).alias(c) for c in "ab"]
    blocks = rows.groupBy("conv_id", "block").agg(*[at(c, i) for i in SLOTS for c in "abw"], *both, F.max("place").alias("length"))
    whole = Window.partitionBy("conv_id").orderBy("block")
    before = whole.rowsBetween(Window.unboundedPreceding, -1)
    prior = {f"prior_{c}": F.coalesce(F.bit_xor(c).over(before), F.lit(0)) for c in "ab"}
    length = F.max("length").over(Window.partitionBy("conv_id"))
    return blocks.withColumns(prior | {"length": length}).drop("a", "b")


def _rollup(paths: DataFrame, aggregates: str) -> DataFrame:
    """Aggregates of all prefixes; `depth` is the number of turns of each."""
    places = ", ".join(f"(a{i}, b{i})" for i in SLOTS)
    level = " + ".join(f"(1 - grouping(a{i}))" for i in SLOTS)
    last = "coalesce(" + ", ".join(f"a{i}" for i in reversed(SLOTS)) + ")"
    columns = ", ".join(f"a{i}, b{i}" for i in SLOTS)
    grouped = paths.sparkSession.sql(
        f"""select block, prior_a, prior_b, {columns}, {level} as level, {aggregates}
            from {{paths}}
            group by block, prior_a, prior_b, rollup({places})
            having (level = 0 and block = 0) or {" or ".join(f"(level = {i} and a{i} is not null)" for i in SLOTS)}""",
        paths=paths,
    )
    return grouped.withColumn("depth", F.col("block") * BLOCK + F.col("level"))


def _xor(columns: list[Column]) -> Column:
    return reduce(lambda x, y: x.bitwiseXOR(y), [F.coalesce(c, F.lit(0)) for c in columns])


def _nodes(paths: DataFrame) -> DataFrame:
    """Every node with its owner, its members, what sharing its last turn saves, its name and its parent's."""
    words = ", ".join(f"max(w{i}) as w{i}" for i in SLOTS)
    found = _rollup(paths, f"min(conv_id) as conv_id, count(*) as n_convs, max(length) as longest, {words}")
    last = lambda c: F.coalesce(*[F.when(F.col("level") == i, F.col(f"{c}{i}")) for i in SLOTS], F.lit(0))
    name = {c: _xor([F.col(f"prior_{c}"), *[F.col(f"{c}{i}") for i in SLOTS]]) for c in "ab"}
    return found.select(
        "conv_id",
        "depth",
        "n_convs",
        ((F.col("n_convs") - 1) * last("w")).alias("saved"),
        (F.col("longest") == F.col("depth")).cast("int").alias("leaf"),
        *[name[c].alias(c) for c in "ab"],
        *[name[c].bitwiseXOR(last(c)).alias(f"parent_{c}") for c in "ab"],
    )


def _digests(pieces: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose pieces follow each other."""
    node, digest, names = None, None, ["a", "b", "ends_sha256"]
    for batch in pieces:
        done = []
        for *found, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if found == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = found, hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=names)


def _ends(paths: DataFrame) -> DataFrame:
    """Per node where conversations end, a digest of their ids in ascending order."""
    final = paths.where((F.col("block") + 1) * BLOCK >= F.col("length"))
    name = [_xor([F.col(f"prior_{c}"), *[F.col(f"{c}{i}") for i in SLOTS]]).alias(c) for c in "ab"]
    within = F.floor(F.col("conv_id") / RANGE).alias("range")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    pieces = final.select("conv_id", *name).groupBy("a", "b", within).agg(ids)
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "range").mapInArrow(_digests, "a long, b long, ends_sha256 string")


def _parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """`conv_id`, `depth` and `parent_conv_id` of the topmost node that each conversation owns.

    Parents that very many conversations branch off from are joined by broadcast; there are
    less than 1 / `BUSY` of them.
    """
    up = ["parent_a", "parent_b"]
    tops = nodes.where("depth > 0").groupBy("conv_id").agg(F.min_by(F.struct("depth", *up), "depth").alias("top")).select("conv_id", "top.*")
    named = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    total = children.agg(F.sum("n_children")).first()[0] or 0
    busy = F.broadcast(children.where(F.col("n_children") > total * BUSY).select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b")))
    many = tops.join(F.broadcast(named.join(busy, up)), up)
    few = tops.join(busy, up, "left_anti").join(named, up)
    return many.unionByName(few).select("conv_id", "depth", "parent_conv_id")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without a turn down.

    `turns` has `conv_id`, `place` (1, 2 and so on without gaps), `role` and
    `text`; null roles and texts count as empty. A conversation without turns
    has one row with a null `place`. An empty table has no nodes. Result:

    * `conv_id`: the smallest conversation that begins so; with `depth`, the number of turns, it names the node
    * `parent_conv_id`: that of the prefix one turn shorter, null at the root
    * `n_convs`, `n_children`: conversations that begin so, and nodes one turn longer
    * `n_leaves`, `saved_tokens`: childless nodes from here down, and the words that need no
      second computation there, if each node's last turn is computed once for all its conversations
    * `ends_sha256`: digest of the ids of conversations that end here, ascending and joined by commas
    """
    paths = stored(_paths(turns), "trie")
    nodes = stored(_nodes(paths), "trie")
    children = stored(
        nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children")), "trie"
    )
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    owners = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max("leaf").alias("leaf"))
    below = _rollup(paths.join(owners, "conv_id"), "min(conv_id) as conv_id, sum(saved) as total, sum(leaf) as n_leaves")
    none = hashlib.sha256(b"").hexdigest()
    return (
        nodes.join(children, ["a", "b"], "left")
        .join(_ends(paths), ["a", "b"], "left")
        .withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
        .join(below.select("conv_id", "depth", "total", "n_leaves"), ["conv_id", "depth"])
        .join(_parents(nodes, children), ["conv_id", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            (F.col("total") - F.col("above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
        )
    )
