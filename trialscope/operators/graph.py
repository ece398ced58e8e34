"""Iterative graph operators: connected components and pointer walks.

Each round is a join and a grouped aggregate over the whole graph; the
driver only checks whether anything changed. Every round's state is
checkpointed to the shared checkpoint folder, so the lineage stays one round
long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.sources.storage import ensure_checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest seed label of its component.

    ``nodes`` has ``id`` and ``seed`` (a node with a NULL seed, such as a
    helper node standing for a shared attribute, never names a component);
    ``edges`` has ``src`` and ``dst``. Returns ``id`` and ``component``.
    Linking members to a shared helper node, instead of to each other, keeps
    a large group at one edge per member rather than all pairs.

    Every node points to a smaller node of its component. In each round a node
    and the one it points to learn the smallest node that a neighbour points to,
    and pointers are followed one step further, so that long chains take few rounds.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.filter(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    ids = nodes.select("id").union(both.select("src")).distinct()
    roots = ids.select("id", F.col("id").alias("root")).checkpoint(eager=True)
    while True:
        near = (
            both.join(roots.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("root").alias("near"))
        )
        told = roots.join(near, "id")
        known = roots.union(told.select("id", "near")).union(told.select("root", "near"))
        known = known.groupBy("id").agg(F.min("root").alias("root")).checkpoint(eager=True)
        further = known.select(F.col("id").alias("root"), F.col("root").alias("next"))
        new = known.join(further, "root").select("id", F.col("next").alias("root")).checkpoint(eager=True)
        moved = new.join(roots.withColumnRenamed("root", "old"), "id").filter("root != old")
        roots = new
        if moved.isEmpty():
            break
    seeded = roots.join(nodes.select("id", "seed"), "id", "left")
    named = seeded.groupBy("root").agg(F.min("seed").alias("component"))
    return roots.join(named, "root").select("id", "component")


def walk_pointers(starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Follow single-target pointers from each start until the walk stops.

    ``starts`` has ``start``. ``steps`` has ``name``, ``n_targets`` (distinct
    targets of the name) and ``target`` (its target when there is exactly
    one). A walk stops as ``resolved`` at a name with no step or whose only
    target is itself, as ``ambiguous`` at a name with two or more targets
    (final name NULL), and as ``cycle`` when it moves to a name it has already
    visited. Returns ``start``, ``final_name``, ``hops`` and ``status``.
    """
    spark = starts.sparkSession
    ensure_checkpoint_dir(spark)
    active = starts.select(
        "start",
        F.col("start").alias("current"),
        F.lit(0).alias("hops"),
        F.array(F.col("start")).alias("visited"),
    ).checkpoint(eager=True)
    done_parts: list[DataFrame] = []
    step = steps.select(
        F.col("name").alias("current"), F.col("n_targets").alias("_n"), F.col("target").alias("_t")
    )
    while True:
        j = active.join(step, "current", "left")
        stop_resolved = F.col("_n").isNull() | ((F.col("_n") == 1) & (F.col("_t") == F.col("current")))
        stop_ambiguous = F.col("_n") >= 2
        moved_cycle = F.array_contains(F.col("visited"), F.col("_t"))
        outcome = j.withColumn(
            "status",
            F.when(stop_resolved, "resolved")
            .when(stop_ambiguous, "ambiguous")
            .when(moved_cycle, "cycle"),
        ).checkpoint(eager=True)
        done_parts.append(
            outcome.filter(F.col("status").isNotNull()).select(
                "start",
                F.when(F.col("status") == "resolved", F.col("current"))
                .when(F.col("status") == "cycle", F.col("_t"))
                .alias("final_name"),
                F.when(F.col("status") == "cycle", F.col("hops") + 1)
                .otherwise(F.col("hops"))
                .cast("int")
                .alias("hops"),
                "status",
            )
        )
        active = (
            outcome.filter(F.col("status").isNull())
            .select(
                "start",
                F.col("_t").alias("current"),
                (F.col("hops") + 1).alias("hops"),
                F.concat(F.col("visited"), F.array(F.col("_t"))).alias("visited"),
            )
            .checkpoint(eager=True)
        )
        if active.limit(1).count() == 0:
            break
    result = done_parts[0]
    for part in done_parts[1:]:
        result = result.unionByName(part)
    return result
