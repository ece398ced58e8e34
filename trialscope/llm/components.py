"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(least, "high").where("low > least").select("low", "least")
    return others.union(least.select("high", "least")).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node that it is linked with, directly or not.

    `links` holds pairs of integer nodes in its first two columns; nodes are
    those in a link to another node. Links with a null are left out. Each step
    combines a node's links before it shuffles them, so that a node with very
    many links is no burden.
    """
    first, second = (F.col(c) for c in links.columns[:2])
    known = links.where(first != second).select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    known = stored(known.distinct(), "components")
    state = None
    while True:
        found = known.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state:
            return known.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                known.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state = found
        known = stored(_small_star(_large_star(known)), "components")
