"""Dense, ordered surrogate keys without funnelling all members into one task.

A plain ``row_number().over(Window.orderBy(...))`` moves every member to a
single partition. Here members are range-partitioned on the sort key, each
range is numbered locally, and a running offset over the per-range counts
(one small row per range) turns local numbers into global ones. Ranges are
sampled by Spark, so a hot prefix cannot collapse into one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.sources.storage import ensure_checkpoint_dir


@dataclass(frozen=True)
class Keyed:
    """A keyed member table and its exact row count."""

    df: DataFrame
    rows: int


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: list[Column],
    partitions: int | None = None,
) -> Keyed:
    """Number the rows of ``df`` 1, 2, ... in ``order_by`` order as column ``name``.

    Rows equal in every sort key take consecutive numbers in either order.
    ``partitions`` fixes the number of ranges; by default Spark sizes them.
    The range-partitioned members are checkpointed to the shared checkpoint
    folder first, so the local numbers and the per-range counts come from one
    fixed partitioning even if an executor is lost and work is redone.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Without a fixed count, adaptive execution merges neighbouring small
    # ranges, so a ten-member dimension becomes one range and a large one
    # keeps many; merged ranges stay contiguous and in order.
    split = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    ranged = split.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    counts = sorted(
        (r["_range"], r["n"]) for r in ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, total = [], 0
    for rng, cnt in counts:
        offsets.append((rng, total))
        total += cnt
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_range int, _offset long")
    local = Window.partitionBy("_range").orderBy(*order_by)
    keyed = (
        ranged.join(F.broadcast(offset_df), "_range")
        .withColumn(name, (F.col("_offset") + F.row_number().over(local)).cast("long"))
        .drop("_range", "_offset")
    )
    return Keyed(keyed.select(name, *[c for c in df.columns]), total)
