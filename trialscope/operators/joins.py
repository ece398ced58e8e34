"""Joins: lookups, bridge building and orphan detection.

None of them asks for a broadcast: adaptive execution broadcasts a side whose
measured size allows it and splits skewed keys otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Column | Sequence[str] | str,
    take: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Attach ``take`` columns of ``dim`` to every row of ``df``; a miss keeps the row."""
    right = dim if isinstance(on, Column) else dim.select(*([on] if isinstance(on, str) else on), *take)
    return df.join(right, on, how)


def build_bridge(
    tokens: DataFrame,
    dim: DataFrame,
    token_col: str,
    dim_col: str,
    out: Sequence[Column],
) -> DataFrame:
    """Inner-join exploded tokens to dimension members on equal text; unmatched tokens drop."""
    joined = tokens.join(dim, F.col(token_col) == F.col(dim_col), "inner")
    return joined.select(*out)


def orphans(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``key`` of ``parent``."""
    keys = parent.select(F.col(key).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(col).isNotNull()).join(
        keys, F.col(col) == F.col("_parent_key"), "left_anti"
    )
