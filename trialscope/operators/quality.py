"""Data-quality tests: each returns violating rows, or a failure count per test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.joins import orphans

COUNT_SCHEMA = "check_model string, check_column string, check_type string, failures bigint"


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.filter(F.col(col).isNull())


def unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value of ``col`` that occurs more than once, with its count."""
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no parent ``key``; NULL keys pass."""
    return orphans(child, col, parent, key)


def non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is below 0; 0 and NULL pass."""
    return df.filter(F.col(col) < 0)


def row_check_counts(
    model: str,
    df: DataFrame,
    not_null_cols: Sequence[str] = (),
    non_negative_cols: Sequence[str] = (),
) -> DataFrame:
    """Failure counts of a table's row-level tests, computed in one pass over it."""
    tests = [(c, "not_null", F.col(c).isNull()) for c in not_null_cols] + [
        (c, "non_negative", F.col(c) < 0) for c in non_negative_cols
    ]
    if not tests:
        raise ValueError("no row tests given")
    counts = df.agg(*[F.count_if(cond).alias(f"_{i}") for i, (_, _, cond) in enumerate(tests)])
    stack = F.array(
        *[
            F.struct(
                F.lit(model).alias("check_model"),
                F.lit(col).alias("check_column"),
                F.lit(kind).alias("check_type"),
                F.col(f"_{i}").cast("long").alias("failures"),
            )
            for i, (col, kind, _) in enumerate(tests)
        ]
    )
    return counts.select(F.inline(stack))


def unique_count(model: str, df: DataFrame, col: str) -> DataFrame:
    """Number of duplicated non-NULL values of ``col``, as one result row."""
    return unique(df, col).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("check_model"),
        F.lit(col).alias("check_column"),
        F.lit("unique").alias("check_type"),
        F.col("failures").cast("long"),
    )


def relationship_count(model: str, child: DataFrame, col: str, parent: DataFrame, key: str) -> DataFrame:
    """Number of orphan child rows of one referential-integrity test, as one result row."""
    return relationships(child.select(col), col, parent, key).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        F.lit(model).alias("check_model"),
        F.lit(col).alias("check_column"),
        F.lit("relationships").alias("check_type"),
        F.col("failures").cast("long"),
    )


def tie_out(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    measures: Sequence[tuple[str, str]],
) -> DataFrame:
    """Compare two aggregates key by key, NULL keys equal, keeping keys of either side.

    ``measures`` pairs a column of ``left`` with one of ``right``; ``matches``
    is true only when every pair is non-NULL and equal.
    """
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[F.col(a) for a, _ in measures])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(b) for _, b in measures])
    cond = None
    for k in keys:
        c = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = l.join(r, cond, "full_outer")
    same = None
    for a, b in measures:
        c = F.coalesce(F.col(a) == F.col(b), F.lit(False))
        same = c if same is None else same & c
    return joined.select(
        *[F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys],
        *[F.col(a) for a, _ in measures],
        *[F.col(b) for _, b in measures],
        same.alias("matches"),
    )
