"""Grouped outcome rates, top-k and shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.rates import outcome_aggs, pct, rate_columns

RATE_NAMES = ["total", "completed", "abandoned", "c_pct", "a_pct"]


def outcome_rates(
    df: DataFrame,
    by: Sequence[str | Column],
    *,
    completed: str | Column = "is_completed",
    abandoned: str | Column = "is_abandoned",
    weight: str | Column | None = None,
    min_total: int | None = None,
    concluded: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Per group: ``total``, ``completed``, ``abandoned``, ``c_pct``, ``a_pct``.

    Percentages are of ``total``, one decimal, rounded half away from zero.
    With ``concluded`` the rates over completed plus abandoned are added.
    ``min_total`` keeps groups with at least that many rows. ``extra``
    aggregates (such as a group minimum used for ordering) ride along.
    A grouped aggregate combines partial counts map-side, so a group holding
    a large share of the rows costs no more than any other.
    """
    agg = df.groupBy(*by).agg(*outcome_aggs(completed, abandoned, weight), *extra)
    if min_total is not None:
        agg = agg.filter(F.col("total") >= min_total)
    return agg.select("*", *rate_columns(concluded))


def top_k(df: DataFrame, k: int, by: str = "total", tie_break: str | Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the largest ``by``, ties broken by ``tie_break`` ascending."""
    ties = [tie_break] if isinstance(tie_break, str) else list(tie_break)
    return df.orderBy(F.col(by).desc(), *[F.col(t).asc() for t in ties]).limit(k)


def with_share(df: DataFrame, col: str = "total", out: str = "share_pct") -> DataFrame:
    """Each row's share of the sum of ``col`` over the rows of ``df``, in percent.

    The sum is a scalar subquery, computed once and inlined, so no window
    moves the rows into one partition.
    """
    whole = df.select(F.sum(col)).scalar()
    return df.withColumn(out, pct(F.col(col), whole))
