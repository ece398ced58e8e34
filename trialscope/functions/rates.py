"""Outcome-rate aggregate expressions shared by every rate report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct(part: Column, whole: Column, digits: int = 1) -> Column:
    """``100 * part / whole`` as a double rounded half away from zero; NULL when whole is 0."""
    return F.round(F.lit(100.0) * part / F.when(whole != 0, whole), digits)


def outcome_aggs(
    completed: Column | str = "is_completed",
    abandoned: Column | str = "is_abandoned",
    weight: Column | str | None = None,
) -> list[Column]:
    """``total``, ``completed`` and ``abandoned`` aggregates.

    Without a weight each row counts once. With a weight column (rows that
    stand for several combinations, after a pre-aggregation) each row counts
    ``weight`` times and ``completed``/``abandoned`` must then be counts too.
    """
    done = F.col(completed) if isinstance(completed, str) else completed
    quit_ = F.col(abandoned) if isinstance(abandoned, str) else abandoned
    if weight is None:
        return [
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.coalesce(done, F.lit(False))).alias("completed"),
            F.count_if(F.coalesce(quit_, F.lit(False))).alias("abandoned"),
        ]
    w = F.col(weight) if isinstance(weight, str) else weight
    return [
        F.sum(w).cast("long").alias("total"),
        F.sum(done).cast("long").alias("completed"),
        F.sum(quit_).cast("long").alias("abandoned"),
    ]


def rate_columns(concluded: bool = False) -> list[Column]:
    """``c_pct`` and ``a_pct`` over ``total``; optionally also over concluded trials."""
    cols = [
        pct(F.col("completed"), F.col("total")).alias("c_pct"),
        pct(F.col("abandoned"), F.col("total")).alias("a_pct"),
    ]
    if concluded:
        both = F.col("completed") + F.col("abandoned")
        cols += [
            pct(F.col("completed"), both).alias("c_pct_concluded"),
            pct(F.col("abandoned"), both).alias("a_pct_concluded"),
        ]
    return cols
