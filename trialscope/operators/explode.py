"""Generators: one row per token of a delimited string or a JSON list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import non_empty, split_literal, trim_spaces


def explode_delimited(
    df: DataFrame,
    col: str,
    sep: str = "|",
    out: str = "token",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per ``sep``-separated token of ``col``, repeats kept, untrimmed.

    Rows whose value is NULL or ``''`` give no rows.
    """
    keep = keep or []
    src = F.col(col)
    return df.filter(src.isNotNull() & (src != "")).select(
        *keep, F.explode(split_literal(src, sep)).alias(out)
    )


def explode_json_array(
    df: DataFrame,
    col: str,
    out: str = "token",
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per element of ``col`` read as a JSON array of strings, repeats kept.

    NULL, ``''`` and ``'[]'`` give no rows; a value that is not a JSON array
    of strings fails the job rather than silently dropping the row.
    """
    keep = keep or []
    src = F.col(col)
    parsed = F.from_json(src, "array<string>", {"mode": "FAILFAST"})
    return df.filter(non_empty(src)).select(
        *keep, F.explode(parsed).alias(out)
    )


def trimmed(df: DataFrame, col: str = "token") -> DataFrame:
    """Replace ``col`` by its trimmed value."""
    return df.withColumn(col, trim_spaces(F.col(col)))
