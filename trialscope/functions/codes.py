"""Code decoding, membership flags and numeric bands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode(c: Column, labels: Mapping[str, str]) -> Column:
    """Map a code to its label; an unlisted code passes through as its own label."""
    expr = None
    for code, label in labels.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    return c if expr is None else expr.otherwise(c)


def flag_in(c: Column, values: Sequence[str]) -> Column:
    """True when the value is one of ``values``; false otherwise, NULL included."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def band(c: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label by exclusive upper bounds: ``labels[i]`` below ``edges[i]``, the last label above all.

    NULL stays NULL.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("band needs one more label than edges")
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < edge, label)
    return expr.otherwise(labels[-1])
