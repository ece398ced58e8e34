"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label(labelled: DataFrame, label: str, most: int, by: str = "text") -> DataFrame:
    """About `most` rows of each label, and all rows of a label that has no more; adds `share`, the part taken.

    Rows are chosen by a hash of column `by`, so a rare label stays whole however large the table is.
    """
    sizes = labelled.groupBy(label).agg(F.least(F.lit(1.0), F.lit(most) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(by), F.lit(10**12)) / 10**12
    return labelled.join(F.broadcast(sizes), label).where(place < F.col("share"))
