"""Mixed-precision date parsing and day arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study window used by staging: dates outside it become NULL.
STUDY_WINDOW = (dt.date(2010, 1, 1), dt.date(2024, 12, 31))


def _day_shaped(c: Column) -> Column:
    return (F.length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")


def _month_shaped(c: Column) -> Column:
    return (F.length(c) == 7) & (F.substring(c, 5, 1) == "-")


def strict_date(c: Column) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else, or an impossible day, gives NULL."""
    return F.when(c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def parse_partial_date(c: Column) -> Column:
    """``YYYY-MM-DD`` as is, ``YYYY-MM`` as the first of the month, all else NULL."""
    return F.when(_day_shaped(c), strict_date(c)).when(
        _month_shaped(c), strict_date(F.concat(c, F.lit("-01")))
    )


def date_shape(c: Column) -> Column:
    """Classify date text as missing, day, month, invalid (right shape, no such day) or other."""
    return (
        F.when(c.isNull(), "missing")
        .when(_day_shaped(c), F.when(strict_date(c).isNotNull(), "day").otherwise("invalid"))
        .when(
            _month_shaped(c),
            F.when(strict_date(F.concat(c, F.lit("-01"))).isNotNull(), "month").otherwise(
                "invalid"
            ),
        )
        .otherwise("other")
    )


def null_outside(c: Column, lo: dt.date = STUDY_WINDOW[0], hi: dt.date = STUDY_WINDOW[1]) -> Column:
    """The date when it lies in ``[lo, hi]``, else NULL; the row itself is kept."""
    return F.when(c.between(F.lit(lo), F.lit(hi)), c)


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(end, start).cast("long")


def date_spine(spark, lo: dt.date, hi: dt.date, name: str = "date_id"):
    """Every day from ``lo`` to ``hi`` inclusive, one row each."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(name))
