"""Months in which a country's trial activity moved to another level."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import STUDY_WINDOW
from trialscope.plans.warehouse import ABANDONED_CODES, Warehouse


def level_spans(counts: np.ndarray, price: float) -> list[tuple[int, int]]:
    """First and last place of each span of a series of counts cut at the least cost.

    A span of m months with n events costs ``price`` + n ln(m / n): what a constant
    rate leaves unexplained, and a charge that keeps chance from making spans. Equal
    costs go to fewer spans, then to earlier cuts.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    best: list[tuple[float, int, list[int]]] = [(0.0, 0, [])]
    for end in range(1, len(upto)):
        starts = np.arange(end)
        n, months = upto[end] - upto[:end], end - starts
        cost = price + n * np.log(months / np.maximum(n, 1)) + [b[0] for b in best]
        near = np.flatnonzero(cost <= cost.min() + 1e-9)  # equal but for rounding
        _, cuts, start = min((best[s][1] + 1, [*best[s][2], int(s)], s) for s in near)
        best.append((float(cost[start]), len(cuts), cuts))
    return list(zip(best[-1][2], [*[c - 1 for c in best[-1][2][1:]], len(counts) - 1]))


def country_activity_shifts(wh: Warehouse, price: float = 6.0, window: tuple[dt.date, dt.date] = STUDY_WINDOW) -> DataFrame:
    """Spans of months with a steady number of started and of abandoned trials, per country.

    Trials are counted once per country and month. A series then is one row of as
    many counts as the window has months, and is cut on its own.
    """
    stg = wh.stg
    dated = [
        stg.select("nct_id", F.lit("started").alias("measure"), F.trunc("start_date", "month").alias("month")),
        stg.where(F.col("overall_status").isin(ABANDONED_CODES)).select(
            "nct_id", F.lit("abandoned").alias("measure"), F.trunc("completion_date", "month").alias("month")
        ),
    ]
    events = dated[0].union(dated[1]).where(F.col("month").between(*window)).distinct()
    countries = wh.brg_country.select("nct_id", F.col("country_name").alias("country")).distinct()
    monthly = countries.join(events, "nct_id").groupBy("country", "measure", "month").agg(F.count(F.lit(1)).alias("n"))
    series = monthly.groupBy("country", "measure").agg(F.map_from_entries(F.collect_list(F.struct("month", "n"))).alias("n"))
    months = [d.date() for d in pd.date_range(window[0].replace(day=1), window[1], freq="MS")]
    names = [f"{m:%Y-%m}" for m in months]
    whole = F.array(*[F.coalesce(F.try_element_at("n", F.lit(m)), F.lit(0)) for m in months])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (country, measure, names[a], names[b], int(sum(counts[a : b + 1])), float(sum(counts[a : b + 1]) / (b - a + 1)))
                for country, measure, counts in zip(batch["country"], batch["measure"], batch["counts"])
                for a, b in level_spans(np.asarray(counts), price)
            ]
            yield pd.DataFrame(rows, columns=["country", "measure", "first_month", "last_month", "n_trials", "per_month"])

    schema = "country string, measure string, first_month string, last_month string, n_trials long, per_month double"
    return series.select("country", "measure", whole.alias("counts")).mapInPandas(cut, schema)
