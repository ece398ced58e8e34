"""What sponsors run at once, and their record on the day a trial starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.dates import STUDY_WINDOW, null_outside, parse_partial_date
from trialscope.plans.warehouse import ABANDONED_CODES, COMPLETED_CODES

SPONSOR = ["lead_sponsor_class", "lead_sponsor_name"]


def _named() -> Column:
    """Rows whose sponsor has a class and a name."""
    cls, name = map(F.col, SPONSOR)
    return (cls != "") & name.isNotNull() & (name != "Unknown")


def running_trials_by_sponsor(extract: DataFrame, until: dt.date = STUDY_WINDOW[1]) -> DataFrame:
    """The spans of days over which a sponsor ran the same number of trials.

    A trial runs from its start through its completion; one without a completion
    date runs on unless it has concluded. Overlapping rows of one trial are merged,
    so that it counts once a day. Each run then is one more trial on its first day
    and one less after its last. These changes are summed per sponsor and day
    before they are summed over time, so a sponsor has at most one row per day.
    """
    start = null_outside(parse_partial_date(F.col("start_date")))
    stated = parse_partial_date(F.col("completion_date"))
    ongoing = ~F.coalesce(F.col("overall_status").isin(COMPLETED_CODES + ABANDONED_CODES), F.lit(False))
    runs = extract.where(_named()).select(
        *SPONSOR, "nct_id", start.alias("first"), F.coalesce(stated, F.when(ongoing, F.lit(dt.date(9999, 12, 30)))).alias("last")
    )
    runs = runs.where("first <= last").where(F.col("first") <= F.lit(until)).distinct()
    trial = Window.partitionBy(*SPONSOR, "nct_id").orderBy("first", "last")
    reached = F.max("last").over(trial.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")
    merged = (
        runs.withColumn("opened", opened)
        .withColumn("run", F.sum("opened").over(trial.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*SPONSOR, "nct_id", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    ends = F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))
    changes = merged.select(*SPONSOR, F.inline(ends)).groupBy(*SPONSOR, "day").agg(F.sum("change").alias("change"))
    days = Window.partitionBy(*SPONSOR).orderBy("day")
    spans = changes.where((F.col("change") != 0) & (F.col("day") <= F.lit(until))).select(
        *SPONSOR,
        F.col("day").alias("from_date"),
        F.coalesce(F.date_sub(F.lead("day").over(days), 1), F.lit(until)).alias("to_date"),
        F.sum("change").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("n_running"),
    )
    peak = F.max("n_running").over(Window.partitionBy(*SPONSOR))
    return spans.where("n_running > 0").withColumn("is_peak", F.col("n_running") == peak)


def sponsor_track_record(stg: DataFrame) -> DataFrame:
    """Each trial with its sponsor's other trials completed and abandoned before its start.

    A trial counts from the day after its first completion date of either kind.
    Endings and starts are counted per sponsor and day first; one running sum over a
    sponsor's days then gives the record of every start, from which a trial's own
    earlier ending is taken off.
    """
    rows = stg.where(_named())
    kinds = {"completed": COMPLETED_CODES, "abandoned": ABANDONED_CODES}
    first = {k: F.min(F.when(F.col("overall_status").isin(codes), F.col("completion_date"))).alias(k) for k, codes in kinds.items()}
    endings = rows.groupBy(*SPONSOR, "nct_id").agg(*first.values())
    starts = rows.where(F.col("start_date").isNotNull()).select("nct_id", *SPONSOR, "start_date").distinct()
    counts = lambda *given: [F.lit(int(k in given)).alias(f"n_{k}") for k in kinds]
    events = [endings.select(*SPONSOR, F.col(k).alias("day"), *counts(k)).where(F.col("day").isNotNull()) for k in kinds]
    events.append(starts.select(*SPONSOR, F.col("start_date").alias("day"), *counts()).distinct())
    daily = events[0].union(events[1]).union(events[2]).groupBy(*SPONSOR, "day").agg(*[F.sum(f"n_{k}").alias(f"n_{k}") for k in kinds])
    before = Window.partitionBy(*SPONSOR).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = daily.select(
        *SPONSOR, F.col("day").alias("start_date"), *[F.coalesce(F.sum(f"n_{k}").over(before), F.lit(0)).alias(f"n_{k}") for k in kinds]
    )
    own = {k: F.coalesce((F.col(k) < F.col("start_date")).cast("int"), F.lit(0)) for k in kinds}
    known = starts.join(record, [*SPONSOR, "start_date"]).join(endings, [*SPONSOR, "nct_id"]).withColumns(
        {f"n_{k}_before": F.col(f"n_{k}") - own[k] for k in kinds}
    )
    total = F.col("n_completed_before") + F.col("n_abandoned_before")
    return known.select(
        "nct_id",
        *SPONSOR,
        "start_date",
        "n_completed_before",
        "n_abandoned_before",
        (F.lit(100.0) * F.col("n_abandoned_before") / F.when(total > 0, total)).alias("abandoned_before_pct"),
    )
