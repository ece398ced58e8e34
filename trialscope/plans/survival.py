"""How trials end over time, corrected for those still running."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.codes import decode
from trialscope.functions.dates import STUDY_WINDOW, days_between, null_outside, parse_partial_date
from trialscope.functions.text import split_literal, trim_spaces
from trialscope.plans.warehouse import ABANDONED_CODES, COMPLETED_CODES, MAIN_PHASES, PHASE_LABELS

YEARS = 10


def follow_up(raw: DataFrame) -> DataFrame:
    """Each started trial's days of follow-up and how it ended, once per main phase.

    Concluded trials end on their completion date and are left out if that is
    missing or before the start. All others, and those that end after the study
    window, were still running on its last day.
    """
    start = null_outside(parse_partial_date(F.col("start_date")))
    end = parse_partial_date(F.col("completion_date"))
    status, last = F.col("overall_status"), F.lit(STUDY_WINDOW[1])
    tokens = F.transform(split_literal(F.col("phases")), trim_spaces)
    phases = F.array_intersect(tokens, F.array(*[F.lit(p) for p in MAIN_PHASES]))
    trials = raw.select(status, start.alias("start"), end.alias("end"), F.explode(phases).alias("phase")).filter(
        F.col("start").isNotNull() & status.isNotNull()
    )
    concluded = status.isin(COMPLETED_CODES + ABANDONED_CODES)
    ended = concluded & (F.col("end") <= last)
    return trials.filter(~concluded | (F.col("end") >= F.col("start"))).select(
        decode(F.col("phase"), PHASE_LABELS).alias("phase_label"),
        days_between(F.col("start"), F.when(ended, F.col("end")).otherwise(last)).alias("day"),
        (ended & status.isin(COMPLETED_CODES)).alias("completed"),
        (ended & status.isin(ABANDONED_CODES)).alias("abandoned"),
    )


def _incidence(days: Column, n_trials: Column) -> Column:
    """Aalen-Johansen cumulative incidence of both outcomes over ordered daily counts."""

    def step(so_far: Column, day: Column) -> Column:
        share = so_far["running"] / so_far["at_risk"]
        return F.struct(
            (so_far["at_risk"] - day["n"]).alias("at_risk"),
            (so_far["running"] - share * (day["completed"] + day["abandoned"])).alias("running"),
            (so_far["completed"] + share * day["completed"]).alias("completed"),
            (so_far["abandoned"] + share * day["abandoned"]).alias("abandoned"),
        )

    start = F.struct(
        n_trials.alias("at_risk"),
        F.lit(1.0).alias("running"),
        F.lit(0.0).alias("completed"),
        F.lit(0.0).alias("abandoned"),
    )
    return F.aggregate(days, start, step)


def time_to_outcome_by_phase(raw: DataFrame) -> DataFrame:
    """Chance that a trial has completed, or been abandoned, within one to ten years of its start.

    Trials are first counted per phase and day, so what is gathered for a phase
    is at most one entry for each day of the study window, whatever the number of trials.
    """
    daily = follow_up(raw).groupBy("phase_label", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("completed").alias("completed"),
        F.count_if("abandoned").alias("abandoned"),
    )
    phases = daily.groupBy("phase_label").agg(
        F.sum("n").alias("n_trials"),
        F.array_sort(F.collect_list(F.struct("day", "n", "completed", "abandoned"))).alias("days"),
    )
    yearly = phases.withColumn("years", F.explode(F.sequence(F.lit(1), F.lit(YEARS))))
    within = F.filter("days", lambda d: d["day"] <= 365 * F.col("years"))
    return yearly.withColumn("_reached", _incidence(within, F.col("n_trials"))).select(
        "phase_label",
        "years",
        "n_trials",
        (100 * F.col("_reached.completed")).alias("completed_pct"),
        (100 * F.col("_reached.abandoned")).alias("abandoned_pct"),
    )
