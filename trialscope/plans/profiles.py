"""Profiles of the raw extract: scope, date quality and disposition events."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.dates import STUDY_WINDOW, date_shape, parse_partial_date
from trialscope.functions.text import split_literal
from trialscope.plans.warehouse import MAIN_PHASES
from trialscope.sources.schemas import DISPOSITION_DDL

DATE_COLUMNS = ["start_date", "primary_completion_date", "completion_date"]


def has_any_phase(phases: Column, wanted: Sequence[str] = MAIN_PHASES) -> Column:
    """True when the ``|``-separated phases hold one of ``wanted`` exactly; NULL gives false."""
    tokens = split_literal(phases)
    wanted_arr = F.array(*[F.lit(p) for p in wanted])
    return F.coalesce(F.arrays_overlap(tokens, wanted_arr), F.lit(False)) & phases.isNotNull()


def in_window(d: Column, window: tuple[dt.date, dt.date] = STUDY_WINDOW) -> Column:
    return d.between(F.lit(window[0]), F.lit(window[1]))


def in_scope(
    raw: DataFrame,
    window: tuple[dt.date, dt.date] = STUDY_WINDOW,
    phases: Sequence[str] = MAIN_PHASES,
) -> DataFrame:
    """Rows started inside ``window`` and in at least one of ``phases``; start parsed to a date.

    Both tests must hold. The start date is a full date or a month read as
    its first day; other shapes and impossible dates fail.
    """
    start = parse_partial_date(F.col("start_date"))
    return raw.select("nct_id", start.alias("start_date"), "phases").filter(
        in_window(F.col("start_date"), window) & has_any_phase(F.col("phases"), phases)
    )


def scope_exclusion_report(raw: DataFrame, window: tuple[dt.date, dt.date] = STUDY_WINDOW) -> DataFrame:
    """Rows counted by start-window outcome and main-phase membership."""
    start = parse_partial_date(F.col("start_date"))
    check = (
        F.when(start.isNull(), "unparsed").when(in_window(start, window), "in_window").otherwise("outside_window")
    )
    return (
        raw.select(check.alias("start_check"), has_any_phase(F.col("phases")).alias("has_main_phase"))
        .groupBy("start_check", "has_main_phase")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .orderBy("start_check", "has_main_phase")
    )


def date_quality_profile(raw: DataFrame, window: tuple[dt.date, dt.date] = STUDY_WINDOW) -> DataFrame:
    """Rows per date column and shape (missing, day, month, invalid, other), and how many fall in the window."""
    long = raw.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("date_column"), F.col(c).alias("value")) for c in DATE_COLUMNS]
            )
        )
    )
    parsed = parse_partial_date(F.col("value"))
    return (
        long.select("date_column", date_shape(F.col("value")).alias("shape"), parsed.alias("_d"))
        .groupBy("date_column", "shape")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.coalesce(in_window(F.col("_d"), window), F.lit(False))).alias("n_in_window"),
        )
        .orderBy("date_column", "shape")
    )


def disposition_event_summary(raw: DataFrame) -> DataFrame:
    """Disposition events carried as JSON text, per event type code."""
    text = F.when(F.trim("disposition_events") != "", F.col("disposition_events"))
    parsed = F.from_json(text, DISPOSITION_DDL, {"mode": "FAILFAST"})  # events that can't be read must not go uncounted
    events = raw.select("nct_id", F.explode(parsed).alias("e"))
    return (
        events.groupBy(F.col("e.disposition_type_code").alias("disposition_type_code"))
        .agg(
            F.count(F.lit(1)).alias("n_events"),
            F.countDistinct("nct_id").alias("n_trials"),
            F.count_if(F.col("e.disposition_date") == "").alias("n_undated"),
        )
        .orderBy(F.col("n_events").desc(), "disposition_type_code")
    )


def fill_primary_purpose(raw: DataFrame, designs: DataFrame) -> DataFrame:
    """The extract's rows with ``primary_purpose`` from each study's latest design record that states one.

    Later means a later ``fetched_at``, then a higher ``design_id``. Studies
    without such a record keep their own value.
    """
    latest = F.max_by("primary_purpose", F.struct("fetched_at", "design_id")).alias("_stated")
    stated = designs.filter(F.col("primary_purpose") != "").groupBy("nct_id").agg(latest)
    filled = F.coalesce("_stated", "primary_purpose").alias("primary_purpose")
    return raw.join(stated, "nct_id", "left").select([filled if c == "primary_purpose" else c for c in raw.columns])
