"""Registry records over time: past states, and what newly landed pages would change."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope.plans.landing import first_landings
from trialscope.sources.pages import flatten_studies, last_update_date
from trialscope.sources.schemas import RAW_NAMES

#: The last days of the years that the registry's pages span.
YEAR_ENDS = [dt.date(year, 12, 31) for year in range(2010, 2027)]

#: Where a study version was landed: of versions with equal dates the last one counts, in this order.
LANDING = ["fetched_at", "run_id", "page_number", "position"]

#: The order by which landed records are merged into the extract.
MERGING = ["last_update_date", "fetched_at", "page_number", "run_id", "position"]

#: Columns that hold lists as JSON text, whose order doesn't matter.
LISTS = ["countries", "intervention_types"]


def study_versions(files: DataFrame, folder: str) -> DataFrame:
    """The raw columns of every landed study version with an id, its `last_update_date` and its landing.

    Each page counts once, from its earliest valid landing; what decides about a
    file is written below ``folder``.
    """
    pages = first_landings(files, folder)[0]
    studies = pages.select("fetched_at", "run_id", "page_number", F.posexplode("page.studies").alias("position", "study"))
    dated = studies.withColumn("last_update_date", last_update_date(F.col("study")))
    return flatten_studies(dated, keep=["last_update_date", *LANDING]).where(F.col("nct_id").isNotNull())


def registry_as_of(versions: DataFrame, report_dates: Sequence[dt.date] = YEAR_ENDS) -> DataFrame:
    """The status and enrollment that each study had on each report date.

    A version holds from its date until the next version of the study, so later
    versions never change an earlier report. Undated versions are left out. One
    version per study and day is chosen before the studies' days are put in order.
    """
    state = F.struct("overall_status", "enrollment_count")
    daily = (
        versions.where(F.col("last_update_date").isNotNull())
        .groupBy("nct_id", F.col("last_update_date").alias("version_date"))
        .agg(F.max_by(state, F.struct(*LANDING)).alias("state"))
    )
    until = F.lead("version_date").over(Window.partitionBy("nct_id").orderBy("version_date"))
    reports = F.array(*[F.lit(day) for day in sorted(set(report_dates))]).cast("array<date>")
    held = F.filter(reports, lambda day: (day >= F.col("version_date")) & (F.col("until").isNull() | (day < F.col("until"))))
    return daily.withColumn("until", until).select(
        F.explode(held).alias("report_date"), "nct_id", "version_date", "state.overall_status", "state.enrollment_count"
    )


def _as_text(column: str) -> Column:
    """A value as text, and beside it what it is compared by."""
    text = key = F.col(column).cast("string")
    if column in LISTS:
        key = F.coalesce(F.to_json(F.array_sort(F.array_distinct(F.from_json(text, "array<string>")))), text)
    return F.struct(text.alias("text"), key.alias("key"))


def extract_change_log(extract: DataFrame, versions: DataFrame) -> DataFrame:
    """Every value of the newest page version of a study that none of its extract rows has.

    One row per study and column, with the different old values in order. NULL is
    a value and equals NULL; lists are equal in any order. A study that the extract
    lacks gives one row for its id. Extract rows of studies without a page version
    are dropped before anything is grouped, and equal old values before the shuffle.
    """
    columns = [c for c in RAW_NAMES if c != "nct_id"]
    newest = versions.groupBy("nct_id").agg(F.max_by(F.struct(*columns), F.struct(*MERGING)).alias("new"))
    newest = newest.select("nct_id", "new.*").select("nct_id", F.struct(*[_as_text(c).alias(c) for c in columns]).alias("new"))
    olds = (
        extract.join(versions.select("nct_id").distinct(), "nct_id", "left_semi")
        .groupBy("nct_id")
        .agg(F.struct(*[F.collect_set(_as_text(c)).alias(c) for c in columns]).alias("old"))
    )
    both = newest.join(olds, "nct_id", "left")

    def change(column: str) -> Column:
        new, old = F.col("new")[column], F.col("old")[column]
        values = F.array_sort(F.array_distinct(F.filter(F.transform(old, lambda o: o["text"]), lambda t: t.isNotNull())))
        row = F.struct(F.lit(column).alias("column_name"), values.alias("old_values"), new["text"].alias("new_value"))
        return F.when(~F.exists(old, lambda o: o["key"].eqNullSafe(new["key"])), row)

    none = F.array().cast("array<string>")
    unknown = F.struct(F.lit("nct_id").alias("column_name"), none.alias("old_values"), F.col("nct_id").alias("new_value"))
    changes = F.when(F.col("old").isNull(), F.array(unknown)).otherwise(F.array_compact(F.array(*[change(c) for c in columns])))
    return both.select("nct_id", F.inline(changes))
