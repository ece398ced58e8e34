"""Runnable jobs: each takes a session and the folder holding the input tables.

The folder holds ``trial_extract.parquet`` (the flat study extract),
``condition_map.parquet`` (the condition spelling map) and
``registry_pages.parquet`` (landed result pages). Every job returns a
DataFrame and leaves collecting it to the caller. Jobs that write tables or
keep streaming checkpoints do so below the session's ``spark.checkpoint.dir``:
tables in a fresh folder, streams in one that a later call resumes
while the files already handled are unchanged.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.plans import build, checks, combinations, conditions, history, landing, matching, modeling, portfolio, profiles, reports, search, shifts, survival
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.files import write_table
from trialscope.sources.storage import fresh_dir, shared_root
from trialscope.sources.tables import (
    read_condition_map,
    read_page_files,
    read_trial_extract,
    table_path,
)
from trialscope.streaming.ingest import PageIngest, read_or_empty, run_progress
from trialscope.streaming.refresh import refresh_warehouse

def page_stream_source(folder: str) -> str:
    """The landed pages as a stream source, whether the table is one file or a folder of them.

    A plain path must be a folder to stream from, a pattern need not; this one
    matches the table alone.
    """
    return table_path(folder, "registry_pages").removesuffix("t") + "[t]"


@contextmanager
def stream_folder(spark: SparkSession, job: str, folder: str, work: str | None = None) -> Iterator[str]:
    """Where a stream job keeps its progress and tables: ``work``, or a place found by the input folder.

    A stream knows handled files by their path alone. So a later call resumes
    in the same place only while every file noted there still has its path,
    size and time; otherwise it starts anew. Files are noted before the stream
    and after it, since some may land in between.
    """
    if work:
        yield work
        return
    base = f"{shared_root(spark)}/trialscope/{job}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    facts = ["path", "length", "modificationTime"]

    def files() -> DataFrame:
        return spark.read.format("binaryFile").load(table_path(folder, "registry_pages")).select(facts)

    def note() -> None:
        now = files().withColumns({"place": F.lit(place), "noted": F.lit(time.time_ns())})
        now.coalesce(1).write.mode("append").parquet(f"{base}/files")

    schema = "path string, length bigint, modificationTime timestamp, place string, noted bigint"
    noted = read_or_empty(spark, f"{base}/files", schema)
    place = noted.agg(F.max_by("place", "noted")).first()[0]
    if place is None or not noted.where(F.col("place") == place).join(files(), facts, "left_anti").isEmpty():
        place = uuid.uuid4().hex
    note()
    yield f"{base}/{place}"
    note()


def extract(spark: SparkSession, folder: str) -> DataFrame:
    return read_trial_extract(spark, table_path(folder, "trial_extract"))


def condition_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_condition_map(spark, table_path(folder, "condition_map"))


def study_designs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "study_designs"))


def page_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_page_files(spark, table_path(folder, "registry_pages"))


def page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The studies of all landed pages with their version facts."""
    return landing.page_rows(page_files(spark, folder), fresh_dir(spark, "page_facts"))


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The lazily built star schema over the folder's extract and condition map."""
    return Warehouse(extract(spark, folder), condition_map(spark, folder))


_BUILT: dict[tuple, Warehouse] = {}
_BUILT_LOCK = threading.Lock()


def input_version(spark: SparkSession, folder: str, names: tuple[str, ...] = ("trial_extract", "condition_map")) -> tuple:
    """A fingerprint of the input files: their number and a combined hash of path, size and time.

    Read through the ``binaryFile`` source without its content column, so
    only file metadata is touched; the summary is one aggregated row.
    """
    files = spark.read.format("binaryFile").load([table_path(folder, n) for n in names])
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return tuple(row)


def built_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The star schema over the folder's tables, each model written on first use.

    Reports and checks read written models, as a data team reads its built
    marts: the raw text is parsed and each dimension keyed once per input
    version and session, not once per report, and a report computes only the
    models it needs. A change to any input file changes the fingerprint and
    starts a new store.
    """
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), input_version(spark, folder))
    with _BUILT_LOCK:
        built = _BUILT.get(key)
        if built is None:
            built = Warehouse(
                extract(spark, folder), condition_map(spark, folder), store=fresh_dir(spark, "warehouse_store")
            )
            _BUILT[key] = built
    return built


# --- warehouse models ---------------------------------------------------------


def stg_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Staging: the raw rows with the three study dates parsed (day or month precision) and nulled outside 2010-2024."""
    return built_warehouse(spark, folder).stg


def int_condition_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct trimmed condition spellings with their canonical name from the map (one hop, exact match)."""
    return built_warehouse(spark, folder).condition_normalized


def dim_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status dimension: each status code (NULL included) with a dense key, label and outcome flags."""
    return built_warehouse(spark, folder).status.df


def dim_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Phase dimension: distinct phase tokens with a dense key, label and main-phase flag."""
    return built_warehouse(spark, folder).phase.df


def dim_sponsor(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsor dimension: distinct (class, name) pairs with a dense key and class label."""
    return built_warehouse(spark, folder).sponsor.df


def dim_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Condition dimension: one row per raw spelling with its canonical name and a dense key."""
    return built_warehouse(spark, folder).condition.df


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    """Country dimension: distinct trimmed site countries with a dense key."""
    return built_warehouse(spark, folder).country.df


def dim_intervention_type(spark: SparkSession, folder: str) -> DataFrame:
    """Intervention type dimension: distinct trimmed types with a dense key."""
    return built_warehouse(spark, folder).intervention.df


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar dimension: every day of 2010-2026 with its calendar attributes."""
    return built_warehouse(spark, folder).date


def fct_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Trial fact: each staged row with status key and flags, calendar keys, sponsor key and day counts."""
    return built_warehouse(spark, folder).fact


def brg_trial_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from trials to phase members, one row per matching phase token."""
    return built_warehouse(spark, folder).brg_phase


def brg_trial_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from trials to condition members, matched on the raw spelling, carrying the canonical name."""
    return built_warehouse(spark, folder).brg_condition


def brg_trial_country(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from trials to country members, one row per matching country element."""
    return built_warehouse(spark, folder).brg_country


def brg_trial_intervention(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge from trials to intervention-type members, one row per matching element."""
    return built_warehouse(spark, folder).brg_intervention


def build_trial_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write all fourteen models afresh; one row per model with its row count."""
    return build.build_trial_warehouse(warehouse(spark, folder), fresh_dir(spark, "warehouse"))


def export_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the twelve marts as Parquet folders of a new export; one row per mart with the rows read back."""
    return build.export_mart_folders(built_warehouse(spark, folder), fresh_dir(spark, "marts"))


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the raw table and all models under stable names; one row per relation with the rows read back."""
    return build.publish_relations(built_warehouse(spark, folder), fresh_dir(spark, "published"))


def exploration_report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write every notebook and dashboard report from the built warehouse; one row per report with its row count."""
    return build.exploration_report_pack(built_warehouse(spark, folder), fresh_dir(spark, "report_pack"))


# --- reports --------------------------------------------------------------------


def trial_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures: reported trials, mean enrollment, mean duration of completed trials."""
    return reports.trial_overview(built_warehouse(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Reported trials per status label, largest first."""
    return reports.status_distribution(built_warehouse(spark, folder))


def rates_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Completion and abandonment rates per main phase; a trial in two phases counts in both."""
    return reports.rates_by_phase(built_warehouse(spark, folder))


def rates_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per labelled lead sponsor class, largest first."""
    return reports.rates_by_sponsor_class(built_warehouse(spark, folder))


def rates_by_intervention(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per intervention type, largest first."""
    return reports.rates_by_intervention(built_warehouse(spark, folder))


def rates_by_enrollment_band(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per enrollment size band, smallest band first."""
    return reports.rates_by_enrollment_band(built_warehouse(spark, folder))


def rates_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for the most frequent canonical conditions (healthy-volunteer groups excluded, minimum volume)."""
    return reports.rates_by_condition(built_warehouse(spark, folder))


def rates_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for the ten countries with most trials."""
    return reports.rates_by_country(built_warehouse(spark, folder))


def global_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Overall rates, over all reported trials and over concluded trials only."""
    return reports.global_kpis(built_warehouse(spark, folder))


def rates_by_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and concluded-only rates per start year."""
    return reports.rates_by_start_year(built_warehouse(spark, folder))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Countries above a trial-count threshold with rates and their share of the countries shown."""
    return reports.country_share(built_warehouse(spark, folder))


def rates_by_phase_and_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for each main phase crossed with each labelled sponsor class."""
    return reports.rates_by_phase_and_sponsor_class(built_warehouse(spark, folder))


def rates_by_country_and_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for each country crossed with each main phase, above a minimum volume."""
    return reports.rates_by_country_and_phase(built_warehouse(spark, folder))


def rates_by_start_year_and_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per start year and main phase."""
    return reports.rates_by_start_year_and_phase(built_warehouse(spark, folder))


def sponsor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rates per individual lead sponsor with enough reported trials."""
    return reports.sponsor_leaderboard(built_warehouse(spark, folder))


def rates_by_condition_and_country(spark: SparkSession, folder: str) -> DataFrame:
    """Rates for each canonical condition crossed with each country, above a minimum volume."""
    return reports.rates_by_condition_and_country(built_warehouse(spark, folder))


def duration_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics of completed trials per main phase."""
    return reports.duration_by_phase(built_warehouse(spark, folder))


def reporting_lag_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Days from primary to final completion per labelled sponsor class."""
    return reports.reporting_lag_by_sponsor_class(built_warehouse(spark, folder))


def enrollment_by_intervention(spark: SparkSession, folder: str) -> DataFrame:
    """Trials, mean and largest enrollment per intervention type."""
    return reports.enrollment_by_intervention(built_warehouse(spark, folder))


def trial_starts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trials started, and of those completed, per calendar month."""
    return reports.trial_starts_by_month(built_warehouse(spark, folder))


def rates_by_fda_regulation(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by drug and device regulation flags."""
    return reports.rates_by_fda_regulation(built_warehouse(spark, folder))


def rates_by_site_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by band of listed sites, single-site trials apart from multi-site ones."""
    return reports.rates_by_site_count(built_warehouse(spark, folder))


def rates_by_primary_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by the trial's primary purpose, filled from its design records."""
    filled = profiles.fill_primary_purpose(extract(spark, folder), study_designs(spark, folder))
    return reports.rates_by_primary_purpose(Warehouse(filled, condition_map(spark, folder)))


def completion_rate_rankings(spark: SparkSession, folder: str) -> DataFrame:
    """The sponsor, intervention, condition and country reports, each re-ranked by completion rate."""
    return reports.completion_rate_rankings(built_warehouse(spark, folder))


def overdue_trials_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Trials of unknown status, or past their stated end yet not concluded, per country."""
    return reports.overdue_trials_by_country(built_warehouse(spark, folder))


def rates_by_country_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by how many distinct countries a trial runs in."""
    return reports.rates_by_country_count(built_warehouse(spark, folder))


def tie_out_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact and raw trial counts per status, flagging every status whose counts differ."""
    return reports.tie_out_status_counts(built_warehouse(spark, folder))


def approx_distinct_conditions_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct canonical conditions per site country."""
    return reports.approx_distinct_conditions_by_country(built_warehouse(spark, folder))


def approx_enrollment_quantiles_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of enrollment per main phase."""
    return reports.approx_enrollment_quantiles_by_phase(built_warehouse(spark, folder))


def approx_top_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical conditions holding at least one percent of all trial-condition links."""
    return reports.approx_top_conditions(built_warehouse(spark, folder))


# --- checks ---------------------------------------------------------------------


def run_warehouse_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The 45 data tests of the warehouse with each test's number of failing rows."""
    return checks.run_checks(built_warehouse(spark, folder))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows whose key has no parent, for each referential-integrity test."""
    return checks.orphan_keys(built_warehouse(spark, folder))


def null_fact_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows failing the not-null tests on status, sponsor and start-date keys."""
    return checks.null_fact_keys(built_warehouse(spark, folder))


def negative_duration_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose completion lies before their start."""
    return checks.negative_duration_trials(built_warehouse(spark, folder))


def negative_enrollment_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with a negative enrollment count."""
    return checks.negative_enrollment_trials(built_warehouse(spark, folder))


def duplicate_trial_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Registry ids on more than one row, with their number of distinct versions."""
    return checks.duplicate_trial_ids(built_warehouse(spark, folder))


def sponsor_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Sponsor members sharing one join key, and the raw rows each such key multiplies."""
    return checks.sponsor_key_collisions(built_warehouse(spark, folder))


# --- raw extract profiles and formats -------------------------------------------------


def in_scope_studies(spark: SparkSession, folder: str) -> DataFrame:
    """Studies started 2010-2024 in at least one of phases I to IV."""
    return profiles.in_scope(extract(spark, folder))


def scope_exclusion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows counted by start-window outcome and main-phase membership."""
    return profiles.scope_exclusion_report(extract(spark, folder))


def date_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The three study date columns profiled by precision and validity."""
    return profiles.date_quality_profile(extract(spark, folder))


def disposition_event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Disposition events per type code: events, trials and undated events."""
    return profiles.disposition_event_summary(extract(spark, folder))


def fill_primary_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with each study's latest stated primary purpose; written as a table."""
    filled = profiles.fill_primary_purpose(extract(spark, folder), study_designs(spark, folder))
    return write_table(filled, fresh_dir(spark, "filled_extract"))


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw extract as quoted CSV and read it back with the declared schema."""
    return build.raw_csv_round_trip(extract(spark, folder), fresh_dir(spark, "raw_csv"))


# --- condition names ------------------------------------------------------------


def load_condition_map(spark: SparkSession, folder: str) -> DataFrame:
    """Raw names of the condition map with more than one row."""
    return conditions.map_duplicates(condition_map(spark, folder))


def unmapped_condition_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Condition spellings with no map row, by how often they occur."""
    return conditions.unmapped_spellings(extract(spark, folder), condition_map(spark, folder))


def match_unmapped_conditions(spark: SparkSession, folder: str, max_distance: int = 2) -> DataFrame:
    """Canonical names within a few edits of spellings missing from the map: plurals, typos, British variants."""
    return conditions.match_unmapped(extract(spark, folder), condition_map(spark, folder), max_distance)


def suggest_condition_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested map rows grouping spellings that differ only in case, spacing and punctuation."""
    return conditions.suggest_mapping(extract(spark, folder))


def condition_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of condition names linked by map rows or equal fingerprints, to any depth."""
    wh = built_warehouse(spark, folder)
    return conditions.variant_clusters(wh.condition_normalized, wh.condition_map)


def resolve_condition_map_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Map targets followed to their final canonical name, with ambiguous names and cycles flagged."""
    return conditions.resolve_chains(condition_map(spark, folder))


# --- landed pages ---------------------------------------------------------------


def land_registry_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw study rows from landed pages, broken files quarantined, each page counted once; written as a table."""
    return landing.land_registry_pages(page_files(spark, folder), fresh_dir(spark, "landed_pages"))


def page_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract run: files, broken downloads, repeated and missing pages, studies against the announced total."""
    return landing.page_ingest_audit(page_files(spark, folder))


def upsert_trial_records(spark: SparkSession, folder: str) -> DataFrame:
    """One current record per registry id, the newest landed page version winning over the extract; written as a table."""
    merged = landing.upsert_records(extract(spark, folder), page_rows(spark, folder))
    out = fresh_dir(spark, "trial_records")
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select(*landing.RECORD_COLUMNS)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes from the flat extract to the newest landed page version."""
    return landing.status_transitions(extract(spark, folder), page_rows(spark, folder))


def study_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each study's status and enrollment with the dates between which they held; written as a table."""
    history = landing.version_history(extract(spark, folder), page_rows(spark, folder))
    return write_table(history, fresh_dir(spark, "version_history"))


def registry_as_of(spark: SparkSession, folder: str, report_dates: Sequence[dt.date] = history.YEAR_ENDS) -> DataFrame:
    """Each study's status and enrollment as they stood on past report dates; written as a table."""
    versions = history.study_versions(page_files(spark, folder), fresh_dir(spark, "page_facts"))
    return write_table(history.registry_as_of(versions, report_dates), fresh_dir(spark, "registry_as_of"))


def extract_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that newly landed pages would change in the extract, old and new; written as a table."""
    versions = history.study_versions(page_files(spark, folder), fresh_dir(spark, "page_facts"))
    return write_table(history.extract_change_log(extract(spark, folder), versions), fresh_dir(spark, "change_log"))


# --- streaming ------------------------------------------------------------------


def ingest_pages_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream the page files into the raw table; a later call handles only unseen files.

    Progress and tables stay in ``work``, by default a folder of the input's own.
    """
    with stream_folder(spark, "page_stream", folder, work) as place:
        ingest = PageIngest(spark, f"{place}/tables")
        ingest.run(page_stream_source(folder), f"{place}/checkpoint")
    return ingest.raw_table()


def streaming_status_counts(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Running studies per status while page files stream in, repeated landings counted once."""
    with stream_folder(spark, "page_status_stream", folder, work) as place:
        ingest = PageIngest(spark, f"{place}/tables")
        ingest.run(page_stream_source(folder), f"{place}/checkpoint")
    return ingest.status_counts()


def streaming_run_progress(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Files, broken files and studies landed per extract run and hour, from a stream."""
    with stream_folder(spark, "run_progress", folder, work) as place:
        return run_progress(spark, page_stream_source(folder), place)


def incremental_warehouse_refresh(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ingest unseen page files, merge them into the raw records and rebuild the warehouse."""
    with stream_folder(spark, "warehouse_refresh", folder, work) as place:
        return refresh_warehouse(spark, page_stream_source(folder), extract(spark, folder), condition_map(spark, folder), place)


# --- models of abandonment -----------------------------------------------------------


def abandonment_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic model of abandonment trained on 2010-2019 starts; AUC on 2020-2024 starts."""
    return modeling.abandonment_risk_model(built_warehouse(spark, folder))


def abandonment_factor_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Odds ratio of abandonment per factor level, holding the other factors fixed."""
    return modeling.abandonment_factor_effects(built_warehouse(spark, folder))


def score_open_trials(spark: SparkSession, folder: str) -> DataFrame:
    """Every open trial's probability of being abandoned, learned from concluded ones; written as a table."""
    return write_table(modeling.score_open_trials(built_warehouse(spark, folder).stg), fresh_dir(spark, "trial_scores"))


def matched_sponsor_comparison(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Industry trials paired with similar trials of other sponsors; `<out>/abandoned_shares` compares the matched sides."""
    return matching.matched_sponsor_comparison(built_warehouse(spark, folder).stg, out or fresh_dir(spark, "matched_sponsors"))


# --- further reports -------------------------------------------------------------


def rates_by_sponsor_class_and_start_year(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and concluded-only rates per labelled sponsor class and start year."""
    return reports.rates_by_sponsor_class_and_start_year(built_warehouse(spark, folder))


def duration_quantiles_by_sponsor_class(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of completed-trial duration per sponsor class."""
    return reports.duration_quantiles_by_sponsor_class(built_warehouse(spark, folder))


def enrollment_type_by_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Reported trials per outcome group and enrollment type."""
    return reports.enrollment_type_by_outcome(built_warehouse(spark, folder))


def sponsor_class_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each labelled sponsor class among a country's reported trials."""
    return reports.sponsor_class_mix_by_country(built_warehouse(spark, folder))


def condition_country_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each canonical condition's five countries with most trials, with their share of the condition."""
    return reports.condition_country_share(built_warehouse(spark, folder))


def time_to_outcome_by_phase(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of completion and abandonment within one to ten years of the start, per main phase."""
    return survival.time_to_outcome_by_phase(extract(spark, folder))


def rates_at_every_level(spark: SparkSession, folder: str) -> DataFrame:
    """Rates by main phase, sponsor class and start year, with all subtotals marked by level."""
    return combinations.rates_at_every_level(built_warehouse(spark, folder))


def conditions_studied_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of conditions that trials study together, with support and lift."""
    return combinations.conditions_studied_together(built_warehouse(spark, folder))


def country_activity_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of months between which a country's starts or abandonments moved to another level."""
    return shifts.country_activity_shifts(built_warehouse(spark, folder))


# --- sponsors over time -----------------------------------------------------------


def running_trials_by_sponsor(spark: SparkSession, folder: str) -> DataFrame:
    """How many trials each sponsor ran at once, from when to when, with its peaks marked."""
    return portfolio.running_trials_by_sponsor(extract(spark, folder))


def sponsor_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each trial with its sponsor's earlier trials completed and abandoned by the day it started."""
    return portfolio.sponsor_track_record(built_warehouse(spark, folder).stg)


# --- search -------------------------------------------------------------------------


def search_trials(spark: SparkSession, folder: str, searches: Sequence[str] = search.SEARCHES, k: int = 10) -> DataFrame:
    """The trials whose titles and summaries best match search phrases, from a word index written first."""
    index = fresh_dir(spark, "word_index")
    search.write_word_index(extract(spark, folder), index)
    return search.search_index(spark, index, searches, k)


def conditions_named_in_text(spark: SparkSession, folder: str) -> DataFrame:
    """Conditions that a trial's title or summary names but its conditions field leaves out."""
    wh = built_warehouse(spark, folder)
    return search.conditions_named_in_text(extract(spark, folder), wh.condition.df, wh.brg_condition)
