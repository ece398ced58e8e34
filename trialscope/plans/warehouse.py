"""The trials star schema: staging, condition mapping, seven dimensions, the fact, four bridges.

Every model is a function from DataFrames to a DataFrame. ``Warehouse``
composes them lazily over one raw extract and one condition map, computing
each model once; ``Warehouse.build`` writes them in dependency order and
rereads each written table, so downstream models read storage, not lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.functions.codes import decode, flag_in
from trialscope.functions.dates import STUDY_WINDOW, date_spine, days_between, null_outside, parse_partial_date
from trialscope.functions.text import trim_spaces
from trialscope.operators.explode import explode_delimited, explode_json_array
from trialscope.operators.joins import build_bridge
from trialscope.operators.keys import Keyed, with_dense_key
from trialscope.sources.schemas import RAW_NAMES

# Display labels of status codes.
STATUS_LABELS = {
    "COMPLETED": "Completed",
    "TERMINATED": "Terminated",
    "WITHDRAWN": "Withdrawn",
    "SUSPENDED": "Suspended",
    "RECRUITING": "Recruiting",
    "ACTIVE_NOT_RECRUITING": "Active, not recruiting",
    "NOT_YET_RECRUITING": "Not yet recruiting",
    "ENROLLING_BY_INVITATION": "Enrolling by invitation",
    "UNKNOWN": "Unknown",
}
# Outcome groups of status codes: completed, and abandoned (stopped early).
COMPLETED_CODES = ["COMPLETED"]
ABANDONED_CODES = ["TERMINATED", "WITHDRAWN", "SUSPENDED"]

# Display labels of phase codes, and the four main phases.
PHASE_LABELS = {
    "PHASE1": "Phase I",
    "PHASE2": "Phase II",
    "PHASE3": "Phase III",
    "PHASE4": "Phase IV",
    "EARLY_PHASE1": "Early Phase I",
    "PHASE0": "Early Phase I",
    "NA": "Not Applicable",
}
MAIN_PHASES = ["PHASE1", "PHASE2", "PHASE3", "PHASE4"]

# Display labels of lead sponsor classes; UNKNOWN is deliberately unlabelled.
SPONSOR_CLASS_LABELS = {
    "INDUSTRY": "Industry",
    "NIH": "NIH",
    "OTHER_GOV": "Other Government",
    "NETWORK": "Network",
    "FED": "Federal",
    "INDIV": "Individual",
    "OTHER": "Other",
}
LABELLED_SPONSOR_CLASSES = ["INDUSTRY", "NIH", "OTHER", "OTHER_GOV", "NETWORK", "FED", "INDIV"]

# The calendar spans these days; fact date keys are NULL outside it.
CALENDAR = (dt.date(2010, 1, 1), dt.date(2026, 12, 31))

# Model names in dependency order.
MODEL_ORDER = [
    "stg_trials",
    "int_condition_normalized",
    "dim_date",
    "dim_status",
    "dim_phase",
    "dim_sponsor",
    "dim_condition",
    "dim_country",
    "dim_intervention_type",
    "fct_trials",
    "brg_trial_phase",
    "brg_trial_condition",
    "brg_trial_country",
    "brg_trial_intervention",
]
MART_NAMES = [m for m in MODEL_ORDER if m.startswith(("dim_", "fct_", "brg_"))]
# Models grouped so that each depends only on models of earlier groups.
BUILD_LEVELS = [
    ["stg_trials"],
    ["int_condition_normalized", "dim_date", "dim_status", "dim_phase", "dim_sponsor", "dim_country", "dim_intervention_type"],
    ["dim_condition", "fct_trials", "brg_trial_phase", "brg_trial_country", "brg_trial_intervention"],
    ["brg_trial_condition"],
]


# --- models -----------------------------------------------------------------


def stg_trials(raw: DataFrame, window: tuple[dt.date, dt.date] = STUDY_WINDOW) -> DataFrame:
    """The raw rows with the three study dates parsed and nulled outside ``window``."""
    lo, hi = window
    dates = {
        c: null_outside(parse_partial_date(F.col(c)), lo, hi)
        for c in ("start_date", "primary_completion_date", "completion_date")
    }
    return raw.select([dates[c].alias(c) if c in dates else F.col(c) for c in RAW_NAMES])


def condition_tokens(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Trimmed, non-empty condition tokens (column ``token``), one row per occurrence."""
    tokens = explode_delimited(raw, "conditions", keep=keep)
    return tokens.withColumn("token", trim_spaces(F.col("token"))).filter(F.col("token") != "")


def int_condition_normalized(raw: DataFrame, condition_map: DataFrame) -> DataFrame:
    """Distinct raw condition spellings with their canonical name (one hop, exact match).

    Spellings are made distinct before the join.
    """
    spellings = condition_tokens(raw).select(F.col("token").alias("condition_name_raw")).distinct()
    mapped = spellings.join(condition_map, "condition_name_raw", "left")
    return mapped.select(
        "condition_name_raw",
        F.coalesce("condition_name_normalized", "condition_name_raw").alias("condition_name_normalized"),
    )


def dim_date(spark: SparkSession, lo: dt.date = CALENDAR[0], hi: dt.date = CALENDAR[1]) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive, with calendar attributes."""
    days = date_spine(spark, lo, hi)
    d = F.col("date_id")
    dow = F.dayofweek(d) - 1
    return days.select(
        d,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.quarter(d).alias("quarter"),
        dow.cast("int").alias("day_of_week"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "MMMM yyyy").alias("month_name"),
        (~dow.isin(0, 6)).alias("is_weekday"),
    )


def dim_status(stg: DataFrame) -> Keyed:
    """Distinct status codes, NULL included, keyed in code order with NULL last."""
    members = stg.select(F.col("overall_status").alias("status_code")).distinct()
    keyed = with_dense_key(members, "status_id", [F.col("status_code").asc_nulls_last()])
    code = F.col("status_code")
    df = keyed.df.select(
        "status_id",
        "status_code",
        decode(code, STATUS_LABELS).alias("status_label"),
        flag_in(code, COMPLETED_CODES).alias("is_completed"),
        flag_in(code, ABANDONED_CODES).alias("is_abandoned"),
        flag_in(code, COMPLETED_CODES + ABANDONED_CODES).alias("is_concluded"),
    )
    return Keyed(df, keyed.rows)


def dim_phase(stg: DataFrame) -> Keyed:
    """Distinct phase tokens (blank tokens dropped before trimming), keyed in code order."""
    tokens = explode_delimited(stg, "phases").filter(F.col("token") != "")
    members = tokens.select(trim_spaces(F.col("token")).alias("phase_code")).distinct()
    keyed = with_dense_key(members, "phase_id", [F.col("phase_code").asc()])
    code = F.col("phase_code")
    df = keyed.df.select(
        "phase_id",
        "phase_code",
        decode(code, PHASE_LABELS).alias("phase_label"),
        flag_in(code, MAIN_PHASES).alias("is_main_phase"),
    )
    return Keyed(df, keyed.rows)


def dim_sponsor(stg: DataFrame) -> Keyed:
    """Distinct (class, name) with a non-empty class, keyed by class then original name, NULL last."""
    cls = F.col("lead_sponsor_class")
    members = stg.filter(cls.isNotNull() & (cls != "")).select(cls, "lead_sponsor_name").distinct()
    keyed = with_dense_key(
        members,
        "sponsor_id",
        [F.col("lead_sponsor_class").asc(), F.col("lead_sponsor_name").asc_nulls_last()],
    )
    df = keyed.df.select(
        "sponsor_id",
        "lead_sponsor_class",
        F.coalesce("lead_sponsor_name", F.lit("Unknown")).alias("sponsor_name"),
        decode(F.col("lead_sponsor_class"), SPONSOR_CLASS_LABELS).alias("sponsor_class_label"),
    )
    return Keyed(df, keyed.rows)


def dim_condition(normalized: DataFrame) -> Keyed:
    """One row per mapped raw spelling, keyed by canonical name, then raw name."""
    keyed = with_dense_key(
        normalized,
        "condition_id",
        [F.col("condition_name_normalized").asc(), F.col("condition_name_raw").asc()],
    )
    return Keyed(
        keyed.df.select("condition_id", "condition_name_raw", "condition_name_normalized"), keyed.rows
    )


def _json_members(stg: DataFrame, col: str, name: str) -> DataFrame:
    elements = explode_json_array(stg, col).filter(F.col("token") != "")
    return elements.select(trim_spaces(F.col("token")).alias(name)).distinct()


def dim_country(stg: DataFrame) -> Keyed:
    """Distinct trimmed site countries from the JSON lists, keyed in name order."""
    keyed = with_dense_key(_json_members(stg, "countries", "country_name"), "country_id", [F.col("country_name").asc()])
    return Keyed(keyed.df.select("country_id", "country_name"), keyed.rows)


def dim_intervention_type(stg: DataFrame) -> Keyed:
    """Distinct trimmed intervention types from the JSON lists, keyed in name order."""
    keyed = with_dense_key(
        _json_members(stg, "intervention_types", "intervention_name"),
        "intervention_type_id",
        [F.col("intervention_name").asc()],
    )
    return Keyed(keyed.df.select("intervention_type_id", "intervention_name"), keyed.rows)


FACT_COLUMNS = [
    "nct_id", "brief_title", "official_title", "overall_status", "status_id", "is_completed",
    "is_abandoned", "is_concluded", "start_date", "date_id_start", "primary_completion_date",
    "date_id_primary_completion", "completion_date", "date_id_completion", "study_first_posted_date",
    "date_id_first_posted", "study_type", "enrollment_count", "enrollment_type", "lead_sponsor_class",
    "sponsor_id", "lead_sponsor_name", "is_fda_regulated_drug", "is_fda_regulated_device",
    "locations_count", "duration_days", "reporting_lag_days", "brief_summary", "disposition_events",
]


def fct_trials(
    stg: DataFrame,
    status: Keyed,
    sponsor: Keyed,
    calendar: tuple[dt.date, dt.date] = CALENDAR,
    carry: list[str] | None = None,
) -> DataFrame:
    """Each staged row with its status key and flags, four calendar keys, sponsor key and day counts.

    The calendar is a gapless run of days, so a date's calendar key is the
    date itself when it lies inside the calendar: an expression, not four
    joins. Status and sponsor are left lookups; a NULL status or an empty
    class matches nothing, and two sponsor members with one join key give two
    rows, as the model defines. ``carry`` adds further staging columns.
    """
    lo, hi = calendar
    st = status.df.select(
        F.col("status_code").alias("_status_code"), "status_id", "is_completed", "is_abandoned", "is_concluded"
    )
    sp = sponsor.df.select(
        F.col("lead_sponsor_class").alias("_sp_class"), F.col("sponsor_name").alias("_sp_name"), "sponsor_id"
    )
    s = stg.withColumn("_sponsor_key", F.coalesce("lead_sponsor_name", F.lit("Unknown")))
    joined = s.join(st, F.col("overall_status") == F.col("_status_code"), "left").join(
        sp,
        (F.col("lead_sponsor_class") == F.col("_sp_class")) & (F.col("_sponsor_key") == F.col("_sp_name")),
        "left",
    )

    def key(c: str) -> F.Column:
        return F.when(F.col(c).between(F.lit(lo), F.lit(hi)), F.col(c))

    derived = {
        "date_id_start": key("start_date"),
        "date_id_primary_completion": key("primary_completion_date"),
        "date_id_completion": key("completion_date"),
        "date_id_first_posted": key("study_first_posted_date"),
        "duration_days": days_between(F.col("start_date"), F.col("completion_date")),
        "reporting_lag_days": days_between(F.col("primary_completion_date"), F.col("completion_date")),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c) for c in FACT_COLUMNS]
    cols += [F.col(c).alias(f"stg_{c}") for c in (carry or [])]
    return joined.select(cols)


def _phase_tokens(stg: DataFrame) -> DataFrame:
    return explode_delimited(stg, "phases", keep=["nct_id"]).withColumn("token", trim_spaces(F.col("token")))


def brg_trial_phase(stg: DataFrame, phase: Keyed) -> DataFrame:
    """One row per phase token of each staged row that matches a phase member."""
    return build_bridge(
        _phase_tokens(stg), phase.df, "token", "phase_code", [F.col("nct_id"), F.col("phase_id"), F.col("phase_code")]
    )


def brg_trial_condition(stg: DataFrame, condition: Keyed) -> DataFrame:
    """One row per condition token matched on its raw spelling, carrying the canonical name."""
    tokens = explode_delimited(stg, "conditions", keep=["nct_id"]).withColumn("token", trim_spaces(F.col("token")))
    return build_bridge(
        tokens,
        condition.df,
        "token",
        "condition_name_raw",
        [F.col("nct_id"), F.col("condition_id"), F.col("condition_name_normalized").alias("condition_name")],
    )


def _json_tokens(stg: DataFrame, col: str) -> DataFrame:
    return explode_json_array(stg, col, keep=["nct_id"]).withColumn("token", trim_spaces(F.col("token")))


def brg_trial_country(stg: DataFrame, country: Keyed) -> DataFrame:
    """One row per country element of each staged row that matches a country member."""
    return build_bridge(
        _json_tokens(stg, "countries"),
        country.df,
        "token",
        "country_name",
        [F.col("nct_id"), F.col("country_id"), F.col("country_name")],
    )


def brg_trial_intervention(stg: DataFrame, intervention: Keyed) -> DataFrame:
    """One row per intervention-type element of each staged row that matches a type member."""
    return build_bridge(
        _json_tokens(stg, "intervention_types"),
        intervention.df,
        "token",
        "intervention_name",
        [F.col("nct_id"), F.col("intervention_type_id"), F.col("intervention_name")],
    )


# --- composition ------------------------------------------------------------


class Warehouse:
    """The star schema over one raw extract and one condition map, built lazily.

    ``tables`` may supply already written models by name; they are used in
    place of recomputation. Dimension row counts, known exactly from key
    assignment, decide which lookups broadcast. With ``store`` set, each
    model is written below that folder the first time anything asks for it
    and read back from there afterwards, so a model is computed once however
    many reports use it, and only the models some report needs are computed.
    """

    def __init__(
        self,
        raw: DataFrame,
        condition_map: DataFrame,
        tables: Mapping[str, DataFrame] | None = None,
        sizes: Mapping[str, int] | None = None,
        store: str | None = None,
    ):
        self.raw = raw
        self.condition_map = condition_map
        self.spark = raw.sparkSession
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._sizes: dict[str, int] = dict(sizes or {})
        self._store = store.rstrip("/") if store else None
        self._lock = threading.RLock()

    def _kept(self, name: str, df: DataFrame) -> DataFrame:
        if self._store is None:
            return df
        path = f"{self._store}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # Keyed models return their row count with the frame.
    def _keyed(self, name: str, make: Callable[[], Keyed]) -> Keyed:
        with self._lock:
            if name not in self._tables:
                k = make()
                self._tables[name], self._sizes[name] = self._kept(name, k.df), k.rows
            return Keyed(self._tables[name], self._sizes.get(name))

    def _plain(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        with self._lock:
            if name not in self._tables:
                self._tables[name] = self._kept(name, make())
            return self._tables[name]

    @property
    def stg(self) -> DataFrame:
        return self._plain("stg_trials", lambda: stg_trials(self.raw))

    @property
    def condition_normalized(self) -> DataFrame:
        return self._plain(
            "int_condition_normalized",
            lambda: int_condition_normalized(self.raw, self.condition_map),
        )

    @property
    def date(self) -> DataFrame:
        return self._plain("dim_date", lambda: dim_date(self.spark))

    @property
    def status(self) -> Keyed:
        return self._keyed("dim_status", lambda: dim_status(self.stg))

    @property
    def phase(self) -> Keyed:
        return self._keyed("dim_phase", lambda: dim_phase(self.stg))

    @property
    def sponsor(self) -> Keyed:
        return self._keyed("dim_sponsor", lambda: dim_sponsor(self.stg))

    @property
    def condition(self) -> Keyed:
        return self._keyed("dim_condition", lambda: dim_condition(self.condition_normalized))

    @property
    def country(self) -> Keyed:
        return self._keyed("dim_country", lambda: dim_country(self.stg))

    @property
    def intervention(self) -> Keyed:
        return self._keyed("dim_intervention_type", lambda: dim_intervention_type(self.stg))

    @property
    def fact(self) -> DataFrame:
        return self._plain("fct_trials", lambda: fct_trials(self.stg, self.status, self.sponsor))

    def fact_with(self, carry: list[str]) -> DataFrame:
        """The fact with extra staging columns, named ``stg_<column>``."""
        return fct_trials(self.stg, self.status, self.sponsor, carry=carry)

    @property
    def brg_phase(self) -> DataFrame:
        return self._plain("brg_trial_phase", lambda: brg_trial_phase(self.stg, self.phase))

    @property
    def brg_condition(self) -> DataFrame:
        return self._plain("brg_trial_condition", lambda: brg_trial_condition(self.stg, self.condition))

    @property
    def brg_country(self) -> DataFrame:
        return self._plain("brg_trial_country", lambda: brg_trial_country(self.stg, self.country))

    @property
    def brg_intervention(self) -> DataFrame:
        return self._plain(
            "brg_trial_intervention", lambda: brg_trial_intervention(self.stg, self.intervention)
        )

    def model(self, name: str) -> DataFrame:
        """Any model by its name."""
        getters = {
            "stg_trials": lambda: self.stg,
            "int_condition_normalized": lambda: self.condition_normalized,
            "dim_date": lambda: self.date,
            "dim_status": lambda: self.status.df,
            "dim_phase": lambda: self.phase.df,
            "dim_sponsor": lambda: self.sponsor.df,
            "dim_condition": lambda: self.condition.df,
            "dim_country": lambda: self.country.df,
            "dim_intervention_type": lambda: self.intervention.df,
            "fct_trials": lambda: self.fact,
            "brg_trial_phase": lambda: self.brg_phase,
            "brg_trial_condition": lambda: self.brg_condition,
            "brg_trial_country": lambda: self.brg_country,
            "brg_trial_intervention": lambda: self.brg_intervention,
        }
        return getters[name]()

    def marts(self) -> dict[str, DataFrame]:
        """The twelve marts: seven dimensions, the fact and four bridges."""
        return {name: self.model(name) for name in MART_NAMES}

    def build(self, folder: str, mode: str = "errorifexists", parallel: int = 4) -> Warehouse:
        """Write every model under ``folder`` in dependency order; return the written warehouse.

        Staging is written once and every later model reads it back, so the
        raw text is parsed once. Keys are assigned afresh, and the fact and
        bridges are always rebuilt together with their dimensions. Models of
        one dependency level are independent, so their write jobs are
        submitted together (up to ``parallel`` at a time).
        """
        built = Warehouse(self.raw, self.condition_map)
        root = folder.rstrip("/")

        def write(name: str) -> tuple[str, DataFrame]:
            path = f"{root}/{name}"
            built.model(name).write.mode(mode).parquet(path)
            return name, self.spark.read.parquet(path)

        with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
            for level in BUILD_LEVELS:
                # Models of one level only read tables of earlier levels, already written.
                for name, table in pool.map(write, level):
                    built._tables[name] = table
        return built

    def row_counts(self, names: list[str] | None = None) -> DataFrame:
        """``model``, ``row_count`` for the named models (all by default), in one job."""
        parts = [
            self.model(n).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(n).alias("model"), "row_count"
            )
            for n in (names or MODEL_ORDER)
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def trial_outcomes(fact: DataFrame) -> DataFrame:
    """Per ``nct_id``: fact rows with a status key, and how many are completed or abandoned.

    Bridges join this per-trial summary instead of the fact itself, so a
    combination count is a product of small counts and the join carries one
    row per trial.
    """
    return (
        fact.filter(F.col("status_id").isNotNull())
        .groupBy("nct_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.count_if(F.col("is_completed")).alias("_c"),
            F.count_if(F.col("is_abandoned")).alias("_a"),
        )
    )
