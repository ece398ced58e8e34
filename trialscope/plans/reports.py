"""Completion and abandonment reports over the warehouse.

A report reads fact rows that carry a status key: a NULL status never joins
the status dimension, so it is in no rate. Bridge reports count every
combination of a bridge row and a fact row with the same ``nct_id``; they
join a per-trial summary of the fact (``trial_outcomes``), which gives the
same sums with one row per trial on the fact side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialscope.functions.codes import band
from trialscope.functions.dates import STUDY_WINDOW
from trialscope.functions.rates import pct
from trialscope.functions.text import excludes_text, trim_spaces
from trialscope.operators.aggregates import RATE_NAMES, outcome_rates, top_k, with_share
from trialscope.operators.explode import explode_json_array
from trialscope.plans.warehouse import LABELLED_SPONSOR_CLASSES, Warehouse, trial_outcomes

# Enrollment size bands: exclusive upper bounds and their labels.
ENROLLMENT_EDGES = [50, 100, 200, 500, 1000]
ENROLLMENT_BANDS = ["<50", "50-99", "100-199", "200-499", "500-999", "1000+"]

# Bands of the number of distinct site countries.
COUNTRY_COUNT_EDGES = [1, 2, 5]
COUNTRY_COUNT_BANDS = ["0", "1", "2-4", "5+"]

# Bands of the number of listed sites: exclusive upper bounds and their labels.
SITE_COUNT_EDGES = [1, 2, 10, 50]
SITE_COUNT_BANDS = ["0", "1", "2-9", "10-49", "50+"]


def _reported(wh: Warehouse) -> DataFrame:
    return wh.fact.filter(F.col("status_id").isNotNull())


def _weighted(rows: DataFrame, by: list[str], **kw) -> DataFrame:
    """Outcome rates over rows carrying per-trial counts ``_n``, ``_c``, ``_a`` (and ``_k`` copies)."""
    k = F.col("_k") if "_k" in rows.columns else F.lit(1)
    w = rows.select(
        *by,
        *[c for c in rows.columns if c.startswith("_min_")],
        (k * F.col("_n")).alias("_w"),
        (k * F.col("_c")).alias("_wc"),
        (k * F.col("_a")).alias("_wa"),
    )
    return outcome_rates(w, by, completed="_wc", abandoned="_wa", weight="_w", **kw)


def _main_phase_rows(wh: Warehouse) -> DataFrame:
    phases = wh.phase.df.filter("is_main_phase").select("phase_id", "phase_label")
    return wh.brg_phase.join(phases, "phase_id")


def _copies(bridge: DataFrame, by: list[str]) -> DataFrame:
    """Bridge rows counted per (nct_id, member) as ``_k``, combined map-side.

    Repeated staging rows and repeated tokens multiply combinations; counting
    copies first keeps a heavily repeated id at one row per member. The bridge
    is dealt out by id, which serves both the count and the join that follows.
    """
    return bridge.repartition("nct_id").groupBy("nct_id", *by).agg(F.count(F.lit(1)).alias("_k"))


def trial_overview(wh: Warehouse) -> DataFrame:
    """Trial count, mean enrollment and mean duration of completed trials (whole numbers)."""
    f = _reported(wh)
    return f.agg(
        F.count(F.lit(1)).alias("total_trials"),
        F.round(F.avg("enrollment_count"), 0).alias("avg_enrollment"),
        F.round(F.avg(F.when(F.col("is_completed"), F.col("duration_days"))), 0).alias("avg_duration_days"),
    )


def status_distribution(wh: Warehouse) -> DataFrame:
    """Trials per status label, largest first."""
    st = wh.status.df.select("status_id", "status_label")
    return (
        _reported(wh)
        .join(st, "status_id")
        .groupBy("status_label")
        .agg(F.count(F.lit(1)).alias("n_trials"))
        .orderBy(F.col("n_trials").desc(), "status_label")
    )


def rates_by_phase(wh: Warehouse) -> DataFrame:
    """Rates per main phase; a trial in two phases counts in both. Ordered by phase key."""
    rows = _copies(_main_phase_rows(wh), ["phase_label", "phase_id"]).join(trial_outcomes(wh.fact), "nct_id")
    rows = rows.withColumn("_min_phase_id", F.col("phase_id"))
    out = _weighted(rows, ["phase_label"], extra=[F.min("_min_phase_id").alias("_order")])
    return out.orderBy("_order").select("phase_label", *RATE_NAMES)


def _sponsored(wh: Warehouse) -> DataFrame:
    sp = wh.sponsor.df.filter(F.col("lead_sponsor_class").isin(LABELLED_SPONSOR_CLASSES)).select(
        "sponsor_id", "sponsor_class_label"
    )
    return _reported(wh).join(sp, "sponsor_id")


def rates_by_sponsor_class(wh: Warehouse) -> DataFrame:
    """Rates per labelled lead sponsor class, largest first; UNKNOWN is left out on purpose."""
    out = outcome_rates(_sponsored(wh), ["sponsor_class_label"])
    return out.orderBy(F.col("total").desc(), "sponsor_class_label").select("sponsor_class_label", *RATE_NAMES)


def rates_by_intervention(wh: Warehouse) -> DataFrame:
    """Rates per intervention type, largest first; a trial counts once per type it lists."""
    rows = _copies(wh.brg_intervention, ["intervention_name"]).join(trial_outcomes(wh.fact), "nct_id")
    out = _weighted(rows, ["intervention_name"])
    return out.orderBy(F.col("total").desc(), "intervention_name").select("intervention_name", *RATE_NAMES)


def rates_by_enrollment_band(wh: Warehouse) -> DataFrame:
    """Rates per enrollment size band, smallest band first; NULL enrollment excluded."""
    f = _reported(wh).filter(F.col("enrollment_count").isNotNull())
    f = f.withColumn("band", band(F.col("enrollment_count"), ENROLLMENT_EDGES, ENROLLMENT_BANDS))
    out = outcome_rates(f, ["band"], extra=[F.min("enrollment_count").alias("_order")])
    return out.orderBy("_order").select("band", *RATE_NAMES)


def rates_by_condition(wh: Warehouse, min_total: int = 1000, k: int = 5) -> DataFrame:
    """Top-``k`` canonical conditions by volume, healthy-volunteer groups excluded."""
    cond = wh.brg_condition.filter(excludes_text(F.col("condition_name"), "healthy"))
    rows = _copies(cond.withColumnRenamed("condition_name", "condition"), ["condition"]).join(
        trial_outcomes(wh.fact), "nct_id"
    )
    out = _weighted(rows, ["condition"], min_total=min_total)
    return top_k(out, k, "total", "condition").select("condition", *RATE_NAMES)


def rates_by_country(wh: Warehouse, k: int = 10) -> DataFrame:
    """Top-``k`` countries by volume; a trial counts once in each of its countries."""
    rows = _copies(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"]).join(
        trial_outcomes(wh.fact), "nct_id"
    )
    return top_k(_weighted(rows, ["country"]), k, "total", "country").select("country", *RATE_NAMES)


def global_kpis(wh: Warehouse) -> DataFrame:
    """Overall rates, over all reported trials and over concluded trials only."""
    out = outcome_rates(_reported(wh), [], concluded=True)
    return out.select(*RATE_NAMES, "c_pct_concluded", "a_pct_concluded")


def rates_by_start_year(wh: Warehouse) -> DataFrame:
    """Raw and concluded-only rates per calendar year of the start date."""
    f = _reported(wh).filter(F.col("date_id_start").isNotNull())
    out = outcome_rates(f.withColumn("year", F.year("date_id_start")), ["year"], concluded=True)
    return out.orderBy("year").select("year", *RATE_NAMES, "c_pct_concluded", "a_pct_concluded")


def country_share(wh: Warehouse, min_total: int = 10500) -> DataFrame:
    """Countries with at least ``min_total`` trials, with each one's share of the countries shown."""
    rows = _copies(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"]).join(
        trial_outcomes(wh.fact), "nct_id"
    )
    shown = _weighted(rows, ["country"], min_total=min_total)
    return with_share(shown).orderBy(F.col("total").desc(), "country").select(
        "country", *RATE_NAMES, "share_pct"
    )


def rates_by_phase_and_sponsor_class(wh: Warehouse) -> DataFrame:
    """Rates for each main phase crossed with each labelled sponsor class."""
    sponsored = _sponsored(wh).groupBy("nct_id", "sponsor_class_label").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_completed").alias("_c"),
        F.count_if("is_abandoned").alias("_a"),
    )
    rows = _copies(_main_phase_rows(wh), ["phase_label"]).join(sponsored, "nct_id")
    out = _weighted(rows, ["phase_label", "sponsor_class_label"])
    return out.orderBy("phase_label", "sponsor_class_label").select("phase_label", "sponsor_class_label", *RATE_NAMES)


def _per_trial(df: DataFrame, by: list[str]) -> DataFrame:
    """Bridge rows counted per (nct_id, member), as ``_k`` copies."""
    return df.groupBy("nct_id", *by).agg(F.count(F.lit(1)).alias("_k1"))


def _crossed(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of members of one trial from two per-trial bridge summaries, with copy counts multiplied."""
    r = right.withColumnRenamed("_k1", "_k2")
    return left.join(r, "nct_id").withColumn("_k", F.col("_k1") * F.col("_k2")).drop("_k1", "_k2")


def rates_by_country_and_phase(wh: Warehouse, min_total: int = 100) -> DataFrame:
    """Rates for each site country crossed with each main phase, above ``min_total``."""
    countries = _per_trial(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"])
    phases = _per_trial(_main_phase_rows(wh), ["phase_label"])
    rows = _crossed(countries, phases).join(trial_outcomes(wh.fact), "nct_id")
    out = _weighted(rows, ["country", "phase_label"], min_total=min_total)
    return out.orderBy(F.col("total").desc(), "country", "phase_label").select("country", "phase_label", *RATE_NAMES)


def rates_by_start_year_and_phase(wh: Warehouse) -> DataFrame:
    """Rates per start year and main phase."""
    dated = _reported(wh).filter(F.col("date_id_start").isNotNull())
    per_year = dated.groupBy("nct_id", F.year("date_id_start").alias("year")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("is_completed").alias("_c"),
        F.count_if("is_abandoned").alias("_a"),
    )
    rows = _copies(_main_phase_rows(wh), ["phase_label"]).join(per_year, "nct_id")
    out = _weighted(rows, ["year", "phase_label"])
    return out.orderBy("year", "phase_label").select("year", "phase_label", *RATE_NAMES)


def sponsor_leaderboard(wh: Warehouse, min_total: int = 50) -> DataFrame:
    """Rates per individual lead sponsor with at least ``min_total`` reported trials."""
    f = _reported(wh).filter(F.col("sponsor_id").isNotNull())
    per = outcome_rates(f, ["sponsor_id"], min_total=min_total)
    sp = wh.sponsor.df.select("sponsor_id", "lead_sponsor_class", "sponsor_name")
    return (
        per.join(sp, "sponsor_id")
        .orderBy(F.col("total").desc(), "sponsor_id")
        .select("sponsor_id", "lead_sponsor_class", "sponsor_name", *RATE_NAMES)
    )


def rates_by_condition_and_country(wh: Warehouse, min_total: int = 100) -> DataFrame:
    """Rates for each canonical condition crossed with each site country, above ``min_total``."""
    conds = _per_trial(wh.brg_condition.withColumnRenamed("condition_name", "condition"), ["condition"])
    countries = _per_trial(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"])
    rows = _crossed(conds, countries).join(trial_outcomes(wh.fact), "nct_id")
    out = _weighted(rows, ["condition", "country"], min_total=min_total)
    return out.orderBy(F.col("total").desc(), "condition", "country").select("condition", "country", *RATE_NAMES)


def duration_by_phase(wh: Warehouse) -> DataFrame:
    """Duration statistics of completed trials per main phase; negative durations kept.

    Both sides are summarised per trial first (bridge copies; completed fact
    rows with their count, sum, minimum and maximum), so combinations are
    counted, not materialised.
    """
    done = (
        wh.fact.filter(F.col("is_completed") & F.col("duration_days").isNotNull())
        .groupBy("nct_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("duration_days").alias("_sum"),
            F.min("duration_days").alias("_min"),
            F.max("duration_days").alias("_max"),
        )
    )
    rows = _copies(_main_phase_rows(wh), ["phase_label"]).join(done, "nct_id")
    return rows.groupBy("phase_label").agg(
        F.sum(F.col("_k") * F.col("_n")).cast("long").alias("n_trials"),
        (F.sum(F.col("_k") * F.col("_sum")) / F.sum(F.col("_k") * F.col("_n"))).cast("double").alias("avg_duration_days"),
        F.min("_min").alias("min_duration_days"),
        F.max("_max").alias("max_duration_days"),
    ).orderBy("phase_label")


def reporting_lag_by_sponsor_class(wh: Warehouse) -> DataFrame:
    """Days from primary to final completion per labelled sponsor class."""
    f = _sponsored(wh).filter(F.col("reporting_lag_days").isNotNull())
    return f.groupBy("sponsor_class_label").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.avg("reporting_lag_days").alias("avg_lag_days"),
        F.count_if(F.col("reporting_lag_days") < 0).alias("n_negative"),
    ).orderBy("sponsor_class_label")


def enrollment_by_intervention(wh: Warehouse) -> DataFrame:
    """Number of trials, mean and largest enrollment per intervention type."""
    f = _reported(wh).filter(F.col("enrollment_count").isNotNull())
    per = f.groupBy("nct_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("enrollment_count").alias("_sum"),
        F.max("enrollment_count").alias("_max"),
    )
    rows = _copies(wh.brg_intervention, ["intervention_name"]).join(per, "nct_id")
    return rows.groupBy("intervention_name").agg(
        F.sum(F.col("_k") * F.col("_n")).cast("long").alias("n_trials"),
        (F.sum(F.col("_k") * F.col("_sum")) / F.sum(F.col("_k") * F.col("_n"))).cast("double").alias("avg_enrollment"),
        F.max("_max").alias("max_enrollment"),
    ).orderBy(F.col("n_trials").desc(), "intervention_name")


def trial_starts_by_month(wh: Warehouse) -> DataFrame:
    """Trials started, and of those completed, per calendar month (NULL status included)."""
    f = wh.fact.filter(F.col("date_id_start").isNotNull())
    return f.groupBy(F.date_format("date_id_start", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_started"),
        F.count_if(F.coalesce(F.col("is_completed"), F.lit(False))).alias("n_completed"),
    ).orderBy("year_month")


def rates_by_fda_regulation(wh: Warehouse) -> DataFrame:
    """Rates by drug and device regulation flags."""
    out = outcome_rates(_reported(wh), ["is_fda_regulated_drug", "is_fda_regulated_device"])
    return out.orderBy("is_fda_regulated_drug", "is_fda_regulated_device").select(
        "is_fda_regulated_drug", "is_fda_regulated_device", *RATE_NAMES
    )


def rates_by_country_count(wh: Warehouse) -> DataFrame:
    """Rates by how many distinct (trimmed, non-empty) countries a staged trial lists."""
    stg = wh.stg.filter(F.col("overall_status").isNotNull())
    c = F.col("countries")
    parsed = F.when(c.isNotNull() & (c != ""), F.from_json(c, "array<string>", {"mode": "FAILFAST"}))
    names = F.filter(F.transform(parsed, trim_spaces), lambda x: x.isNotNull() & (x != ""))
    n = F.coalesce(F.size(F.array_distinct(names)), F.lit(0))
    rows = stg.select(
        band(n, COUNTRY_COUNT_EDGES, COUNTRY_COUNT_BANDS).alias("country_band"),
        F.col("overall_status").isin("COMPLETED").alias("_done"),
        F.col("overall_status").isin("TERMINATED", "WITHDRAWN", "SUSPENDED").alias("_quit"),
    )
    out = outcome_rates(rows, ["country_band"], completed="_done", abandoned="_quit")
    return out.orderBy("country_band").select("country_band", *RATE_NAMES)


def rates_by_site_count(wh: Warehouse) -> DataFrame:
    """Rates per band of listed sites, fewest sites first; a NULL site count is in no band.

    Separates single-site trials from multi-site ones: a trial run at one
    site stops when that site does, one run at many seldom does. Rates over
    concluded trials are given beside the rates over all reported trials.
    """
    f = _reported(wh).filter(F.col("locations_count").isNotNull())
    f = f.withColumn("site_band", band(F.col("locations_count"), SITE_COUNT_EDGES, SITE_COUNT_BANDS))
    out = outcome_rates(f, ["site_band"], concluded=True, extra=[F.min("locations_count").alias("_order")])
    return out.orderBy("_order").select("site_band", *RATE_NAMES, "c_pct_concluded", "a_pct_concluded")


def rates_by_primary_purpose(wh: Warehouse) -> DataFrame:
    """Rates per stated primary purpose (treatment, prevention, ...), largest first.

    Trials that state no purpose form their own group with a NULL purpose.
    The purpose is carried from staging onto the fact rows, one per trial row.
    """
    f = wh.fact_with(["primary_purpose"]).filter(F.col("status_id").isNotNull())
    out = outcome_rates(f.withColumnRenamed("stg_primary_purpose", "primary_purpose"), ["primary_purpose"], concluded=True)
    return out.orderBy(F.col("total").desc(), F.col("primary_purpose").asc_nulls_last()).select(
        "primary_purpose", *RATE_NAMES, "c_pct_concluded", "a_pct_concluded"
    )


def tie_out_status_counts(wh: Warehouse) -> DataFrame:
    """Fact and raw trial counts per status, NULL-safe, flagging every status whose counts differ."""
    from trialscope.operators.quality import tie_out

    fact = _reported(wh).groupBy("overall_status").agg(F.count(F.lit(1)).alias("fact_count"))
    raw = wh.raw.groupBy("overall_status").agg(F.count(F.lit(1)).alias("raw_count"))
    return tie_out(fact, raw, ["overall_status"], [("fact_count", "raw_count")])


# --- approximate reports ------------------------------------------------------


def approx_distinct_conditions_by_country(wh: Warehouse, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct canonical conditions per site country (HyperLogLog++).

    Both bridges are reduced to distinct (trial, member) pairs first; the
    sketches merge map-side, so a country on a third of all trials is no
    heavier for its reducer than any other.
    """
    countries = wh.brg_country.select("nct_id", F.col("country_name").alias("country")).distinct()
    conds = wh.brg_condition.select("nct_id", "condition_name").distinct()
    pairs = countries.join(conds, "nct_id")
    linked = pairs.groupBy("country").agg(
        F.approx_count_distinct("condition_name", rsd).cast("long").alias("n_conditions")
    )
    every = countries.select("country").distinct()
    return every.join(linked, "country", "left").select(
        "country", F.coalesce("n_conditions", F.lit(0)).cast("long").alias("n_conditions")
    )


def approx_enrollment_quantiles_by_phase(wh: Warehouse) -> DataFrame:
    """Median and 90th percentile of enrollment per main phase, over all combinations.

    The combinations of bridge rows and fact rows are weighted, not expanded:
    each (phase, enrollment value) carries the number of combinations with
    that value, and a running sum over the sorted distinct values of a phase
    finds the value at each rank. The ranks are exact, which meets any
    approximation bound; a phase's distinct enrollment values, not its rows,
    are what one task orders.
    """
    f = (
        _reported(wh)
        .filter(F.col("enrollment_count").isNotNull())
        .groupBy("nct_id", "enrollment_count")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    rows = _copies(_main_phase_rows(wh), ["phase_label"]).join(f, "nct_id")
    values = rows.groupBy("phase_label", "enrollment_count").agg(F.sum(F.col("_k") * F.col("_c")).alias("_w"))
    ordered = Window.partitionBy("phase_label").orderBy("enrollment_count")
    ranked = values.withColumns(
        {
            "_upto": F.sum("_w").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_w").over(Window.partitionBy("phase_label")),
        }
    )

    def at(q: float) -> F.Column:
        return F.min(F.when(F.col("_upto") >= F.ceil(F.lit(q) * F.col("_n")), F.col("enrollment_count")))

    return ranked.groupBy("phase_label").agg(
        F.max("_n").cast("long").alias("n"),
        at(0.5).cast("long").alias("p50"),
        at(0.9).cast("long").alias("p90"),
    )


def approx_top_conditions(wh: Warehouse, share: float = 0.01) -> DataFrame:
    """Conditions holding at least ``share`` of all trial-condition links.

    Counts are exact grouped counts (partial aggregation keeps them cheap);
    the threshold is a scalar subquery over the bridge size.
    """
    brg = wh.brg_condition
    n_links = brg.select(F.count(F.lit(1))).scalar()
    counts = brg.groupBy(F.col("condition_name").alias("condition")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") >= F.lit(share) * n_links).orderBy(F.col("n_rows").desc(), "condition")


# --- further reports ----------------------------------------------------------


def rates_by_sponsor_class_and_start_year(wh: Warehouse) -> DataFrame:
    """Rates per labelled sponsor class and start year: do sponsor differences hold over time?"""
    f = _sponsored(wh).filter(F.col("date_id_start").isNotNull()).withColumn("year", F.year("date_id_start"))
    out = outcome_rates(f, ["sponsor_class_label", "year"], concluded=True)
    return out.orderBy("sponsor_class_label", "year").select(
        "sponsor_class_label", "year", *RATE_NAMES, "c_pct_concluded", "a_pct_concluded"
    )


def duration_quantiles_by_sponsor_class(wh: Warehouse, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of completed-trial duration per labelled sponsor class."""
    f = _sponsored(wh).filter(F.col("is_completed") & F.col("duration_days").isNotNull())
    q = F.percentile_approx("duration_days", [0.5, 0.9], accuracy)
    return f.groupBy("sponsor_class_label").agg(F.count(F.lit(1)).alias("n_trials"), q.alias("_q")).select(
        "sponsor_class_label",
        "n_trials",
        F.col("_q")[0].cast("long").alias("p50_days"),
        F.col("_q")[1].cast("long").alias("p90_days"),
    ).orderBy("sponsor_class_label")


def enrollment_type_by_outcome(wh: Warehouse) -> DataFrame:
    """Reported trials per outcome group and enrollment type.

    A concluded trial should report its actual enrollment; one still marked
    ESTIMATED points at a record that was never updated after it ended.
    """
    outcome = (
        F.when(F.col("is_completed"), "completed").when(F.col("is_abandoned"), "abandoned").otherwise("ongoing_or_other")
    )
    return (
        _reported(wh)
        .groupBy(outcome.alias("outcome"), F.col("enrollment_type"))
        .agg(F.count(F.lit(1)).alias("n_trials"), F.count_if(F.col("enrollment_count").isNull()).alias("n_without_count"))
        .orderBy("outcome", "enrollment_type")
    )


def sponsor_class_mix_by_country(wh: Warehouse) -> DataFrame:
    """Share of each labelled sponsor class among a country's reported trial combinations.

    Country rates are easier to read against the sponsor mix behind them: a
    country whose trials are mostly industry-led inherits industry's rates.
    Combinations are country bridge rows times reported fact rows on one id,
    as in the country reports; the share is of the country's total, which also
    counts trials of sponsors without a labelled class.
    """
    sponsored = _sponsored(wh).groupBy("nct_id", "sponsor_class_label").agg(F.count(F.lit(1)).alias("_n"))
    countries = _copies(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"])
    per = (
        countries.join(sponsored, "nct_id")
        .groupBy("country", "sponsor_class_label")
        .agg(F.sum(F.col("_k") * F.col("_n")).cast("long").alias("n_trials"))
    )
    total = countries.join(trial_outcomes(wh.fact), "nct_id").groupBy("country").agg(F.sum(F.col("_k") * F.col("_n")).alias("_total"))
    return (
        per.join(total, "country")
        .select("country", "sponsor_class_label", "n_trials", pct(F.col("n_trials"), F.col("_total")).alias("share_pct"))
        .orderBy("country", F.col("n_trials").desc(), "sponsor_class_label")
    )


def condition_country_share(wh: Warehouse, k: int = 5) -> DataFrame:
    """For each canonical condition, its ``k`` countries with most trials and their share of the condition.

    Combinations are condition bridge rows times country bridge rows times
    reported fact rows on one id. Ranking runs within one condition over its
    countries only, so a group is never larger than the number of countries.
    """
    conds = _copies(wh.brg_condition.withColumnRenamed("condition_name", "condition"), ["condition"])
    countries = _copies(wh.brg_country.withColumnRenamed("country_name", "country"), ["country"]).withColumnRenamed(
        "_k", "_k2"
    )
    outcomes = trial_outcomes(wh.fact).select("nct_id", "_n")
    per = (
        conds.join(countries, "nct_id")
        .join(outcomes, "nct_id")
        .groupBy("condition", "country")
        .agg(F.sum(F.col("_k") * F.col("_k2") * F.col("_n")).cast("long").alias("n_trials"))
    )
    total = F.sum("n_trials").over(Window.partitionBy("condition"))
    ranked = per.withColumn("_total", total).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("condition").orderBy(F.col("n_trials").desc(), F.col("country"))),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "condition", "country", "n_trials", pct(F.col("n_trials"), F.col("_total")).alias("share_pct"), F.col("rank").cast("int")
    )


def completion_rate_rankings(wh: Warehouse) -> DataFrame:
    """The sponsor, intervention, condition and country reports, each ranked from the lowest completion rate.

    Limits and thresholds of the reports hold first, so each has few rows.
    """
    shown = {
        "sponsor_class": rates_by_sponsor_class(wh),
        "intervention": rates_by_intervention(wh),
        "condition": rates_by_condition(wh),
        "country": rates_by_country(wh),
    }
    rows = [
        df.select(F.lit(name).alias("report"), F.col(df.columns[0]).alias("member"), "total", "c_pct", "a_pct")
        for name, df in shown.items()
    ]
    position = F.row_number().over(Window.partitionBy("report").orderBy("c_pct", "member")).cast("long")
    every = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    return every.select("report", position.alias("position"), "member", "total", "c_pct", "a_pct")


CONCLUDED = ["COMPLETED", "TERMINATED", "WITHDRAWN", "SUSPENDED"]


def overdue_trials_by_country(wh: Warehouse, as_of: dt.date = STUDY_WINDOW[1]) -> DataFrame:
    """Per country: trials of unknown status, and those due to end before ``as_of`` but not concluded.

    Where these are many, a low completion rate reflects missing reports. A
    staged row counts once for each of its distinct countries.
    """
    reported = wh.stg.filter(F.col("overall_status").isNotNull()).withColumn("_row", F.monotonically_increasing_id())
    due = (F.col("completion_date") < F.lit(as_of)) & ~F.col("overall_status").isin(CONCLUDED)
    facts = reported.withColumns({"_unknown": F.col("overall_status") == "UNKNOWN", "_due": F.coalesce(due, F.lit(False))})
    tokens = explode_json_array(facts, "countries", keep=["_row", "_unknown", "_due"])
    named = tokens.withColumn("country_name", trim_spaces(F.col("token"))).drop("token").distinct()
    known = named.join(wh.country.df.select("country_name"), "country_name")
    counted = known.groupBy(F.col("country_name").alias("country")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if("_unknown").alias("n_unknown"), F.count_if("_due").alias("n_overdue")
    )
    shares = {f"{n}_pct": pct(F.col(f"n_{n}"), F.col("total")) for n in ("unknown", "overdue")}
    return counted.withColumns(shares)
