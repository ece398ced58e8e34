"""The warehouse's 45 data tests and the row-level reports behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.joins import orphans
from trialscope.operators.quality import relationship_count, row_check_counts, unique_count
from trialscope.plans.warehouse import Warehouse

DIMENSION_KEYS = {
    "dim_date": "date_id",
    "dim_status": "status_id",
    "dim_phase": "phase_id",
    "dim_sponsor": "sponsor_id",
    "dim_condition": "condition_id",
    "dim_country": "country_id",
    "dim_intervention_type": "intervention_type_id",
}
# Each bridge, its member key and the dimension that key refers to.
BRIDGES = {
    "brg_trial_phase": ("phase_id", "dim_phase"),
    "brg_trial_condition": ("condition_id", "dim_condition"),
    "brg_trial_country": ("country_id", "dim_country"),
    "brg_trial_intervention": ("intervention_type_id", "dim_intervention_type"),
}
# Referential-integrity tests of the fact: column, parent model, parent key.
FACT_REFERENCES = [
    ("status_id", "dim_status", "status_id"),
    ("sponsor_id", "dim_sponsor", "sponsor_id"),
    ("date_id_start", "dim_date", "date_id"),
    ("date_id_primary_completion", "dim_date", "date_id"),
    ("date_id_completion", "dim_date", "date_id"),
    ("date_id_first_posted", "dim_date", "date_id"),
]


def _references(wh: Warehouse) -> list[tuple[str, str, str, str]]:
    """All fourteen (child model, column, parent model, parent key) tests."""
    refs = [("fct_trials", c, p, k) for c, p, k in FACT_REFERENCES]
    for brg, (key, dim) in BRIDGES.items():
        refs.append((brg, "nct_id", "fct_trials", "nct_id"))
        refs.append((brg, key, dim, DIMENSION_KEYS[dim]))
    return refs


def run_checks(wh: Warehouse) -> DataFrame:
    """One row per data test with its number of failing rows; 0 is a pass.

    Row-level tests (not-null, non-negative) take one aggregate pass per
    table; uniqueness is a grouped count; referential integrity an anti join.
    All 45 results come back as one DataFrame, in one job.
    """
    parts = [
        row_check_counts("stg_trials", wh.stg, ["nct_id"]),
        unique_count("stg_trials", wh.stg, "nct_id"),
    ]
    for dim, key in DIMENSION_KEYS.items():
        df = wh.model(dim)
        parts.append(row_check_counts(dim, df, [key]))
        parts.append(unique_count(dim, df, key))
    fact = wh.fact
    parts.append(
        row_check_counts(
            "fct_trials",
            fact,
            ["nct_id", "status_id", "sponsor_id", "date_id_start"],
            ["duration_days", "enrollment_count"],
        )
    )
    parts.append(unique_count("fct_trials", fact, "nct_id"))
    for brg, (key, _) in BRIDGES.items():
        parts.append(row_check_counts(brg, wh.model(brg), ["nct_id", key]))
    for child, col, parent, key in _references(wh):
        parts.append(relationship_count(child, wh.model(child), col, wh.model(parent), key))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(wh: Warehouse) -> DataFrame:
    """Every child row failing one of the fourteen referential-integrity tests."""
    parts = []
    for child, col, parent, key in _references(wh):
        bad = orphans(wh.model(child).select(col), col, wh.model(parent), key)
        value = F.col(col).cast("string")
        if col.startswith("date_id"):
            value = F.date_format(F.col(col), "yyyy-MM-dd")
        parts.append(
            bad.select(
                F.lit(child).alias("check_model"), F.lit(col).alias("check_column"), value.alias("key_value")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_fact_keys(wh: Warehouse) -> DataFrame:
    """One row per fact row and tested key (status, sponsor, start date) that is NULL."""
    tested = ["status_id", "sponsor_id", "date_id_start"]
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in tested]), lambda x: x.isNotNull()
    )
    return wh.fact.select("nct_id", F.explode(missing).alias("check_column"))


def negative_duration_trials(wh: Warehouse) -> DataFrame:
    """Fact rows whose completion lies before their start."""
    return wh.fact.filter(F.col("duration_days") < 0).select(
        "nct_id", "start_date", "completion_date", "duration_days"
    )


def negative_enrollment_trials(wh: Warehouse) -> DataFrame:
    """Fact rows with a negative enrollment count; 0 and NULL pass."""
    return wh.fact.filter(F.col("enrollment_count") < 0).select("nct_id", "enrollment_count")


def duplicate_trial_ids(wh: Warehouse) -> DataFrame:
    """Registry ids on two or more rows, with how many distinct versions (all 28 raw columns) they have.

    Rows are compared by a SHA-256 digest of all their columns, so that only the
    id and the digest are shuffled.
    """
    raw = wh.raw.filter(F.col("nct_id").isNotNull())
    version = F.sha2(F.to_json(F.struct(*raw.columns)), 256)
    per_version = raw.groupBy("nct_id", version.alias("_version")).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        per_version.groupBy("nct_id")
        .agg(F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .filter(F.col("n_rows") >= 2)
    )


def sponsor_key_collisions(wh: Warehouse) -> DataFrame:
    """Sponsor members sharing one join key, and the raw rows each such key multiplies."""
    shared = (
        wh.sponsor.df.groupBy("lead_sponsor_class", "sponsor_name")
        .agg(F.count(F.lit(1)).alias("n_members"))
        .filter(F.col("n_members") >= 2)
    )
    raw = wh.raw.groupBy(
        "lead_sponsor_class", F.coalesce("lead_sponsor_name", F.lit("Unknown")).alias("sponsor_name")
    ).agg(F.count(F.lit(1)).alias("n_raw_rows"))
    return shared.join(raw, ["lead_sponsor_class", "sponsor_name"], "left").select(
        "lead_sponsor_class",
        "sponsor_name",
        "n_members",
        F.coalesce("n_raw_rows", F.lit(0)).cast("long").alias("n_raw_rows"),
    )
