"""A six-trial warehouse whose report values were worked out by hand."""

from __future__ import annotations

import pytest

from trialscope.plans import checks, reports
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.schemas import RAW_NAMES, RAW_SCHEMA

# Made-up trials for the test; every sponsor is named Acme, unlisted columns are NULL.
TRIALS = [
    ("N1", "COMPLETED", "2015-03-10", "2016-03-10", "PHASE1", 20, "INDUSTRY", "COVID-19|Covid19", '["Spain"]', '["DRUG"]'),
    ("N2", "TERMINATED", "2018-07", "2019-01", "PHASE1|PHASE2", 50, "NIH", "Covid19", '["Spain", "Canada"]', '["DRUG", "DEVICE"]'),
    ("N3", "COMPLETED", "2020-01-01", "2020-01-31", "PHASE2", 1000, "INDUSTRY", "Healthy Volunteers", "[]", '["DRUG"]'),
    ("N4", "RECRUITING", "2024-12-31", "2025-01-01", "PHASE3", None, "OTHER", "Asthma", '["Canada"]', "[]"),
    ("N5", "WITHDRAWN", "2012-02-29", None, "PHASE2", 0, "UNKNOWN", None, "[]", '["BEHAVIORAL"]'),
    ("N6", "COMPLETED", "2010-01-01", "2011", "EARLY_PHASE1", 130, "NIH", "Asthma", '["Spain"]', '["DRUG"]'),
]
GIVEN = [
    "nct_id", "overall_status", "start_date", "completion_date", "phases", "enrollment_count",
    "lead_sponsor_class", "conditions", "countries", "intervention_types",
]


def raw_rows(trials, **fixed):
    out = []
    for t in trials:
        row = dict.fromkeys(RAW_NAMES)
        row.update(zip(GIVEN, t))
        row.update(
            lead_sponsor_name="Acme",
            is_fda_regulated_drug=False,
            is_fda_regulated_device=False,
            locations_count=0,
            disposition_events="[]",
        )
        row.update(fixed)
        out.append(tuple(row[c] for c in RAW_NAMES))
    return out


@pytest.fixture(scope="module")
def wh(spark):
    raw = spark.createDataFrame(raw_rows(TRIALS), RAW_SCHEMA)
    cmap = spark.createDataFrame([("Covid19", "COVID-19")], "condition_name_raw string, condition_name_normalized string")
    return Warehouse(raw, cmap)


def _rates(df, key):
    return {r[key]: tuple(r[c] for c in ("total", "completed", "abandoned", "c_pct", "a_pct")) for r in df.collect()}


def test_durations_and_keys(wh):
    dur = {r["nct_id"]: r["duration_days"] for r in wh.fact.collect()}
    assert dur == {"N1": 366, "N2": 184, "N3": 30, "N4": None, "N5": None, "N6": None}
    assert [r[0] for r in wh.status.df.orderBy("status_id").select("status_code").collect()] == [
        "COMPLETED", "RECRUITING", "TERMINATED", "WITHDRAWN"
    ]
    assert [r[0] for r in wh.phase.df.orderBy("phase_id").select("phase_code").collect()] == [
        "EARLY_PHASE1", "PHASE1", "PHASE2", "PHASE3"
    ]
    assert [r[0] for r in wh.condition.df.orderBy("condition_id").select("condition_name_raw").collect()] == [
        "Asthma", "COVID-19", "Covid19", "Healthy Volunteers"
    ]
    counts = {n: wh.model(n).count() for n in ("brg_trial_phase", "brg_trial_condition", "brg_trial_country", "brg_trial_intervention")}
    assert counts == {"brg_trial_phase": 7, "brg_trial_condition": 6, "brg_trial_country": 5, "brg_trial_intervention": 6}


def test_reports(wh):
    assert tuple(reports.trial_overview(wh).first()) == (6, 240.0, 198.0)
    assert {tuple(r) for r in reports.status_distribution(wh).collect()} == {
        ("Completed", 3), ("Recruiting", 1), ("Terminated", 1), ("Withdrawn", 1)
    }
    by_phase = reports.rates_by_phase(wh)
    assert [r[0] for r in by_phase.collect()] == ["Phase I", "Phase II", "Phase III"]
    assert _rates(by_phase, "phase_label") == {
        "Phase I": (2, 1, 1, 50.0, 50.0), "Phase II": (3, 1, 2, 33.3, 66.7), "Phase III": (1, 0, 0, 0.0, 0.0)
    }
    assert _rates(reports.rates_by_sponsor_class(wh), "sponsor_class_label") == {
        "Industry": (2, 2, 0, 100.0, 0.0), "NIH": (2, 1, 1, 50.0, 50.0), "Other": (1, 0, 0, 0.0, 0.0)
    }
    assert _rates(reports.rates_by_intervention(wh), "intervention_name") == {
        "DRUG": (4, 3, 1, 75.0, 25.0), "BEHAVIORAL": (1, 0, 1, 0.0, 100.0), "DEVICE": (1, 0, 1, 0.0, 100.0)
    }
    bands = reports.rates_by_enrollment_band(wh)
    assert [r[0] for r in bands.collect()] == ["<50", "50-99", "100-199", "1000+"]
    assert _rates(bands, "band") == {
        "<50": (2, 1, 1, 50.0, 50.0), "50-99": (1, 0, 1, 0.0, 100.0),
        "100-199": (1, 1, 0, 100.0, 0.0), "1000+": (1, 1, 0, 100.0, 0.0),
    }
    assert _rates(reports.rates_by_condition(wh, min_total=1), "condition") == {
        "COVID-19": (3, 2, 1, 66.7, 33.3), "Asthma": (2, 1, 0, 50.0, 0.0)
    }
    assert _rates(reports.rates_by_country(wh), "country") == {
        "Spain": (3, 2, 1, 66.7, 33.3), "Canada": (2, 0, 1, 0.0, 50.0)
    }
    assert tuple(reports.global_kpis(wh).first()) == (6, 3, 2, 50.0, 33.3, 60.0, 40.0)


def test_all_45_checks_pass(wh):
    got = checks.run_checks(wh).collect()
    assert len(got) == 45
    assert len({(r.check_model, r.check_column, r.check_type) for r in got}) == 45
    assert [r for r in got if r.failures != 0] == []


def test_checks_find_planted_defects(spark):
    # Made-up defects for the test: a repeated id, a NULL status, a start outside the window,
    # completion before start, and a negative enrollment.
    trials = TRIALS + [
        ("N1", "COMPLETED", "2015-03-10", "2016-03-10", "PHASE1", 20, "INDUSTRY", None, "[]", "[]"),
        ("N7", None, "2009-12-31", "2015-01-01", "PHASE2", -1, "NIH", None, "[]", "[]"),
        ("N8", "COMPLETED", "2016-01-10", "2016-01-09", "PHASE2", 5, "NIH", None, "[]", "[]"),
    ]
    raw = spark.createDataFrame(raw_rows(trials), RAW_SCHEMA)
    cmap = spark.createDataFrame([("Covid19", "COVID-19")], "condition_name_raw string, condition_name_normalized string")
    w = Warehouse(raw, cmap)
    failing = {(r.check_model, r.check_column, r.check_type): r.failures for r in checks.run_checks(w).collect() if r.failures}
    assert failing == {
        ("stg_trials", "nct_id", "unique"): 1,
        ("fct_trials", "nct_id", "unique"): 1,
        ("fct_trials", "status_id", "not_null"): 1,
        ("fct_trials", "date_id_start", "not_null"): 1,
        ("fct_trials", "duration_days", "non_negative"): 1,
        ("fct_trials", "enrollment_count", "non_negative"): 1,
    }
    assert {tuple(r) for r in checks.null_fact_keys(w).collect()} == {("N7", "status_id"), ("N7", "date_id_start")}
    assert [tuple(r)[0] for r in checks.negative_duration_trials(w).collect()] == ["N8"]
    assert [tuple(r) for r in checks.negative_enrollment_trials(w).collect()] == [("N7", -1)]
    # A NULL status is in no report.
    assert reports.trial_overview(w).first()["total_trials"] == 8


def test_sponsor_fan_out(spark):
    # Made-up pair of trials for the test: one class, names NULL and the literal 'Unknown'.
    trials = [
        ("S1", "COMPLETED", "2015-01-01", None, "PHASE1", 1, "OTHER", None, "[]", "[]"),
        ("S2", "COMPLETED", "2015-01-01", None, "PHASE1", 1, "OTHER", None, "[]", "[]"),
    ]
    rows = raw_rows(trials)
    name = RAW_NAMES.index("lead_sponsor_name")
    rows = [r[:name] + (n,) + r[name + 1 :] for r, n in zip(rows, [None, "Unknown"])]
    w = Warehouse(spark.createDataFrame(rows, RAW_SCHEMA), spark.createDataFrame([], "condition_name_raw string, condition_name_normalized string"))
    assert w.fact.count() == 4
    got = {(r.check_model, r.check_column, r.check_type): r.failures for r in checks.run_checks(w).collect()}
    assert got[("fct_trials", "nct_id", "unique")] == 2
    collisions = [tuple(r) for r in checks.sponsor_key_collisions(w).collect()]
    assert collisions == [("OTHER", "Unknown", 2, 2)]


# Listed sites and stated purposes of the six trials: N4 gives no site count, N5 no purpose.
SITES = {"N1": 1, "N2": 12, "N3": 1, "N4": None, "N5": 0, "N6": 60}
PURPOSES = {"N1": "TREATMENT", "N2": "TREATMENT", "N3": "PREVENTION", "N4": "TREATMENT", "N5": None, "N6": "PREVENTION"}


def test_rates_by_site_count_and_primary_purpose(spark):
    rows = []
    for r in raw_rows(TRIALS):
        row = dict(zip(RAW_NAMES, r))
        row.update(locations_count=SITES[row["nct_id"]], primary_purpose=PURPOSES[row["nct_id"]])
        rows.append(tuple(row[c] for c in RAW_NAMES))
    cmap = spark.createDataFrame([], "condition_name_raw string, condition_name_normalized string")
    wh = Warehouse(spark.createDataFrame(rows, RAW_SCHEMA), cmap)
    cols = ("total", "completed", "abandoned", "c_pct", "a_pct", "c_pct_concluded", "a_pct_concluded")

    sites = reports.rates_by_site_count(wh).collect()
    assert [(r["site_band"], *(r[c] for c in cols)) for r in sites] == [
        ("0", 1, 0, 1, 0.0, 100.0, 0.0, 100.0),
        ("1", 2, 2, 0, 100.0, 0.0, 100.0, 0.0),
        ("10-49", 1, 0, 1, 0.0, 100.0, 0.0, 100.0),
        ("50+", 1, 1, 0, 100.0, 0.0, 100.0, 0.0),
    ]

    purposes = reports.rates_by_primary_purpose(wh).collect()
    assert [(r["primary_purpose"], *(r[c] for c in cols)) for r in purposes] == [
        ("TREATMENT", 3, 1, 1, 33.3, 33.3, 50.0, 50.0),
        ("PREVENTION", 2, 2, 0, 100.0, 0.0, 100.0, 0.0),
        (None, 1, 0, 1, 0.0, 100.0, 0.0, 100.0),
    ]
