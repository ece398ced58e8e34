"""Matched industry and other trials against rows worked out by hand and a search for missed partners."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.test_over_time import _raw
from trialscope.plans import matching
from trialscope.plans.warehouse import stg_trials
from trialscope.sources.storage import fresh_dir

SCORED = "nct_id string, is_industry boolean, is_abandoned boolean, stratum string, score double"


@pytest.mark.parametrize("task_rows", [1000, 60])
def test_partners_fit_and_none_are_missed(spark, task_rows):
    rng = random.Random(5)
    # one stratum holds most trials; scores are coarse, so that many are equal
    rows = [(f"N{i}", rng.random() < 0.3, False, rng.choice("AAAAB"), rng.randrange(40) / 40 + rng.choice([0, 0.011])) for i in range(240)]
    found = matching.match_trials(spark.createDataFrame(rows, SCORED), fresh_dir(spark, "pairs"), task_rows=task_rows).collect()
    trial = {r.nct_id: r for r in found}
    assert len(found) == len(trial) == len(rows)
    fits = lambda a, b: a.is_industry != b.is_industry and a.stratum == b.stratum and abs(a.score - b.score) <= 0.05
    matched = [r for r in found if r.match_id]
    assert len(matched) > 100
    assert all(trial[r.match_id].match_id == r.nct_id and fits(r, trial[r.match_id]) for r in matched)
    single = [r for r in found if not r.match_id]
    assert not any(fits(a, b) for a in single for b in single)


def test_open_strata_sees_partners_across_bins(spark):
    trial = lambda stratum, side, score: (f"{stratum}{score}", side, False, stratum, score)
    rows = [
        trial("near", True, 0.249), trial("near", False, 0.298),
        trial("far", True, 0.20), trial("far", False, 0.26),
        trial("same side", True, 0.5), trial("same side", True, 0.51),
        trial("behind others", False, 0.1), trial("behind others", False, 0.3), trial("behind others", True, 0.34),
    ]
    assert {r.stratum for r in matching.open_strata(spark.createDataFrame(rows, SCORED)).collect()} == {"near", "behind others"}


def test_compared_trials(spark, tmp_path):
    # made-up trials for the test
    base = {"overall_status": "COMPLETED", "start_date": "2015-03-01", "lead_sponsor_class": "INDUSTRY", "phases": "PHASE2|PHASE1", "enrollment_count": 10}
    rows = [
        {**base, "nct_id": "industry"},
        {**base, "nct_id": "industry"},
        {**base, "nct_id": "other", "lead_sponsor_class": "NIH", "overall_status": "WITHDRAWN", "phases": "PHASE1|PHASE2|PHASE2"},
        {**base, "nct_id": "other year", "lead_sponsor_class": "NIH", "start_date": "2016-02"},
        {**base, "nct_id": "differs", "brief_title": "first"},
        {**base, "nct_id": "differs", "brief_title": None},
        {**base, "nct_id": "running", "overall_status": "RECRUITING"},
        {**base, "nct_id": "undated", "start_date": None},
        {**base, "nct_id": "unlabelled", "lead_sponsor_class": "UNKNOWN"},
        {**base, "nct_id": None},
    ]
    stg = stg_trials(_raw(spark, rows))
    trials = matching.concluded_trials(stg)
    assert {r.nct_id for r in trials.collect()} == {"industry", "other", "other year"} and trials.count() == 3
    scored = matching.score_trials(trials)
    assert {r.nct_id: (r.is_industry, r.is_abandoned, r.stratum) for r in scored.collect()} == {
        "industry": (True, False, "2015|PHASE1|PHASE2"),
        "other": (False, True, "2015|PHASE1|PHASE2"),
        "other year": (False, False, "2016|PHASE1|PHASE2"),
    }
    out = f"{tmp_path}/out"
    matched = matching.matched_sponsor_comparison(stg.where("nct_id = 'industry' or nct_id = 'running'"), out)
    assert [tuple(r) for r in matched.collect()] == [("industry", True, False, 1.0, None)]
    assert spark.read.parquet(f"{out}/abandoned_shares").isEmpty()
    assert matching.matched_sponsor_comparison(stg.where("false"), f"{tmp_path}/empty").isEmpty()


def test_abandoned_shares(spark):
    rows = [("a", True, True, "b"), ("b", False, False, "a"), ("c", True, False, "d"), ("d", False, False, "c"), ("e", False, True, None)]
    matched = spark.createDataFrame(rows, "nct_id string, is_industry boolean, is_abandoned boolean, match_id string")
    assert {tuple(r) for r in matching.abandoned_shares(matched).collect()} == {(True, 2, 50.0), (False, 2, 0.0)}
