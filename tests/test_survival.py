"""Time to outcome: incidences worked out by hand and by a plain loop over single trials."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from trialscope.plans import jobs
from trialscope.plans.survival import follow_up, time_to_outcome_by_phase

RAW = "start_date string, completion_date string, overall_status string, phases string"


def test_incidence_by_hand(spark):
    raw = spark.createDataFrame(
        [
            ("2020-01-01", "2020-12-31", "COMPLETED", "PHASE1| PHASE1|NA"),  # day 365: within one year
            ("2020-01-01", "2021-06", "TERMINATED", "PHASE1"),
            ("2023-12-31", "2024-02-01", "RECRUITING", "PHASE1"),  # running: 366 days of follow-up
            ("2020-01-01", "2025-03-01", "COMPLETED", "PHASE1|PHASE2"),  # ends after the window: running
            ("2020-01-01", None, "COMPLETED", "PHASE1"),
            ("2020-01-02", "2020-01-01", "COMPLETED", "PHASE1"),
            ("2009-01-01", "2020-01-01", "COMPLETED", "PHASE1"),
            ("2020-01-01", "2020-01-01", None, "PHASE1"),
            ("2020-01-01", "2020-01-01", "COMPLETED", None),
        ],
        RAW,
    )
    got = {(r["phase_label"], r["years"]): tuple(r)[2:] for r in time_to_outcome_by_phase(raw).collect()}
    assert len(got) == 20
    assert got["Phase I", 1] == (4, 25.0, 0.0)
    # Three of four still run after the first; one is censored before the next of the last two ends.
    assert got["Phase I", 2] == (4, 25.0, pytest.approx(37.5))
    assert got["Phase I", 10] == got["Phase I", 2]
    assert got["Phase II", 10] == (1, 0.0, 0.0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incidence_matches_a_loop(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    trials = {}
    for r in follow_up(jobs.extract(spark, folder)).collect():
        trials.setdefault(r["phase_label"], []).append((r["day"], "c" if r["completed"] else "a" if r["abandoned"] else "-"))
    expected = {}
    for phase, ends in trials.items():
        for years in range(1, 11):
            running, reached = 1.0, Counter()
            for day in sorted({d for d, _ in ends if d <= 365 * years}):
                at_risk = sum(d >= day for d, _ in ends)
                share = {k: running * ends.count((day, k)) / at_risk for k in "ca"}
                reached.update(share)
                running -= sum(share.values())
            expected[phase, years] = (len(ends), reached["c"] * 100, reached["a"] * 100)
    got = {(r["phase_label"], r["years"]): tuple(r)[2:] for r in jobs.time_to_outcome_by_phase(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)
