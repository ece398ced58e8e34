"""Approximate reports within their error bounds, and the abandonment models on held-out data."""

from __future__ import annotations

import os

import duckdb
import pytest

from trialscope.plans import jobs, modeling

SCALES = ["sf0.01", "odd", "sf0.1"]


def _exact(spark, folder: str, query: str) -> list[tuple]:
    """Rows of a query over the written models; `reported` holds the facts with a status."""
    con, built = duckdb.connect(), jobs.built_warehouse(spark, folder)
    for name in ("brg_trial_phase", "brg_trial_condition", "brg_trial_country", "dim_phase", "dim_sponsor", "fct_trials"):
        con.register(name, built.model(name).toArrow())
    con.execute("create view reported as select * from fct_trials where status_id is not null")
    return con.execute(query).fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_conditions_by_country_within_five_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(
        _exact(spark, folder, "select c.country_name, count(distinct b.condition_name) from brg_trial_country c "
                "left join brg_trial_condition b on b.nct_id = c.nct_id group by c.country_name")
    )
    got = dict(jobs.approx_distinct_conditions_by_country(spark, folder).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


@pytest.mark.parametrize("scale", SCALES)
def test_enrollment_quantiles_rank_within_one_percent(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    values = {}
    for label, e in _exact(spark, folder, "select p.phase_label, f.enrollment_count from brg_trial_phase b join dim_phase p on p.phase_id = b.phase_id "
            "join reported f on f.nct_id = b.nct_id where p.is_main_phase and f.enrollment_count is not null"):
        values.setdefault(label, []).append(e)
    got = {r["phase_label"]: r for r in jobs.approx_enrollment_quantiles_by_phase(spark, folder).collect()}
    assert set(got) == set(values)
    for label, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[label]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[label][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_top_conditions_threshold(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    counts = dict(
        _exact(spark, folder, "select condition_name, count(*) from brg_trial_condition group by 1")
    )
    n = sum(counts.values())
    got = dict(jobs.approx_top_conditions(spark, folder).collect())
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
        if name in got:
            assert c >= 0.009 * n
            assert abs(got[name] - c) <= 0.001 * n


def test_risk_model_beats_chance_on_later_trials(spark, data_root):
    row = jobs.abandonment_risk_model(spark, os.path.join(data_root, "sf0.1")).first()
    assert row["n_train"] > 0 and row["n_test"] > 0
    if row["n_test"] >= 500:
        assert row["auc"] >= 0.60


def test_factor_effects_cover_each_factor(spark, data_root):
    got = jobs.abandonment_factor_effects(spark, os.path.join(data_root, "sf0.01"))
    factors = {r[0] for r in got.select("factor").distinct().collect()}
    assert {"phase", "sponsor_class", "size", "intervention", "country"} <= factors


def test_duration_quantiles_rank_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    values = {}
    for label, d in _exact(spark, folder, "select sp.sponsor_class_label, f.duration_days from reported f join dim_sponsor sp on sp.sponsor_id = f.sponsor_id "
            "where f.is_completed and f.duration_days is not null "
            "and sp.lead_sponsor_class in ('INDUSTRY', 'NIH', 'OTHER', 'OTHER_GOV', 'NETWORK', 'FED', 'INDIV')"):
        values.setdefault(label, []).append(d)
    got = {r["sponsor_class_label"]: r for r in jobs.duration_quantiles_by_sponsor_class(spark, folder).collect()}
    assert set(got) == set(values)
    for label, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[label]["n_trials"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            ranks = [i + 1 for i, x in enumerate(vals) if x == got[label][col]]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_small_trials_raise_the_odds_of_abandonment(spark, data_root):
    effects = {
        (r["factor"], r["level"]): r["odds_ratio"]
        for r in jobs.abandonment_factor_effects(spark, os.path.join(data_root, "sf0.1")).collect()
    }
    sizes = {level: odds for (factor, level), odds in effects.items() if factor == "size"}
    assert max(sizes, key=sizes.get) == "<50" and 1.0 in sizes.values()


def test_scores_of_open_trials_hold_on_later_ones(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = jobs.score_open_trials(spark, folder)
    assert scores.where("risk is null or risk < 0 or risk > 1").count() == 0
    assert scores.count() == scores.select("nct_id", "outcome").distinct().count()
    stg = jobs.stg_trials(spark, folder)
    still_open = stg.where("overall_status not in ('COMPLETED', 'TERMINATED', 'WITHDRAWN', 'SUSPENDED')")
    assert scores.where("outcome = 'open'").count() == still_open.select("nct_id").distinct().count()
    judged = [(r["risk"], r["outcome"] == "abandoned") for r in scores.where("outcome <> 'open'").collect()]
    bad, good = [r for r, a in judged if a], [r for r, a in judged if not a]
    assert len(judged) >= 500
    auc = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / (len(bad) * len(good))
    assert auc >= 0.60
    assert abs(sum(r for r, _ in judged) / len(judged) - len(bad) / len(judged)) <= 0.10


def test_scores_without_concluded_trials(spark, sf0001):
    stg = jobs.stg_trials(spark, sf0001).where("overall_status = 'RECRUITING'")
    assert {r["risk"] for r in modeling.score_open_trials(stg).collect()} == {0.5}
