"""Further reports over ten trials, with values worked out by hand."""

from __future__ import annotations

import pytest

from tests.test_golden import TRIALS, raw_rows
from trialscope.plans import reports
from trialscope.plans.build import publish_relations
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.files import export_marts, publish_table, publish_view
from trialscope.sources.schemas import RAW_NAMES, RAW_SCHEMA
from trialscope.sources.storage import fresh_dir

# Made-up trials beside the six: one without a status, one of a sponsor class without a label, and two whose
# sponsor names, NULL and the literal 'Unknown', share a key, so that each gives two fact rows.
MORE = [
    ("N7", None, "2015-05-01", None, "PHASE1", 7, "INDUSTRY", None, '["Spain"]', '["DRUG"]'),
    ("N8", "COMPLETED", None, None, None, None, "UNKNOWN", None, '["Spain"]', "[]"),
    ("S1", "COMPLETED", "2015-01-01", "2014-12-31", "PHASE1", 1, "OTHER", None, "[]", "[]"),
    ("S2", "COMPLETED", "2015-01-01", None, "PHASE1", 1, "OTHER", None, "[]", "[]"),
]
CHANGES = {
    "N1": {"primary_completion_date": "2016-03-01", "enrollment_type": "ACTUAL"},
    "N2": {"is_fda_regulated_drug": True},
    "N3": {"primary_completion_date": "2020-02-01", "enrollment_type": "ESTIMATED"},
    "S1": {"lead_sponsor_name": None},
    "S2": {"lead_sponsor_name": "Unknown"},
}


@pytest.fixture(scope="module")
def wh(spark):
    rows = [dict(zip(RAW_NAMES, r)) for r in raw_rows(TRIALS + MORE)]
    rows = [tuple({**r, **CHANGES.get(r["nct_id"], {})}[c] for c in RAW_NAMES) for r in rows]
    cmap = spark.createDataFrame([], "condition_name_raw string, condition_name_normalized string")
    return Warehouse(spark.createDataFrame(rows, RAW_SCHEMA), cmap, store=fresh_dir(spark, "golden"))


def _counts(df, *keys):
    return {tuple(r[k] for k in keys): (r["total"], r["completed"], r["abandoned"]) for r in df.collect()}


def test_rates_by_start_year(wh):
    assert [tuple(r) for r in reports.rates_by_start_year(wh).collect()] == [
        (2010, 1, 1, 0, 100.0, 0.0, 100.0, 0.0),
        (2012, 1, 0, 1, 0.0, 100.0, 0.0, 100.0),
        (2015, 5, 5, 0, 100.0, 0.0, 100.0, 0.0),
        (2018, 1, 0, 1, 0.0, 100.0, 0.0, 100.0),
        (2020, 1, 1, 0, 100.0, 0.0, 100.0, 0.0),
        (2024, 1, 0, 0, 0.0, 0.0, None, None),
    ]


def test_tie_out_shows_fan_out_and_missing_status(wh):
    assert {tuple(r) for r in reports.tie_out_status_counts(wh).collect()} == {
        ("COMPLETED", 8, 6, False), (None, None, 1, False),
        ("TERMINATED", 1, 1, True), ("WITHDRAWN", 1, 1, True), ("RECRUITING", 1, 1, True),
    }


def test_crossed_rates(wh):
    assert _counts(reports.rates_by_phase_and_sponsor_class(wh), "phase_label", "sponsor_class_label") == {
        ("Phase I", "Industry"): (1, 1, 0), ("Phase I", "NIH"): (1, 0, 1), ("Phase I", "Other"): (4, 4, 0),
        ("Phase II", "Industry"): (1, 1, 0), ("Phase II", "NIH"): (1, 0, 1), ("Phase III", "Other"): (1, 0, 0),
    }
    assert _counts(reports.rates_by_country_and_phase(wh, min_total=1), "country", "phase_label") == {
        ("Spain", "Phase I"): (2, 1, 1), ("Spain", "Phase II"): (1, 0, 1),
        ("Canada", "Phase I"): (1, 0, 1), ("Canada", "Phase II"): (1, 0, 1), ("Canada", "Phase III"): (1, 0, 0),
    }
    assert list(_counts(reports.rates_by_country_and_phase(wh, min_total=2), "country", "phase_label")) == [("Spain", "Phase I")]
    assert _counts(reports.rates_by_start_year_and_phase(wh), "year", "phase_label") == {
        (2012, "Phase II"): (1, 0, 1), (2015, "Phase I"): (5, 5, 0), (2018, "Phase I"): (1, 0, 1),
        (2018, "Phase II"): (1, 0, 1), (2020, "Phase II"): (1, 1, 0), (2024, "Phase III"): (1, 0, 0),
    }
    assert _counts(reports.rates_by_sponsor_class_and_start_year(wh), "sponsor_class_label", "year") == {
        ("Industry", 2015): (1, 1, 0), ("Industry", 2020): (1, 1, 0), ("NIH", 2010): (1, 1, 0),
        ("NIH", 2018): (1, 0, 1), ("Other", 2015): (4, 4, 0), ("Other", 2024): (1, 0, 0),
    }


def test_rates_by_regulation_countries_and_sponsor(wh):
    assert [tuple(r) for r in reports.rates_by_fda_regulation(wh).collect()] == [
        (False, False, 10, 8, 1, 80.0, 10.0), (True, False, 1, 0, 1, 0.0, 100.0)
    ]
    assert _counts(reports.rates_by_country_count(wh), "country_band") == {("0",): (4, 3, 1), ("1",): (4, 3, 0), ("2-4",): (1, 0, 1)}
    leaders = [tuple(r)[1:6] for r in reports.sponsor_leaderboard(wh, min_total=2).collect()]
    assert leaders == [
        ("INDUSTRY", "Acme", 2, 2, 0), ("NIH", "Acme", 2, 1, 1), ("OTHER", "Unknown", 2, 2, 0),
        ("OTHER", "Unknown", 2, 2, 0), ("UNKNOWN", "Acme", 2, 1, 1),
    ]


def test_durations_and_enrollment(wh):
    days = [tuple(r) for r in reports.duration_by_phase(wh).collect()]
    assert days == [("Phase I", 3, pytest.approx(364 / 3), -1, 366), ("Phase II", 1, 30.0, 30, 30)]
    assert [tuple(r) for r in reports.reporting_lag_by_sponsor_class(wh).collect()] == [("Industry", 2, 4.0, 1)]
    assert [tuple(r) for r in reports.enrollment_by_intervention(wh).collect()] == [
        ("DRUG", 4, 300.0, 1000), ("BEHAVIORAL", 1, 0.0, 0), ("DEVICE", 1, 50.0, 50)
    ]
    assert {tuple(r) for r in reports.enrollment_type_by_outcome(wh).collect()} == {
        ("completed", "ACTUAL", 1, 0), ("completed", "ESTIMATED", 1, 0), ("completed", None, 6, 1),
        ("abandoned", None, 2, 0), ("ongoing_or_other", None, 1, 1),
    }


def test_starts_by_month_and_sponsor_mix(wh):
    assert [tuple(r) for r in reports.trial_starts_by_month(wh).collect()] == [
        ("2010-01", 1, 1), ("2012-02", 1, 0), ("2015-01", 4, 4), ("2015-03", 1, 1),
        ("2015-05", 1, 0), ("2018-07", 1, 0), ("2020-01", 1, 1), ("2024-12", 1, 0),
    ]
    assert {tuple(r) for r in reports.sponsor_class_mix_by_country(wh).collect()} == {
        ("Spain", "NIH", 2, 50.0), ("Spain", "Industry", 1, 25.0), ("Canada", "NIH", 1, 50.0), ("Canada", "Other", 1, 50.0)
    }


def test_publishing_replaces_whatever_a_name_held(spark):
    one, two = spark.range(3).toDF("a"), spark.createDataFrame([("x", 1.5)], "b string, c double")
    path = lambda: fresh_dir(spark, "published_test")
    for publish in (publish_table, publish_view):
        name = publish.__name__ + "_test"
        one.write.saveAsTable(name)  # a table that owns its files
        publish(two, name, path())
        assert spark.newSession().table(name).collect() == two.collect()
        kept = [t.name for t in spark.catalog.listTables() if t.name.startswith(name + "_replaced_")]
        assert len(kept) == 1 and spark.table(kept[0]).count() == 3
        spark.sql(f"DROP TABLE {kept[0]}")
        one.createOrReplaceTempView(name)
        publish(one, name, path())
        assert spark.table(name).columns == ["a"] and spark.newSession().table(name).count() == 3
        publish_view(two, name, path())
        publish_table(two, name, path())
        assert spark.table(name).collect() == two.collect()


def test_relations_are_published_and_exported_anew(spark, wh):
    expected = {"raw_trials": ("table", 10), "stg_trials": ("view", 10), "fct_trials": ("table", 12), "dim_status": ("table", 5)}
    for _ in range(2):
        found = {r["relation"]: (r["kind"], r["row_count"]) for r in publish_relations(wh, fresh_dir(spark, "published_test")).collect()}
        assert len(found) == 15 and expected.items() <= found.items()
    assert spark.newSession().table("stg_trials").count() == 10
    for rows in (2, 1):
        export_marts({"dim_test": spark.range(rows)}, fresh_dir(spark, "marts_test"), schema="marts_test")
        assert spark.newSession().table("marts_test.dim_test").count() == rows
