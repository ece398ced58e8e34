"""Whole-warehouse jobs write what they report, and query plans stay on the JVM and partitioned."""

from __future__ import annotations

import os

import pytest

from tests.compare import normalized, spark_rows
from trialscope.plans import build, jobs
from trialscope.plans.warehouse import MART_NAMES, MODEL_ORDER
from trialscope.sources import fresh_dir

PLAN_QUERIES = [
    "rates_by_phase",
    "rates_by_country",
    "rates_by_condition_and_country",
    "rates_by_country_and_phase",
    "fct_trials",
    "brg_trial_condition",
    "run_warehouse_checks",
    "approx_distinct_conditions_by_country",
    "land_registry_pages",
    "upsert_trial_records",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_have_no_python_or_cartesian_steps(spark, sf001, name, capsys):
    plan = _plan(getattr(jobs, name)(spark, sf001), capsys)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf001, capsys):
    plan = _plan(jobs.warehouse(spark, sf001).brg_phase, capsys)
    assert "ReadSchema: struct<nct_id:string,phases:string>" in plan
    assert "IsNotNull(phases)" in plan


def test_build_writes_every_model(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    counts = dict(build.build_trial_warehouse(wh, fresh_dir(spark, "test_build")).collect())
    assert list(counts) == MODEL_ORDER or set(counts) == set(MODEL_ORDER)
    fresh = jobs.warehouse(spark, sf001)
    for name in MODEL_ORDER:
        assert counts[name] == fresh.model(name).count()


def test_rebuild_gives_the_same_tables(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    one = wh.build(fresh_dir(spark, "test_rebuild"))
    two = jobs.warehouse(spark, sf001).build(fresh_dir(spark, "test_rebuild"))
    for name in ("dim_sponsor", "dim_condition", "fct_trials", "brg_trial_condition"):
        assert spark_rows(one.model(name)) == spark_rows(two.model(name))


def test_export_marts_reads_back_types_and_rows(spark, sf001):
    wh = jobs.warehouse(spark, sf001)
    folder = fresh_dir(spark, "test_export")
    counts = dict(build.export_mart_folders(wh, folder).collect())
    assert set(counts) == set(MART_NAMES)
    for name in MART_NAMES:
        back = spark.read.parquet(f"{folder}/{name}")
        assert back.schema.simpleString() == wh.model(name).schema.simpleString()
        assert counts[name] == back.count()


def test_raw_csv_round_trip_of_extract(spark, data_root):
    folder = os.path.join(data_root, "odd")
    src = jobs.extract(spark, folder)
    back = jobs.export_raw_csv(spark, folder)
    assert back.schema == src.schema
    from pyspark.sql import functions as F

    def cleaned(df):
        cols = []
        for f in df.schema.fields:
            c = F.col(f.name)
            if f.dataType.simpleString() == "string":
                c = F.when(F.translate(c, "\n\r", " ") != "", F.translate(c, "\n\r", " "))
            cols.append(c.alias(f.name))
        return df.select(cols)

    assert spark_rows(back) == spark_rows(cleaned(src))


def test_report_pack_counts_match_reports(spark, sf001):
    got = dict(jobs.exploration_report_pack(spark, sf001).collect())
    wh = jobs.warehouse(spark, sf001)
    for name, make in build.REPORT_PACK.items():
        assert got[name] == make(wh).count()


def test_incremental_refresh_equals_build_over_merged_records(spark, sf001):
    counts = dict(jobs.incremental_warehouse_refresh(spark, sf001).collect())
    records = jobs.upsert_trial_records(spark, sf001)
    from trialscope.plans.warehouse import Warehouse
    from trialscope.sources.schemas import RAW_NAMES

    wh = Warehouse(records.select(RAW_NAMES), jobs.condition_map(spark, sf001))
    expected = dict(wh.row_counts().collect())
    assert counts == expected


def test_in_scope_is_the_in_window_main_phase_cell(spark, sf001):
    cells = {(r[0], r[1]): r[2] for r in jobs.scope_exclusion_report(spark, sf001).collect()}
    assert cells[("in_window", True)] == jobs.in_scope_studies(spark, sf001).count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(jobs.rates_by_condition_and_country(spark, sf001))
        b = spark_rows(jobs.dim_condition(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert spark_rows(jobs.rates_by_condition_and_country(spark, sf001)) == a
        assert spark_rows(jobs.dim_condition(spark, sf001)) == b
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_unmapped_and_suggestions_are_consistent(spark, sf001):
    unmapped = {r[0] for r in jobs.unmapped_condition_spellings(spark, sf001).collect()}
    mapped = {r[0] for r in jobs.condition_map(spark, sf001).select("condition_name_raw").collect()}
    assert not unmapped & mapped
    sugg = jobs.suggest_condition_mapping(spark, sf001)
    targets = {r[1] for r in sugg.collect()}
    names = {r[0] for r in sugg.collect()}
    assert targets <= names
    assert normalized([(t, t) for t in targets]) == normalized(
        [(r[0], r[1]) for r in sugg.filter("condition_name_raw = condition_name_normalized").collect()]
    )
