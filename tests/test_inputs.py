"""Rows worked out by hand for inputs that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.test_golden import TRIALS, raw_rows
from trialscope.operators.joins import orphans
from trialscope.plans import checks, jobs, profiles, reports
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.files import read_raw_csv, write_raw_csv
from trialscope.sources.schemas import RAW_NAMES, RAW_SCHEMA

PAGE = "file_id long, run_id long, page_number int, fetched_at timestamp, http_status int, body string"
MAP = "condition_name_raw string, condition_name_normalized string"


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _page(spark, *bodies):
    at = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(i, 1, i, at, 200, body) for i, body in enumerate(bodies)], PAGE)


@pytest.fixture(scope="module")
def wh(spark):
    cmap = spark.createDataFrame([("Covid19", "COVID-19")], MAP)
    return Warehouse(spark.createDataFrame(raw_rows(TRIALS), RAW_SCHEMA), cmap)


@pytest.fixture(scope="module")
def many_files(spark, sf001):
    """The tables as folders of twelve part files."""
    folder = _scratch()
    for name in ("trial_extract", "condition_map", "registry_pages", "study_designs"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(12).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "name", ["rates_by_phase", "dim_condition", "rates_by_country", "ingest_pages_stream", "streaming_status_counts", "streaming_run_progress"]
)
def test_tables_of_many_files_give_the_same_rows(spark, sf001, many_files, name):
    rows = spark_rows(getattr(jobs, name)(spark, many_files))
    assert rows and rows == spark_rows(getattr(jobs, name)(spark, sf001))


def test_stream_job_called_again_handles_only_unseen_files(spark, sf001, many_files):
    folder, work = _scratch(), _scratch()
    pages = spark.read.parquet(f"{many_files}/registry_pages.parquet").repartition(4, "file_id").cache()
    early = F.pmod("file_id", F.lit(2)) == 0
    pages.where(early).write.parquet(f"{folder}/registry_pages.parquet")
    jobs.ingest_pages_stream(spark, folder, work)
    pages.where(~early).write.mode("append").parquet(f"{folder}/registry_pages.parquet")
    got = jobs.ingest_pages_stream(spark, folder, work)
    handled = spark.read.parquet(f"{work}/tables/pages").select("file_id")  # a file handled again would be there twice
    assert spark_rows(handled) == spark_rows(pages.select("file_id"))
    assert spark_rows(got) == spark_rows(jobs.land_registry_pages(spark, sf001))


def test_stream_job_starts_anew_when_a_handled_file_has_changed(spark, many_files):
    folder = _scratch()
    table = f"{folder}/registry_pages.parquet"
    pages = spark.read.parquet(f"{many_files}/registry_pages.parquet")
    os.makedirs(table)

    def rewrite(name, rows, age):
        source = f"{_scratch()}/rows"
        pages.where(rows).coalesce(1).write.parquet(source)
        shutil.copyfile(glob.glob(f"{source}/*.parquet")[0], f"{table}/{name}")
        os.utime(f"{table}/{name}", (time.time() - age,) * 2)

    def check():
        assert spark_rows(jobs.ingest_pages_stream(spark, folder)) == spark_rows(jobs.land_registry_pages(spark, folder))

    rewrite("a.parquet", "file_id % 2 = 0", 0)
    check()
    rewrite("b.parquet", "file_id % 2 = 1", 30 * 86400)  # lands late, dated a month before
    check()
    rewrite("a.parquet", "file_id % 4 = 0", 5)
    check()


def test_csv_quotes_values_but_not_null(spark):
    # Made-up values for the test: quotes, commas, spaces, line breaks, an empty text and a NULL.
    folder = _scratch() + "/csv"
    schema = "a string, b string, c boolean, d long"
    rows = [('say "hi", you', None, True, 7), (" x\r\ny ", "", None, None), (None, "é", False, 0)]
    write_raw_csv(spark.createDataFrame(rows, schema).coalesce(1), folder)
    (part,) = glob.glob(f"{folder}/*.csv")
    with open(part, encoding="utf-8", newline="") as f:
        assert f.read().splitlines() == ['"a","b","c","d"', '"say ""hi"", you",,"True","7"', '" x y ","",,', ',"é","False","0"']
    back = read_raw_csv(spark, folder, spark.createDataFrame([], schema).schema)
    assert spark_rows(back) == spark_rows(
        spark.createDataFrame([('say "hi", you', None, True, 7), (" x y ", None, None, None), (None, "é", False, 0)], schema)
    )


def test_malformed_events_stop_the_summary(spark):
    def summary(*events):
        rows = [r[:-1] + (e,) for r, e in zip(raw_rows(TRIALS), events)]
        assert RAW_NAMES[-1] == "disposition_events"
        return profiles.disposition_event_summary(spark.createDataFrame(rows, RAW_SCHEMA))

    event = '[{"disposition_type_code": "A", "disposition_description": "", "disposition_date": ""}]'
    assert [tuple(r) for r in summary(event, "[]", "", None).collect()] == [("A", 1, 1, 1)]
    with pytest.raises(Exception, match="MALFORMED"):
        summary(event, '[{"disposition_type_code"').collect()


def test_scope_and_date_shapes(spark):
    # Made-up dates for the test, two of them before the study window.
    dates = ["2015-03-10", "2018-07", "2009-12-31", "2019-02-30", "2015", None]
    start, phases = RAW_NAMES.index("start_date"), RAW_NAMES.index("phases")
    rows = [list(r) for r in raw_rows(TRIALS)]
    for row, date, phase in zip(rows, dates, ["PHASE1", "NA", "PHASE2", "PHASE2", None, "PHASE1|PHASE2"]):
        row[start], row[phases] = date, phase
    raw = spark.createDataFrame([tuple(r) for r in rows], RAW_SCHEMA)
    assert [tuple(r) for r in profiles.in_scope(raw).select("nct_id", "start_date").collect()] == [("N1", dt.date(2015, 3, 10))]
    assert {tuple(r) for r in profiles.scope_exclusion_report(raw).collect()} == {
        ("in_window", True, 1), ("in_window", False, 1), ("outside_window", True, 1), ("unparsed", True, 2), ("unparsed", False, 1)
    }
    shapes = {r["shape"]: (r["n_rows"], r["n_in_window"]) for r in profiles.date_quality_profile(raw).where("date_column = 'start_date'").collect()}
    assert shapes["day"] == (2, 1) and shapes["month"] == (1, 1) and shapes["missing"] == (1, 0)
    assert sum(n for n, _ in shapes.values()) == 6


def test_shares_of_countries_and_conditions(wh):
    shown = reports.country_share(wh, min_total=2).collect()
    assert [(r["country"], r["total"], r["share_pct"]) for r in shown] == [("Spain", 3, 60.0), ("Canada", 2, 40.0)]
    crossed = reports.rates_by_condition_and_country(wh, min_total=2).collect()
    assert [(r["condition"], r["country"], r["total"], r["completed"]) for r in crossed] == [("COVID-19", "Spain", 3, 2)]
    top = {tuple(r)[:4] for r in reports.condition_country_share(wh).collect()}
    assert top == {("COVID-19", "Spain", 3, 75.0), ("COVID-19", "Canada", 1, 25.0), ("Asthma", "Canada", 1, 50.0), ("Asthma", "Spain", 1, 50.0)}


def test_rankings_follow_the_reports(wh):
    got = [tuple(r) for r in reports.completion_rate_rankings(wh).orderBy("report", "position").collect()]
    assert got == [
        ("country", 1, "Canada", 2, 0.0, 50.0), ("country", 2, "Spain", 3, 66.7, 33.3),
        ("intervention", 1, "BEHAVIORAL", 1, 0.0, 100.0), ("intervention", 2, "DEVICE", 1, 0.0, 100.0), ("intervention", 3, "DRUG", 4, 75.0, 25.0),
        ("sponsor_class", 1, "Other", 1, 0.0, 0.0), ("sponsor_class", 2, "NIH", 2, 50.0, 50.0), ("sponsor_class", 3, "Industry", 2, 100.0, 0.0),
    ]


def test_overdue_trials(spark):
    # Made-up trials for the test: overdue, unknown and overdue, concluded, and without an end.
    trials = [
        ("O1", "RECRUITING", "2015-01-01", "2016-01-01", None, 1, "NIH", None, '["Spain", "Spain ", "Chad"]', "[]"),
        ("O2", "UNKNOWN", "2015-01-01", "2016-01-01", None, 1, "NIH", None, '["Spain"]', "[]"),
        ("O3", "COMPLETED", "2015-01-01", "2016-01-01", None, 1, "NIH", None, '["Spain"]', "[]"),
        ("O4", "RECRUITING", "2015-01-01", None, None, 1, "NIH", None, '["Chad"]', "[]"),
        ("O5", None, "2015-01-01", "2016-01-01", None, 1, "NIH", None, '["Chad"]', "[]"),
    ]
    wh = Warehouse(spark.createDataFrame(raw_rows(trials), RAW_SCHEMA), spark.createDataFrame([], MAP))
    assert {tuple(r) for r in reports.overdue_trials_by_country(wh).collect()} == {("Spain", 3, 1, 2, 33.3, 66.7), ("Chad", 2, 0, 1, 0.0, 50.0)}


def test_purpose_comes_from_the_latest_record_that_states_one(spark):
    day = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    designs = spark.createDataFrame(
        [(1, "N1", day[0], "OTHER"), (2, "N1", day[1], "TREATMENT"), (3, "N1", day[2], None), (4, "N1", day[3], ""), (5, "N2", day[0], "A"), (6, "N2", day[0], "B"), (7, "X", day[0], "A")],
        "design_id long, nct_id string, fetched_at timestamp, primary_purpose string",
    )
    raw = spark.createDataFrame(raw_rows(TRIALS + TRIALS[:1]), RAW_SCHEMA)
    filled = profiles.fill_primary_purpose(raw, designs)
    assert filled.columns == RAW_NAMES
    got = sorted((r["nct_id"], r["primary_purpose"]) for r in filled.collect() if r["primary_purpose"])
    assert got == [("N1", "TREATMENT"), ("N1", "TREATMENT"), ("N2", "B")] and filled.count() == 7


def test_planted_orphans_are_found(spark, wh):
    status = wh.status.df.where("status_code <> 'COMPLETED'")
    lost = orphans(wh.fact, "status_id", status, "status_id")
    assert sorted(r["nct_id"] for r in lost.collect()) == ["N1", "N3", "N6"]
    assert checks.orphan_keys(wh).count() == 0
