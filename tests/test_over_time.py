"""Past registry states, change logs, sponsors over time and activity shifts against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_golden import GIVEN, raw_rows
from trialscope.plans import history, jobs, portfolio
from trialscope.plans.shifts import country_activity_shifts, level_spans
from trialscope.plans.warehouse import Warehouse, stg_trials
from trialscope.sources.schemas import RAW_NAMES, RAW_SCHEMA
from trialscope.sources.storage import fresh_dir

DAY = dt.timedelta(1)


def _raw(spark, rows):
    """Raw rows from dictionaries; what they leave out is NULL or as in the other made-up trials."""
    base = [dict(zip(RAW_NAMES, r)) for r in raw_rows([[row.get(c) for c in GIVEN] for row in rows])]
    return spark.createDataFrame([tuple({**b, **row}[c] for c in RAW_NAMES) for b, row in zip(base, rows)], RAW_SCHEMA)


def _versions(spark, rows):
    """Study versions: raw columns, then last-update date, fetch time, run, page and position."""
    facts = "last_update_date date, fetched_at timestamp, run_id long, page_number int, position int"
    raw = _raw(spark, [r for r, *_ in rows]).collect()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA) + ", " + facts
    return spark.createDataFrame([(*r, *landing) for r, (_, *landing) in zip(raw, rows)], schema)


def test_registry_as_of_keeps_the_newest_version_of_each_date(spark):
    rng = random.Random(4)
    day = lambda: rng.choice([None, *(dt.date(2015, 1, 1) + DAY * rng.randrange(0, 400, 40) for _ in range(4))])
    landed = [
        ({"nct_id": f"N{rng.randrange(6)}", "overall_status": rng.choice("ABC"), "enrollment_count": rng.choice([None, i])},
         day(), dt.datetime(2020, 1, rng.randint(1, 3)), rng.randint(1, 3), rng.randint(1, 3), i)
        for i in range(80)
    ]
    dates = [dt.date(2014, 12, 31), dt.date(2015, 4, 11), dt.date(2015, 8, 1), dt.date(2030, 1, 1)]
    expected = set()
    for date, nct_id in itertools.product(dates, {r["nct_id"] for r, *_ in landed}):
        known = [(when, *landing, row) for row, when, *landing in landed if row["nct_id"] == nct_id and when and when <= date]
        if known:
            *_, row = best = max(known, key=lambda v: v[:-1])
            expected.add((date, nct_id, best[0], row["overall_status"], row["enrollment_count"]))
    assert {tuple(r) for r in history.registry_as_of(_versions(spark, landed), dates).collect()} == expected


def test_versions_are_the_landed_rows_with_an_id(spark, sf0001):
    versions = history.study_versions(jobs.page_files(spark, sf0001), fresh_dir(spark, "page_facts"))
    landed = jobs.land_registry_pages(spark, sf0001).where("nct_id is not null")
    assert versions.select(RAW_NAMES).exceptAll(landed).isEmpty() and versions.count() == landed.count() > 0


def test_change_log(spark):
    at = lambda day, page=1, run=1, position=0: (dt.date(2020, 1, day), dt.datetime(2021, 1, 1), run, page, position)
    # made-up studies for the test
    landed = [
        ({"nct_id": "A", "overall_status": "COMPLETED", "enrollment_count": 5, "countries": '["Spain", "Peru"]'}, *at(2)),
        ({"nct_id": "A", "overall_status": "SUSPENDED"}, *at(1)),
        ({"nct_id": "B", "overall_status": None, "study_first_posted_date": dt.date(2020, 2, 3), "is_fda_regulated_drug": True}, *at(1)),
        ({"nct_id": "C", "overall_status": "COMPLETED"}, *at(1)),
        ({"nct_id": "D", "brief_title": "first"}, *at(1, page=2, run=1)),
        ({"nct_id": "D", "brief_title": "second"}, *at(1, page=1, run=2)),
    ]
    extract = [
        {"nct_id": "A", "overall_status": "RECRUITING", "enrollment_count": 5, "countries": '["Peru", "Spain"]'},
        {"nct_id": "A", "overall_status": "ACTIVE", "countries": '["Peru"]'},
        {"nct_id": "A", "overall_status": "ACTIVE", "countries": '["Peru"]'},
        {"nct_id": "B", "overall_status": "COMPLETED"},
        {"nct_id": "D", "brief_title": "second"},
        {"nct_id": "E", "overall_status": "COMPLETED"},
    ]
    found = {tuple(r) for r in history.extract_change_log(_raw(spark, extract), _versions(spark, landed)).select(
        "nct_id", "column_name", "new_value", F.array_join("old_values", ",")).collect()}
    assert found == {
        ("A", "overall_status", "COMPLETED", "ACTIVE,RECRUITING"),
        ("B", "overall_status", None, "COMPLETED"),
        ("B", "study_first_posted_date", "2020-02-03", ""),
        ("B", "is_fda_regulated_drug", "true", "false"),
        ("C", "nct_id", "C", ""),
        ("D", "brief_title", "first", "second"),
    }


def _portfolio(rng, n):
    """Made-up trials of a few sponsors over a few weeks, with repeated ids and dates missing or reversed."""
    day = lambda: rng.choice([None, "2015-01", *(str(dt.date(2014, 12, 28) + DAY * rng.randrange(40)) for _ in range(6))])
    return [
        {"nct_id": f"N{rng.randrange(n // 2)}", "lead_sponsor_class": rng.choice(["NIH", "FED", "", None]),
         "lead_sponsor_name": rng.choice(["a", "b", "Unknown", None]), "start_date": day(), "completion_date": day(),
         "overall_status": rng.choice(["COMPLETED", "TERMINATED", "RECRUITING", None])}
        for _ in range(n)
    ]


def _date(text, bounded=True):
    day = dt.date.fromisoformat(text if len(text) == 10 else text + "-01") if text else None
    return None if day and bounded and not dt.date(2010, 1, 1) <= day <= dt.date(2024, 12, 31) else day


def _sponsor(row):
    cls, name = row["lead_sponsor_class"], row["lead_sponsor_name"]
    return (cls, name) if cls and name and name != "Unknown" else None


def test_running_trials_against_counts_of_every_day(spark):
    rows, until = _portfolio(random.Random(5), 300), dt.date(2015, 2, 15)
    running = defaultdict(set)
    for row in rows:
        start, end = _date(row["start_date"]), _date(row["completion_date"], False)
        if end is None and row["overall_status"] not in ("COMPLETED", "TERMINATED"):
            end = until
        if _sponsor(row) and start and end:
            for i in range((min(end, until) - start).days + 1):
                running[_sponsor(row), start + DAY * i].add(row["nct_id"])
    found, peaks = {}, defaultdict(int)
    spans = portfolio.running_trials_by_sponsor(_raw(spark, rows), until).collect()
    for r in spans:
        days = [r["from_date"] + DAY * i for i in range((r["to_date"] - r["from_date"]).days + 1)]
        found.update({((r[0], r[1]), day): r["n_running"] for day in days})
        peaks[r[0], r[1]] = max(peaks[r[0], r[1]], r["n_running"])
        assert found.get(((r[0], r[1]), r["from_date"] - DAY)) != r["n_running"]
    assert found == {key: len(ids) for key, ids in running.items()}
    assert all(r["is_peak"] == (r["n_running"] == peaks[r[0], r[1]]) for r in spans)


def test_track_record_against_a_scan_of_all_trials(spark):
    rows = _portfolio(random.Random(6), 300)
    expected = set()
    for row in rows:
        start, sponsor = _date(row["start_date"]), _sponsor(row)
        if start and sponsor:
            before = {
                status: len({o["nct_id"] for o in rows if _sponsor(o) == sponsor and o["nct_id"] != row["nct_id"] and o["overall_status"] == status
                             and (_date(o["completion_date"]) or start) < start})
                for status in ("COMPLETED", "TERMINATED")
            }
            done, left = before.values()
            expected.add((row["nct_id"], *sponsor, start, done, left, 100.0 * left / (done + left) if done + left else None))
    found = [tuple(r) for r in portfolio.sponsor_track_record(stg_trials(_raw(spark, rows))).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_spans_cost_least():
    def cost(counts, cuts):
        parts = [counts[a:b] for a, b in zip(cuts, [*cuts[1:], len(counts)])]
        return sum(2 + (sum(p) * math.log(len(p) / sum(p)) if sum(p) else 0) for p in parts)

    rng = np.random.default_rng(7)
    for _ in range(60):
        counts = np.concatenate([rng.poisson(rate, rng.integers(1, 5)) for rate in rng.choice([0, 1, 9], 3)])[:9]
        every = [[0, *cuts] for n in range(len(counts)) for cuts in itertools.combinations(range(1, len(counts)), n)]
        best = min(cost(counts, cuts) for cuts in every)
        cuts = min((len(c), c) for c in every if cost(counts, c) <= best + 1e-9)[1]
        assert level_spans(counts, 2.0) == list(zip(cuts, [*[c - 1 for c in cuts[1:]], len(counts) - 1]))


def test_a_country_that_stops_for_a_year(spark):
    # made-up trials: two a month, each listed twice, none in 2016
    rows = [
        {"nct_id": f"N{year}{month}{i}", "start_date": f"{year}-{month:02}-1{i}", "overall_status": "RECRUITING", "countries": '["Peru"]'}
        for year in (2014, 2015, 2017) for month in range(1, 13) for i in (1, 2, 2)
    ]
    cmap = spark.createDataFrame([], "condition_name_raw string, condition_name_normalized string")
    window = dt.date(2014, 1, 1), dt.date(2017, 12, 31)
    assert [tuple(r) for r in country_activity_shifts(Warehouse(_raw(spark, rows), cmap), window=window).orderBy("first_month").collect()] == [
        ("Peru", "started", "2014-01", "2015-12", 48, pytest.approx(2.0)),
        ("Peru", "started", "2016-01", "2016-12", 0, 0.0),
        ("Peru", "started", "2017-01", "2017-12", 24, 2.0),
    ]
