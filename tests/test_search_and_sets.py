"""Trial search, conditions named in texts, sets of conditions and rates at every level."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.test_golden import TRIALS, raw_rows
from tests.test_over_time import _raw
from trialscope.plans import combinations, search
from trialscope.plans.warehouse import Warehouse
from trialscope.sources.schemas import RAW_SCHEMA
from trialscope.sources.storage import fresh_dir

NO_MAP = "condition_name_raw string, condition_name_normalized string"


def _words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def _texts(rng, n):
    """Made-up titles and summaries of few different words, with repeated rows and ids."""
    text = lambda most: rng.choice([None, "", " ".join(rng.choice(["Asthma", "in", "adults,", "über", "x2", "(acute)", "PAIN", "low-back"]) for _ in range(rng.randint(1, most)))])
    rows = [{"nct_id": f"N{rng.randrange(n // 2)}", "brief_title": text(4), "official_title": text(6), "brief_summary": text(30)} for _ in range(n)]
    return rows + rows[:5]


def test_search_against_bm25_of_every_document(spark):
    rows = _texts(random.Random(8), 60)
    folder = fresh_dir(spark, "index_test")
    search.write_word_index(_raw(spark, rows), folder)
    asked = ["ASTHMA in Asthma", "über back", "nothing such"]
    found = {(r["search"], r["rank"]): (r["nct_id"], r["score"]) for r in search.search_index(spark, folder, asked, 7).collect()}
    documents = {tuple(r.values()) for r in rows}
    read = [(d[0], Counter(w for t in d[1:] for w in _words(t))) for d in documents]
    n, mean = len(read), sum(sum(c.values()) for _, c in read) / len(read)
    expected = {}
    for phrase in asked:
        best = defaultdict(float)
        for nct_id, counts in read:
            score = 0.0
            for word in set(_words(phrase)):
                d, f = sum(word in c for _, c in read), counts[word]
                score += math.log(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * sum(counts.values()) / mean))
            best[nct_id] = max(best[nct_id], round(score, 6))
        ranked = sorted((-s, i) for i, s in best.items() if s > 0)[:7]
        expected.update({(phrase, rank): (i, pytest.approx(-s, abs=2e-6)) for rank, (s, i) in enumerate(ranked, 1)})
    assert found == expected and len(found) == 14


def test_the_word_index_is_moved_once_and_its_texts_never(spark, monkeypatch):
    folder, plans = fresh_dir(spark, "index_test"), []
    write = type(spark.range(0).write).parquet
    monkeypatch.setattr(type(spark.range(0).write), "parquet", lambda self, *a, **b: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), write(self, *a, **b))[1])
    search.write_word_index(_raw(spark, _texts(random.Random(8), 60)), folder)
    moved = [line for plan in plans for line in plan.splitlines() if "Exchange" in line and "SinglePartition" not in line]
    assert sum("rangepartitioning(word" in line for line in moved) == 1
    assert not any("brief_summary" in line or "hashpartitioning(word" in line for line in moved)


def test_search_of_no_trials_and_of_trials_without_words(spark):
    for rows in ([], [{"nct_id": "N1", "brief_title": None, "official_title": "--", "brief_summary": ""}]):
        folder = fresh_dir(spark, "index_test")
        search.write_word_index(_raw(spark, rows), folder)
        assert spark.read.parquet(f"{folder}/documents").collect() == [(len(rows), 0.0 if rows else None)]
        assert spark.read.parquet(f"{folder}/words").isEmpty()
        assert not search.search_index(spark, folder, ["asthma"]).collect()


def test_conditions_named_but_not_listed(spark):
    rows = _texts(random.Random(9), 80)
    spellings = [("Asthma", "Asthma"), ("acute pain", "Pain, acute"), ("Low Back", "Back"), ("back low back", "Back"), ("--", "x"), ("über", "ÜBER x2")]
    listed = [(r["nct_id"], "pain ACUTE") for r in rows[:20]]
    expected = {}
    for row, (raw, name) in itertools.product(rows, spellings):
        sought = _words(raw)
        for column in ("brief_title", "official_title", "brief_summary"):
            words = _words(row[column])
            if sought and any(words[i : i + len(sought)] == sought for i in range(len(words))):
                key = row["nct_id"], " ".join(_words(name))
                expected[key] = expected.get(key, False) or column != "brief_summary"
    for nct_id, name in listed:
        expected.pop((nct_id, " ".join(_words(name))), None)
    found = search.conditions_named_in_text(_raw(spark, rows), spark.createDataFrame(spellings, NO_MAP), spark.createDataFrame(listed, "nct_id string, condition_name string"))
    assert {(r["nct_id"], r["condition"]): r["in_title"] for r in found.collect()} == expected
    none = search.conditions_named_in_text(_raw(spark, rows), spark.createDataFrame([], NO_MAP), spark.createDataFrame([], "nct_id string, condition_name string"))
    assert none.count() == 0


def test_sets_of_conditions_against_all_subsets(spark):
    rng = random.Random(10)
    rows = [{"nct_id": f"N{i % 90}", "conditions": "|".join(rng.choices("abcdeB", k=rng.randint(1, 4)))} for i in range(120)]  # made up for the test
    wh = Warehouse(_raw(spark, rows), spark.createDataFrame([("B", "b")], NO_MAP))
    trials = defaultdict(set)
    for r in rows:
        trials[r["nct_id"]] |= {c.replace("B", "b") for c in r["conditions"].split("|")}
    count = lambda some: sum(set(some) <= t for t in trials.values())
    sets = [s for size in range(2, 6) for s in itertools.combinations("abcde", size)]
    expected = {s: count(s) for s in sets if count(s) >= 9}  # a tenth of 90 trials
    found = {tuple(r["conditions"]): r for r in combinations.conditions_studied_together(wh, min_trials=5, one_in=10).collect()}
    assert {s: r["n_trials"] for s, r in found.items()} == expected and expected
    for s, r in found.items():
        assert r["support"] == pytest.approx(count(s) / 90)
        assert r["lift"] == pytest.approx(count(s) / 90 / math.prod(count([c]) / 90 for c in s))
    assert combinations.conditions_studied_together(wh, min_trials=91).count() == 0


def test_rates_at_every_level(spark):
    wh = Warehouse(spark.createDataFrame(raw_rows(TRIALS), RAW_SCHEMA), spark.createDataFrame([], NO_MAP))
    rows = {tuple(r)[:4]: tuple(r)[4:7] for r in combinations.rates_at_every_level(wh).collect()}
    level = lambda name: {k[1:]: v for k, v in rows.items() if k[0] == name}
    assert level("all") == {(None, None, None): (6, 3, 2)}
    assert level("phase") == {("Phase I", None, None): (2, 1, 1), ("Phase II", None, None): (3, 1, 2), ("Phase III", None, None): (1, 0, 0)}
    assert {k[1]: v for k, v in level("sponsor_class").items()} == {"Industry": (2, 2, 0), "NIH": (2, 1, 1), "Other": (1, 0, 0), "UNKNOWN": (1, 0, 1)}
    assert level("start_year")[None, None, 2018] == (1, 0, 1) and len(level("start_year")) == 6
    assert level("phase, sponsor_class")["Phase II", "UNKNOWN", None] == (1, 0, 1)
    assert level("phase, sponsor_class, start_year")["Phase I", "NIH", 2018] == (1, 0, 1)
    assert {k[0] for k in rows} == {
        "all", "phase", "sponsor_class", "start_year", "phase, sponsor_class", "phase, start_year", "sponsor_class, start_year",
        "phase, sponsor_class, start_year",
    }
