"""Condition clusters and map chains against straightforward Python walks."""

from __future__ import annotations

import os
import re

import pytest

from tests.compare import normalized, spark_rows
from trialscope.plans import conditions, jobs

SCALES = ["sf0.01", "odd"]


def _map_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/condition_map.parquet").collect()]


def _fp(name: str) -> str:
    return re.sub("[^a-z0-9]", "", name.lower())


@pytest.mark.parametrize("scale", SCALES)
def test_variant_clusters_match_union_find(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    spellings = [r[0] for r in jobs.int_condition_normalized(spark, folder).select("condition_name_raw").collect()]
    pairs = _map_rows(spark, folder)
    names = set(spellings) | {a for a, _ in pairs} | {b for _, b in pairs}
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for a, b in pairs:
        union(a, b)
    by_fp = {}
    for n in names:
        f = _fp(n)
        if f:
            if f in by_fp:
                union(n, by_fp[f])
            else:
                by_fp[f] = n
    groups = {}
    for n in names:
        groups.setdefault(find(n), []).append(n)
    expected = []
    for members in groups.values():
        # smallest in binary (UTF-8) order
        label = min(members, key=lambda s: s.encode("utf-8"))
        expected += [(n, label, len(members)) for n in members]
    got = jobs.condition_variant_clusters(spark, folder)
    assert got.columns == ["name", "cluster", "cluster_size"]
    assert spark_rows(got) == normalized(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_map_chains_match_python_walk(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    pairs = _map_rows(spark, folder)
    targets = {}
    for a, b in pairs:
        targets.setdefault(a, set()).add(b)
    expected = []
    for start in targets:
        cur, hops, seen = start, 0, {start}
        while True:
            t = targets.get(cur)
            if t is None or t == {cur}:
                expected.append((start, cur, hops, "resolved"))
                break
            if len(t) >= 2:
                expected.append((start, None, hops, "ambiguous"))
                break
            (nxt,) = t
            hops += 1
            if nxt in seen:
                expected.append((start, nxt, hops, "cycle"))
                break
            seen.add(nxt)
            cur = nxt
    got = jobs.resolve_condition_map_chains(spark, folder)
    assert got.columns == ["condition_name_raw", "final_name", "hops", "status"]
    assert spark_rows(got) == normalized(expected)


def test_chain_walk_finds_cycles_and_ambiguity(spark):
    from trialscope.plans.conditions import resolve_chains

    # Made-up spelling map for the test: a cycle, an ambiguous name and a two-hop chain.
    rows = [("A", "B"), ("B", "A"), ("X", "Y"), ("X", "Z"), ("P", "Q"), ("Q", "R"), ("R", "R")]
    cmap = spark.createDataFrame(rows, "condition_name_raw string, condition_name_normalized string")
    got = {r[0]: tuple(r[1:]) for r in resolve_chains(cmap).collect()}
    assert got["A"] == ("A", 2, "cycle")
    assert got["X"] == (None, 0, "ambiguous")
    assert got["P"] == ("R", 2, "resolved")
    assert got["R"] == ("R", 0, "resolved")


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_near_spellings_match_all_pairs(spark, max_distance):
    names = ["Asthma", "Tumor", "Anemia", "Flu", "MS", "X", "", "Sjögren Syndrome", "Breast Cancer", "breast cancer"]
    seen = ["asthma", "Asthmas", "Tumour", "Tumours", "Anaemia", "Fluu", "M", "Sjogren Syndrom", "Brest Cancers", "Asthma",
            "Breast  Cancer", "Cancer Breast", "known", "BREAST CANCER", "humor", "xy", "日本", "AAsthm"]
    cmap = spark.createDataFrame([("known", n) for n in names] + [(None, None)], "condition_name_raw string, condition_name_normalized string")
    raw = spark.createDataFrame([("|".join(seen),), (" Tumour ||Tumour",), (None,), ("",)], "conditions string")
    expected = []
    for s in seen:
        if s in names or s == "known":
            continue
        distance, name = min((_edits(s.lower(), n.lower()), n) for n in names)
        if distance <= max_distance:
            expected.append((s, name, distance, 3 if s == "Tumour" else 1))
    assert expected
    assert spark_rows(conditions.match_unmapped(raw, cmap, max_distance)) == normalized(expected)


def test_near_spellings_match_all_pairs_of_the_tables(spark, sf001):
    names = {b for _, b in _map_rows(spark, sf001)}
    expected = []
    for s, n_tokens, _ in jobs.unmapped_condition_spellings(spark, sf001).select("condition_name_raw", "n_tokens", "n_trials").collect():
        if s not in names:
            near = [(_edits(s.lower(), n.lower()), n) for n in names if abs(len(s) - len(n)) <= 2]
            if near and min(near)[0] <= 2:
                expected.append((s, min(near)[1], min(near)[0], n_tokens))
    assert spark_rows(jobs.match_unmapped_conditions(spark, sf001)) == normalized(expected)
