"""Operator-level edge cases: parsing, trimming, keys, bands, rounding, JSON and CSV text."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from trialscope.functions import band, parse_partial_date, pct, trim_spaces
from trialscope.operators import with_dense_key
from trialscope.plans.warehouse import Warehouse, dim_date
from trialscope.sources import RAW_NAMES, RAW_SCHEMA, read_raw_csv, write_raw_csv
from tests.test_golden import raw_rows

EMPTY_MAP = "condition_name_raw string, condition_name_normalized string"


def test_partial_dates(spark):
    df = spark.createDataFrame([("2015-03",), ("2015",), ("2015-02-30",), ("2015-3-4",), ("2019-13-01",), ("2016-02-29",), (None,)], "d string")
    got = [r[0] for r in df.select(parse_partial_date(F.col("d"))).collect()]
    assert got == [dt.date(2015, 3, 1), None, None, None, None, dt.date(2016, 2, 29), None]


def test_trim_strips_unicode_spaces_not_tabs(spark):
    df = spark.createDataFrame([(" A　",), ("\tA ",), ("  B ",)], "s string")
    assert [r[0] for r in df.select(trim_spaces(F.col("s"))).collect()] == ["A", "\tA", "B"]


def test_condition_and_country_tokens(spark):
    trials = [("C1", "COMPLETED", "2015-01-01", None, "PHASE1|PHASE1", 1, "NIH", "A|| |B", '[" ", ""]', "[]")]
    w = Warehouse(spark.createDataFrame(raw_rows(trials), RAW_SCHEMA), spark.createDataFrame([], EMPTY_MAP))
    assert sorted(r[0] for r in w.condition_normalized.select("condition_name_raw").collect()) == ["A", "B"]
    assert [r[0] for r in w.country.df.select("country_name").collect()] == [""]
    assert w.brg_country.count() == 2
    assert w.brg_phase.count() == 2


def test_invalid_country_json_is_an_error(spark):
    trials = [("C1", "COMPLETED", "2015-01-01", None, "PHASE1", 1, "NIH", None, "oops", "[]")]
    w = Warehouse(spark.createDataFrame(raw_rows(trials), RAW_SCHEMA), spark.createDataFrame([], EMPTY_MAP))
    with pytest.raises(Exception):
        w.country.df.collect()


def test_sponsor_keys_binary_order_nulls_last(spark):
    trials = [("S%d" % i, "COMPLETED", None, None, None, 1, "NIH", None, "[]", "[]") for i in range(3)]
    rows = raw_rows(trials)
    name = RAW_NAMES.index("lead_sponsor_name")
    rows = [r[:name] + (n,) + r[name + 1 :] for r, n in zip(rows, ["Zeta", "alpha", None])]
    w = Warehouse(spark.createDataFrame(rows, RAW_SCHEMA), spark.createDataFrame([], EMPTY_MAP))
    got = [tuple(r) for r in w.sponsor.df.orderBy("sponsor_id").select("sponsor_id", "sponsor_name").collect()]
    assert got == [(1, "Zeta"), (2, "alpha"), (3, "Unknown")]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_key_matches_global_numbering(spark, partitions):
    words = [f"w{(i * 7919) % 5003:05d}" for i in range(5003)] + [None, None]
    df = spark.createDataFrame([(w, i % 7) for i, w in enumerate(words)], "name string, grp int").repartition(5)
    keyed = with_dense_key(df, "k", [F.col("name").asc_nulls_last(), F.col("grp").asc()], partitions=partitions)
    assert keyed.rows == len(words)
    got = sorted((r["k"], r["name"], r["grp"]) for r in keyed.df.collect())
    assert [k for k, _, _ in got] == list(range(1, len(words) + 1))
    order = sorted([(w, i % 7) for i, w in enumerate(words)], key=lambda t: (t[0] is None, t[0] or "", t[1]))
    assert [(n, g) for _, n, g in got] == order


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 6209
    row = cal.filter(F.col("date_id") == dt.date(2023, 1, 1)).first()
    assert (row.day_of_week, row.is_weekday, row.month_name, row.year_month) == (0, False, "January 2023", "2023-01")


def test_bands_and_rounding(spark):
    df = spark.createDataFrame([(49,), (50,), (999,), (1000,), (None,), (-3,)], "n long")
    got = [r[0] for r in df.select(band(F.col("n"), [50, 100, 200, 500, 1000], ["<50", "50-99", "100-199", "200-499", "500-999", "1000+"])).collect()]
    assert got == ["<50", "50-99", "500-999", "1000+", None, "<50"]
    one = spark.createDataFrame([(1, 16)], "k long, n long")
    assert one.select(pct(F.col("k"), F.col("n"))).first()[0] == 6.3


def test_raw_csv_round_trip_keeps_text(spark):
    # Made-up row for the test: quotes, commas, a CR LF, padding and non-ASCII letters.
    rows = raw_rows([("Q1", "COMPLETED", "2015-01-01", None, "PHASE1", 1, "NIH", " Asthma ", '["Côte", "Øre"]', "[]")])
    title = RAW_NAMES.index("brief_title")
    rows = [r[:title] + ('He said "no", twice\r\nthen left ',) + r[title + 1 :] for r in rows]
    src = spark.createDataFrame(rows, RAW_SCHEMA)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    write_raw_csv(src, folder)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(__import__("glob").glob(folder + "/*.csv")))
    assert '"He said ""no"", twice then left "' in text
    assert '"False"' in text
    back = read_raw_csv(spark, folder).first().asDict()
    assert back["brief_title"] == 'He said "no", twice then left '
    assert back["conditions"] == " Asthma " and back["countries"] == '["Côte", "Øre"]'
    assert back["official_title"] is None and back["is_fda_regulated_drug"] is False


def test_seed_csv_round_trip_and_publish(spark, sf001):
    from trialscope.operators import lookup
    from trialscope.sources import publish, read_condition_map, read_mapping_csv, table_path

    cmap = read_condition_map(spark, table_path(sf001, "condition_map"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cmap.write.option("header", True).option("quote", '"').option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(folder + "/seed")
    back = read_mapping_csv(spark, folder + "/seed")
    assert back.schema == cmap.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, cmap.collect()))
    shown = publish(back, "condition_seed")
    assert spark.table("condition_seed").count() == shown.count()
    table = publish(back, "condition_seed", kind="table", path=folder + "/table")
    assert table.count() == cmap.count()
    with pytest.raises(Exception):
        publish(back, "condition_seed", kind="table", path=folder + "/table")
    looked = lookup(
        spark.createDataFrame([("Kacor Diseases",), ("nothing like it",)], "condition_name_raw string"),
        cmap.dropDuplicates(["condition_name_raw"]),
        "condition_name_raw",
        ["condition_name_normalized"],
    )
    got = dict(map(tuple, looked.collect()))
    assert got["nothing like it"] is None and len(got) == 2


def test_components_of_a_long_chain_take_the_smallest_seed(spark):
    from trialscope.operators.graph import connected_components

    names = [f"n{(i * 37) % 101:03d}" for i in range(40)]
    nodes = [(n, None if i % 3 else f"s{n}") for i, n in enumerate(names)] + [("alone", "sa"), ("bare", None)]
    found = connected_components(
        spark.createDataFrame(nodes, "id string, seed string"),
        spark.createDataFrame(list(zip(names, names[1:])), "src string, dst string"),
    )
    least = min(s for n, s in nodes[:40] if s)
    assert {tuple(r) for r in found.collect()} == {(n, least) for n in names} | {("alone", "sa"), ("bare", None)}


def test_duplicate_ids_count_rows_and_distinct_versions(spark):
    from trialscope.plans.checks import duplicate_trial_ids

    trial = lambda name, status: (name, status, None, None, None, 1, "NIH", None, "[]", "[]")
    rows = raw_rows([trial("A", "COMPLETED"), trial("A", "COMPLETED"), trial("A", None), trial("A", ""), trial("B", None)])
    w = Warehouse(spark.createDataFrame(rows, RAW_SCHEMA), spark.createDataFrame([], EMPTY_MAP))
    assert [tuple(r) for r in duplicate_trial_ids(w).select("nct_id", "n_rows", "n_versions").collect()] == [("A", 4, 3)]
