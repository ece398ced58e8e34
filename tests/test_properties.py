"""Property tests: text encoders and parsers agree with plain-Python definitions on arbitrary input."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trialscope.functions import SPACE_CHARS, json_string_array, parse_partial_date, trim_spaces

TEXT = st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=12)
BATCH = dict(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@settings(**BATCH)
@given(st.lists(st.lists(TEXT, max_size=4), min_size=1, max_size=150))
def test_json_arrays_match_a_standard_encoder(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, a array<string>")
    got = dict(df.select("i", json_string_array(F.col("a"))).collect())
    assert got == {i: json.dumps(v, ensure_ascii=False) for i, v in enumerate(lists)}


@settings(**BATCH)
@given(st.lists(st.text(alphabet=st.sampled_from(list(SPACE_CHARS) + ["\t", "a", "|", "B"]), max_size=8), min_size=1, max_size=150))
def test_trim_matches_python_strip_of_the_space_set(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = dict(df.select("i", trim_spaces(F.col("s"))).collect())
    assert got == {i: v.strip(SPACE_CHARS) for i, v in enumerate(values)}


def _python_partial_date(v):
    def real(t):
        if len(t) != 10 or not (t[:4].isdigit() and t[5:7].isdigit() and t[8:].isdigit() and t.isascii()):
            return None
        try:
            return dt.date.fromisoformat(t)
        except ValueError:
            return None

    if v is None:
        return None
    if len(v) == 10 and v[4] == "-" and v[7] == "-":
        return real(v)
    if len(v) == 7 and v[4] == "-":
        return real(v + "-01")
    return None


DATEISH = st.one_of(
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(lambda d: d.isoformat()[:7]),
    st.from_regex(r"\A[0-9]{4}-[0-9]{1,2}(-[0-9]{1,2})?\Z"),
    st.text(alphabet="0123456789-x ", max_size=11),
)


@settings(**BATCH)
@given(st.lists(DATEISH, min_size=1, max_size=200))
def test_partial_dates_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    got = dict(df.select("i", parse_partial_date(F.col("s"))).collect())
    assert got == {i: _python_partial_date(v) for i, v in enumerate(values)}


NAME = st.one_of(st.none(), st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=6))


@settings(**BATCH)
@given(st.lists(st.tuples(st.sampled_from(["A", "B", "Ω"]), NAME), min_size=1, max_size=300, unique=True))
def test_dense_keys_follow_utf8_order_with_nulls_last(spark, members):
    from trialscope.operators import with_dense_key

    df = spark.createDataFrame(members, "cls string, name string")
    keyed = with_dense_key(df, "k", [F.col("cls").asc(), F.col("name").asc_nulls_last()])
    got = [(r["cls"], r["name"]) for r in keyed.df.orderBy("k").collect()]
    expected = sorted(members, key=lambda m: (m[0].encode(), m[1] is None, (m[1] or "").encode()))
    assert got == expected
    assert sorted(r["k"] for r in keyed.df.collect()) == list(range(1, len(members) + 1))
