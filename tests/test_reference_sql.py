"""Each query with a reference statement returns exactly the statement's rows and columns."""

from __future__ import annotations

import os

import pytest

from tests.compare import duck, duck_rows, spark_rows
from trialscope.plans import jobs
from trialscope.plans.sql import reference_statements

STATEMENTS = reference_statements()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    con = duck(folder)
    cols, expected = duck_rows(con, STATEMENTS[name])
    df = getattr(jobs, name)(spark, folder)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert got == expected
