"""Every report with reference SQL equals that SQL, row for row, on the
sf0.01 tables and on the small tables with nulls, repeated rows and keys."""

from __future__ import annotations

import pytest

from editpulse.plans import jobs, reports
from editpulse.plans.oracles import reference_sql, reports_with_sql

from .compare import diff, duck_rows, spark_rows


def _plan(name):
    for module in (reports, jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise AttributeError(name)


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql(spark, sf001, name):
    df = _plan(name)(spark, sf001)
    got = spark_rows(df)
    want = duck_rows(reference_sql(name), sf001, columns=df.columns)
    assert sum(want.values()) > 0, "reference returned no rows"
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", reports_with_sql())
def test_report_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = _plan(name)(spark, odd_dir)
    got = spark_rows(df)
    want = duck_rows(reference_sql(name), odd_dir, columns=df.columns)
    assert got == want, diff(got, want)
