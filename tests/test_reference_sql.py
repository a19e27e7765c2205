"""Every report with reference SQL returns exactly the rows DuckDB returns for that SQL."""

import pytest

from tests import compare
from vendorlens import runs
from vendorlens.plans import sql as reference_sql

NAMES = reference_sql.names()


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return compare.duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return compare.duck(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    got = compare.rows_of_spark(getattr(runs, name)(spark, sf001))
    want = compare.rows_of_duck(duck_sf001, reference_sql.report_sql(name))
    assert got == want, compare.diff(got, want)


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql_odd(spark, odd, duck_odd, name):
    got = compare.rows_of_spark(getattr(runs, name)(spark, odd))
    want = compare.rows_of_duck(duck_odd, reference_sql.report_sql(name))
    assert got == want, compare.diff(got, want)


def test_explicit_as_of(spark, sf001, duck_sf001):
    import datetime as dt
    as_of = dt.date(2026, 3, 31)
    got = compare.rows_of_spark(runs.three_factor_scorecard(spark, sf001, as_of))
    want = compare.rows_of_duck(duck_sf001, reference_sql.report_sql("three_factor_scorecard", as_of))
    assert got == want, compare.diff(got, want)
    assert sum(got.values()) > 0
