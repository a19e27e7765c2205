"""Physical plan checks: no Python in the hot path, no cartesian products, pushed filters."""

import datetime as dt

import pytest

from vendorlens.config import ScorecardConfig
from vendorlens.plans import lead_time, price, quality, scorecard
from vendorlens.sources.readers import SourceTables

PLANS = [price.price_scorecard, lead_time.lead_time_scorecard, quality.quality_scorecard,
         scorecard.three_factor_scorecard, scorecard.two_factor_scorecard, scorecard.score_details]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return SourceTables.from_dir(spark, sf001), ScorecardConfig(dt.date(2026, 6, 30))


@pytest.mark.parametrize("plan", PLANS, ids=lambda f: f.__name__)
def test_no_python_or_cartesian(tables, plan):
    text = _plan(plan(*tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in text, bad


def test_filters_reach_the_scan(tables):
    text = _plan(scorecard.three_factor_scorecard(*tables))
    assert "StringStartsWith(po_id,PMS)" in text
    assert "GreaterThan(tran_date,2026-04-01)" in text
    assert "In(po_status, [1,2])" in text


def test_scan_reads_only_needed_columns(tables):
    text = _plan(price.price_scorecard(*tables))
    assert "supplier_name" not in text and "modified_at" not in text


def test_factors_share_one_log_shuffle(tables):
    df = scorecard.three_factor_scorecard(*tables)
    df.collect()
    final = _plan(df)
    assert "isFinalPlan=true" in final
    assert "ReusedExchange" in final
