"""End-to-end check of the scorecards against a hand-computed example."""

import pytest
from pyspark.sql import functions as F

from tests.fixture_tables import AS_OF, EXPECTED, tables
from vendorlens.config import ScorecardConfig
from vendorlens.plans import lead_time, price, quality, scorecard
from vendorlens.sources.readers import SourceTables


@pytest.fixture(scope="module")
def fixture(spark):
    return tables(spark), ScorecardConfig(AS_OF)


def _by_pair(df, col):
    return {(r["item_id"], r["supplier_id"]): r[col] for r in df.collect()}


def test_price_scores(fixture):
    t, cfg = fixture
    got = _by_pair(price.price_scorecard(t, cfg), "price_score")
    want = {(i, s): p for i, s, p, *_ in EXPECTED}
    assert got == pytest.approx(want)


def test_lead_time_scores(fixture):
    t, cfg = fixture
    got = _by_pair(lead_time.lead_time_scorecard(t, cfg), "lead_time_score")
    want = {(i, s): lt for i, s, _, lt, *_ in EXPECTED if lt is not None}
    assert got == pytest.approx(want)


def test_quality_scores(fixture):
    t, cfg = fixture
    got = _by_pair(quality.quality_scorecard(t, cfg), "pass_rate_score")
    want = {(i, s): q for i, s, _, _, q, *_ in EXPECTED if q is not None}
    assert {k: round(v, 5) for k, v in got.items()} == pytest.approx(want)


def test_two_factor(fixture):
    t, cfg = fixture
    got = _by_pair(scorecard.two_factor_scorecard(t, cfg), "total_score")
    want = {(i, s): two for i, s, _, _, _, two, _ in EXPECTED if two is not None}
    assert got == pytest.approx(want, abs=1e-9)


def test_three_factor(fixture):
    t, cfg = fixture
    rows = scorecard.three_factor_scorecard(t, cfg).collect()
    want = {(i, s): (p, lt, q, three) for i, s, p, lt, q, _, three in EXPECTED if three is not None}
    got = {(r.item_id, r.supplier_id): (r.price_score, r.lead_time_score, r.pass_rate_score,
                                        r.total_score) for r in rows}
    assert set(got) == set(want)
    for k, (p, lt, q, three) in want.items():
        assert got[k][:3] == pytest.approx((p, lt, q), abs=1e-9)
        assert got[k][3] == pytest.approx(three, abs=1e-6)


def test_benchmarks(fixture):
    t, cfg = fixture
    bench = {r.item_id: r.benchmark for r in price.price_benchmarks(t, cfg).collect()}
    assert bench["A"] == pytest.approx((8 + 30 + 10.5) / 3)
    assert bench["B"] == pytest.approx(0.8505)
    rates = {r.item_id: r.benchmark for r in quality.quality_benchmarks(t, cfg).collect()}
    assert rates["A"] == pytest.approx(0.825)
    assert rates["B"] == pytest.approx(0.9)


def test_returned_order_is_dropped(fixture):
    t, cfg = fixture
    returned = {(r.po_id, r.item_id) for r in lead_time.returned_po_items(t, cfg).collect()}
    assert returned == {("PMS05", "A")}
    scored = {r.po_id for r in lead_time.receipt_lead_scores(t, cfg).collect()}
    assert "PMS05" not in scored


def test_rejected_lot_is_listed(fixture):
    t, cfg = fixture
    lots = {(r.lot, r.item_id) for r in quality.fully_rejected_lots(t, cfg).collect()}
    assert ("RCV3", "A") in lots
    assert ("RCV4", "A") not in lots


def test_weighted_totals(fixture):
    t, cfg = fixture
    plain = _by_pair(scorecard.three_factor_scorecard(t, cfg), "total_score")
    assert _by_pair(scorecard.weighted_scorecard(t, cfg, 0.1, 0.1, 0.1), "total_score") == plain
    rows = scorecard.weighted_scorecard(t, cfg, 3, 0, 1).collect()
    assert [r.total_score for r in rows] == pytest.approx([(3 * r.price_score + r.pass_rate_score) / 4 for r in rows])


@pytest.mark.parametrize("weights", [(None, 1, 1), (1, -1, 1), (0, 0, 0), (float("nan"), 1, 1)])
def test_unusable_weights_are_refused(fixture, weights):
    with pytest.raises(ValueError):
        scorecard.weighted_scorecard(*fixture, *weights)


def test_absurd_values_change_only_their_own_scores(spark, fixture):
    """One price and one receipt that can't be right leave other items and pairs as they are."""
    t, cfg = fixture
    price_of = F.when((F.col("item_id") == "B") & (F.col("po_id") == "PMS09"), 9.9e13).otherwise(F.col("price"))
    wild = F.when((F.col("item_id") == "A") & (F.col("po_id") == "PMS04"), 9.9e13).otherwise(F.col("qty"))
    odd = SourceTables.from_frames(
        t.po_header, t.po_line.withColumn("price", price_of.cast("decimal(20,6)")), t.item_master,
        t.movement.withColumn("qty", wild.cast("decimal(20,6)")))
    plain, changed = (_by_pair(lead_time.lead_time_scorecard(x, cfg), "lead_time_score") for x in (t, odd))
    assert {k for k in plain if plain[k] != changed[k]} == {("A", "V3")}
    plain, changed = (_by_pair(price.price_scorecard(x, cfg), "price_score") for x in (t, odd))
    assert {k for k in plain if plain[k] != changed[k]} == {("B", "V2"), ("B", "V3")}
    assert changed["B", "V2"] == 0 and changed["B", "V3"] == 10
    spend = {(r.item_id, r.supplier_id): r.spend for r in price.benchmark_overspend(odd, cfg).collect()}
    assert spend["B", "V2"] == pytest.approx(10.9 * 9.9e13) and len(spend) == 7
