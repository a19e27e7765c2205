"""Approximate reports within their error bounds, and supplier groups against union-find."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vendorlens.config import ScorecardConfig, latest_order_date
from vendorlens.plans import activity, lead_time, price, sourcing
from vendorlens.sources.readers import SourceTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    t = SourceTables.from_dir(spark, f"{data_root}/{request.param}")
    return t, ScorecardConfig(latest_order_date(t.po_header))


def _rank_ok(values, got, q):
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1.0, 0.01 * n)
    return any(v == got and abs((i + 1) - target) <= tol for i, v in enumerate(sorted(values)))


def test_lead_day_quantiles(tables):
    t, cfg = tables
    m = lead_time.matched_receipts(t, cfg).where("received_qty > 0 and supplier_id is not null")
    days = defaultdict(list)
    for r in m.select("supplier_id", "lead_days").collect():
        days[r.supplier_id].append(r.lead_days)
    got = lead_time.approx_lead_day_quantiles(t, cfg).collect()
    assert {r.supplier_id for r in got} == set(days)
    for r in got:
        assert r.receipts == len(days[r.supplier_id])
        assert _rank_ok(days[r.supplier_id], r.p50_days, 0.5)
        assert _rank_ok(days[r.supplier_id], r.p90_days, 0.9)


def test_approx_price_benchmarks(tables):
    t, cfg = tables
    exact = {r.item_id: r for r in price.price_benchmarks(t, cfg).collect()}
    prices = defaultdict(list)
    for r in price.latest_prices(t, cfg).where("price is not null").collect():
        prices[r.item_id].append(float(r.price))
    for r in price.approx_price_benchmarks(t, cfg).collect():
        e = exact[r.item_id]
        assert (r.suppliers, r.min_price, r.max_price) == (e.suppliers, e.min_price, e.max_price)
        vals = sorted(prices[r.item_id])
        n = len(vals)
        mid_lo, mid_hi = (n + 1) // 2, n // 2 + 1
        tol = max(1.0, 0.01 * n)
        assert any(v == pytest.approx(r.median_price) and
                   min(abs(i + 1 - mid_lo), abs(i + 1 - mid_hi)) <= tol for i, v in enumerate(vals))


def test_approx_distinct_items(tables):
    t, cfg = tables
    rec = t.movement.where("tran_type = 12 and supplier_id is not null and item_id is not null")
    exact = {r.supplier_id: (r.n, r.items) for r in rec.groupBy("supplier_id").agg(
        F.count_distinct("log_id").alias("n"), F.count_distinct("item_id").alias("items")).collect()}
    got = activity.approx_distinct_items_per_supplier(t, cfg).collect()
    assert {r.supplier_id for r in got} == set(exact)
    close = 0
    for r in got:
        n, items = exact[r.supplier_id]
        assert r.receipts == n
        assert abs(r.approx_items - items) <= 0.15 * items + 1
        close += abs(r.approx_items - items) <= 0.05 * items
    assert close >= 0.95 * len(got)


def test_heavy_hitters(tables):
    t, cfg = tables
    rows = {r.log_id: r.item_id for r in t.movement.select("log_id", "item_id").collect()}
    counts = Counter(i for i in rows.values() if i is not None)
    total = sum(counts.values())
    got = {r.item_id: r for r in activity.heavy_hitter_items(t, cfg, phi=0.01).collect()}
    for item, c in counts.items():
        if c >= 0.01 * total:
            assert item in got
        if c < 0.009 * total:
            assert item not in got
    for item, r in got.items():
        assert abs(r.est_count - counts[item]) <= 0.001 * total
        assert r.share == pytest.approx(r.est_count / total)


def test_sourcing_groups_match_union_find(tables):
    t, cfg = tables
    lines = price.order_lines(t, cfg).where("supplier_id is not null").select(
        "supplier_id", "item_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_item = defaultdict(list)
    for r in lines:
        parent.setdefault(r.supplier_id, r.supplier_id)
        if r.item_id is not None:
            by_item[r.item_id].append(r.supplier_id)
    for sups in by_item.values():
        for s in sups[1:]:
            a, b = find(sups[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for s in parent:
        members[find(s)].append(s)
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r.supplier_id: (r.group_id, r.group_size)
           for r in sourcing.supplier_sourcing_groups(t, cfg).collect()}
    assert got == want
