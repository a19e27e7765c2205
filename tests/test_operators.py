"""Building-block operators on small hand-made frames (values invented for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.dates import compact_date
from vendorlens.functions.scoring import lead_step
from vendorlens.functions.text import lot_key
from vendorlens.operators.filters import each_window, exclude_returns, returned_items, scoring_log
from vendorlens.operators.stats import (
    group_median,
    group_position,
    middle_rows,
    partition_mean,
    peer_benchmark,
)


def test_median_equals_middle_rows_mean(spark):
    rows = [("a", v) for v in (5, 1, 4, 2)] + [("b", v) for v in (7, 3, 9)] + [("c", 6)]
    df = spark.createDataFrame(rows, "k string, v long")
    exact = {r.k: r.median_value for r in group_median(df, ["k"], "v").collect()}
    mids = partition_mean(middle_rows(group_position(df, ["k"], "v")), ["k"], "v")
    via_rows = {r.k: r.mean_value for r in mids.select("k", "mean_value").distinct().collect()}
    assert exact == via_rows == {"a": 3.0, "b": 7.0, "c": 6.0}


def test_peer_benchmark_of_sole_member_is_its_value(spark):
    df = spark.createDataFrame([("x", 801), ("y", 801), ("y", 900)], "k string, u long")
    got = {r.k: r.benchmark for r in peer_benchmark(df, ["k"], "u", 1000.0).collect()}
    assert got["x"] == 0.801
    assert abs(got["y"] - 0.8505) < 1e-12


def test_returns_drop_every_row_of_the_pair(spark):
    df = spark.createDataFrame(
        [("P1", "A", 5), ("P1", "A", -1), ("P1", "B", 3), ("P2", "A", 0)],
        "po_id string, item_id string, received_qty long")
    kept = exclude_returns(df, returned_items(df))
    assert sorted((r.po_id, r.item_id) for r in kept.collect()) == [("P1", "B"), ("P2", "A")]


def test_text_and_dates(spark):
    df = spark.createDataFrame([("RCV0001|bin", "20240501"), ("RCV0002", "bad"), (None, None)],
                               "note string, d string")
    out = df.select(lot_key(F.col("note")).alias("lot"), compact_date(F.col("d")).alias("day"))
    assert [tuple(r) for r in out.collect()] == [
        ("RCV0001", dt.date(2024, 5, 1)), ("RCV0002", None), (None, None)]
    assert lead_step(18) == 2.0


def test_rows_are_held_once_for_all_windows(spark):
    """However many reporting dates have a window with a row, it is shuffled once."""
    log = spark.createDataFrame(
        [(n, dt.date(2026, 3, day), 12, "A", 1, "RCV", None, "S", "P", None) for n, day in ((1, 5), (1, 5), (2, 20))],
        "log_id long, tran_date date, tran_type int, item_id string, qty int, loc_id string, to_loc string, "
        "supplier_id string, po_id string, note string")
    ends = [dt.date(2026, 2, 28), dt.date(2026, 3, 10), dt.date(2026, 3, 31), dt.date(2026, 6, 10)]
    rows = scoring_log(log, ScorecardConfig(ends[-1]).with_dates(ends, known_only=True))
    assert {r.log_id: r.windows for r in rows.collect()} == {1: ends[1:3], 2: ends[2:]}
    assert rows.count() == 2
    assert sorted((r.log_id, r.as_of) for r in each_window(rows).collect()) == [
        (1, ends[1]), (1, ends[2]), (2, ends[2]), (2, ends[3])]
