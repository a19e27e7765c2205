"""Jobs that write: reruns, resumption, merge order and schema enforcement."""

import datetime as dt
import os
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import compare
from vendorlens import runs
from vendorlens.config import ScorecardConfig
from vendorlens.plans import ingest, jobs, scorecard
from vendorlens.sources.readers import SchemaMismatch, SourceTables, read_po_headers
from vendorlens.sources.sinks import write_report


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_refresh_is_rerunnable(spark, odd):
    target = os.path.join(_scratch(), "cards")
    first = runs.scorecard_refresh(spark, odd, target=target)
    a = compare.rows_of_spark(first)
    b = compare.rows_of_spark(runs.scorecard_refresh(spark, odd, target=target))
    assert a == b and sum(a.values()) > 0
    assert compare.rows_of_spark(spark.read.parquet(target).select(*first.columns)) == a
    other = dt.date(2026, 5, 31)
    runs.scorecard_refresh(spark, odd, as_of=other, target=target)
    stored = spark.read.parquet(target)
    assert stored.select("as_of").distinct().count() == 2
    assert compare.rows_of_spark(stored.where(F.col("as_of") != other).select(*first.columns)) == a
    assert sorted(os.listdir(f"{target}/as_of=2026-05-31"))[-1] == "card=two_factor"
    assert compare.rows_of_spark(first) == a


def test_backfill_resumes(spark, odd):
    target, work = os.path.join(_scratch(), "history"), _scratch()
    t, cfg = SourceTables.from_dir(spark, odd), ScorecardConfig(dt.date(2026, 6, 30))
    first = jobs.scorecard_history_backfill(t, cfg, dt.date(2026, 4, 1), dt.date(2026, 5, 31), target, work)
    assert {r.as_of for r in first.select("as_of").distinct().collect()} == {
        dt.date(2026, 4, 30), dt.date(2026, 5, 31)}
    assert os.listdir(work) == ["2026-04-30..2026-05-31"]
    before = sorted(os.listdir(f"{work}/2026-04-30..2026-05-31"))
    full = jobs.scorecard_history_backfill(t, cfg, dt.date(2026, 4, 1), dt.date(2026, 6, 30), target, work)
    assert sorted(os.listdir(work)) == ["2026-04-30..2026-05-31", "2026-06-30..2026-06-30"]
    assert sorted(os.listdir(f"{work}/2026-04-30..2026-05-31")) == before
    for end in (dt.date(2026, 4, 30), dt.date(2026, 6, 30)):
        alone = scorecard.three_factor_scorecard(t, ScorecardConfig(end))
        got = compare.rows_of_spark(full.where(F.col("as_of") == end).drop("as_of"))
        assert got == compare.rows_of_spark(alone)
    assert compare.rows_of_spark(spark.read.parquet(target).select(*full.columns)) == compare.rows_of_spark(full)


def _known_on(t, day):
    """The tables as they were on ``day``."""
    return SourceTables.from_frames(t.po_header.where(F.col("order_date") <= day), t.po_line, t.item_master,
                                    t.movement.where(F.col("tran_date") <= day))


def test_trend_and_backtest_equal_single_runs(spark, data_root):
    t = SourceTables.from_dir(spark, f"{data_root}/sf0.001")
    first, last = dt.date(2025, 10, 1), dt.date(2026, 3, 5)
    cfg = ScorecardConfig(last)
    ends = [dt.date(2025, 10, 31), dt.date(2025, 11, 30), dt.date(2025, 12, 31), dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    means = {}
    for n, end in enumerate(ends):
        for r in scorecard.supplier_overall_scores(_known_on(t, end), ScorecardConfig(end)).collect():
            if r.mean_total is not None:
                means.setdefault(r.supplier_id, []).append((n, r.mean_total))
    got = {r.supplier_id: r for r in jobs.supplier_scorecard_trend(t, cfg, first, last).collect()}
    assert set(got) == set(means) and len(got) > 3
    for supplier, points in means.items():
        r = got[supplier]
        assert (r.months, r.first_mean, r.last_mean) == (len(points), points[0][1], points[-1][1])
        if len(points) == 1:
            assert r.slope is None and r.trend is None
        else:
            slope = statistics.linear_regression(*zip(*points)).slope
            assert r.slope == pytest.approx(slope, abs=1e-6)
            assert r.trend == ("improving" if r.slope > 0 else "declining" if r.slope < 0 else "steady")

    totals = lambda d: {(r.item_id, r.supplier_id): r.total_score
                        for r in scorecard.three_factor_scorecard(_known_on(t, d), ScorecardConfig(d)).collect()
                        if r.total_score is not None}
    target = os.path.join(_scratch(), "pairs")
    rows = {r.as_of: r for r in jobs.scorecard_backtest(t, cfg, first, last, target).collect()}
    for end in (dt.date(2025, 10, 31), dt.date(2025, 11, 30)):
        before, after = totals(end), totals(end + dt.timedelta(days=90))
        both = sorted(set(before) & set(after))
        assert rows[end].pairs == len(both) > 1
        assert rows[end].mean_abs_error == pytest.approx(statistics.fmean(abs(after[p] - before[p]) for p in both), abs=1e-6)
        assert rows[end].correlation == pytest.approx(
            statistics.correlation([before[p] for p in both], [after[p] for p in both]), abs=1e-6)
        by_item = {i: [s for j, s in both if j == i] for i, _ in both}
        judged = {i: s for i, s in by_item.items() if len(s) > 1}
        best = lambda card, i: min(judged[i], key=lambda s: (-card[i, s], s))
        assert (rows[end].items, rows[end].best_kept) == (len(judged), sum(best(before, i) == best(after, i) for i in judged))
    assert set(rows) == {dt.date(2025, 10, 31), dt.date(2025, 11, 30)}
    assert spark.read.parquet(target).count() == sum(r.pairs for r in rows.values())


def test_backtest_reads_log_and_order_lines_once(spark, data_root, monkeypatch):
    read, card = [], scorecard.three_factor_scorecard

    def seen(t, cfg):
        read.extend(card(t, cfg).inputFiles())
        return card(t, cfg)
    monkeypatch.setattr(scorecard, "three_factor_scorecard", seen)
    last = dt.date(2026, 3, 5)
    t = SourceTables.from_dir(spark, f"{data_root}/sf0.001")
    jobs.scorecard_backtest(t, ScorecardConfig(last), dt.date(2025, 11, 1), last, os.path.join(_scratch(), "pairs"))
    assert read and not [f for f in read if "/movement.parquet" in f or "/po_line.parquet" in f]


def test_current_revisions_merge_in_any_order(spark, odd):
    export = read_po_headers(spark, f"{odd}/po_header.parquet")
    first = export.where(F.col("po_rev") == 0)
    second = export.where(F.col("po_rev") != 0)
    a, b = os.path.join(_scratch(), "a"), os.path.join(_scratch(), "b")
    ingest.merge_current_revisions(first, a)
    one = ingest.merge_current_revisions(second, a)
    ingest.merge_current_revisions(second, b)
    ingest.merge_current_revisions(first, b)
    two = ingest.merge_current_revisions(first, b)
    assert compare.rows_of_spark(one) == compare.rows_of_spark(two)
    assert one.count() == export.select("po_id").distinct().count()


def test_ingest_fails_on_mistyped_column(spark):
    path = os.path.join(_scratch(), "items")
    spark.createDataFrame([("A", "zero", 0, "x APPLE")],
                          "item_id string, item_type string, item_status int, description string"
                          ).write.parquet(path)
    with pytest.raises(SchemaMismatch):
        ingest.ingest_item_master(spark, path, path + "_out", path + "_bad")


def test_copies_are_removed_after_the_shuffle(spark):
    """A task that reads a large file passes its rows on; none are sorted or grouped before they are shuffled."""
    log = spark.createDataFrame([(1, "A", "x"), (1, "A", "x"), (2, "B", None)], "log_id long, item_id string, note string")
    judged = ingest.judged_movements(log.withColumn("tran_date", F.lit("2026-01-05").cast("date")))
    assert sorted(r.log_id for r in judged.collect()) == [1, 2]
    plan = judged._jdf.queryExecution().executedPlan().toString().rsplit("Exchange hashpartitioning(log_id", 1)
    assert "Aggregate" in plan[0] and "Aggregate" not in plan[1] and "Sort" not in plan[1]


def test_quarantine_gets_reasons(spark, odd):
    base = _scratch()
    runs.ingest_po_lines(spark, odd, target=f"{base}/clean", quarantine=f"{base}/bad")
    bad = spark.read.parquet(f"{base}/bad")
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert "no header" in reasons
    assert bad.where("reason is null").count() == 0


def test_run_comparison_agrees_with_two_runs(spark, odd):
    t = SourceTables.from_dir(spark, odd)
    a, b = ScorecardConfig(dt.date(2026, 5, 31)), ScorecardConfig(dt.date(2026, 6, 30))
    cmp = {(r.item_id, r.supplier_id): r for r in scorecard.scorecard_run_comparison(t, a, b).collect()}
    ta = {(r.item_id, r.supplier_id): r.total_score for r in scorecard.three_factor_scorecard(t, a).collect()}
    tb = {(r.item_id, r.supplier_id): r.total_score for r in scorecard.three_factor_scorecard(t, b).collect()}
    assert set(cmp) == set(ta) | set(tb)
    for k, r in cmp.items():
        assert r.change == ("both" if k in ta and k in tb else "new" if k in tb else "dropped")
        assert r.total_a == ta.get(k) and r.total_b == tb.get(k)


def test_month_ends():
    from vendorlens.config import month_ends
    assert month_ends(dt.date(2026, 1, 31), dt.date(2026, 3, 30)) == [
        dt.date(2026, 1, 31), dt.date(2026, 2, 28)]
    assert jobs.previous_month_end(dt.date(2026, 3, 15)) == dt.date(2026, 2, 28)


def _own_source(odd):
    """A folder of its own whose exports a test can replace."""
    source = _scratch()
    for name in ("po_header", "po_line", "item_master", "movement"):
        os.symlink(f"{odd}/{name}.parquet", f"{source}/{name}.parquet")
    return source


def test_tables_hold_the_newest_result_only(spark, odd):
    """A smaller export leaves no rows or partitions of the former one, and former results stay readable."""
    source, table = _own_source(odd), os.path.join(_scratch(), "movement")
    load = lambda: runs.ingest_movement_log(spark, source, target=table, quarantine=f"{table}_bad")
    former = load()
    rows = compare.rows_of_spark(former)
    log = spark.read.parquet(f"{odd}/movement.parquet")
    os.replace(_one_file(log.where("log_id % 2 = 0 and tran_date > '2026-01-31'")), f"{source}/movement.parquet")
    now = load()
    want = compare.rows_of_spark(now)
    assert 0 < sum(want.values()) < sum(rows.values())
    assert compare.rows_of_spark(spark.read.parquet(table).select(*now.columns)) == want
    assert "tran_date=2026-01-15" not in os.listdir(table)
    assert compare.rows_of_spark(former) == rows
    os.replace(_one_file(log.limit(0)), f"{source}/movement.parquet")
    assert load().count() == 0 and spark.read.parquet(table).columns == now.columns
    assert spark.read.parquet(table).count() == 0


def _one_file(df):
    folder = os.path.join(_scratch(), "one")
    df.coalesce(1).write.parquet(folder)
    return next(f"{folder}/{n}" for n in os.listdir(folder) if n.endswith(".parquet"))


def test_stopped_write_leaves_the_former_rows(spark):
    table = os.path.join(_scratch(), "t")
    write_report(spark.range(3), table)
    with pytest.raises(Exception):
        write_report(spark.range(3).selectExpr("raise_error('stopped') as id"), table)
    assert spark.read.parquet(table).count() == 3


def test_published_dates_stay_readable_and_emptied_cards_go(spark, odd):
    source = _own_source(odd)
    newest = runs.three_factor_scorecard(spark, source)
    rows = compare.rows_of_spark(newest)
    runs.three_factor_scorecard(spark, source, as_of=dt.date(2026, 5, 31))
    runs.three_factor_scorecard(spark, source)
    assert compare.rows_of_spark(newest) == rows
    assert runs.scorecard_refresh(spark, source).where("card = 'three_factor'").count() > 0
    t = SourceTables.from_dir(spark, source)
    bare = SourceTables.from_frames(po_header=t.po_header, po_line=t.po_line, item_master=t.item_master, movement=t.movement.limit(0))
    target = os.path.join(_scratch(), "cards")
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    assert jobs.scorecard_refresh(t, cfg, target).count() > 0
    assert jobs.scorecard_refresh(bare, cfg, target).count() == 0
