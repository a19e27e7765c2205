"""Scheduled jobs over the scorecards: publishing, month-end history, trends and backtests."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from vendorlens.config import ScorecardConfig, month_ends
from vendorlens.functions.numeric import round_half_away
from vendorlens.plans import price, scorecard
from vendorlens.sources.files import exists, file_system
from vendorlens.sources.readers import SourceTables
from vendorlens.sources.sinks import keep, write_report

CARD_COLUMNS = ["as_of", "card", "item_id", "supplier_id", "price_score", "lead_time_score",
                "pass_rate_score", "total_score"]
HISTORY = ("as_of date, item_id string, supplier_id string, price_score double, lead_time_score double, "
           "pass_rate_score double, total_score double")
# Month ends whose windows one pass over the tables fills. A stopped backfill repeats one pass at most.
MONTHS_A_PASS = 12


def both_cards(t: SourceTables, cfg: ScorecardConfig) -> DataFrame:
    """The three- and two-factor scorecards of one date as rows of one table."""
    stamp = F.lit(cfg.as_of).cast("date").alias("as_of")
    three = scorecard.three_factor_scorecard(t, cfg).select(
        stamp, F.lit("three_factor").alias("card"), "item_id", "supplier_id", "price_score",
        "lead_time_score", "pass_rate_score", "total_score")
    two = scorecard.two_factor_scorecard(t, cfg).select(
        stamp, F.lit("two_factor").alias("card"), "item_id", "supplier_id", "price_score",
        "lead_time_score", F.lit(None).cast("double").alias("pass_rate_score"), "total_score")
    return three.unionByName(two)


def scorecard_refresh(t: SourceTables, cfg: ScorecardConfig, target: str) -> DataFrame:
    """Replace ``target/as_of=<date>`` with both scorecards of ``cfg.as_of``, partitioned by card.

    Both cards become visible together, other dates are untouched, and a card that has lost all
    its rows leaves none behind.
    """
    rows = write_report(both_cards(t, cfg).drop("as_of"), target, f"as_of={cfg.as_of.isoformat()}", ["card"])
    return rows.select(F.lit(cfg.as_of).cast("date").alias("as_of"), *CARD_COLUMNS[1:])


def with_shared_rows(t: SourceTables, cfg: ScorecardConfig, table: str) -> SourceTables:
    """The tables with the log entries and order lines that all factors read, written once beside ``table``.

    A plan reads these rows more than ten times. Each time it would remove copies and join headers anew.
    """
    t = scorecard.shared_inputs(t, cfg)
    return replace(t, movement=keep(t.movement, table), order_lines=keep(price.order_lines(t, cfg), table))


def _finished_passes(spark, work: str) -> dict[str, tuple[dt.date, dt.date]]:
    """Folders of complete passes under ``work``, with the first and last month end of each."""
    fs, path = file_system(spark, work)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return {f"{work}/{n}": tuple(map(dt.date.fromisoformat, n.split("..")))
            for n in names if exists(spark, f"{work}/{n}/_SUCCESS")}


def scorecard_history_backfill(t: SourceTables, cfg: ScorecardConfig, first: dt.date,
                               last: dt.date, target: str, work: str) -> DataFrame:
    """Three-factor scorecards at every month end from ``first`` to ``last``, as table ``target``.

    Each pass over the tables fills up to ``MONTHS_A_PASS`` month ends: a row joins every window
    that holds it. Passes are kept under ``work``, so a stopped backfill resumes with the months
    not yet computed; give another ``work`` for another state of the exports.
    """
    spark = t.po_header.sparkSession
    ends = month_ends(first, last)
    passes = _finished_passes(spark, work)
    todo = [e for e in ends if not any(a <= e <= b for a, b in passes.values())]
    while todo:
        # months of one pass follow each other, so that its name tells them all
        chunk = [e for e in todo[:MONTHS_A_PASS] if month_ends(todo[0], e) == todo[:todo.index(e) + 1]]
        dated = cfg.with_dates(chunk)
        card = scorecard.three_factor_scorecard(with_shared_rows(t, dated, target), dated)
        card.write.mode("overwrite").parquet(f"{work}/{chunk[0]}..{chunk[-1]}")
        todo = todo[len(chunk):]
    folders = [f for f, (a, b) in _finished_passes(spark, work).items() if any(a <= e <= b for e in ends)]
    rows = spark.read.schema(HISTORY).parquet(*folders) if folders else spark.createDataFrame([], HISTORY)
    return write_report(rows.where(F.col("as_of").isin(ends)), target, partition_by=["as_of"])


def supplier_scorecard_trend(t: SourceTables, cfg: ScorecardConfig, first: dt.date, last: dt.date) -> DataFrame:
    """Whether each supplier's mean three-factor score rises or falls over the month ends in a range.

    Every month is scored as if on its last day, all of them in one pass, and counts equally. The
    slope is that of the least-squares line, in points a month; months without a score leave a gap.
    """
    ends = month_ends(first, last)
    if not ends:
        return t.po_header.sparkSession.createDataFrame(
            [], "supplier_id string, months long, first_mean double, last_mean double, slope double, trend string")
    means = scorecard.supplier_overall_scores(t, cfg.with_dates(ends, known_only=True)).where("mean_total is not null")
    month = F.year("as_of") * 12 + F.month("as_of")
    slope = round_half_away(F.regr_slope("mean_total", month.cast("double")), 6) + 0.0
    fitted = means.groupBy("supplier_id").agg(
        F.count("*").alias("months"), F.min_by("mean_total", "as_of").alias("first_mean"),
        F.max_by("mean_total", "as_of").alias("last_mean"), slope.alias("slope"))
    return fitted.withColumn("trend", F.when(F.col("slope") > 0, "improving").when(F.col("slope") < 0, "declining")
                             .when(F.col("slope") == 0, "steady"))


def scorecard_backtest(t: SourceTables, cfg: ScorecardConfig, first: dt.date, last: dt.date, target: str) -> DataFrame:
    """How well the three-factor scores of each month end foretell those of ``lookback_days`` later.

    Both scores are computed as if on their own day, so neither knows what came later, and their
    windows don't overlap. The compared pairs are written as table ``target``. The correlation is
    null where either side has a single value; the best supplier of an item is judged where two or
    more of its pairs are compared.
    """
    later = dt.timedelta(days=cfg.lookback_days)
    ends = month_ends(first, last - later)
    dated = cfg.with_dates([*ends, *(e + later for e in ends)], known_only=True)
    card = (scorecard.three_factor_scorecard(with_shared_rows(t, dated, target), dated) if ends
            else t.po_header.sparkSession.createDataFrame([], HISTORY))
    pair = card.where("total_score is not null").select("as_of", *scorecard.PAIR, "total_score")
    after = pair.select(F.date_sub("as_of", cfg.lookback_days).alias("as_of"), *scorecard.PAIR,
                        F.col("total_score").alias("after"))
    compared = write_report(pair.where(F.col("as_of").isin(ends)).withColumnRenamed("total_score", "before")
                            .join(after, ["as_of", *scorecard.PAIR]), target)
    varied = (F.min("before") < F.max("before")) & (F.min("after") < F.max("after"))
    overall = compared.groupBy("as_of").agg(
        F.count("*").alias("pairs"), round_half_away(F.avg(F.abs(F.col("after") - F.col("before"))), 6).alias("mean_abs_error"),
        F.when(varied, round_half_away(F.corr("before", "after"), 6)).alias("correlation"))
    best = lambda score: F.min(F.struct(-F.col(score), "supplier_id"))["supplier_id"]
    items = compared.groupBy("as_of", "item_id").agg(F.count("*").alias("n"), (best("before") == best("after")).alias("kept"))
    kept = items.where("n > 1").groupBy("as_of").agg(F.count("*").alias("items"), F.count_if("kept").alias("best_kept"))
    return overall.join(kept, "as_of", "left").na.fill(0, ["items", "best_kept"])


def previous_month_end(d: dt.date) -> dt.date:
    return d.replace(day=1) - dt.timedelta(days=1)
