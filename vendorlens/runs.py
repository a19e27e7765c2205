"""Ready-to-run reports: each function takes ``(spark, source, as_of=None)``.

``source`` is a folder holding ``po_header.parquet``, ``po_line.parquet``,
``item_master.parquet`` and ``movement.parquet``. Without ``as_of`` a report is computed as of
the newest order date of the header export, which makes reruns over one export repeatable.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from vendorlens.config import ScorecardConfig, latest_order_date
from vendorlens.plans import (
    activity, backlog, checks, forecast, ingest, jobs, lead_time, lots, order_kinds, price, promises,
    quality, scorecard, sourcing,
)
from vendorlens.sources import schemas
from vendorlens.sources.readers import SourceTables, read_items, read_po_headers, read_table
from vendorlens.sources.files import export_version, file_system
from vendorlens.sources.sinks import table_path, write_report
from vendorlens.streaming import jobs as stream_jobs
from vendorlens.streaming.ledger import follow, movement_stream


def load(spark: SparkSession, source: str, as_of: dt.date | None = None):
    """Read the four tables and build the run's config."""
    t = SourceTables.from_dir(spark, source)
    return t, ScorecardConfig(as_of or latest_order_date(t.po_header))


def report(fn: Callable[[SourceTables, ScorecardConfig], DataFrame]):
    """Turn a plan of (tables, config) into a report of (spark, source, as_of=None)."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source: str, as_of: dt.date | None = None) -> DataFrame:
        t, cfg = load(spark, source, as_of)
        return fn(t, cfg)
    del run.__wrapped__  # show this function's own signature, not the plan's
    return run


def published(fn: Callable[[SourceTables, ScorecardConfig], DataFrame], name: str):
    """As ``report``, and write the result as the partition of its date in table ``name``."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source: str, as_of: dt.date | None = None,
            target: str | None = None) -> DataFrame:
        t, cfg = load(spark, source, as_of)
        return write_report(fn(t, cfg), target or table_path(spark, name, source), f"as_of={cfg.as_of.isoformat()}")
    del run.__wrapped__  # show this function's own signature, not the plan's
    return run


# Price factor
qualifying_order_lines = report(price.qualifying_order_lines)
latest_prices = report(price.latest_prices)
price_benchmarks = report(price.price_benchmarks)
approx_price_benchmarks = report(price.approx_price_benchmarks)
price_scorecard = report(price.price_scorecard)
sole_source_items = report(price.sole_source_items)
price_history_monthly = report(price.price_history_monthly)
price_anomalies = report(price.price_anomalies)
benchmark_overspend = report(price.benchmark_overspend)
supplier_loss_impact = report(price.supplier_loss_impact)
order_kind_comparison = report(order_kinds.order_kind_comparison)

# Lead-time factor
po_item_totals = report(lead_time.po_item_totals)
matched_receipts = report(lead_time.matched_receipts)
returned_po_items = report(lead_time.returned_po_items)
receipt_lead_scores = report(lead_time.receipt_lead_scores)
po_lead_scores = report(lead_time.po_lead_scores)
lead_time_scorecard = report(lead_time.lead_time_scorecard)
lead_day_distribution = report(lead_time.lead_day_distribution)
delivery_fill_rates = report(lead_time.delivery_fill_rates)
unreceived_order_items = report(lead_time.unreceived_order_items)
return_rates = report(lead_time.return_rates)
approx_lead_day_quantiles = report(lead_time.approx_lead_day_quantiles)


def on_time_in_full(spark: SparkSession, source: str, as_of: dt.date | None = None) -> DataFrame:
    """See :func:`promises.on_time_in_full`; also reads ``order_promise.parquet``."""
    t, cfg = load(spark, source, as_of)
    promised = read_table(spark, f"{source}/order_promise.parquet", schemas.ORDER_PROMISE, "order_promise")
    return promises.on_time_in_full(t, promised, cfg)


# Quality factor
job_lot_trace = report(lots.job_lot_trace)
dock_receipts = report(quality.dock_receipts)
inspection_lot_quantities = report(quality.inspection_lot_quantities)
passed_lot_quantities = report(quality.passed_lot_quantities)
inspected_lots = report(quality.inspected_lots)
passed_lots = report(quality.passed_lots)
pass_rates = report(quality.pass_rates)
quality_benchmarks = report(quality.quality_benchmarks)
quality_scorecard = report(quality.quality_scorecard)
symmetric_quality_scorecard = report(quality.symmetric_quality_scorecard)
fully_rejected_lots = report(quality.fully_rejected_lots)
uninspected_receipts = report(quality.uninspected_receipts)
lot_inspection_status = report(quality.lot_inspection_status)
order_to_stock_days = report(quality.order_to_stock_days)

# Scorecards
three_factor_scorecard = published(scorecard.three_factor_scorecard, "three_factor_scorecard")
two_factor_scorecard = published(scorecard.two_factor_scorecard, "two_factor_scorecard")
score_details = report(scorecard.score_details)


def weighted_scorecard(spark: SparkSession, source: str, as_of: dt.date | None = None, price_weight: float = 2.0,
                       lead_time_weight: float = 1.0, quality_weight: float = 1.0) -> DataFrame:
    """Three-factor scores with a total weighted as the caller chooses."""
    return scorecard.weighted_scorecard(*load(spark, source, as_of), price_weight, lead_time_weight, quality_weight)


supplier_overall_scores = report(scorecard.supplier_overall_scores)
item_supplier_ranking = report(scorecard.item_supplier_ranking)
best_supplier_per_item = report(scorecard.best_supplier_per_item)
item_supplier_coverage = report(scorecard.item_supplier_coverage)

# Data-quality checks and activity profiles
orphan_po_lines = report(checks.orphan_po_lines)
orphan_receipts = report(checks.orphan_receipts)
duplicate_log_entries = report(checks.duplicate_log_entries)
supplier_name_variants = report(checks.supplier_name_variants)
order_revision_conflicts = report(checks.order_revision_conflicts)
received_quantity_reconciliation = report(checks.received_quantity_reconciliation)
movement_daily_summary = report(checks.movement_daily_summary)
approx_distinct_items_per_supplier = report(activity.approx_distinct_items_per_supplier)
heavy_hitter_items = report(activity.heavy_hitter_items)
supplier_sourcing_groups = report(sourcing.supplier_sourcing_groups)

# Loading the exports
def _tables_in(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def ingest_item_master(spark: SparkSession, source: str, target: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Clean item master table; unusable rows go to the quarantine table."""
    return ingest.ingest_item_master(
        spark, _tables_in(source, "item_master"),
        target or table_path(spark, "clean/item_master", source),
        quarantine or table_path(spark, "quarantine/item_master", source))


def ingest_po_headers(spark: SparkSession, source: str, target: str | None = None,
                      quarantine: str | None = None) -> DataFrame:
    """Clean order header table keyed by (po_id, po_rev)."""
    return ingest.ingest_po_headers(
        spark, _tables_in(source, "po_header"),
        target or table_path(spark, "clean/po_header", source),
        quarantine or table_path(spark, "quarantine/po_header", source))


def ingest_po_lines(spark: SparkSession, source: str, target: str | None = None,
                    quarantine: str | None = None) -> DataFrame:
    """Clean order line table; lines of unknown order revisions are set aside."""
    return ingest.ingest_po_lines(
        spark, _tables_in(source, "po_line"), _tables_in(source, "po_header"),
        target or table_path(spark, "clean/po_line", source),
        quarantine or table_path(spark, "quarantine/po_line", source))


def ingest_movement_log(spark: SparkSession, source: str, target: str | None = None,
                        quarantine: str | None = None) -> DataFrame:
    """Clean stock log partitioned by business date, one row per log id."""
    return ingest.ingest_movement_log(
        spark, _tables_in(source, "movement"),
        target or table_path(spark, "clean/movement", source),
        quarantine or table_path(spark, "quarantine/movement", source))


def po_current_revisions(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Merge the header export into the current-revision table and return that table."""
    export = read_po_headers(spark, _tables_in(source, "po_header"))
    return ingest.merge_current_revisions(
        export, table or table_path(spark, "po_current_revisions", source))


# Scheduled jobs
def scorecard_refresh(spark: SparkSession, source: str, as_of: dt.date | None = None,
                      target: str | None = None) -> DataFrame:
    """Publish both scorecards of one date; rerunnable."""
    t, cfg = load(spark, source, as_of)
    return jobs.scorecard_refresh(t, cfg, target or table_path(spark, "scorecards", source))


def _history(spark: SparkSession, source: str, first: dt.date | None, last: dt.date | None):
    """Tables, config of the last date and first date of a history, both dates by default those of the orders."""
    t, cfg = load(spark, source, last)
    return t, cfg, first or t.po_header.agg(F.min("order_date")).first()[0] or cfg.as_of


def scorecard_history_backfill(spark: SparkSession, source: str, first: dt.date | None = None,
                               last: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Three-factor scorecards at each month end; by default from the first order to the last.

    A stopped backfill resumes. Months built from another state of the export are built again.
    """
    t, cfg, first = _history(spark, source, first, last)
    version = export_version(spark, *(_tables_in(source, n) for n in ("po_header", "po_line", "item_master", "movement")))
    return jobs.scorecard_history_backfill(
        t, cfg, first, cfg.as_of, target or table_path(spark, "scorecard_history", source),
        table_path(spark, f"scorecard_passes/{version}", source))


def supplier_scorecard_trend(spark: SparkSession, source: str, first: dt.date | None = None,
                             last: dt.date | None = None) -> DataFrame:
    """Rising or falling three-factor scores per supplier; by default from the first order to the last."""
    t, cfg, first = _history(spark, source, first, last)
    return jobs.supplier_scorecard_trend(t, cfg, first, cfg.as_of)


def scorecard_backtest(spark: SparkSession, source: str, first: dt.date | None = None,
                       last: dt.date | None = None, target: str | None = None) -> DataFrame:
    """Month-end scores against those 90 days later; the compared pairs are written to ``target``."""
    t, cfg, first = _history(spark, source, first, last)
    return jobs.scorecard_backtest(t, cfg, first, cfg.as_of, target or table_path(spark, "backtest_pairs", source))


def scorecard_run_comparison(spark: SparkSession, source: str, as_of_a: dt.date | None = None,
                             as_of_b: dt.date | None = None) -> DataFrame:
    """Compare two runs; by default the newest order date against the month end before it."""
    t, cfg_b = load(spark, source, as_of_b)
    cfg_a = cfg_b.with_as_of(as_of_a or jobs.previous_month_end(cfg_b.as_of))
    return scorecard.scorecard_run_comparison(t, cfg_a, cfg_b)


# Open orders
open_order_backlog = report(backlog.open_order_backlog)

# Forecasts
lead_time_forecast = report(forecast.lead_time_forecast)
late_delivery_risk = report(forecast.late_delivery_risk)
lot_pass_forecast = report(forecast.lot_pass_forecast)
supplier_segments = report(forecast.supplier_segments)


# Stream jobs: process the log files that have arrived, then return the maintained result.
# Version of the stream ledger layout; a new layout starts from fresh checkpoints.
STREAM_LAYOUT = 3


def _log(spark: SparkSession, source: str) -> DataFrame:
    """The log export as a stream, whether it is one file or a folder of part files."""
    fs, path = file_system(spark, _tables_in(source, "movement"))
    if fs.getFileStatus(path).isDirectory():
        return movement_stream(spark, _tables_in(source, "movement"))
    return movement_stream(spark, source, "movement.parquet")


def _stream(spark: SparkSession, source: str, name: str, work: str | None, job: Callable, *args) -> str:
    """Bring a stream job's state up to the log files of ``source``; returns the state's folder.

    Without ``work`` the state follows the export: files that it gains are the only ones read.
    """
    run = lambda folder: job(_log(spark, source), folder, *args)
    if work is None:
        return follow(spark, _tables_in(source, "movement"), table_path(spark, f"streams-v{STREAM_LAYOUT}/{name}", source), run)
    run(work)
    return work


def stream_movement_dedup(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """The log deduplicated by a restartable stream into a table partitioned by date."""
    return stream_jobs.dedup_result(spark, _stream(spark, source, "movement_dedup", work, stream_jobs.dedup_job))


def stream_daily_receipts(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Daily receipt totals per item and supplier maintained from the log stream."""
    return stream_jobs.daily_receipts_result(
        spark, _stream(spark, source, "daily_receipts", work, stream_jobs.daily_receipts_job))


def stream_pass_rates(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """All-time pass rates per item and supplier maintained from the log stream."""
    return stream_jobs.pass_rates_result(
        spark, _stream(spark, source, "pass_rates", work, stream_jobs.pass_rates_job),
        read_items(spark, _tables_in(source, "item_master")))


def stream_receipt_lead_days(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Every positive receipt with its order header's supplier and lead days."""
    return stream_jobs.receipt_lead_days_result(
        spark, _stream(spark, source, "receipt_lead_days", work, stream_jobs.receipt_lead_days_job),
        read_po_headers(spark, _tables_in(source, "po_header")))


def stream_late_entry_alerts(spark: SparkSession, source: str, max_lag_days: int = 30,
                             work: str | None = None) -> DataFrame:
    """Entries keyed in more than ``max_lag_days`` after their business date."""
    return stream_jobs.late_entry_alerts_result(
        spark, _stream(spark, source, f"late_entries_{max_lag_days}", work, stream_jobs.late_entry_alerts_job, max_lag_days))


def stream_iqc_balance(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Quantity waiting in incoming inspection per item, from the transfer stream."""
    return stream_jobs.iqc_balance_result(spark, _stream(spark, source, "iqc_balance", work, stream_jobs.iqc_balance_job))
