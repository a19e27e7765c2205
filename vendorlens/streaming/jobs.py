"""Stream jobs over the stock log. Each ``*_job`` runs the stream; each ``*_result`` reads
the maintained result, which equals the batch computation over all entries seen so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from vendorlens.config import ScorecardConfig
from vendorlens.functions.text import has_prefix, lot_key
from vendorlens.operators.filters import active_items
from vendorlens.plans.quality import all_time_pass_rates
from vendorlens.sources import schemas
from vendorlens.streaming.ledger import read_deltas, read_ledger, run_log_stream

# Stream jobs use the codes of the default configuration and no date window; the date is
# not used by them.
_CFG = ScorecardConfig(as_of=dt.date(2000, 1, 1))
QTY_SUM = "decimal(30,6)"


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


# Deduplicated log -----------------------------------------------------------------------------

def dedup_job(stream: DataFrame, work_dir: str):
    """Append every log entry once to a table partitioned by business date."""
    return run_log_stream(stream, work_dir, lambda b: b.select(*schemas.MOVEMENT.fieldNames()),
                          by_month=False)


def dedup_result(spark: SparkSession, work_dir: str) -> DataFrame:
    empty = spark.createDataFrame([], schemas.MOVEMENT)
    return read_ledger(spark, work_dir, empty).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.MOVEMENT.fields])


# Daily receipts ------------------------------------------------------------------------------

_DAILY_KEY = ["tran_date", "item_id", "supplier_id"]


def _daily_delta(rows: DataFrame) -> DataFrame:
    q = F.col("qty")
    return rows.groupBy(*_DAILY_KEY).agg(
        F.count("*").alias("receipts"),
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast(QTY_SUM).alias("received_qty"),
        F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast(QTY_SUM).alias("returned_qty"))


def daily_receipts_job(stream: DataFrame, work_dir: str, cfg: ScorecardConfig = _CFG):
    """Running receipt totals per business day, item and supplier; late entries update their
    own day."""
    def rows(b):
        return b.where((F.col("tran_type") == cfg.receipt_type) & F.col("tran_date").isNotNull()) \
            .select("log_id", "tran_date", "item_id", "supplier_id", "qty")
    return run_log_stream(stream, work_dir, rows, {"totals": _daily_delta})


def daily_receipts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    empty = _empty(spark, "tran_date date, item_id string, supplier_id string, receipts long, "
                          "received_qty decimal(30,6), returned_qty decimal(30,6)")
    d = read_deltas(spark, work_dir, "totals", empty)
    key = [F.col(c) for c in _DAILY_KEY]
    return d.groupBy(*key).agg(
        F.sum("receipts").alias("receipts"),
        F.sum("received_qty").cast(QTY_SUM).alias("received_qty"),
        F.sum("returned_qty").cast(QTY_SUM).alias("returned_qty")).select(
        F.col("tran_date").cast("date").alias("tran_date"), "item_id", "supplier_id", "receipts",
        "received_qty", "returned_qty")


# Pass rates ------------------------------------------------------------------------------------

def _pass_rows(cfg: ScorecardConfig):
    def rows(b: DataFrame) -> DataFrame:
        t24 = F.col("tran_type") == cfg.transfer_type
        dock = ((F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc)
                & has_prefix(F.col("note"), cfg.lot_prefix))
        insp = t24 & (F.col("loc_id") == cfg.dock_loc) & (F.col("to_loc") == cfg.inspect_loc)
        passed = t24 & (F.col("loc_id") == cfg.inspect_loc) & (F.col("to_loc") == cfg.pass_loc)
        return b.where(F.col("tran_date").isNotNull() & (dock | insp | passed)).select(
            "log_id", "tran_date", "tran_type", "loc_id", "to_loc", "item_id", "supplier_id",
            "note", "qty")
    return rows


def _lot_delta(from_loc: str, to_loc: str, lot, out: str, cfg: ScorecardConfig):
    def delta(rows: DataFrame) -> DataFrame:
        moved = rows.where((F.col("tran_type") == cfg.transfer_type)
                           & (F.col("loc_id") == from_loc) & (F.col("to_loc") == to_loc))
        return moved.groupBy(lot.alias("lot"), "item_id").agg(F.sum("qty").cast(QTY_SUM).alias(out))
    return delta


def pass_rates_job(stream: DataFrame, work_dir: str, cfg: ScorecardConfig = _CFG):
    """Maintain per-lot inspected and passed sums and the dock receipts of every lot."""
    deltas = {
        "inspected": _lot_delta(cfg.dock_loc, cfg.inspect_loc,
                                lot_key(F.col("note"), cfg.lot_delimiter), "inspected_qty", cfg),
        "passed": _lot_delta(cfg.inspect_loc, cfg.pass_loc, F.col("note"), "passed_qty", cfg),
    }
    return run_log_stream(stream, work_dir, _pass_rows(cfg), deltas)


def pass_rates_result(spark: SparkSession, work_dir: str, items: DataFrame,
                      cfg: ScorecardConfig = _CFG) -> DataFrame:
    """Pass rates over all time from the maintained lot sums, as the batch report defines them."""
    lots = "lot string, item_id string"
    insp = read_deltas(spark, work_dir, "inspected", _empty(spark, lots + ", inspected_qty decimal(30,6)")) \
        .groupBy("lot", "item_id").agg(F.sum("inspected_qty").cast(QTY_SUM).alias("inspected_qty"))
    passed = read_deltas(spark, work_dir, "passed", _empty(spark, lots + ", passed_qty decimal(30,6)")) \
        .groupBy("lot", "item_id").agg(F.sum("passed_qty").cast(QTY_SUM).alias("passed_qty"))
    ledger = read_ledger(spark, work_dir, _empty(
        spark, "log_id long, tran_date date, tran_type int, loc_id string, to_loc string, "
               "item_id string, supplier_id string, note string, qty decimal(20,6)"))
    dock = (ledger.where((F.col("tran_type") == cfg.receipt_type) & (F.col("loc_id") == cfg.dock_loc))
            .join(active_items(items, cfg).select("item_id"), "item_id", "left_semi")
            .select("log_id", "supplier_id", "item_id", F.col("note").alias("lot")))
    lots_df = dock.join(insp, ["lot", "item_id"]).join(passed, ["lot", "item_id"])
    return all_time_pass_rates(lots_df)


# Receipt lead days -----------------------------------------------------------------------------

_POSITIVE_RECEIPT = "log_id long, po_id string, po_rev int, item_id string, tran_date date"


def receipt_lead_days_job(stream: DataFrame, work_dir: str, cfg: ScorecardConfig = _CFG):
    """Keep every positive receipt once."""
    def rows(b):
        return b.where((F.col("tran_type") == cfg.receipt_type) & (F.col("qty") > 0)).select(
            "log_id", "po_id", "po_rev", "item_id", "tran_date")
    return run_log_stream(stream, work_dir, rows)


def receipt_lead_days_result(spark: SparkSession, work_dir: str, headers: DataFrame) -> DataFrame:
    """Every receipt with its order header's supplier and lead days.

    Headers are looked up on reading, so one that arrives after its receipts still counts.
    """
    heads = headers.select("po_id", "po_rev", "supplier_id", "order_date").dropDuplicates(["po_id", "po_rev"])
    receipts = read_ledger(spark, work_dir, _empty(spark, _POSITIVE_RECEIPT))
    return receipts.join(heads, ["po_id", "po_rev"]).select(
        "log_id", "po_id", "po_rev", "item_id", "supplier_id", "tran_date", "order_date",
        F.datediff("tran_date", "order_date").alias("lead_days"))


# Late entries ----------------------------------------------------------------------------------

def entry_lag_days(entered_at, tran_date):
    """Days from the business date to the UTC calendar date the entry was keyed in."""
    entered_day = F.date_from_unix_date(F.floor(F.unix_seconds(entered_at) / 86400).cast("int"))
    return F.datediff(entered_day, tran_date)


def late_entry_alerts_job(stream: DataFrame, work_dir: str, max_lag_days: int):
    """Keep entries keyed in more than ``max_lag_days`` after their business date."""
    def rows(b):
        lag = entry_lag_days(F.col("entered_at"), F.col("tran_date"))
        return b.where(F.col("tran_date").isNotNull()).withColumn("lag_days", lag).where(
            F.col("lag_days") > max_lag_days).select(
            "log_id", "tran_date", "tran_type", "item_id", "entered_at", "lag_days")
    return run_log_stream(stream, work_dir, rows)


def late_entry_alerts_result(spark: SparkSession, work_dir: str) -> DataFrame:
    empty = _empty(spark, "log_id long, tran_date date, tran_type int, item_id string, "
                          "entered_at timestamp, lag_days int")
    return read_ledger(spark, work_dir, empty).select(
        "log_id", F.col("tran_date").cast("date").alias("tran_date"), "tran_type", "item_id",
        "entered_at", F.col("lag_days").cast("int").alias("lag_days"))


# Inspection balance ---------------------------------------------------------------------------

def _iqc_delta(cfg: ScorecardConfig):
    def delta(rows: DataFrame) -> DataFrame:
        into = F.when(F.col("to_loc") == cfg.inspect_loc, F.col("qty"))
        out = F.when(F.col("loc_id") == cfg.inspect_loc, F.col("qty"))
        return rows.groupBy("item_id").agg(
            F.coalesce(F.sum(into), F.lit(0)).cast(QTY_SUM).alias("into_iqc"),
            F.coalesce(F.sum(out), F.lit(0)).cast(QTY_SUM).alias("out_of_iqc"))
    return delta


def iqc_balance_job(stream: DataFrame, work_dir: str, cfg: ScorecardConfig = _CFG):
    """Track quantity moved into and out of inspection per item."""
    def rows(b):
        return b.where((F.col("tran_type") == cfg.transfer_type) & F.col("item_id").isNotNull()
                       & ((F.col("to_loc") == cfg.inspect_loc) | (F.col("loc_id") == cfg.inspect_loc))
                       ).select("log_id", "tran_date", "item_id", "loc_id", "to_loc", "qty")
    return run_log_stream(stream, work_dir, rows, {"flows": _iqc_delta(cfg)})


def iqc_balance_result(spark: SparkSession, work_dir: str) -> DataFrame:
    empty = _empty(spark, "item_id string, into_iqc decimal(30,6), out_of_iqc decimal(30,6)")
    d = read_deltas(spark, work_dir, "flows", empty).groupBy("item_id").agg(
        F.sum("into_iqc").cast(QTY_SUM).alias("into_iqc"),
        F.sum("out_of_iqc").cast(QTY_SUM).alias("out_of_iqc"))
    return d.withColumn("balance", (F.col("into_iqc") - F.col("out_of_iqc")).cast(QTY_SUM))
