"""Loading the raw exports into clean tables, with unusable rows set aside.

Each loader reads with the declared schema (a missing or mistyped column fails the job before
any data is read), removes export copies, routes rows that cannot be used to a quarantine
table with the reason, and writes the clean table. Values are never trimmed or re-cased.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vendorlens.operators.dedup import distinct_entries
from vendorlens.sources import schemas
from vendorlens.sources.readers import read_table
from vendorlens.sources.files import has_data
from vendorlens.sources.sinks import keep, replace, write_report
from vendorlens.sources.text import read_records


def _reasons(checks: dict[str, Column]) -> Column:
    """Semicolon-separated names of the failed checks, or null when all pass."""
    parts = [F.when(cond, F.lit(name)) for name, cond in checks.items()]
    return F.nullif(F.concat_ws(";", *parts), F.lit(""))


def _once(export: DataFrame, key: list[str]) -> DataFrame:
    """Rows of an export without copies.

    Removing copies sorts whole rows. They are shuffled before that, so that a task sorts one partition
    of the export and not all that it has read, which can be a large file.
    """
    return distinct_entries(export.repartition(*key), key)


def judged_items(items: DataFrame) -> DataFrame:
    """Items once each, with the ``reason`` why a row can't be used."""
    rows = distinct_entries(items, ["item_id", "item_type", "item_status", "description"])
    return rows.withColumn("reason", _reasons({c: F.col(c).isNull() for c in ("item_id", "item_type", "item_status")}))


def judged_po_headers(headers: DataFrame) -> DataFrame:
    """Order revisions once each, with the ``reason`` why a row can't be used."""
    rows = _once(headers, ["po_id", "po_rev"])
    return rows.withColumn("reason", _reasons({"null supplier_id": F.col("supplier_id").isNull(),
                                               "null order_date": F.col("order_date").isNull()}))


def judged_po_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Order lines once each, with the ``reason`` why a row can't be used."""
    rows = _once(lines, ["po_id", "po_rev", "line_id"])
    known = headers.select("po_id", "po_rev").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, ["po_id", "po_rev"], "left")
    return rows.select(*lines.columns, _reasons({
        "no header": F.col("_known").isNull(),
        "inventory line without item": (F.col("line_type") == 0) & F.col("item_id").isNull(),
    }).alias("reason"))


def judged_movements(movements: DataFrame) -> DataFrame:
    """Log entries once each, with the ``reason`` why a row can't be used."""
    rows = _once(movements, ["log_id"])
    return rows.withColumn("reason", _reasons({"null tran_date": F.col("tran_date").isNull(),
                                               "null item_id": F.col("item_id").isNull()}))


def load(judged: DataFrame, target: str, quarantine: str, partition_by: Sequence[str] = (),
         set_aside: Sequence[str] = ()) -> DataFrame:
    """Fill the clean table and its quarantine from rows with a ``reason``; returns the clean rows.

    The plan behind ``judged`` runs once. Columns named in ``set_aside`` go to the quarantine only,
    and with any given, the quarantine gets no others.
    """
    rows = keep(judged, target)
    clean = rows.where("reason is null").drop("reason", *set_aside)
    rejected = rows.where("reason is not null")
    replace(rejected.select(*set_aside, "reason") if set_aside else rejected, quarantine)
    spread = clean
    if partition_by:
        # Range partitioning balances tasks by sampled row counts and gives each a contiguous run of
        # the partition column, so each partition is written by few tasks. The number is given, so
        # that small exports with many partitions don't end up in one task that writes all files.
        tasks = int(judged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = clean.repartitionByRange(tasks, *partition_by, "log_id")
    replace(spread, target, partition_by=partition_by)
    return clean


def ingest_item_master(spark: SparkSession, path: str, target: str, quarantine: str) -> DataFrame:
    """Load the item master export; returns the clean table as written."""
    return load(judged_items(read_table(spark, path, schemas.ITEM_MASTER, "item_master")), target, quarantine)


def ingest_po_headers(spark: SparkSession, path: str, target: str, quarantine: str) -> DataFrame:
    """Load the order header export, all revisions kept; returns the clean table."""
    return load(judged_po_headers(read_table(spark, path, schemas.PO_HEADER, "po_header")), target, quarantine)


def ingest_po_lines(spark: SparkSession, path: str, header_path: str, target: str,
                    quarantine: str) -> DataFrame:
    """Load order lines, setting aside lines of unknown order revisions; returns the clean table."""
    lines = read_table(spark, path, schemas.PO_LINE, "po_line")
    heads = read_table(spark, header_path, schemas.PO_HEADER, "po_header")
    return load(judged_po_lines(lines, heads), target, quarantine)


def ingest_movement_log(spark: SparkSession, path: str, target: str, quarantine: str) -> DataFrame:
    """Load the stock log partitioned by business date, one row per log id."""
    return load(judged_movements(read_table(spark, path, schemas.MOVEMENT, "movement")),
                target, quarantine, ["tran_date"])


def ingest_order_text(spark: SparkSession, path: str, target: str, quarantine: str) -> DataFrame:
    """Load order lines from text records into declared types; returns the clean table.

    A record with a value that its type can't hold goes to the quarantine whole, as text.
    """
    return load(read_records(spark, path, schemas.ORDER_RECORD), target, quarantine, set_aside=["record"])


def current_revisions(headers: DataFrame) -> DataFrame:
    """One header per order: the row with the highest revision.

    A max over (po_rev, the other columns) is commutative and associative, so merging exports
    in any order, or one export twice, gives the same table.
    """
    others = [c for c in headers.columns if c not in ("po_id", "po_rev")]
    best = F.max(F.struct("po_rev", *others)).alias("best")
    return headers.groupBy("po_id").agg(best).select(
        "po_id", *[F.col(f"best.{c}").alias(c) for c in ["po_rev", *others]]).select(*headers.columns)


def merge_current_revisions(export: DataFrame, table: str) -> DataFrame:
    """Upsert an order header export into the current-revision table at ``table``.

    A stored row is replaced only by a row of the same order with a higher revision. Each
    merge replaces the table as a whole; the result is what it then holds.
    """
    spark = export.sparkSession
    merged = export
    if has_data(spark, table):
        merged = export.unionByName(spark.read.schema(export.schema).parquet(table))
    return write_report(current_revisions(merged), table)
