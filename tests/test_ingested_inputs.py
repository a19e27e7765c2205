"""Scorecards over the loaded (clean, date-partitioned) tables equal those over the raw exports
with the quarantined rows left out."""

import datetime as dt
import tempfile

from tests import compare
from vendorlens import runs
from vendorlens.config import ScorecardConfig
from vendorlens.plans import scorecard
from vendorlens.sources.readers import SourceTables


def test_clean_tables_give_the_same_scorecard_with_pruning(spark, odd):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    runs.ingest_item_master(spark, odd, f"{root}/item_master", f"{root}/bad/item_master")
    runs.ingest_po_headers(spark, odd, f"{root}/po_header", f"{root}/bad/po_header")
    runs.ingest_po_lines(spark, odd, f"{root}/po_line", f"{root}/bad/po_line")
    runs.ingest_movement_log(spark, odd, f"{root}/movement", f"{root}/bad/movement")
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    clean = SourceTables.from_ingested(spark, root)
    raw = SourceTables.from_dir(spark, odd)
    raw = SourceTables(
        po_header=raw.po_header.where("supplier_id is not null and order_date is not null"),
        po_line=raw.po_line.join(raw.po_header.select("po_id", "po_rev").distinct(),
                                 ["po_id", "po_rev"], "left_semi")
        .where("not (line_type = 0 and item_id is null)"),
        item_master=raw.item_master.where(
            "item_id is not null and item_type is not null and item_status is not null"),
        movement=raw.movement.where("tran_date is not null and item_id is not null"),
    )
    got = scorecard.three_factor_scorecard(clean, cfg)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tran_date" in plan
    assert compare.rows_of_spark(got) == compare.rows_of_spark(scorecard.three_factor_scorecard(raw, cfg))
