"""Export copies in bulk change nothing: copies of a record count once, however many there are.

The copied rows are made up for the test by repeating real rows of the smallest data set.
"""

import datetime as dt

from pyspark.sql import functions as F

from tests import compare
from vendorlens.config import ScorecardConfig
from vendorlens.plans import scorecard
from vendorlens.sources.readers import SourceTables


def _repeat(df, times):
    """Each row of ``df`` repeated ``times`` times."""
    return df.withColumn("_n", F.explode(F.array_repeat(F.lit(1), times))).drop("_n")


def test_bulk_copies_do_not_change_scorecards(spark, data_root):
    t = SourceTables.from_dir(spark, f"{data_root}/sf0.001")
    cfg = ScorecardConfig(dt.date(2026, 6, 30))
    hot_receipt = t.movement.where("tran_type = 12 and note like 'RCV%'").orderBy("log_id").limit(1)
    hot_transfer = t.movement.where("tran_type = 24 and loc_id = 'RCV'").orderBy("log_id").limit(1)
    hot_line = t.po_line.where("line_type = 0").orderBy("po_id", "line_id").limit(1)
    hot_head = t.po_header.orderBy("po_id").limit(1)
    copied = SourceTables(
        po_header=t.po_header.unionByName(_repeat(hot_head, 2000)),
        po_line=t.po_line.unionByName(_repeat(hot_line, 3000)),
        item_master=t.item_master,
        movement=t.movement.unionByName(_repeat(hot_receipt, 5000))
        .unionByName(_repeat(hot_transfer, 5000)),
    )
    assert copied.movement.count() > 2 * t.movement.count()
    for plan in (scorecard.three_factor_scorecard, scorecard.two_factor_scorecard,
                 scorecard.score_details):
        assert compare.rows_of_spark(plan(copied, cfg)) == compare.rows_of_spark(plan(t, cfg))
