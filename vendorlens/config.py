"""Run parameters of the scorecards.

The values are the business rules of the scoring: which orders and items count, which inventory
codes mark receipts, transfers and inspection locations, and the lead-time standard.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, functions as F


@dataclass(frozen=True)
class ScorecardConfig:
    """Parameters of one scorecard run.

    ``as_of`` is the reporting date. Rows dated after ``as_of - lookback_days`` are in the
    window; there is no upper bound unless ``known_only`` is set.

    With ``dates`` the scorecards are computed for all of these reporting dates in one pass over the
    tables: every row carries the windows that hold it, and results carry their date as ``as_of``.
    """

    as_of: dt.date
    lookback_days: int = 90
    dates: tuple[dt.date, ...] = ()
    # Leave out orders and movements dated after the reporting date, as if computed on that day.
    known_only: bool = False
    # Leave out movements keyed in after the reporting date (UTC), as if published on that day.
    entered_only: bool = False
    # Header statuses that qualify: 1 open, 2 partly received.
    po_statuses: tuple[int, ...] = (1, 2)
    # Regular purchase orders; exchange, salvage and return orders are left out.
    po_prefixes: tuple[str, ...] = ("PMS",)
    # Inventory lines only, open or received.
    line_type: int = 0
    line_statuses: tuple[int, ...] = (1, 2)
    # Active items: stock parts and assemblies with status active.
    item_types: tuple[int, ...] = (0, 2)
    item_status: int = 0
    # Product family scored by the reports: the last word of the item description.
    family_suffix: str = "APPLE"
    # Inventory log transaction types and locations.
    receipt_type: int = 12
    transfer_type: int = 24
    dock_loc: str = "RCV"
    inspect_loc: str = "IQC"
    pass_loc: str = "IQC_P"
    reject_loc: str = "MRB"
    stock_loc: str = "MAIN"
    # Parts issued from stock to a job.
    issue_type: int = 10
    # Lot numbers in the note start with this code; a pipe separates an optional suffix.
    lot_prefix: str = "RCV"
    lot_delimiter: str = "|"
    # Lead-time standard in days; the score loses one point per step of ceil(target / 10) days.
    target_days: float = 18.0

    @property
    def window_start(self) -> dt.date:
        """Last date outside the trailing window; rows must be strictly later."""
        return self.as_of - dt.timedelta(days=self.lookback_days)

    @property
    def by(self) -> list[str]:
        """Columns that every grouping and join adds: the reporting date when there are several."""
        return ["as_of"] if self.dates else []

    @property
    def held(self) -> list[str]:
        """Column that rows carry until they are grouped by ``by``: the reporting dates whose windows hold them."""
        return ["windows"] if self.dates else []

    @property
    def lead_step(self) -> float:
        """Days per point of the timeliness score."""
        return float(math.ceil(self.target_days / 10))

    def with_as_of(self, as_of: dt.date) -> "ScorecardConfig":
        return replace(self, as_of=as_of)

    def with_dates(self, dates: Iterable[dt.date], **changes) -> "ScorecardConfig":
        """The same rules for several reporting dates at once."""
        return replace(self, dates=tuple(sorted(set(dates))), **changes)


def latest_order_date(po_header: DataFrame) -> dt.date:
    """The newest order date of a header export: the default reporting date of a run.

    An export is a snapshot, so scoring as of its last order is what a rerun over the same
    files reproduces, whatever the wall clock says.
    """
    row = po_header.agg(F.max("order_date").alias("d")).first()
    if row is None or row["d"] is None:
        raise ValueError("po_header has no order dates; pass as_of explicitly")
    return row["d"]


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """Calendar month ends e with first <= e <= last, in ascending order."""
    out = []
    y, m = first.year, first.month
    while True:
        nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > last:
            return out
        if end >= first:
            out.append(end)
        y, m = nxt.year, nxt.month
