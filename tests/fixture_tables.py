"""A small hand-made purchasing data set whose scorecard was computed by hand.

All rows are invented for the tests. The reporting date is 2024-06-30, so the window starts
after 2024-04-01.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from vendorlens.sources import schemas
from vendorlens.sources.readers import SourceTables

AS_OF = dt.date(2024, 6, 30)


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _n(s):
    return Decimal(s) if s != "" else None


ITEMS = [  # item_id, item_type, item_status, description
    ("A", 0, 0, "Screen APPLE"), ("B", 2, 0, "Battery APPLE"), ("C", 0, 0, "Cable OTHER"),
    ("D", 1, 0, "Kit APPLE"), ("E", 0, 1, "Old APPLE"), ("Z", 0, 0, "Sample APPLE"),
]

HEADERS = [  # po_id, po_rev, supplier_id, order_date, po_status
    ("PMS01", 1, "V1", "2024-05-01", 1), ("PMS02", 1, "V1", "2024-06-01", 2),
    ("PMS03", 1, "V2", "2024-05-01", 1), ("PMS04", 1, "V3", "2024-05-01", 2),
    ("PMS05", 1, "V4", "2024-05-01", 1), ("PMS06", 1, "V5", "2024-04-01", 1),
    ("PMS07", 1, "V1", "2024-06-10", 0), ("EXC08", 1, "V2", "2024-06-10", 1),
    ("PMS09", 1, "V2", "2024-04-02", 1),
]

LINES = [  # po_id, po_rev, line_id, line_type, line_status, item_id, ordered, received, price
    ("PMS01", 1, 1, 0, 1, "A", "60", "60", "12"), ("PMS01", 1, 2, 0, 2, "A", "40", "40", "14"),
    ("PMS01", 1, 3, 0, 1, "Z", "5", "0", "0"), ("PMS01", 1, 4, 0, 1, "C", "5", "5", "3"),
    ("PMS01", 1, 5, 0, 1, "D", "5", "0", "3"), ("PMS01", 1, 6, 0, 1, "E", "5", "0", "3"),
    ("PMS02", 1, 1, 0, 2, "A", "100", "100", "8"), ("PMS03", 1, 1, 0, 1, "A", "100", "50", "10"),
    ("PMS03", 0, 1, 0, 1, "A", "999", "0", "1"), ("PMS03", 1, 2, 1, 1, "A", "999", "0", "1"),
    ("PMS03", 1, 3, 0, 0, "A", "999", "0", "1"), ("PMS04", 1, 1, 0, 2, "A", "100", "120", "11"),
    ("PMS04", 1, 2, 0, 2, "B", "10", "10", "1"), ("PMS04", 1, 3, 0, 2, "B", "10", "10", "0.9"),
    ("PMS05", 1, 1, 0, 1, "A", "100", "95", "30"), ("PMS06", 1, 1, 0, 1, "A", "100", "0", "1"),
    ("PMS07", 1, 1, 0, 1, "A", "100", "0", "1"), ("EXC08", 1, 1, 0, 1, "A", "100", "0", "1"),
    ("PMS09", 1, 1, 0, 1, "B", "10.9", "10", "0.8005"),
]

MOVES = [  # tran_date, tran_type, item_id, qty, loc_id, to_loc, supplier_id, po_id, note
    ("2024-05-19", 12, "A", "30", "RCV", None, "V1", "PMS01", "RCV1"),
    ("2024-05-19", 12, "A", "30", "RCV", None, "V1", "PMS01", "RCV1"),
    ("2024-05-23", 12, "A", "40", "RCV", None, "V1", "PMS01", "RCV2"),
    ("2024-06-04", 12, "A", "100", "RCV", None, "V1", "PMS02", "RCV3"),
    ("2024-05-15", 12, "A", "25", "RCV", None, "V2", "PMS03", "RCV4"),
    ("2024-06-15", 12, "A", "25", "RCV", None, "V2", "PMS03", "RCV5"),
    ("2024-05-19", 12, "A", "120", "RCV", None, "V3", "PMS04", "RCV6"),
    ("2024-05-19", 12, "A", "100", "RCV", None, "V4", "PMS05", "RCV7"),
    ("2024-05-20", 12, "A", "-5", "RCV", None, "V4", "PMS05", "RTN7"),
    ("2024-04-21", 12, "B", "10", "RCV", None, "V2", "PMS09", "RCV8"),
    ("2024-05-09", 12, "B", "20", "RCV", None, "V3", "PMS04", "RCV9"),
    ("2024-05-19", 12, "C", "5", "RCV", None, "V1", "PMS01", "RCV10"),
    ("2024-06-20", 24, "A", "60", "RCV", "IQC", None, None, "RCV1"),
    ("2024-06-20", 24, "A", "40", "RCV", "IQC", None, None, "RCV2"),
    ("2024-06-20", 24, "A", "100", "RCV", "IQC", None, None, "RCV3"),
    ("2024-06-20", 24, "A", "15", "RCV", "IQC", None, None, "RCV4|a"),
    ("2024-06-20", 24, "A", "10", "RCV", "IQC", None, None, "RCV4|b"),
    ("2024-06-20", 24, "A", "25", "RCV", "IQC", None, None, "RCV5"),
    ("2024-06-20", 24, "A", "120", "RCV", "IQC", None, None, "RCV6"),
    ("2024-06-20", 24, "B", "10", "RCV", "IQC", None, None, "RCV8"),
    ("2024-06-20", 24, "C", "5", "RCV", "IQC", None, None, "RCV10"),
    ("2024-06-21", 24, "A", "60", "IQC", "IQC_P", None, None, "RCV1"),
    ("2024-06-21", 24, "A", "20", "IQC", "IQC_P", None, None, "RCV2"),
    ("2024-06-21", 24, "A", "15", "IQC", "IQC_P", None, None, "RCV4"),
    ("2024-06-21", 24, "A", "25", "IQC", "IQC_P", None, None, "RCV5|ok"),
    ("2024-06-21", 24, "A", "120", "IQC", "IQC_P", None, None, "RCV6"),
    ("2024-06-21", 24, "B", "9", "IQC", "IQC_P", None, None, "RCV8"),
    ("2024-06-21", 24, "C", "5", "IQC", "IQC_P", None, None, "RCV10"),
]

# item_id, supplier_id, price, lead time, pass rate, two-factor total, three-factor total
EXPECTED = [
    ("A", "V1", 10, 7.1, 6.42857, 8.55, 7.842857),
    ("A", "V2", 8.814, 2, 3.63636, 5.407, 4.816787),
    ("A", "V3", 8.196, 12, 10, 10.098, 10.065333),
    ("A", "V4", 0, None, None, None, None),
    ("B", "V2", 5.582, 9.5, 5, 7.541, 6.694),
    ("B", "V3", 4.418, 5, None, 4.709, None),
    ("Z", "V1", 0, None, None, None, None),
]


def tables(spark) -> SourceTables:
    stamp = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    items = spark.createDataFrame(ITEMS, schemas.ITEM_MASTER)
    heads = spark.createDataFrame(
        [(p, r, s, f"Supplier {s}", _d(d), st, None, "MAIN", stamp) for p, r, s, d, st in HEADERS],
        schemas.PO_HEADER)
    lines = spark.createDataFrame(
        [(p, r, i, lt, ls, it, _n(o), _n(rc), _n(pr), None, None)
         for p, r, i, lt, ls, it, o, rc, pr in LINES], schemas.PO_LINE)
    moves = spark.createDataFrame(
        [(1000 + k, _d(d), ty, it, _n(q), lo, to, s, po, 1 if po else None, note, None,
          dt.datetime.combine(_d(d), dt.time(12), dt.timezone.utc))
         for k, (d, ty, it, q, lo, to, s, po, note) in enumerate(MOVES)], schemas.MOVEMENT)
    return SourceTables.from_frames(heads, lines, items, moves)
