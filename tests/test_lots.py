"""Lots traced to jobs, against going through the log entry by entry."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from vendorlens.config import ScorecardConfig
from vendorlens.plans.lots import job_lot_trace
from vendorlens.sources import schemas
from vendorlens.sources.readers import SourceTables


def traced(entries):
    """First in, first out, by lists of what is left."""
    stock, used = defaultdict(list), Counter()
    arrives = lambda e: e["loc_id"] == "IQC_P"
    for e in sorted(entries, key=lambda e: (e["tran_date"], not arrives(e), e["log_id"])):
        if arrives(e):
            stock[e["item_id"]].append([e["note"].split("|")[0], e["qty"]])
            continue
        want = e["qty"]
        for left in stock[e["item_id"]]:
            take = min(want, left[1])
            want, left[1] = want - take, left[1] - take
            if take and e["tran_type"] == 10:
                used[e["log_id"], left[0]] += take
    return dict(used)


@pytest.mark.parametrize("seed", range(3))
def test_trace(spark, seed):
    rng = random.Random(seed)
    entries = []
    for i in range(400):
        e = {"log_id": i, "item_id": rng.choice("AAAB"), "tran_date": dt.date(2024, 1, 1) + dt.timedelta(rng.randrange(40)),
             "qty": Decimal(rng.choice(("0.000001", "1", "7.5", "40", "1000" if seed == 2 else "3")))}
        if rng.random() < 0.4:
            e |= {"tran_type": 24, "loc_id": "IQC_P", "to_loc": "MAIN", "note": f"RCV{rng.randrange(60)}" + rng.choice(("", "|x"))}
        else:
            e |= {"tran_type": rng.choice((10, 10, 24)), "loc_id": "MAIN", "job_id": rng.choice(("J1", None)), "note": None}
        entries.append(e)
    receipts = [{"log_id": 1000 + k, "item_id": "A", "tran_date": dt.date(2023, 12, 1), "qty": Decimal(5), "tran_type": 12,
                 "loc_id": "RCV", "note": "RCV1|y", "supplier_id": s} for k, s in enumerate(("V1", "V2"))]
    odd = [{"log_id": 2000, "item_id": "A", "tran_type": 10, "loc_id": "MAIN", "qty": Decimal(5)},
           {"log_id": 2001, "item_id": "A", "tran_type": 10, "loc_id": "MAIN", "tran_date": dt.date(2024, 1, 9), "qty": Decimal(-5)}]
    rows = [tuple(e.get(f.name) for f in schemas.MOVEMENT) for e in entries + entries[:50] + receipts + odd]
    none = [spark.createDataFrame([], s) for s in (schemas.PO_HEADER, schemas.PO_LINE, schemas.ITEM_MASTER)]
    t = SourceTables(*none, spark.createDataFrame(rows, schemas.MOVEMENT))
    got = job_lot_trace(t, ScorecardConfig(dt.date(2024, 3, 1))).collect()
    assert {(r.log_id, r.lot): r.qty for r in got} == traced(entries) and len(got) == len(traced(entries)) > 20
    assert all(r.supplier_id == ("V1" if (r.lot, r.item_id) == ("RCV1", "A") else None) for r in got)
