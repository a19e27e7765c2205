"""Text exports: values survive unchanged, and records that don't fit are set aside whole."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from vendorlens.plans.ingest import ingest_order_text
from vendorlens.sources import schemas
from vendorlens.sources.text import write_records

# Invented values that a text format could confuse.
NAMES = ["plain", "", None, "tab\there", "line\nbreak", "both\r\n", 'quo"te', "back\\slash", "\\n", "\\\\t", "\\N", "\\", " blanks ", "Ø±µ", "a,b;c|d"]


def _import(spark, path):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    clean = ingest_order_text(spark, path, f"{out}/clean", f"{out}/bad")
    assert clean.count() == spark.read.parquet(f"{out}/clean").count()
    return clean, spark.read.parquet(f"{out}/bad")


def test_values_return_unchanged(spark):
    rows = [(f"P{i}", i, 10 * i, name, name, dt.date(2026, 1, 1 + i), name, Decimal("1.500000"), Decimal("2.000"))
            for i, name in enumerate(NAMES)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    write_records(spark.createDataFrame(rows, schemas.ORDER_RECORD), path)
    clean, bad = _import(spark, path)
    assert clean.schema == schemas.ORDER_RECORD and bad.count() == 0
    assert sorted(map(tuple, clean.collect()), key=lambda r: r[1]) == rows


def test_records_that_do_not_fit_are_set_aside(spark):
    good = ["P1", "0", "1", "S1", "name", "20260630", "A", "5", "1.2345"]
    change = lambda i, value: [*good[:i], value, *good[i + 1:]]
    cases = [
        (good, None), (change(8, "-0.0005"), None), (change(5, r"\N"), None), (change(8, "999999999.9994"), None),
        (change(1, "one"), "po_rev"), (change(1, "3000000000"), "po_rev"), (change(2, ""), "line_id"),
        (change(5, "20260231"), "order_date"), (change(5, "2026-06-30"), "order_date"),
        (change(8, "999999999.9995"), "price"), (change(7, "NaN"), "ordered_qty"),
        (good[:-1], "number of values"), ([*good, "x"], "number of values"), ([""], "number of values"),
    ]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "orders")
    spark.createDataFrame([("\t".join(v),) for v, _ in cases], "value string").write.text(path)
    clean, bad = _import(spark, path)
    assert sorted(map(str, (r.price for r in clean.collect()))) == ["-0.001", "1.235", "1.235", "999999999.999"]
    assert sorted(map(tuple, bad.select("record", "reason").collect())) == sorted(("\t".join(v), why) for v, why in cases if why)
