"""Declared schemas: missing or mistyped columns fail before any data is read."""

import pytest

from vendorlens.sources import schemas
from vendorlens.sources.readers import SchemaMismatch, SourceTables, conform


def test_reads_all_tables(spark, sf001):
    t = SourceTables.from_dir(spark, sf001)
    assert t.movement.schema == schemas.MOVEMENT
    assert t.po_line.schema == schemas.PO_LINE


def test_missing_column_fails(spark):
    df = spark.createDataFrame([("A", 0)], "item_id string, item_type int")
    with pytest.raises(SchemaMismatch, match="missing column item_status"):
        conform(df, schemas.ITEM_MASTER, "item_master")


def test_mistyped_column_fails(spark):
    df = spark.createDataFrame([("A", "x", 0, "d")],
                               "item_id string, item_type string, item_status int, description string")
    with pytest.raises(SchemaMismatch, match="item_type is string"):
        conform(df, schemas.ITEM_MASTER, "item_master")


def test_widening_is_accepted(spark):
    df = spark.createDataFrame([(1, None)], "log_id int, tran_date date")
    cols = schemas.MOVEMENT.fields[:2]
    from pyspark.sql.types import StructType
    out = conform(df, StructType(cols), "movement")
    assert out.schema == StructType(cols)
